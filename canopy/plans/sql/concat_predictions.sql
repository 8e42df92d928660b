-- Every row of each run and fold's last epoch, repeats kept.
WITH last_rows AS (
  SELECT v.* FROM val_logits v
  JOIN (SELECT run_id, fold, max(epoch) AS epoch FROM val_logits GROUP BY run_id, fold) m
  USING (run_id, fold, epoch)
)
SELECT run_id, fold, epoch, image_id, logits FROM last_rows
