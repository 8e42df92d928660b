-- Distinct validation logit rows paired with the agreed label of their image.
WITH valid AS (
  SELECT image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
)
SELECT v.run_id, v.fold, v.epoch, v.image_id, v.logits, l.label
FROM (SELECT DISTINCT ON (run_id, fold, epoch, image_id) * FROM val_logits) v
JOIN image_labels l USING (image_id)
