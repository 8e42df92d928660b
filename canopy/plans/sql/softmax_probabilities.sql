-- Softmax of every usable distinct logit row, shifted by its maximum.
WITH d AS (
  SELECT DISTINCT ON (run_id, fold, epoch, image_id) *,
         coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                  AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false) AS ok
  FROM val_logits
), m AS (SELECT *, list_max(logits) AS mx FROM d)
SELECT run_id, fold, epoch, image_id,
       CASE WHEN ok THEN list_transform(logits, lambda v: exp(v - mx)
            / list_sum(list_transform(logits, lambda u: exp(u - mx)))) END AS p
FROM m
