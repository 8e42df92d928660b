-- First index of the largest logit and the largest logit, for usable rows.
WITH d AS (
  SELECT DISTINCT ON (run_id, fold, epoch, image_id) *,
         coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                  AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false) AS ok
  FROM val_logits
)
SELECT run_id, fold, epoch, image_id,
       CASE WHEN ok THEN (list_position(logits, list_max(logits)) - 1)::INTEGER END AS prediction,
       CASE WHEN ok THEN list_max(logits) END AS max_logit
FROM d
