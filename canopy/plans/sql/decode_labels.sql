-- Predicted class index and name of every distinct member score row.
WITH d AS (
  SELECT *, CASE WHEN coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                          AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false)
                 THEN (list_position(logits, list_max(logits)) - 1)::INTEGER END AS class_id
  FROM (SELECT DISTINCT ON (row_no, model_id, fold, view, scored_at) * FROM member_scores)
)
SELECT d.row_no, d.model_id, d.fold, d.view, d.scored_at, d.class_id, c.class_name
FROM d LEFT JOIN class_names c ON d.class_id = c.class_id
