-- Submission from member cnn_large, fold 0, view 0: argmax of its current logits.
WITH current AS (
  SELECT row_no, model_id, fold, view, scored_at, logits, n_copies FROM (
    SELECT *, count(*) OVER (PARTITION BY row_no, model_id, fold, view)::BIGINT AS n_copies,
           row_number() OVER (PARTITION BY row_no, model_id, fold, view
                              ORDER BY scored_at DESC, logits IS NOT NULL DESC, logits DESC) AS rk
    FROM member_scores) WHERE rk = 1
), chosen AS (
  SELECT row_no,
         CASE WHEN coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                            AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false)
              THEN (list_position(logits, list_max(logits)) - 1)::INTEGER END AS class_id
  FROM current WHERE model_id = 'cnn_large' AND fold = 0 AND view = 0
)
SELECT t.row_no, (row_number() OVER (ORDER BY t.row_no) - 1)::BIGINT AS position, ch.class_id,
       c.class_name
FROM test_manifest t LEFT JOIN chosen ch USING (row_no) LEFT JOIN class_names c
  ON ch.class_id = c.class_id
