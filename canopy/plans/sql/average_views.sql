-- Mean sigmoid score over each member's non-null views.
WITH current AS (
  SELECT row_no, model_id, fold, view, scored_at, logits, n_copies FROM (
    SELECT *, count(*) OVER (PARTITION BY row_no, model_id, fold, view)::BIGINT AS n_copies,
           row_number() OVER (PARTITION BY row_no, model_id, fold, view
                              ORDER BY scored_at DESC, logits IS NOT NULL DESC, logits DESC) AS rk
    FROM member_scores) WHERE rk = 1
), scored AS (
  SELECT *, CASE WHEN coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                          AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false)
                 THEN list_transform(logits, lambda v: CASE WHEN v >= 0 THEN 1.0 / (1.0 + exp(-v))
                                                       ELSE exp(v) / (1.0 + exp(v)) END) END AS scores
  FROM current
), views AS (
  SELECT row_no, model_id, fold, count(*)::INTEGER AS n_views,
         [avg(scores[1]), avg(scores[2]), avg(scores[3]), avg(scores[4]), avg(scores[5])] AS scores
  FROM scored WHERE scores IS NOT NULL GROUP BY row_no, model_id, fold
), models AS (
  SELECT row_no, model_id,
         [avg(scores[1]), avg(scores[2]), avg(scores[3]), avg(scores[4]), avg(scores[5])] AS scores
  FROM views GROUP BY row_no, model_id
), ensemble AS (
  SELECT row_no, count(*)::INTEGER AS n_models,
         [avg(scores[1]), avg(scores[2]), avg(scores[3]), avg(scores[4]), avg(scores[5])] AS scores
  FROM models GROUP BY row_no
), averaged AS (
  SELECT t.row_no, coalesce(e.n_models, 0)::INTEGER AS n_models, e.scores,
         (list_position(e.scores, list_max(e.scores)) - 1)::INTEGER AS class_id
  FROM test_manifest t LEFT JOIN ensemble e USING (row_no)
)
SELECT row_no, model_id, fold, n_views, scores FROM views
