-- Element-wise logistic of every distinct member score row with finite logits.
SELECT row_no, model_id, fold, view, scored_at,
       CASE WHEN coalesce(len(logits) > 0 AND list_count(logits) = len(logits)
                          AND list_bool_and(list_transform(logits, lambda v: isfinite(v))), false)
            THEN list_transform(logits, lambda v: CASE WHEN v >= 0 THEN 1.0 / (1.0 + exp(-v))
                                                  ELSE exp(v) / (1.0 + exp(v)) END) END AS scores
FROM (SELECT DISTINCT ON (row_no, model_id, fold, view, scored_at) * FROM member_scores)
