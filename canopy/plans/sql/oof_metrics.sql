-- Accuracy and macro-F1 per run over the last epoch of every fold taken together.
WITH last_rows AS (
  SELECT v.* FROM val_logits v
  JOIN (SELECT run_id, fold, max(epoch) AS epoch FROM val_logits GROUP BY run_id, fold) m
  USING (run_id, fold, epoch)
), valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), scored AS (
  SELECT v.run_id, v.fold, v.epoch, v.image_id, v.logits, l.label,
         coalesce(len(v.logits) = 5 AND list_count(v.logits) = 5
                  AND list_bool_and(list_transform(v.logits, lambda x: isfinite(x))), false) AS ok,
         list_max(v.logits) AS mx,
         list_position(v.logits, list_max(v.logits)) - 1 AS pred
  FROM (SELECT DISTINCT ON (run_id, fold, epoch, image_id) * FROM last_rows) v
  JOIN image_labels l USING (image_id)
), lossed AS (
  SELECT *, CASE WHEN ok THEN mx + ln(list_sum(list_transform(logits, lambda x: exp(x - mx))))
                 END AS lse FROM scored
), classes AS (
  SELECT DISTINCT run_id, label AS class_id FROM scored WHERE ok
  UNION SELECT DISTINCT run_id, pred AS class_id FROM scored WHERE ok
), per_class AS (
  SELECT c.run_id, c.class_id::INTEGER AS class_id,
         count(*) FILTER (WHERE s.label = c.class_id)::BIGINT AS support,
         count(*) FILTER (WHERE s.pred = c.class_id)::BIGINT AS predicted,
         count(*) FILTER (WHERE s.label = c.class_id AND s.pred = c.class_id)::BIGINT AS tp
  FROM classes c JOIN scored s USING (run_id)
  WHERE s.ok GROUP BY c.run_id, c.class_id
), macro AS (
  SELECT run_id, avg(2.0 * tp / (support + predicted)) AS macro_f1,
         count(*)::INTEGER AS n_classes FROM per_class GROUP BY run_id
), counts AS (
  SELECT run_id, count(*) FILTER (WHERE ok)::BIGINT AS n_rows,
         count(*) FILTER (WHERE NOT ok)::BIGINT AS n_skipped,
         count(*) FILTER (WHERE ok AND pred = label)::BIGINT AS n_correct
  FROM scored GROUP BY run_id
)
SELECT run_id, n_rows, n_skipped, n_folds, CASE WHEN n_rows > 0 THEN n_correct / n_rows END AS accuracy,
       CASE WHEN n_rows > 0 THEN macro_f1 END AS macro_f1
FROM counts LEFT JOIN macro USING (run_id)
JOIN (SELECT run_id, count(DISTINCT fold)::INTEGER AS n_folds FROM scored GROUP BY run_id) f
USING (run_id)
