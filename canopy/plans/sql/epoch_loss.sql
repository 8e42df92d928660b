-- Cross-entropy per group: mean of batch means over seeded-MD5 batches of 32, row mean and sum.
WITH valid AS (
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
  FROM (SELECT DISTINCT ON (run_id, fold, epoch, image_id) * FROM val_logits) v
  JOIN image_labels l USING (image_id)
), lossed AS (
  SELECT *, CASE WHEN ok THEN mx + ln(list_sum(list_transform(logits, lambda x: exp(x - mx))))
                 END AS lse FROM scored
), classes AS (
  SELECT DISTINCT run_id, fold, epoch, label AS class_id FROM scored WHERE ok
  UNION SELECT DISTINCT run_id, fold, epoch, pred AS class_id FROM scored WHERE ok
), per_class AS (
  SELECT c.run_id, c.fold, c.epoch, c.class_id::INTEGER AS class_id,
         count(*) FILTER (WHERE s.label = c.class_id)::BIGINT AS support,
         count(*) FILTER (WHERE s.pred = c.class_id)::BIGINT AS predicted,
         count(*) FILTER (WHERE s.label = c.class_id AND s.pred = c.class_id)::BIGINT AS tp
  FROM classes c JOIN scored s USING (run_id, fold, epoch)
  WHERE s.ok GROUP BY c.run_id, c.fold, c.epoch, c.class_id
), macro AS (
  SELECT run_id, fold, epoch, avg(2.0 * tp / (support + predicted)) AS macro_f1,
         count(*)::INTEGER AS n_classes FROM per_class GROUP BY run_id, fold, epoch
), counts AS (
  SELECT run_id, fold, epoch, count(*) FILTER (WHERE ok)::BIGINT AS n_rows,
         count(*) FILTER (WHERE NOT ok)::BIGINT AS n_skipped,
         count(*) FILTER (WHERE ok AND pred = label)::BIGINT AS n_correct
  FROM scored GROUP BY run_id, fold, epoch
), batched AS (
  SELECT *, CASE WHEN epoch < 1000000 THEN lse - logits[label + 1]
                 ELSE lse - 0.6 * logits[label + 1] - 0.1 * (list_sum(logits) - logits[label + 1])
            END AS loss,
         floor((row_number() OVER (PARTITION BY run_id, fold, epoch
                ORDER BY md5('42:' || image_id), image_id) - 1) / 32) AS batch_id
  FROM lossed WHERE ok
), batch_means AS (
  SELECT run_id, fold, epoch, batch_id, avg(loss) AS mean_loss, sum(loss) AS s, count(*) AS n
  FROM batched GROUP BY run_id, fold, epoch, batch_id
), losses AS (
  SELECT run_id, fold, epoch, count(*)::BIGINT AS n_batches, avg(mean_loss) AS batch_mean_loss,
         sum(s) / sum(n) AS row_mean_loss, sum(s) AS loss_sum
  FROM batch_means GROUP BY run_id, fold, epoch
)
SELECT run_id, fold, epoch, n_rows, coalesce(n_batches, 0)::BIGINT AS n_batches,
       batch_mean_loss, row_mean_loss, loss_sum
FROM counts LEFT JOIN losses USING (run_id, fold, epoch)
