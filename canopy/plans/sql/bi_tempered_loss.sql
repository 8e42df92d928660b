-- Bi-tempered loss at t1 = 0.2, t2 = 1 against the one-hot label: log_t(u) = (u^0.8 - 1)/0.8.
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
)
SELECT run_id, fold, epoch, image_id, label,
       CASE WHEN ok THEN list_sum(list_transform(range(5), lambda j:
            (CASE WHEN j = label THEN 1.0 ELSE 0.0 END)
              * (pow((CASE WHEN j = label THEN 1.0 ELSE 0.0 END) + 1e-10, 0.8) - 1.0) / 0.8
            - (CASE WHEN j = label THEN 1.0 ELSE 0.0 END)
              * (pow(exp(logits[j + 1] - lse), 0.8) - 1.0) / 0.8
            + (pow(exp(logits[j + 1] - lse), 1.8) - (CASE WHEN j = label THEN 1.0 ELSE 0.0 END)) / 1.8
       )) END AS loss
FROM lossed
