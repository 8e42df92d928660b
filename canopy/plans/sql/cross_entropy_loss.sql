-- logsumexp(z) - z[label] for every labelled row with five finite logits.
WITH valid AS (
  SELECT image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), labelled AS (
  SELECT v.*, l.label,
         coalesce(len(v.logits) = 5 AND list_count(v.logits) = 5
                  AND list_bool_and(list_transform(v.logits, lambda x: isfinite(x))), false) AS ok,
         list_max(v.logits) AS mx
  FROM (SELECT DISTINCT ON (run_id, fold, epoch, image_id) * FROM val_logits) v
  JOIN image_labels l USING (image_id)
)
SELECT run_id, fold, epoch, image_id, label,
       CASE WHEN ok THEN mx + ln(list_sum(list_transform(logits, lambda x: exp(x - mx))))
                         - logits[label + 1] END AS loss
FROM labelled
