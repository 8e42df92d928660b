-- Share of usable validation rows whose first-argmax prediction equals the label.
WITH valid AS (
  SELECT image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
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
)
SELECT run_id, fold, epoch, count(*) FILTER (WHERE ok)::BIGINT AS n_rows,
       count(*) FILTER (WHERE ok AND pred = label)::BIGINT AS n_correct,
       CASE WHEN count(*) FILTER (WHERE ok) > 0
            THEN count(*) FILTER (WHERE ok AND pred = label) / count(*) FILTER (WHERE ok) END
         AS accuracy
FROM scored GROUP BY run_id, fold, epoch
