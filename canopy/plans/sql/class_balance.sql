-- Valid lines and distinct images per source and label, with the label's share of the source.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
)
SELECT v.source, v.label, count(*)::BIGINT AS n_lines, count(DISTINCT v.image_id)::BIGINT AS n_images,
       count(*) / any_value(t.total) AS share
FROM valid v JOIN (SELECT source, count(*) AS total FROM valid GROUP BY source) t
  ON v.source IS NOT DISTINCT FROM t.source
GROUP BY v.source, v.label
