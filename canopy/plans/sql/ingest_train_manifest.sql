-- Typed manifest: valid lines with image path and the count of distinct valid labels per image.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), counts AS (
  SELECT image_id, count(DISTINCT label)::INTEGER AS n_label_values FROM valid GROUP BY image_id
)
SELECT row_no, image_id, label,
       CASE WHEN starts_with(image_id, '/') THEN image_id
            ELSE '/data/train_images/' || image_id END AS image_path,
       source, n_label_values
FROM valid LEFT JOIN counts USING (image_id)
