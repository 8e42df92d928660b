-- Images whose valid manifest lines carry two or more distinct labels.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
)
SELECT image_id, list_sort(list(DISTINCT label)) AS labels, count(*)::BIGINT AS n_lines,
       min(row_no) AS first_row_no
FROM valid GROUP BY image_id HAVING count(DISTINCT label) >= 2
