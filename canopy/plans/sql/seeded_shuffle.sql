-- Seeded MD5 key and 0-based position of every validly labelled manifest row.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
)
SELECT row_no, image_id, label, md5('42:' || CAST(row_no AS VARCHAR)) AS shuffle_key,
       (row_number() OVER (ORDER BY md5('42:' || CAST(row_no AS VARCHAR)), row_no) - 1)::BIGINT
         AS position
FROM valid
