-- Five stratified folds over the valid rows in row_no order, no shuffle.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), cls AS (
  SELECT label, count(*) AS n, min(row_no) AS first_pos FROM valid GROUP BY label
), offs AS (
  SELECT label, n, coalesce(sum(n) OVER (ORDER BY first_pos ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS o FROM cls
), bounds AS (
  SELECT label, f, sum(floor((o + n - 1 - g) / 5) - floor((o - 1 - g) / 5)) AS fold_end
  FROM offs, range(5) fs(f), range(5) gs(g) WHERE g <= f GROUP BY label, f
), ranked AS (
  SELECT valid.*, row_number() OVER (PARTITION BY label ORDER BY row_no) - 1 AS r FROM valid
)
SELECT row_no, label,
       (SELECT count(*) FROM bounds b WHERE b.label = ranked.label AND b.fold_end <= ranked.r)::INTEGER
         AS fold
FROM ranked
