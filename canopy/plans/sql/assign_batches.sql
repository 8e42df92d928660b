-- Consecutive batches (12 training, 32 validation) per fold and split in position order.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), ordered AS (
  SELECT *, (row_number() OVER (ORDER BY md5('42:' || CAST(row_no AS VARCHAR)), row_no) - 1)::BIGINT
              AS position
  FROM valid
), cls AS (
  SELECT label, count(*) AS n, min(position) AS first_pos FROM ordered GROUP BY label
), offs AS (
  SELECT label, n, coalesce(sum(n) OVER (ORDER BY first_pos ROWS BETWEEN UNBOUNDED PRECEDING
                                          AND 1 PRECEDING), 0) AS o FROM cls
), bounds AS (
  SELECT label, f, sum(floor((o + n - 1 - g) / 5) - floor((o - 1 - g) / 5)) AS fold_end
  FROM offs, range(5) fs(f), range(5) gs(g) WHERE g <= f GROUP BY label, f
), ranked AS (
  SELECT ordered.*, row_number() OVER (PARTITION BY label ORDER BY position) - 1 AS r FROM ordered
), folds AS (
  SELECT ranked.row_no, ranked.image_id,
         CASE WHEN starts_with(ranked.image_id, '/') THEN ranked.image_id
              ELSE '/data/train_images/' || ranked.image_id END AS image_path,
         ranked.label, ranked.position,
         (SELECT count(*) FROM bounds b WHERE b.label = ranked.label AND b.fold_end <= ranked.r)::INTEGER
           AS fold
  FROM ranked
), split AS (
  SELECT k::INTEGER AS k, row_no, position, CASE WHEN fold = k THEN 'valid' ELSE 'train' END AS split
  FROM folds, range(5) ks(k)
)
SELECT k, row_no, split, rank,
       CAST(floor(rank / CASE WHEN split = 'valid' THEN 32 ELSE 12 END) AS BIGINT) AS batch_id
FROM (SELECT *, (row_number() OVER (PARTITION BY k, split ORDER BY position) - 1)::BIGINT AS rank
      FROM split)
