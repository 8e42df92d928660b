-- Test lines with their line-order position and path under '/data'.
WITH joined AS (
  SELECT row_no, dir, file,
         CASE WHEN starts_with(dir, '/') THEN dir
              ELSE '/data/' || dir END AS base
  FROM test_manifest
)
SELECT row_no, (row_number() OVER (ORDER BY row_no) - 1)::BIGINT AS position, dir, file,
       CASE WHEN starts_with(file, '/') THEN file
            WHEN base = '' OR ends_with(base, '/') THEN base || file
            ELSE base || '/' || file END AS path
FROM joined
