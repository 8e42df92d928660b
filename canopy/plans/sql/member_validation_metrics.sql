-- Accuracy and macro-F1 of each ensemble member and fold on its held-out images.
WITH valid AS (
  SELECT image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), views AS (
  SELECT v.*, l.label,
         coalesce(len(logits) = 5 AND list_count(logits) = 5
                  AND list_bool_and(list_transform(logits, lambda x: isfinite(x))), false) AS ok
  FROM (SELECT DISTINCT ON (image_id, model_id, fold, view) * FROM member_val_logits) v
  JOIN image_labels l USING (image_id)
), scores AS (
  SELECT model_id, fold, image_id, label, c,
         avg(1 / (1 + exp(-logits[c + 1]))) FILTER (WHERE ok) AS score
  FROM views, range(5) r(c) GROUP BY ALL
), images AS (
  SELECT model_id, fold, image_id, label,
         CASE WHEN max(score) IS NOT NULL
              THEN list_position(list(score ORDER BY c), max(score)) - 1 END AS pred
  FROM scores GROUP BY ALL
), per_class AS (
  SELECT model_id, fold, 2.0 * count(*) FILTER (WHERE label = c AND pred = c)
         / (count(*) FILTER (WHERE label = c) + count(*) FILTER (WHERE pred = c)) AS f1
  FROM images, range(5) r(c) WHERE pred IS NOT NULL GROUP BY model_id, fold, c
  HAVING count(*) FILTER (WHERE label = c OR pred = c) > 0
), macro AS (
  SELECT model_id, fold, avg(f1) AS macro_f1 FROM per_class GROUP BY ALL
), counts AS (
  SELECT model_id, fold, count(pred)::BIGINT AS n_images, (count(*) - count(pred))::BIGINT AS n_skipped,
         avg((label = pred)::INTEGER) AS accuracy
  FROM images GROUP BY ALL
)
SELECT model_id, fold, n_images, n_skipped, accuracy, macro_f1
FROM counts LEFT JOIN macro USING (model_id, fold)
