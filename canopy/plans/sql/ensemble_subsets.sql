-- Accuracy and macro-F1 of the average of every set of ensemble members, over
-- the labelled images that all members scored.
WITH valid AS (
  SELECT image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), models AS (
  SELECT model_id, row_number() OVER (ORDER BY model_id) - 1 AS i
  FROM (SELECT DISTINCT model_id FROM member_val_logits)
), sets AS (
  SELECT s AS id, string_agg(model_id, '+' ORDER BY model_id) AS members, count(*)::INTEGER AS n_models
  FROM range(1, (SELECT 1 << count(*)::INTEGER FROM models)) r(s), models WHERE (s >> i) & 1 = 1 GROUP BY s
), views AS (
  SELECT v.*, l.label
  FROM (SELECT DISTINCT ON (image_id, model_id, fold, view) * FROM member_val_logits) v
  JOIN image_labels l USING (image_id)
  WHERE coalesce(len(logits) = 5 AND list_count(logits) = 5
                 AND list_bool_and(list_transform(logits, lambda x: isfinite(x))), false)
), folds AS (
  SELECT image_id, label, model_id, fold, c, avg(1 / (1 + exp(-logits[c + 1]))) AS score
  FROM views, range(5) r(c) GROUP BY ALL
), per_model AS (
  SELECT image_id, label, model_id, c, avg(score) AS score FROM folds GROUP BY ALL
), complete AS (
  SELECT image_id FROM per_model GROUP BY image_id
  HAVING count(DISTINCT model_id) = (SELECT count(*) FROM models)
), averaged AS (
  SELECT s.id, image_id, label, c, sum(score ORDER BY model_id) / count(*) AS score
  FROM per_model JOIN complete USING (image_id) JOIN models USING (model_id)
  JOIN sets s ON (s.id >> i) & 1 = 1 GROUP BY ALL
), images AS (
  SELECT id, image_id, label, list_position(list(score ORDER BY c), max(score)) - 1 AS pred
  FROM averaged GROUP BY ALL
), per_class AS (
  SELECT id, 2.0 * count(*) FILTER (WHERE label = c AND pred = c)
         / (count(*) FILTER (WHERE label = c) + count(*) FILTER (WHERE pred = c)) AS f1
  FROM images, range(5) r(c) GROUP BY id, c HAVING count(*) FILTER (WHERE label = c OR pred = c) > 0
), macro AS (
  SELECT id, avg(f1) AS macro_f1 FROM per_class GROUP BY id
), counts AS (
  SELECT id, count(*) AS n, avg((label = pred)::INTEGER) AS accuracy FROM images GROUP BY id
)
SELECT members, n_models, coalesce(n, 0)::BIGINT AS n_images, accuracy, macro_f1
FROM sets LEFT JOIN counts USING (id) LEFT JOIN macro USING (id)
