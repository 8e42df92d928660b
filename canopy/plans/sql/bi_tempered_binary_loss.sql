-- Bi-tempered loss at t1 = 0.2, t2 = 1 of [x, 0] against [target, 1 - target], x the first logit.
WITH valid AS (
  SELECT row_no, image_id, CAST(substr(t, 1, 1) AS INTEGER) AS label, source
  FROM (SELECT *, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM train_manifest)
  WHERE regexp_full_match(t, '[0-4](\.0)?')
), image_labels AS (
  SELECT image_id, min(label) AS label FROM valid GROUP BY image_id HAVING min(label) = max(label)
), rows AS (
  SELECT v.run_id, v.fold, v.epoch, v.image_id, v.logits[1] AS x,
         CASE WHEN l.label = 0 THEN 1.0 ELSE 0.0 END AS target
  FROM (SELECT DISTINCT ON (run_id, fold, epoch, image_id) * FROM val_logits) v
  JOIN image_labels l USING (image_id)
), probs AS (
  SELECT *, greatest(x, 0.0) + ln(exp(x - greatest(x, 0.0)) + exp(-greatest(x, 0.0))) AS lse
  FROM rows WHERE isfinite(x)
), terms AS (
  SELECT *, exp(x - lse) AS p0, exp(-lse) AS p1 FROM probs
)
SELECT r.run_id, r.fold, r.epoch, r.image_id, r.x, r.target,
       t.target * (pow(t.target + 1e-10, 0.8) - 1.0) / 0.8 - t.target * (pow(t.p0, 0.8) - 1.0) / 0.8
       + (pow(t.p0, 1.8) - pow(t.target, 1.8)) / 1.8
       + (1.0 - t.target) * (pow(1.0 - t.target + 1e-10, 0.8) - 1.0) / 0.8
       - (1.0 - t.target) * (pow(t.p1, 0.8) - 1.0) / 0.8
       + (pow(t.p1, 1.8) - pow(1.0 - t.target, 1.8)) / 1.8 AS loss
FROM rows r LEFT JOIN terms t USING (run_id, fold, epoch, image_id)
