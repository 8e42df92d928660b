-- Element 0 of the tempered softmax at t = 1.2 of [logits[0], 0].
WITH d AS (
  SELECT DISTINCT ON (run_id, fold, epoch, image_id) *,
         logits[1] AS x, coalesce(isfinite(logits[1]), false) AS ok
  FROM val_logits
), a AS (
  SELECT *, CASE WHEN ok THEN [x - greatest(x, 0.0), 0.0 - greatest(x, 0.0)] END AS a FROM d
), s1 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(1.0, -0.2), -5.0))) AS s1 FROM a
), s2 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(s1, -0.2), -5.0))) AS s2 FROM s1
), s3 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(s2, -0.2), -5.0))) AS s3 FROM s2
), s4 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(s3, -0.2), -5.0))) AS s4 FROM s3
), s5 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(s4, -0.2), -5.0))) AS s5 FROM s4
), s6 AS (SELECT *, list_sum(list_transform(a, lambda v: pow(1.0 - 0.2 * v * pow(s5, -0.2), -5.0))) AS s6 FROM s5
), lam AS (SELECT *, (pow(s6, 0.2) - 1.0) / 0.2 AS lam FROM s6)
SELECT run_id, fold, epoch, image_id, x,
       CASE WHEN ok THEN pow(1.0 - 0.2 * (a[1] - lam), -5.0) END AS p
FROM lam
