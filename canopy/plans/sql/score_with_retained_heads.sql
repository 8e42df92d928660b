-- Mean softmax of every run's best fully stored retained head per test line, its class and name.
WITH lines AS (
  SELECT path, line_no, regexp_replace(text, '\r$', '') AS t,
         regexp_extract(path, '([^/]+)/[^/]*$', 1) AS run_id
  FROM train_logs
), parsed AS (
  SELECT run_id, line_no,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 1) AS INTEGER) AS fold,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 2) AS INTEGER) AS epoch,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 3) AS INTEGER) AS epochs,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 4) AS DOUBLE) AS lr,
         CAST(nullif(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 5), 'nan') AS DOUBLE) AS train_loss,
         CAST(nullif(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 6), 'nan') AS DOUBLE) AS val_loss,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 7) AS DOUBLE) AS val_acc,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 8) AS DOUBLE) AS val_f1,
         CAST(regexp_extract(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$', 9) AS DOUBLE) AS seconds,
         nullif(regexp_extract(t, ', loss: (CE|Label|SCE|BTLL)$', 1), '') AS loss_name
  FROM lines WHERE regexp_matches(t, '^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),tr loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan), val loss: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan),val_acc: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?), val_f1: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?),time: (-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?:, loss: (CE|Label|SCE|BTLL))?$')
), history AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold, epoch ORDER BY line_no DESC) AS rk
    FROM parsed) WHERE rk = 1
), improving AS (
  SELECT * FROM (
    SELECT run_id, fold, epoch, val_f1,
           coalesce(max(val_f1) OVER (PARTITION BY run_id, fold ORDER BY epoch
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS best_before
    FROM history)
  WHERE val_f1 > 0.0 AND val_f1 > best_before
), retained AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold ORDER BY epoch DESC)::INTEGER AS keep_rank
    FROM improving) WHERE keep_rank <= 3
), inv AS (
  SELECT run_id, fold, epoch, count(DISTINCT class_id) AS n_classes FROM head_weights GROUP BY ALL
), heads AS (
  SELECT r.run_id, r.fold, r.epoch FROM retained r JOIN inv USING (run_id, fold, epoch)
  WHERE r.keep_rank = 1 AND inv.n_classes = 5
), nh AS (SELECT count(*)::INTEGER AS n_heads FROM heads
), weights AS (
  SELECT DISTINCT ON (run_id, fold, epoch, class_id) * FROM head_weights
), pooled AS (
  SELECT fmap_id, image_id,
       CASE WHEN fmap IS NOT NULL AND channels > 0 AND height * width > 0
                 AND len(fmap) = channels * height * width AND list_count(fmap) = len(fmap)
                 AND list_bool_and(list_transform(fmap, lambda v: isfinite(v)))
            THEN list_transform(range(channels), lambda c: list_sum(list_transform(
                 fmap[c * height * width + 1 : (c + 1) * height * width], lambda v: CAST(v AS DOUBLE)))
                 / (height * width)) END AS features
  FROM feature_maps
), feats AS (
  SELECT image_id, arg_min(features, fmap_id) AS features
  FROM pooled WHERE features IS NOT NULL GROUP BY image_id
), test_lines AS (
  SELECT row_no, nullif(regexp_extract(file, '([^/]*)$', 1), '') AS image_id FROM test_manifest
), lf AS (
  SELECT l.row_no, l.image_id, f.features FROM test_lines l LEFT JOIN feats f USING (image_id)
), zs AS (
  SELECT lf.row_no, h.run_id, h.fold, h.epoch, w.class_id,
         list_sum(list_transform(range(len(w.weights)), lambda i: lf.features[i + 1] * w.weights[i + 1]))
           + w.bias AS z
  FROM lf JOIN heads h ON true JOIN weights w USING (run_id, fold, epoch)
  WHERE lf.features IS NOT NULL AND len(lf.features) = len(w.weights)
), zl AS (
  SELECT row_no, run_id, fold, epoch, list(z ORDER BY class_id) AS z FROM zs GROUP BY ALL
), ps AS (
  SELECT row_no, list_transform(z, lambda v: exp(v - list_max(z))
                 / list_sum(list_transform(z, lambda u: exp(u - list_max(z))))) AS p FROM zl
), summed AS (
  SELECT row_no, [sum(p[1]), sum(p[2]), sum(p[3]), sum(p[4]), sum(p[5])] AS s FROM ps GROUP BY row_no
), probs AS (
  SELECT lf.row_no, lf.image_id, nh.n_heads,
         list_transform(s.s, lambda v: v / nh.n_heads) AS prob
  FROM lf JOIN nh ON true LEFT JOIN summed s USING (row_no)
)
SELECT p.row_no, p.image_id, p.n_heads, p.prob,
       (list_position(p.prob, list_max(p.prob)) - 1)::INTEGER AS class_id, c.class_name
FROM probs p LEFT JOIN class_names c
  ON c.class_id = list_position(p.prob, list_max(p.prob)) - 1
