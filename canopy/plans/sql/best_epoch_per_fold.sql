-- Best checkpoint epoch, its val_f1 and log completeness per run and fold.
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
)
SELECT h.run_id, h.fold, b.best_epoch, b.best_val_f1, h.n_epochs, h.last_epoch, h.epochs,
       h.n_epochs = h.epochs AS complete
FROM (SELECT run_id, fold, count(DISTINCT epoch)::INTEGER AS n_epochs, max(epoch) AS last_epoch,
             arg_max(epochs, epoch) AS epochs FROM history GROUP BY run_id, fold) h
LEFT JOIN (SELECT run_id, fold, max(epoch) AS best_epoch, arg_max(val_f1, epoch) AS best_val_f1
           FROM improving GROUP BY run_id, fold) b USING (run_id, fold)
