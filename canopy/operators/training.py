"""Training a linear head ``z = W x + b`` on pooled features.

One epoch starts with a scan of the feature table. Each task turns its Arrow
batches into partial sums (loss, gradient, and validation confusion counts)
for every fold at once; Spark adds the partial sums across tasks in a grouped
aggregate, and only the summed statistics, whose size depends on the head and
not on the data, reach the driver, which takes one damped Newton step per fold.

The curvature of a narrow head is summed in the same scan. It has the square of
the head's size, so beyond ``MAX_CURVATURE`` numbers the step is found by
conjugate gradients instead, which need it only as products with a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.losses import LOSS_NAMES
from canopy.session import ship_package

N_CLASSES = 5
# Weight of the reverse term of SCE, and BTLL's first temperature (the second is 1).
REVERSE = float(np.log(1e4))
TEMPERATURE = 0.2
# Rows a task widens and multiplies at once.
BLOCK_ROWS = 256
# Numbers in one fold's curvature up to which tasks sum it whole (8 MB).
MAX_CURVATURE = 1_000_000
# Added to the curvature's diagonal, and the most that a step moves a parameter.
DAMPING = 1e-4
MAX_STEP = 2.0
STAT_SCHEMA = "k int, part string, idx int, value double"


def _log_softmax(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1, keepdims=True)
    return z - (m + np.log(np.exp(z - m).sum(axis=1, keepdims=True)))


def loss_and_slope(z: np.ndarray, labels: np.ndarray, name: str,
                   eps: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of logits: the loss called ``name``, its slope by each logit, and
    the row's weight in the curvature, relative to cross-entropy.

    CE, Label (smoothing with ``eps / (C - 1)`` off the label), SCE and BTLL are
    the losses of ``canopy.functions.losses`` with their usual parameters.
    """
    n, n_classes = z.shape
    logp = _log_softmax(z)
    p = np.exp(logp)
    hot = np.zeros((n, n_classes))
    hot[np.arange(n), labels] = 1.0
    of_label = p[np.arange(n), labels]
    if name in ("CE", "Label"):
        q = hot if name == "CE" else np.where(hot > 0, 1.0 - eps, eps / (n_classes - 1))
        return -(q * logp).sum(axis=1), p - q, np.ones(n)
    if name == "SCE":
        others = np.maximum(p, 1e-7) * (1 - hot)
        moving = np.where(p > 1e-7, others, 0.0)
        loss = -(hot * logp).sum(axis=1) + REVERSE * others.sum(axis=1)
        slope = p - hot + REVERSE * (moving - p * moving.sum(axis=1, keepdims=True))
        return loss, slope, 1 + REVERSE * of_label
    if name == "BTLL":
        near, far = 1 - TEMPERATURE, 2 - TEMPERATURE
        loss = (1 - of_label ** near) / near + ((p ** far).sum(axis=1) - 1) / far
        pull = p ** far - hot * p ** near
        return loss, pull - p * pull.sum(axis=1, keepdims=True), of_label ** near
    raise ValueError(f"unknown loss {name!r}; expected one of {LOSS_NAMES}")


def feature_blocks(batch: pa.RecordBatch, widen: Callable | None = None) -> Iterator[tuple[slice, np.ndarray]]:
    """Features, widened if asked, with a last column of ones, a block of rows at a time."""
    n = batch.num_rows
    if n:
        x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
        for start in range(0, n, BLOCK_ROWS):
            part = x[start:start + BLOCK_ROWS].astype(np.float64)
            part = part if widen is None else widen(part)
            yield slice(start, start + len(part)), np.hstack([part, np.ones((len(part), 1))])


def _labelled_blocks(batches: Iterator[pa.RecordBatch],
                     widen: Callable | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        folds = batch.column("fold").to_numpy(zero_copy_only=False)
        labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
        for at, x in feature_blocks(batch, widen):
            yield x, folds[at], labels[at]


def epoch_statistics(rows: DataFrame, theta: np.ndarray, train_loss: str | None,
                     valid_loss: str | None, eps: float, n_classes: int = N_CLASSES,
                     curvature: bool = True, widen: Callable | None = None) -> DataFrame:
    """Summed statistics of one scan, in long form ``k, part, idx, value``.

    ``theta[k]`` is fold k's head, shape (C, D+1) with the bias last. Rows
    hold ``fold, label, features`` (non-null, width D once widened). For each k, rows of
    other folds give the training parts (``n``, ``loss``, ``grad`` and, with
    ``curvature``, ``hess``) under ``train_loss``; rows of fold k give the
    validation parts (``vn``, ``vloss``, ``conf``) under ``valid_loss``, and
    the other rows the same head's training loss (``tn``, ``tloss``).
    """
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(theta)
    n_folds, _, width = theta.shape

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        th = shared.value
        acc = {}

        def add(k, part, values):
            key = (k, part)
            acc[key] = acc.get(key, 0) + values

        for x, folds, labels in _labelled_blocks(batches, widen):
            for k in range(n_folds):
                if train_loss is not None:
                    sel = folds != k
                    if sel.any():
                        xs, ys = x[sel], labels[sel]
                        z = xs @ th[k].T
                        loss, slope, weight = loss_and_slope(z, ys, train_loss, eps)
                        add(k, "n", np.array([float(ys.size)]))
                        add(k, "loss", np.array([loss.sum()]))
                        add(k, "grad", (slope.T @ xs).ravel())
                        if curvature:
                            p = np.exp(_log_softmax(z))
                            h = np.zeros((n_classes, width, n_classes, width))
                            for a in range(n_classes):
                                for b in range(a, n_classes):
                                    wab = weight * p[:, a] * ((a == b) - p[:, b])
                                    block = (xs * wab[:, None]).T @ xs
                                    h[a, :, b, :] = block
                                    h[b, :, a, :] = block.T
                            add(k, "hess", h.ravel())
                if valid_loss is not None:
                    sel = folds != k
                    if sel.any():
                        loss, _, _ = loss_and_slope(x[sel] @ th[k].T, labels[sel], valid_loss, eps)
                        add(k, "tn", np.array([float(sel.sum())]))
                        add(k, "tloss", np.array([loss.sum()]))
                    sel = folds == k
                    if sel.any():
                        xs, ys = x[sel], labels[sel]
                        z = xs @ th[k].T
                        loss, _, _ = loss_and_slope(z, ys, valid_loss, eps)
                        conf = np.zeros((n_classes, n_classes))
                        np.add.at(conf, (ys, z.argmax(axis=1)), 1.0)
                        add(k, "vn", np.array([float(ys.size)]))
                        add(k, "vloss", np.array([loss.sum()]))
                        add(k, "conf", conf.ravel())
        ks, parts, idxs, values = [], [], [], []
        for (k, part), v in acc.items():
            nz = np.nonzero(v)[0] if part in ("hess", "conf") else np.arange(v.size)
            ks.append(np.full(nz.size, k, dtype=np.int32))
            parts.extend([part] * nz.size)
            idxs.append(nz.astype(np.int32))
            values.append(v[nz])
        if ks:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ks)), pa.array(parts, pa.string()),
                 pa.array(np.concatenate(idxs)), pa.array(np.concatenate(values))],
                names=["k", "part", "idx", "value"])

    partial = rows.select("fold", "label", "features").mapInArrow(stats, STAT_SCHEMA)
    return partial.groupBy("k", "part", "idx").agg(F.sum("value").alias("value"))


def collect_statistics(stats: DataFrame, n_folds: int, n_classes: int, width: int) -> dict:
    """Summed statistics as NumPy arrays per fold (model-sized, not data-sized)."""
    table = stats.toPandas()
    sizes = {"n": 1, "loss": 1, "grad": n_classes * width, "vn": 1, "vloss": 1, "tn": 1, "tloss": 1,
             "conf": n_classes * n_classes}
    if (table["part"] == "hess").any():
        sizes["hess"] = (n_classes * width) ** 2
    out = {k: {part: np.zeros(size) for part, size in sizes.items()} for k in range(n_folds)}
    for (k, part), group in table.groupby(["k", "part"]):
        out[int(k)][part][group["idx"].to_numpy()] = group["value"].to_numpy()
    return out


def penalties(theta: np.ndarray, reg: float) -> np.ndarray:
    """``reg`` for each weight and nothing for the bias."""
    out = np.full_like(theta, reg)
    out[..., -1] = 0.0
    return out


def bounded(step: np.ndarray) -> np.ndarray:
    """``step`` shrunk so that no parameter moves by more than ``MAX_STEP``: a
    trust region that keeps early steps on flat, nearly collinear features
    from saturating the softmax."""
    return step * min(1.0, MAX_STEP / max(np.abs(step).max(), 1e-300))


def newton_step(theta: np.ndarray, s: dict, reg: float) -> np.ndarray:
    """One damped Newton step on mean loss + (reg/2)|W|^2 (bias unpenalised),
    from a fold's summed slope and curvature."""
    n, penalty = max(s["n"][0], 1.0), penalties(theta, reg)
    grad = s["grad"].reshape(theta.shape) / n + penalty * theta
    hess = s["hess"].reshape(theta.size, theta.size) / n + np.diag(penalty.ravel() + DAMPING)
    return theta - bounded(np.linalg.solve(hess, grad.ravel())).reshape(theta.shape)


def macro_f1_from_confusion(conf: np.ndarray) -> float | None:
    """Unweighted mean of ``2 tp / (support + predicted)`` over the classes
    found in the labels or the predictions."""
    support, predicted, tp = conf.sum(axis=1), conf.sum(axis=0), np.diag(conf)
    present = (support + predicted) > 0
    if not present.any():
        return None
    return float(np.mean(2 * tp[present] / (support[present] + predicted[present])))


def head_logits(rows: DataFrame, theta: np.ndarray, widen: Callable | None = None) -> DataFrame:
    """Add ``logits`` from the head of each row's fold (``theta[fold]``)."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(theta)
    from pyspark.sql import types as T
    schema = T.StructType(rows.schema.fields
                          + [T.StructField("logits", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        th = shared.value
        for batch in batches:
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            z = np.zeros((batch.num_rows, th.shape[1]))
            for at, x in feature_blocks(batch, widen):
                for f in np.unique(folds[at]):
                    mine = folds[at] == f
                    z[at][mine] = x[mine] @ th[f].T
            yield batch.append_column("logits", pa.array(list(z), pa.list_(pa.float64())))

    return rows.mapInArrow(score, schema)
