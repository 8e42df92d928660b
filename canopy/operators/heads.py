"""Pooled features and linear heads ``z = W x + b`` over them.

Heads are small (classes x feature width numbers each), so a set of heads
is broadcast to the tasks, in chunks of bounded byte size, and applied to
Arrow batches of features with one NumPy matrix product per batch. Jobs
that score many heads reduce inside each task to per-head counts, so no
(row, head) pairs are ever materialised or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions import arrays as A
from canopy.session import ship_package

N_CLASSES = 5
# Upper bound on the head weights broadcast in one pass; more heads run in
# several passes over the features.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Upper bound on the logits a task holds at once (4 MB, and several arrays of that
# size); more heads are scored in blocks.
MAX_BLOCK_LOGITS = 500_000


def pool_expr(fmap="fmap", channels="channels", height="height", width="width") -> F.Column:
    """Mean of each channel of a channel-major feature map, widened to
    double before summing; null for a null, mis-sized or non-finite map."""
    fm, c = F.col(fmap), F.col(channels)
    hw = F.col(height) * F.col(width)
    ok = (fm.isNotNull() & (c > 0) & (hw > 0) & (F.size(fm) == c * hw)
          & F.coalesce(F.forall(fm, A.is_finite), F.lit(False)))
    pooled = F.transform(
        F.sequence(F.lit(0), c - 1),
        lambda ch: F.aggregate(F.slice(fm, ch * hw + 1, hw), F.lit(0.0),
                               lambda acc, v: acc + v.cast("double")) / hw)
    return F.when(ok, pooled)


def pool_features(feature_maps: DataFrame) -> DataFrame:
    """One row per feature map with its channel means as ``features``."""
    return feature_maps.select("fmap_id", "image_id", "backbone",
                               pool_expr().alias("features"))


def image_features(pooled: DataFrame) -> DataFrame:
    """Per image_id, the pooled features of its smallest fmap_id among the
    rows with non-null features (a partial aggregate: skew-safe)."""
    return (pooled.where(F.col("features").isNotNull())
            .groupBy("image_id")
            .agg(F.min(F.struct("fmap_id", "features")).alias("_f"))
            .select("image_id", F.col("_f.fmap_id").alias("fmap_id"),
                    F.col("_f.features").alias("features")))


def valid_checkpoints(head_weights: DataFrame, key: Sequence[str] = ("run_id", "fold", "epoch"),
                      n_classes: int = N_CLASSES) -> DataFrame:
    """Keys of checkpoints whose class ids are exactly 0..C-1 and whose
    weight vectors all have one length."""
    rows = head_weights.dropDuplicates([*key, "class_id"])
    stats = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("class_id").alias("_lo"),
        F.max("class_id").alias("_hi"), F.min(F.size("weights")).alias("_dmin"),
        F.max(F.size("weights")).alias("dim"))
    return stats.where((F.col("_n") == n_classes) & (F.col("_lo") == 0)
                       & (F.col("_hi") == n_classes - 1) & (F.col("_dmin") == F.col("dim"))) \
        .select(*key, "dim")


def head_arrays(heads: DataFrame, key: Sequence[str], n_classes: int = N_CLASSES):
    """Collect heads, one per ``key``, as ``(keys, W[H, C, D], b[H, C])``.

    ``heads`` holds ``class_id, weights, bias`` rows of valid checkpoints;
    its size is model-sized, and callers bound it by chunking.
    """
    packed = heads.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("class_id", "weights", "bias"))).alias("_c"))
    keys, ws, bs = [], [], []
    for r in packed.toLocalIterator():
        cls = r["_c"]
        keys.append(tuple(r[k] for k in key))
        ws.append(np.array([c["weights"] for c in cls], dtype=np.float64))
        bs.append(np.array([c["bias"] for c in cls], dtype=np.float64))
    if not keys:
        return keys, np.zeros((0, n_classes, 0)), np.zeros((0, n_classes))
    return keys, np.stack(ws), np.stack(bs)


def chunk_ids(n_heads: int, dim: int, n_classes: int = N_CLASSES) -> int:
    """How many passes keep each broadcast under MAX_BROADCAST_BYTES."""
    per_head = 8 * n_classes * (dim + 1)
    return max(1, -(-n_heads * per_head // MAX_BROADCAST_BYTES))


def apply_one_head(features: DataFrame, head: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Logits of one checkpoint for every row of ``features``.

    ``head`` holds that checkpoint's ``class_id, weights, bias`` rows. Fails
    when it has no rows, its class ids are not 0..C-1 or weight lengths
    differ. Logits are null when features are null or of another length.
    """
    rows = sorted(head.select("class_id", "weights", "bias").distinct().collect(),
                  key=lambda r: r["class_id"])
    if not rows:
        raise ValueError("checkpoint has no rows")
    if [r["class_id"] for r in rows] != list(range(len(rows))):
        raise ValueError("checkpoint class ids are not 0..C-1")
    dims = {len(r["weights"]) for r in rows}
    if len(dims) != 1:
        raise ValueError("checkpoint weight vectors differ in length")
    dim = dims.pop()
    x = F.col("features")

    def logit(r):
        w = F.array(*[F.lit(float(v)) for v in r["weights"]])
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        return dot + F.lit(float(r["bias"]))

    ok = x.isNotNull() & (F.size(x) == dim)
    return features.withColumn("logits", F.when(ok, F.array(*[logit(r) for r in rows])))


def _softmax_rows(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=-1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=-1, keepdims=True)


def _features_matrix(col: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<double> Arrow column as an (n, dim) matrix, with a mask
    of the rows that are non-null and of length ``dim``."""
    mask = pc.fill_null(pc.equal(pc.list_value_length(col), dim), False).to_numpy(zero_copy_only=False)
    x = np.zeros((len(col), dim))
    if mask.any():
        flat = col.filter(pa.array(mask)).flatten().to_numpy(zero_copy_only=False)
        x[mask] = flat.reshape(-1, dim)
    return x, mask


def _head_blocks(heads: np.ndarray, n_rows: int, n_classes: int) -> list[np.ndarray]:
    """``heads`` in blocks whose logits for ``n_rows`` rows stay within the bound."""
    size = max(1, MAX_BLOCK_LOGITS // max(1, n_rows * n_classes))
    return [heads[i:i + size] for i in range(0, len(heads), size)]


def mean_head_probabilities(rows: DataFrame, w: np.ndarray, b: np.ndarray,
                            total: bool = False) -> DataFrame:
    """Add ``prob``: the mean over heads of ``softmax(W_h x + b_h)`` (the sum
    with ``total``), for a ``features`` column; null where the features are
    null or mis-sized."""
    spark = rows.sparkSession
    ship_package(spark)
    bw = spark.sparkContext.broadcast((w, b))
    dim = w.shape[2]
    schema = T.StructType(rows.schema.fields + [T.StructField("prob", T.ArrayType(T.DoubleType()))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wv, bv = bw.value
        for batch in batches:
            x, mask = _features_matrix(batch.column("features"), dim)
            n_heads, n_classes = bv.shape
            prob = np.zeros((len(x), n_classes))
            for block in _head_blocks(np.arange(n_heads), len(x), n_classes):
                z = np.einsum("nd,hcd->nhc", x, wv[block]) + bv[None, block, :]
                prob += _softmax_rows(z).sum(axis=1)
            if not total:
                prob /= n_heads
            offsets = pa.array(np.arange(len(x) + 1) * n_classes, pa.int32())
            values = pa.ListArray.from_arrays(offsets, pa.array(prob.ravel()))
            yield batch.append_column("prob", pc.if_else(pa.array(mask), values, pa.scalar(None, values.type)))

    return rows.mapInArrow(score, schema)


def head_cells(rows: DataFrame, w: np.ndarray, b: np.ndarray, head_folds: np.ndarray,
               n_classes: int = N_CLASSES) -> DataFrame:
    """Per head, label and prediction: scored rows and their cross-entropy sum.

    ``rows`` holds ``fold, label, features``; head ``h`` scores the rows of
    fold ``head_folds[h]``. Counts are summed inside each task and only the
    non-zero cells leave it.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bw = spark.sparkContext.broadcast((w, b, head_folds))
    dim = w.shape[2]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wv, bv, hf = bw.value
        n_heads = wv.shape[0]
        counts = np.zeros((n_heads, n_classes, n_classes), dtype=np.int64)
        losses = np.zeros((n_heads, n_classes, n_classes))
        for batch in batches:
            x, mask = _features_matrix(batch.column("features"), dim)
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for f in np.unique(folds[mask]):
                sel = mask & (folds == f)
                xs, ys = x[sel], labels[sel].astype(np.int64)
                for heads in _head_blocks(np.nonzero(hf == f)[0], len(xs), n_classes):
                    z = np.einsum("nd,hcd->hnc", xs, wv[heads]) + bv[heads][:, None, :]
                    m = z.max(axis=-1, keepdims=True)
                    lse = (m + np.log(np.exp(z - m).sum(axis=-1, keepdims=True)))[..., 0]
                    ce = lse - np.take_along_axis(z, ys[None, :, None], axis=-1)[..., 0]
                    pred = z.argmax(axis=-1)
                    for i, h in enumerate(heads):
                        np.add.at(counts[h], (ys, pred[i]), 1)
                        np.add.at(losses[h], (ys, pred[i]), ce[i])
        h_idx, lab, prd = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(h_idx, pa.int32()), pa.array(lab, pa.int32()), pa.array(prd, pa.int32()),
             pa.array(counts[h_idx, lab, prd], pa.int64()),
             pa.array(losses[h_idx, lab, prd], pa.float64())],
            names=["head", "label", "prediction", "n", "loss_sum"])

    return rows.select("fold", "label", "features").mapInArrow(
        cells, "head int, label int, prediction int, n bigint, loss_sum double")
