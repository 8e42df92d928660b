"""Training many linear heads over wide features at once.

Every epoch is one scan: each task applies all heads to its rows with one
matrix product and sums their gradients, a second step adds the sums of the
tasks, and the driver moves the heads. What leaves a task and what reaches
the driver is as large as the heads, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from canopy.operators.training import N_CLASSES, feature_blocks, loss_and_slope
from canopy.session import ship_package

SUM_SCHEMA = "part int, n double, loss double, slope array<double>"


def stepped_features(levels: int = 7, step: float = 0.25) -> Callable[[np.ndarray], np.ndarray]:
    """Widen each value v to ``max(0, v - i * step)`` for i below ``levels``:
    all values at the first level, then all at the next."""
    def widen(x: np.ndarray) -> np.ndarray:
        return np.concatenate([np.maximum(0.0, x - i * step) for i in range(levels)], axis=1)
    return widen


def _list_column(values: np.ndarray) -> pa.ListArray:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel()))


def loss_sums(rows: DataFrame, heads: Sequence[tuple[str, int]], theta: np.ndarray,
              widen: Callable, eps: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per head: its training rows, their summed loss and the loss's slope.

    ``heads[h]`` names head h's loss and its held-out fold; it trains on the
    other folds' ``fold, label, features`` rows. ``theta[h]`` has a row of
    weights and a bias for each class."""
    spark = rows.sparkSession
    ship_package(spark)
    n_heads, n_classes, width = theta.shape
    shared = spark.sparkContext.broadcast(theta)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = shared.value.reshape(-1, width)
        n, loss, slope = np.zeros(n_heads), np.zeros(n_heads), np.zeros_like(flat)
        for batch in batches:
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            for at, x in feature_blocks(batch, widen):
                z = (x @ flat.T).reshape(-1, n_heads, n_classes)
                pull = np.zeros_like(z)
                for h, (name, held_out) in enumerate(heads):
                    train = folds[at] != held_out
                    each, pull[train, h], _ = loss_and_slope(z[train, h], labels[at][train], name, eps)
                    n[h] += train.sum()
                    loss[h] += each.sum()
                slope += pull.reshape(len(x), -1).T @ x
        if n.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(flat)), pa.int32()), pa.array(np.repeat(n, n_classes)),
                 pa.array(np.repeat(loss, n_classes)), _list_column(slope)], names=["part", "n", "loss", "slope"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            slopes = batch.column("slope").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            for part, n, loss, slope in zip(batch.column("part").to_pylist(), batch.column("n").to_pylist(),
                                            batch.column("loss").to_pylist(), slopes):
                total[part] = total.get(part, 0) + np.concatenate([[n, loss], slope])
        if total:
            summed = np.stack(list(total.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array(summed[:, 0]), pa.array(summed[:, 1]),
                 _list_column(summed[:, 2:])], names=["part", "n", "loss", "slope"])

    partial = rows.select("fold", "label", "features").mapInArrow(sums, SUM_SCHEMA)
    n, loss, slope = np.zeros(n_heads), np.zeros(n_heads), np.zeros((n_heads * n_classes, width))
    for r in partial.repartition("part").mapInArrow(add_up, SUM_SCHEMA).collect():
        n[r["part"] // n_classes], loss[r["part"] // n_classes] = r["n"], r["loss"]
        slope[r["part"]] = r["slope"]
    shared.destroy()
    return n, loss, slope.reshape(theta.shape)


def train_heads(rows: DataFrame, heads: Sequence[tuple[str, int]], n_features: int, widen: Callable,
                epochs: int = 60, rate: float = 0.003, reg: float = 0.01,
                eps: float = 0.4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train every head from zero with Adam over all its rows, and return the
    heads, their numbers of training rows and their mean training losses."""
    theta = np.zeros((len(heads), N_CLASSES, n_features + 1))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for epoch in range(1, epochs + 1):
        n, _, slope = loss_sums(rows, heads, theta, widen, eps)
        slope = slope / np.maximum(n, 1)[:, None, None]
        slope[..., :-1] += reg * theta[..., :-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        theta = theta - rate * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.999 ** epoch)) + 1e-8)
    n, loss, _ = loss_sums(rows, heads, theta, widen, eps)
    return theta, n.astype(int), loss / np.maximum(n, 1)


def held_out_logits(rows: DataFrame, heads: Sequence[tuple[str, int]], theta: np.ndarray,
                    widen: Callable) -> DataFrame:
    """Each row's logits from the heads that did not train on it, one row for
    each loss: ``loss_name, fold, row_no, image_id, label, logits``."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(theta)
    kept = ["fold", "row_no", "image_id", "label"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch.column("fold").to_numpy(zero_copy_only=False)
            for at, x in feature_blocks(batch, widen):
                for (name, held_out), head in zip(heads, shared.value):
                    mine = np.nonzero(folds[at] == held_out)[0]
                    of_fold = batch.select(kept).take(pa.array(mine + at.start))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(mine), pa.string()), *of_fold.columns, _list_column(x[mine] @ head.T)],
                        names=["loss_name", *kept, "logits"])

    return rows.select(*kept, "features").mapInArrow(
        score, "loss_name string, fold int, row_no long, image_id string, label int, logits array<double>")
