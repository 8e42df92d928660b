"""Training linear heads over wide features on soft targets.

Each epoch takes one Newton step per fold. Its direction comes from conjugate
gradients, which need the curvature only as products with a vector, so scans
return sums as large as the heads and never a matrix of them. The next scan
tries several lengths of the step at once and gives, for each, the training
loss, its slope and how the held-out fold is predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from canopy.operators.training import feature_blocks
from canopy.operators.wide_heads import _list_column
from canopy.session import ship_package

#: The loss's first temperature; the second is 1.
TEMPERATURE = 0.2
NEAR, FAR = 1 - TEMPERATURE, 2 - TEMPERATURE
#: Tried lengths of a step.
LENGTHS = (1.0, 0.5, 0.2, 0.05, 0.0)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def soft_loss(p: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Bi-tempered loss of probabilities ``p`` against a distribution, over the last axis."""
    return (target * ((target + 1e-10) ** NEAR - p ** NEAR) / NEAR + (p ** FAR - target ** FAR) / FAR).sum(axis=-1)


def soft_slope(p: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Slope of :func:`soft_loss` by the logits behind ``p``."""
    pull = p ** FAR - target * p ** NEAR
    return pull - p * pull.sum(axis=-1, keepdims=True)


@dataclass
class Measure:
    """What one scan finds for a head."""

    n_train: int
    train_loss: float
    slope: np.ndarray
    n_valid: int
    valid_loss: float
    confusion: np.ndarray


def _summed(rows: DataFrame, parts: int, width: int, sums: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Add up the ``parts`` x ``width`` numbers that ``sums`` makes of each task's rows,
    always in the order of the tasks, so that a repeated run ends with the same numbers."""
    names = ["part", "task", "values"]
    schema = "part int, task int, values array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, task = sums(batches), TaskContext.get().partitionId()
        yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([task] * parts, pa.int32()), _list_column(values)], names=names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column("values").flatten().to_numpy().reshape(-1, width)
            for part, one in zip(batch.column("part").to_pylist(), values):
                total[part] = total.get(part, 0) + one
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([0] * len(total), pa.int32()),
                                              _list_column(np.stack(list(total.values())))], names=names)

    made = rows.mapInArrow(run, schema).repartition("part").sortWithinPartitions("part", "task").mapInArrow(add_up, schema)
    total = np.zeros((parts, width))
    for r in made.collect():
        total[r["part"]] = r["values"]
    return total


def measure(rows: DataFrame, heads: np.ndarray, widen: Callable) -> list[list[Measure]]:
    """Losses, slopes and held-out predictions of ``heads[f][s]``, the s-th try for
    the head that trains on all folds but f. ``rows`` has fold, label, target and features."""
    ship_package(rows.sparkSession)
    k, tries, n_classes, width = heads.shape
    shared = rows.sparkSession.sparkContext.broadcast(heads)

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        flat = shared.value.reshape(-1, width)
        slope = np.zeros((k, tries, n_classes, width))
        rest = np.zeros((k, tries, n_classes, 4 + n_classes))
        for batch in batches:
            folds, labels = (batch.column(c).to_numpy() for c in ("fold", "label"))
            targets = batch.column("target").flatten().to_numpy().reshape(-1, n_classes)
            for at, x in feature_blocks(batch, widen):
                p = softmax((x @ flat.T).reshape(-1, k, tries, n_classes))
                loss = soft_loss(p, targets[at][:, None, None])
                pull = soft_slope(p, targets[at][:, None, None])
                for f in range(k):
                    out = folds[at] == f
                    pull[out, f] = 0
                    rest[f, :, 0, :4] += np.stack([np.full(tries, (~out).sum()), loss[~out, f].sum(axis=0),
                                                   np.full(tries, out.sum()), loss[out, f].sum(axis=0)], axis=1)
                    for s in range(tries):
                        np.add.at(rest[f, s, :, 4:], (labels[at][out], p[out, f, s].argmax(axis=1)), 1)
                slope += (pull.reshape(len(x), -1).T @ x).reshape(slope.shape)
        return np.concatenate([slope, rest], axis=3).reshape(k * tries * n_classes, -1)

    found = _summed(rows.select("fold", "label", "target", "features"), k * tries * n_classes, width + 4 + n_classes, sums)
    shared.destroy()
    found = found.reshape(k, tries, n_classes, -1)
    return [[Measure(int(h[0, width]), h[0, width + 1] / max(h[0, width], 1), h[:, :width] / max(h[0, width], 1),
                     int(h[0, width + 2]), h[0, width + 3] / max(h[0, width + 2], 1), h[:, width + 4:]) for h in fold] for fold in found]


def soft_weight(z: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weight of each row and head in the curvature of :func:`soft_loss`."""
    return (target[:, None] * softmax(z) ** NEAR).sum(axis=2)


def curvature(rows: DataFrame, heads: np.ndarray, direction: np.ndarray, widen: Callable | None, goal: str = "target",
              weight: Callable[[np.ndarray, np.ndarray], np.ndarray] = soft_weight) -> np.ndarray:
    """The product of each fold's curvature with its ``direction``, summed over its training rows.

    ``weight`` gets the logits by row and fold and the column ``goal``, and
    returns what each row counts for each fold, relative to cross-entropy."""
    ship_package(rows.sparkSession)
    k, n_classes, width = heads.shape
    shared = rows.sparkSession.sparkContext.broadcast((heads, direction))

    def sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        both = np.concatenate(shared.value).reshape(-1, width)
        total = np.zeros((k * n_classes, width))
        for batch in batches:
            folds, goals = batch.column("fold").to_numpy(), batch.column(goal)
            goals = goals.flatten().to_numpy().reshape(-1, n_classes) if pa.types.is_list(goals.type) else goals.to_numpy()
            for at, x in feature_blocks(batch, widen):
                z, move = np.moveaxis((x @ both.T).reshape(-1, 2, k, n_classes), 1, 0)
                p = softmax(z)
                bend = p * (move - (p * move).sum(axis=2, keepdims=True)) * weight(z, goals[at])[:, :, None]
                bend[folds[at][:, None] == np.arange(k)] = 0
                total += bend.reshape(len(x), -1).T @ x
        return total

    found = _summed(rows.select("fold", goal, "features"), k * n_classes, width, sums)
    shared.destroy()
    return found.reshape(heads.shape)


def newton_direction(slope: np.ndarray, bend: Callable[[np.ndarray], np.ndarray], steps: int) -> np.ndarray:
    """Direction of each fold's Newton step by ``steps`` conjugate gradients.
    ``bend`` multiplies the curvatures with one vector for each fold, in one scan."""
    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * b).sum(axis=(1, 2))[:, None, None]

    move, rest = np.zeros_like(slope), -slope
    way, size = rest.copy(), dot(rest, rest)
    for _ in range(steps):
        bent = bend(way)
        length = size / np.maximum(dot(way, bent), 1e-300)
        move, rest = move + length * way, rest - length * bent
        new = dot(rest, rest)
        way, size = rest + new / np.maximum(size, 1e-300) * way, new
    return move
