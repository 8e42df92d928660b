"""A linear text classifier over averaged hashed subword embeddings.

Each word, each pair of neighbouring words and each run of three to five bytes
inside a word (with the blanks around it) is hashed to one of ``BUCKETS`` learned vectors. A document is the
average of its vectors; a softmax layer maps that average to labels. Training
is plain stochastic gradient descent in NumPy on a bounded sample of labelled
documents; scoring runs in Arrow batches over every document.

A text is read whole, however long. Very long texts are cut at blanks, which
changes no feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.session import ship_package

BUCKETS = 1 << 15
_SHIFT = np.uint32(32 - 15)
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_PIECE = 1 << 20
#: Odd multipliers, one for each kind of feature, so that kinds are hashed apart.
_MULTIPLIERS = [np.uint32(x) for x in (2654435761, 2246822519, 3266489917, 668265263, 374761393)]
_BASE = 1000003
_INVERSE = pow(_BASE, -1, 1 << 32)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint32)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=np.uint32)


_POWERS = _powers(_BASE, 2 * _PIECE)
_INVERSES = _powers(_INVERSE, 2 * _PIECE)


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buffers of whole words, with the number of the text that each part of a
    buffer belongs to and where that part starts. Every part begins and ends
    with a blank."""
    parts: list[bytes] = []
    owner: list[int] = []
    size = 0

    def flush():
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
        return np.frombuffer(b"".join(parts), np.uint8), np.array(owner), starts

    for i, text in enumerate(texts):
        data = (text or "").encode().translate(_BLANKS)
        at = 0
        while at < len(data):
            end = len(data) if len(data) - at <= _PIECE else data.find(b" ", at + _PIECE // 2)
            end = len(data) if end < 0 else end
            if end - at > _PIECE:  # one word of a megabyte or more
                end = at + _PIECE
            if size + end - at > _PIECE and parts:
                yield flush()
                parts, owner, size = [], [], 0
            parts.append(b" " + data[at:end] + b" ")
            owner.append(i)
            size += end - at + 2
            at = end
    if parts:
        yield flush()


def _features(data: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(position, bucket) arrays for words, pairs of neighbouring words, and runs
    of 3, 4 and 5 bytes. A pair is the exclusive or of its words' hashes, so all
    words said twice in a row share one bucket."""
    blank = data == 32
    wide = data.astype(np.uint32)
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    total = np.zeros(len(data) + 1, np.uint32)
    np.cumsum(wide * _POWERS[:len(data)], dtype=np.uint32, out=total[1:])
    word = (total[ends] - total[starts]) * _INVERSES[starts]
    word ^= word >> np.uint32(15)
    found = [(starts, (word * _MULTIPLIERS[0]) >> _SHIFT),
             (starts[1:], ((word[1:] ^ word[:-1]) * _MULTIPLIERS[4]) >> _SHIFT)]
    gram = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    inside = ~blank[1:-1]
    for n in (3, 4, 5):
        if n == 4:
            gram = gram[:-1] | (wide[3:] << np.uint32(24))
        elif n == 5:
            gram = gram[:-1] * np.uint32(_BASE) + wide[4:]
        if n > 3:
            inside = inside[:-1] & ~blank[n - 2:-1]
        at = np.flatnonzero(inside)
        mixed = gram[at]
        mixed ^= mixed >> np.uint32(13)
        found.append((at, (mixed * _MULTIPLIERS[n - 2]) >> _SHIFT))
    return found


def bucket_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text uses, and how often."""
    total = np.zeros(BUCKETS, np.int64)
    for data, _, _ in _pieces([text]):
        for _, bucket in _features(data):
            total += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(total)
    return used, total[used]


@dataclass
class SubwordModel:
    """``table`` holds, for each bucket, what it adds to each label's logit."""

    labels: list
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str | None]) -> np.ndarray:
        sums = np.zeros((len(texts), len(self.labels)))
        counts = np.zeros(len(texts))
        for data, owner, starts in _pieces(texts):
            for at, bucket in _features(data):
                edges = np.searchsorted(at, np.append(starts, len(data)))
                size = np.diff(edges)
                full = np.flatnonzero(size)
                if not len(full):
                    continue
                np.add.at(counts, owner[full], size[full])
                for c in range(len(self.labels)):
                    np.add.at(sums[:, c], owner[full], np.add.reduceat(self.table[:, c][bucket], edges[full]))
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sample_labelled(df: DataFrame, label: str, key: Column, max_rows: int, balanced: bool) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, chosen by a hash of ``key``.

    ``balanced`` takes as many rows of each label where there are as many;
    otherwise labels keep their shares. Only labels are counted, so no text is
    read here.
    """
    totals = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not totals:
        return df.limit(0)
    each = max_rows / len(totals)
    every = max_rows / sum(totals.values())
    share = F.create_map(*[x for k, n in totals.items() for x in (F.lit(k), F.lit(min(1.0, each / n if balanced else every)))])
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return df.where(draw < share[F.col(label)])


def training_rows(df: DataFrame, text: str, label: str) -> list[tuple[object, np.ndarray, np.ndarray]]:
    """(label, buckets, counts) of each row; ``df`` must be a bounded sample.

    Features are counted on the executors, so that whole texts count while
    what reaches the driver is bounded by ``BUCKETS`` for each row.
    """
    ship_package(df.sparkSession)
    kind = df.schema[label].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [bucket_counts(t) for t in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([u.astype(np.uint16).tobytes() for u, _ in found], pa.binary()),
                     pa.array([c.astype(np.float32).tobytes() for _, c in found], pa.binary())],
                    names=["label", "buckets", "counts"])

    rows = (df.select(F.col(label).alias("label"), F.col(text).alias("text"))
            .mapInArrow(run, f"label {kind}, buckets binary, counts binary").collect())
    made = [(r["label"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["counts"], np.float32)) for r in rows]
    return sorted(made, key=lambda r: (str(r[0]), len(r[1]), r[1].tobytes(), r[2].tobytes()))


def train(rows: list[tuple[object, np.ndarray, np.ndarray]], dimension: int = 16, steps: int = 2000,
          rate: float = 0.5, batch: int = 16, seed: int = 7) -> SubwordModel:
    """Fit embeddings and the softmax layer by stochastic gradient descent.

    Without rows there is no label to learn and the model has none; with one
    label it always predicts that label.
    """
    labels = sorted({r[0] for r in rows})
    n = len(labels)
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1, 1, (BUCKETS, dimension)).astype(np.float32) / dimension
    weight = np.zeros((dimension, n), np.float32)
    bias = np.zeros(n, np.float32)
    truth = np.array([labels.index(r[0]) for r in rows], np.int64)
    step = 0
    dense = np.zeros((batch, BUCKETS), np.float32)
    while n > 1 and step < steps:
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at:at + batch]
            dense[:] = 0
            for i, r in enumerate(chosen):
                _, used, counts = rows[r]
                dense[i, used] = counts / max(counts.sum(), 1)
            now = dense[:len(chosen)]
            hidden = now @ embed
            error = softmax(hidden @ weight + bias).astype(np.float32)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error *= np.float32(rate * max(0.0, 1 - step / steps))
            back = error @ weight.T
            weight -= hidden.T @ error
            bias -= error.sum(axis=0) * np.float32(0.1)
            embed -= now.T @ back
            step += 1
    return SubwordModel(labels, (embed @ weight).astype(np.float32), bias.astype(np.float64))
