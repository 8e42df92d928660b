"""Removing byte strings that the corpus repeats, by refining suffix buckets.

Two suffixes belong to one bucket if they begin with the same q bytes. Suffixes
that are tied in a bucket are refined by sorting them on the buckets of the
suffixes q places later: that gives the buckets of the first 2q bytes, and each
level builds on the one before. Buckets start from 8 bytes and go to ``SPAN``.

Sorting all suffixes of a corpus would move many times its size. Instead, every
text finds identifiers of its own strings by hashing them along the same levels,
and of every ``SPAN - PROBE + 1`` neighbouring suffixes the one with the least
identifier at depth ``PROBE`` is an anchor. Equal strings of ``SPAN`` bytes hold
the same anchor at the same place, so only anchors meet over the whole corpus.
An anchor that no other equals rules out all strings that it stands for. One that
shares even its surroundings with another repeats all of them. For those in
between, at the ends of repeated passages, the bytes around them are brought
together and their suffixes refined, which compares them exactly.
Where more than ``MOST_TOGETHER`` anchors are equal, only equal strings are
brought together. Where hashes decide, two of 64 bits have to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import text_slices
from canopy.session import materialize, ship_package

SPAN = 200
PROBE = 100
_SIDE = SPAN - PROBE
_U = np.uint64
_MIX = [_U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
#: Anchors of one bucket whose surroundings one task compares.
MOST_TOGETHER = 4000
#: Anchors whose surroundings are sorted at once, unless one bucket has more.
BLOCK_ROWS = 512
#: What is to be done with an anchor. A mark is its position times 8 plus these.
_COVERED, _TESTED, _APART = 1, 2, 4


def _refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket identifiers of longer strings from those of their two parts."""
    out = first * _MIX[0]
    out ^= out >> _U(32)
    out += later
    out *= _MIX[1]
    out ^= out >> _U(29)
    return out


def buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers at depth ``PROBE`` and ``SPAN`` along the last axis of ``data``."""
    ids = data.astype(np.uint64)
    for q in (1, 2, 4):
        ids = ids[..., :-q] | (ids[..., q:] << _U(8 * q))
    q = 8
    while 2 * q <= PROBE:
        ids = _refine(ids[..., :-q], ids[..., q:])
        q *= 2
    probe = _refine(ids[..., :-(PROBE - q)], ids[..., PROBE - q:]) if q < PROBE else ids
    return probe, _refine(probe[..., :-_SIDE], probe[..., _SIDE:])


def _sorted_starts(key: np.ndarray) -> np.ndarray:
    """For every place in sorted ``key``, the first place with the same value."""
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    return np.repeat(first, np.diff(first, append=len(key)))


def _refine_ties(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Buckets of longer strings: suffixes tied in ``bucket`` are sorted by ``later``.

    A bucket is named by its first place in the order of all suffixes, so its
    parts have names that no other bucket uses. Suffixes alone in theirs are done.
    """
    out = bucket.flatten()
    tied = np.flatnonzero(np.bincount(out)[out] > 1)
    pair = out[tied] << 32 | later.ravel()[tied]
    order = np.argsort(pair)
    pair = pair[order]
    out[tied[order]] = (pair >> 32) + _sorted_starts(pair) - _sorted_starts(pair >> 32)
    return out.reshape(bucket.shape)


def sorted_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the ``SPAN`` bytes at each place along the rows of ``data``: equal
    numbers for equal strings and for no others."""
    grams = data.astype(np.uint64)
    for q in (1, 2, 4):
        grams = grams[:, :-q] | (grams[:, q:] << _U(8 * q))
    order = np.argsort(grams, axis=None)
    bucket = np.empty(grams.size, np.int64)
    bucket[order] = _sorted_starts(grams.ravel()[order])
    bucket, depth = bucket.reshape(grams.shape), 8
    while depth < SPAN:
        step = min(depth, SPAN - depth)
        bucket = _refine_ties(bucket[:, :-step], bucket[:, step:])
        depth += step
    return bucket


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


class Suffixes:
    """Anchors of one text of at least ``SPAN`` bytes.

    ``at`` has their positions, ``probe`` their buckets, and ``around`` the
    bucket of the text from ``_SIDE`` bytes before to ``SPAN`` after them;
    beyond the ends of the text there are zeros, whose number counts too.
    ``span`` has the buckets of all strings, ``_SIDE`` places further on.
    ``least`` is the probe of the anchor that stands for the string at each position.
    """

    def __init__(self, text: bytes):
        n = len(text)
        self.padded = np.zeros(n + 2 * _SIDE, np.uint8)
        self.padded[_SIDE:n + _SIDE] = np.frombuffer(text, np.uint8)
        probe, span = buckets(self.padded)
        self.span = span
        own = probe[_SIDE:n + 1]
        width = _SIDE + 1
        self.least = _slide(own, width, np.minimum)
        edge = np.zeros(width - 1, np.uint64)
        self.at = np.flatnonzero(_slide(np.concatenate((edge, self.least, edge)), width, np.maximum) == own)
        self.probe = own[self.at]
        before = np.maximum(_SIDE - self.at, 0)
        after = np.maximum(self.at + SPAN - n, 0)
        self.around = _refine(span[self.at] + (before * 1000 + after).astype(np.uint64), probe[self.at + SPAN])

    def strings(self, anchors: np.ndarray) -> np.ndarray:
        """Positions of the strings that ``anchors`` stand for, a row of true or
        false for each, from ``_SIDE`` before the anchor on."""
        place = self.at[anchors][:, None] + np.arange(-_SIDE, 1)
        inside = (place >= 0) & (place < len(self.least))
        return inside & (self.least[np.clip(place, 0, len(self.least) - 1)] == self.probe[anchors][:, None])


def _encoded(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [(t or "").encode() for t in batch.column(column).to_pylist()]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An anchor a row. Input: key, text.

    Of anchors alike within a block only one keeps its bucket and counts twice,
    which settles the others: they get buckets of their own that count twice as
    well. So a passage found everywhere sends a row for each block to its task.
    """
    def block(found: list[tuple]) -> pa.RecordBatch:
        probe, around, key, at = (np.concatenate(c) for c in zip(*found))
        _, first, same, number = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
        again = (number[same] > 1) & (probe == probe[first[same]])
        settled = again & (first[same] != np.arange(len(at)))
        probe[settled] = around[settled] = _refine(key[settled].view(np.uint64), at[settled].view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (probe.view(np.int64), around.view(np.int64), key, at, 1 + again.astype(np.int64))],
                                          names=["probe", "around", "key", "at", "times"])

    for batch in batches:
        keys, found, size = batch.column(0).to_numpy(), [], 0
        for i, text in enumerate(_encoded(batch, 1)):
            if len(text) >= SPAN:
                s = Suffixes(text)
                found.append((s.probe, s.around, np.full(len(s.at), keys[i]), s.at))
                size += len(s.at)
            if size > 500_000:
                yield block(found)
                found, size = [], 0
        if found:
            yield block(found)


def _surrounding_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of the anchors to test, or their strings. Input: key, doc_id, text, marks.

    A string has its own identifier as ``probe``, its start as ``at``, its anchor's
    identifier as ``asked``, and no ``bytes``. As with anchors, of strings alike within a block only one keeps
    its identifier, and all of them count twice.
    """
    names = ["probe", "key", "at", "times", "asked", "bytes"]

    def block(found: list[tuple]) -> pa.RecordBatch:
        ids, anchor, key, start = (np.concatenate(c) for c in zip(*found))
        _, first, same, number = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
        again = (number[same] > 1) & (anchor == anchor[first[same]])
        settled = again & (first[same] != np.arange(len(ids)))
        ids[settled] = _refine(key[settled].view(np.uint64), start[settled].view(np.uint64))
        proof = pa.array(anchor.view("V8").tolist(), pa.binary())
        return pa.RecordBatch.from_arrays([*[pa.array(c) for c in (ids.view(np.int64), key, start, 1 + again.astype(np.int64))],
                                           proof, pa.nulls(len(ids), pa.binary())], names=names)

    for batch in batches:
        rows, apart, size = [], [], 0
        keys, marks = batch.column(0).to_pylist(), batch.column(3).to_pylist()
        for key, text, marked in zip(keys, _encoded(batch, 2), marks):
            chosen = {m >> 3: m & _APART for m in marked if m & _TESTED}
            if not chosen:
                continue
            s = Suffixes(text)
            at = np.array(sorted(chosen), np.int64)
            alone = np.array([chosen[a] > 0 for a in at.tolist()])
            anchors = np.searchsorted(s.at, at)
            strings = s.strings(anchors)
            if alone.any():
                row, place = np.nonzero(strings[alone])
                start = np.unique(at[alone][row] + place - _SIDE)
                apart.append((s.span[start + _SIDE], s.least[start], np.full(len(start), key), start))
                size += len(start)
            rows += [(p, key, a, 1, bits.tobytes(), s.padded[a:a + SPAN + _SIDE].tobytes())
                     for p, a, bits in zip(s.probe[anchors[~alone]].view(np.int64).tolist(), at[~alone].tolist(), np.packbits(strings[~alone], axis=1))]
            if size > 1_000_000:
                yield block(apart)
                apart, size = [], 0
        if apart:
            yield block(apart)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def _repeated_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts of strings found twice among the rows of ``_surrounding_rows`` sorted by probe.

    Anchors with one probe are refined together, as many as make a block.
    """
    def refine(table: pa.Table) -> Iterator[pa.RecordBatch]:
        whole = table.column("bytes").is_null()
        given, table = table.filter(whole), table.filter(pc.invert(whole))
        if len(given):
            anchor = np.frombuffer(b"".join(given.column("asked").to_pylist()), np.int64)
            yield repeated(given.column("probe").to_numpy(), anchor, given.column("key").to_numpy(),
                           given.column("at").to_numpy(), given.column("times").to_numpy() > 1)
        probe, start = table.column("probe").to_numpy(), 0
        while start < len(probe):
            end = len(probe)
            if end - start > BLOCK_ROWS:  # the last whole bucket before the limit, or else the first one
                end = np.searchsorted(probe, probe[start + BLOCK_ROWS])
                end = end if end > start else np.searchsorted(probe, probe[start], "right")
            yield compared(table.slice(start, end - start))
            start = int(end)

    def compared(table: pa.Table) -> pa.RecordBatch:
        n = len(table)
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(n, SPAN + _SIDE)
        asked = np.frombuffer(b"".join(table.column("asked").to_pylist()), np.uint8).reshape(n, -1)
        row, place = np.nonzero(np.unpackbits(asked, axis=1)[:, :_SIDE + 1])
        ids = sorted_buckets(data)[row, place]
        return repeated(ids, np.zeros_like(ids), table.column("key").to_numpy()[row],
                        table.column("at").to_numpy()[row] + place - _SIDE, np.zeros(len(ids), bool))

    def repeated(ids: np.ndarray, anchor: np.ndarray, key: np.ndarray, start: np.ndarray, settled: np.ndarray) -> pa.RecordBatch:
        # Anchors with equal probes can stand for one and the same string, which is no repeat.
        order = np.lexsort((start, key, anchor, ids))
        ids, anchor, key, start, settled = (c[order] for c in (ids, anchor, key, start, settled))
        same = (ids[1:] == ids[:-1]) & (anchor[1:] == anchor[:-1])
        new = np.append(True, ~same | (key[1:] != key[:-1]) | (start[1:] != start[:-1]))[:len(ids)]
        ids, anchor, key, start, settled = (c[new] for c in (ids, anchor, key, start, settled))
        same = (ids[1:] == ids[:-1]) & (anchor[1:] == anchor[:-1])
        twice = settled | np.append(False, same)[:len(ids)] | np.append(same, False)[:len(ids)]
        return pa.RecordBatch.from_arrays([pa.array(key[twice]), pa.array(start[twice])], names=["key", "start"])

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        probe = batch.column(0).to_numpy()
        first = int(np.searchsorted(probe, probe[-1])) if len(probe) else 0
        last = kept[-1].column(0)[0].as_py() if kept else None
        if first or (kept and len(probe) and last != probe[0]):
            yield from refine(pa.Table.from_batches([*kept, batch.slice(0, first)]))
            kept = []
        if len(probe):
            kept.append(batch.slice(first))
    if kept:
        yield from refine(pa.Table.from_batches(kept))


def removed_bytes(text: bytes, marks: list[int], starts: list[int]) -> np.ndarray:
    """Which bytes repeated strings cover: those of covered anchors, and those at ``starts``."""
    edges = np.zeros(len(text) + 1, np.int64)
    places = [np.array(starts, np.int64)]
    chosen = np.array(sorted({m >> 3 for m in marks if m & _COVERED}), np.int64)
    if len(chosen):
        s = Suffixes(text)
        row, place = np.nonzero(s.strings(np.searchsorted(s.at, chosen)))
        places.append(chosen[row] + place - _SIDE)
    at = np.unique(np.concatenate(places))
    edges[at] += 1
    edges[at + SPAN] -= 1
    return np.cumsum(edges[:-1]) > 0


def _result_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Input: key, row, marks, starts."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, marks, starts = pc.struct_field(batch.column(1), "text").to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()
        left, removed = [], []
        for text, marked, start in zip(texts, marks, starts):
            text = (text or "").encode()
            edges = []
            if marked or start:
                gone = removed_bytes(text, marked or [], start or [])
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                text = np.frombuffer(text, np.uint8)[~gone].tobytes()
            left.append(text)
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
        for first, last in text_slices(left):
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first), pa.array(left[first:last], pa.binary()),
                                              pa.array(removed[first:last], spans)], names=["row", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with ``kept`` and ``removed``.

    ``kept`` is what is left of the text in UTF-8, as bytes since a passage can
    end within a character. ``removed`` has the spans that went, as ``start`` and
    ``end`` in bytes of the whole text.

    Every byte goes that lies in a string of ``SPAN`` bytes which also starts
    anywhere else in the corpus, in the same text or another. Null texts are
    empty. Rows alike in id and text get the same result, and each counts as an
    occurrence. Texts shorter than ``SPAN`` bytes are never changed.
    """
    ship_package(docs.sparkSession)
    key = F.xxhash64("doc_id", "text").alias("key")
    texts = docs.select(key, "doc_id", "text")
    rows = docs.select(key, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    anchors = texts.select("key", "text").mapInArrow(_anchor_rows, "probe long, around long, key long, at long, times long")
    bucket = Window.partitionBy("probe")
    alike = Window.partitionBy("probe", "around")
    counted = (anchors.withColumn("alike", F.sum("times").over(alike))
               .withColumn("first", F.row_number().over(alike.orderBy("key", "at")) == 1)
               .withColumn("members", F.sum("times").over(bucket)).withColumn("alone", F.count(F.when(F.col("alike") == 1, 1)).over(bucket))
               .where("members > 1"))
    mark = (F.when(F.col("alike") > 1, _COVERED).otherwise(0)
            + F.when((F.col("alone") > 0) & F.col("first"), _TESTED).otherwise(0)
            + F.when(F.col("members") > MOST_TOGETHER, _APART).otherwise(0))
    marks = materialize(counted.select("key", (F.col("at") * 8 + mark).alias("mark"))
                        .groupBy("key").agg(F.collect_list("mark").alias("marks")))
    surroundings = (texts.join(marks, "key").select("key", "doc_id", "text", "marks")
                    .mapInArrow(_surrounding_rows, "probe long, key long, at long, times long, asked binary, bytes binary"))
    starts = (surroundings.repartition("probe").sortWithinPartitions("probe")
              .mapInArrow(_repeated_strings, "key long, start long").groupBy("key").agg(F.collect_list("start").alias("starts")))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([rows.schema["row"], T.StructField("kept", T.BinaryType()), T.StructField("removed", T.ArrayType(span))])
    return (rows.join(marks, "key", "left").join(starts, "key", "left").select("key", "row", "marks", "starts")
            .mapInArrow(_result_rows, schema))
