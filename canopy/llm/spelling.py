"""Grouping spelling variants of words: which frequent word a rare one stands for.

Two words are near if one inserted, deleted or replaced character turns one into
the other. That is so if their common prefix and their common suffix together
reach the length of the longer word less one.

Then one of the two covers half of what is left, so near words have the same
first or the same last half. Words are dealt into tiles by these halves. A tile
compares two blocks of words at once: their characters lie in two padded
matrices, which are compared column by column from both ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.rows import broadcast_if_small
from canopy.session import materialize, ship_package

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as often as a word its form must occur.
FORM_FACTOR = 10
#: Characters of the words that a block has on average.
BLOCK_CHARS = 8192
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000

_RUN = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n: how often each word of at least ``LEAST_LENGTH`` letters occurs.

    A word is an unbroken run of A to Z, a to z and U+00C0 to U+00FF; only A to Z
    count as lower case. Words found once are left out.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                data = text.as_py()
                if data:
                    found.update(_RUN.findall(data.encode().lower().decode()))
                if len(found) > COUNTED_WORDS:
                    yield made()
                    found.clear()
        yield made()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _characters(words: list[str], width: int, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of ``words`` in rows of ``width``, filled up at the right and at the left."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    left, right = np.full((2, len(words), width), pad, np.int32)
    row = np.repeat(np.arange(len(words)), length)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    left[row, column] = flat
    right[row, column + np.repeat(width - length, length)] = flat
    return left, right


def _common(a: np.ndarray, b: np.ndarray, columns: range) -> np.ndarray:
    """For every pair of rows, how many of ``columns`` are equal before the first that is not."""
    equal = np.ones((len(a), len(b)), bool)
    number = np.zeros(equal.shape, np.int32)
    for c in columns:
        equal &= a[:, c, None] == b[:, c]
        if not equal.any():
            break
        number += equal
    return number


def near_pairs(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of words that are one edit apart."""
    width = max(map(len, [*a, *b]), default=0)
    (a_left, a_right), (b_left, b_right) = _characters(a, width, -1), _characters(b, width, -2)
    a_length, b_length = (np.fromiter(map(len, w), np.int64, len(w)) for w in (a, b))
    prefix = _common(a_left, b_left, range(width))
    suffix = _common(a_right, b_right, range(width - 1, -1, -1))
    longer = np.maximum(a_length[:, None], b_length)
    same = (a_length[:, None] == b_length) & (prefix == longer)
    return np.nonzero((prefix + suffix >= longer - 1) & (np.abs(a_length[:, None] - b_length) <= 1) & ~same)


def _tiles(words: DataFrame) -> DataFrame:
    """bucket, first, second, side, word, n: the words that each tile compares.

    A word has four keys: its first and its last half, once as the longer word of
    a pair and once as the shorter. Keys share buckets, so that small groups fill
    a block together. A bucket of more words than a block holds is cut into
    blocks, and every two of them are a tile.
    """
    length = F.length("word")
    total = words.agg(F.sum(length)).first()[0] or 0
    buckets = max(1, 4 * total // BLOCK_CHARS)

    def keys(longer):
        half = F.ceil((longer - 1) / 2).cast("int")
        return [F.struct(longer.alias("longer"), F.lit(side).alias("end"), part.alias("half"))
                for side, part in (("first", F.left("word", half)), ("last", F.right("word", half)))]

    # Words of much the same length are together, so that a long one widens few matrices.
    size = F.floor(F.log2(F.col("key.longer"))).cast("int")
    placed = (words.withColumn("key", F.explode(F.array(*keys(length), *keys(length + 1))))
              .select("word", "n", F.struct(size.alias("size"), F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("number")).alias("bucket"))
              .distinct())
    chars = placed.groupBy("bucket").agg(F.sum(F.length("word")).alias("chars"))
    blocks = F.ceil(F.col("chars") / (2 * BLOCK_CHARS)).cast("int")
    cut = broadcast_if_small(chars.select("bucket", blocks.alias("blocks")).where("blocks > 1"))
    dealt = placed.join(cut, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    return (dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
                    (F.col("own") > F.col("other")).alias("later"), "word", "n"))


def _compare(tile: pa.Table) -> pa.Table:
    """Near words of one tile, each pair from both sides."""
    words, n = np.array(tile.column("word").to_pylist(), object), tile.column("n").to_numpy()
    later = tile.column("later").to_numpy()
    a, b = np.flatnonzero(~later), np.flatnonzero(later)
    if tile.column("first")[0] == tile.column("second")[0]:
        b = a  # a block with itself finds each pair twice, once from each side
    left, right = near_pairs(words[a].tolist(), words[b].tolist())
    left, right = a[left], b[right]
    if b is not a:
        left, right = np.concatenate((left, right)), np.concatenate((right, left))
    return pa.table({"word": pa.array(words[left], pa.string()), "near": pa.array(words[right], pa.string()), "near_n": n[right]})


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n: every two near words of ``words`` (word, n), from both sides."""
    ship_package(words.sparkSession)
    found = _tiles(words).groupBy("bucket", "first", "second").applyInArrow(_compare, "word string, near string, near_n long")
    return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain of forms that starts at each word.

    Each step doubles the part of the chain that is known. Counts grow along a
    chain by ``FORM_FACTOR``, so chains are short."""
    forms = materialize(forms)
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = materialize(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not forms.where("moved").limit(1).count():
            return forms.select("word", "root")
        forms = forms.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with its near words and the form it stands for.

    Returns word, form, root, n, n_near and form_n. ``form`` is the most frequent
    near word, the first in code point order among equals, if it occurs at least
    ``FORM_FACTOR`` times as often as the word, else null. ``root`` follows forms
    to the last one and is the word itself where there is none. Repeated rows
    count each time. Null and empty texts have no words; without words the result
    is empty.
    """
    words = materialize(word_counts(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    fits = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.less")).alias("form_n")))
    roots = _roots(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
