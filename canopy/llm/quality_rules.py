"""Quality rules whose limits come from the corpus itself.

Every document is measured once. For each language and source the measures go
into quantile sketches: counts of values in buckets whose bounds grow by a fixed
factor, which gives any quantile to within ``ERROR`` and merges by adding
counts. A limit lies far above the usual range of its group, so a group has few
documents beyond it or none.

Symbols are counted for each word, with one added to both, so that a single one
weighs little in a short text. Repeats are measured by their odds, the repeated
part over the rest. Most documents have none, so what is usual for a group is the
share of its documents that have some, times their median. The fewer documents a
group has, the more its limits lean on those of its language, and these on those
of all documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.llm.rows import annotate, broadcast_if_small, words
from canopy.session import materialize

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Relative error of a quantile, and the bucket bounds' factor that gives it.
ERROR = 0.01
_FACTOR = (1 + ERROR) / (1 - ERROR)
#: Documents that a group needs for its own limits to weigh as much as its language's.
EQUAL_WEIGHT = 200
#: A limit is this quantile times a power of its ratio to the median, which is
#: taken as ``LEAST_SPREAD`` if less.
QUANTILE = 0.75
POWER = 6
LEAST_SPREAD = 1.5

#: Odds of repeats that no group rejects. To these come ``OWN_TIMES`` the odds usual
#: in the group.
ACCEPTED_ODDS = {"repeated_lines": 0.23, "repeated_words": 0.11}
OWN_TIMES = 3

#: Measures that have a limit: counts, and the words or lines they are part of.
MEASURES = {"symbols": ("n_symbols", "n_words"), "repeated_lines": ("n_dup_lines", "n_lines"),
            "repeated_words": ("n_repeat_words", "n_words")}

_COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in
                        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")])


def repeated_words(said: list[bytes]) -> int:
    """Words in runs of ``WINDOW_WORDS`` words that occur at least twice."""
    n = len(said) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, said), np.int64, len(said)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(said) + 1, np.int64)
    at = np.flatnonzero(twice)
    edges[at] += 1
    edges[at + WINDOW_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, words in repeated runs,
    and lines with a word. A null text has none of them."""
    text = text or ""
    said = words(text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(said), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(said), len(lines))


def amount(name: str):
    """What is compared with a limit: symbols for each word, or the odds of repeats."""
    count, total = MEASURES[name]
    if name not in ACCEPTED_ODDS:
        return (F.col(count) + 1) / (F.col(total) + 1)
    return F.col(count) / (F.col(total) + 1 - F.col(count))


def sketch(measured: DataFrame) -> DataFrame:
    """Bucket counts of every measure for each language and source; the bucket is
    null for documents without repeats. Texts without words don't count."""
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.ceil(F.log(F.nullif(amount(m), F.lit(0.0))) / float(np.log(_FACTOR))).alias("bucket"))
                               for m in MEASURES]))
    return (measured.where("n_words > 0").select("lang", "source", each.alias("x"))
            .groupBy("lang", "source", "x.measure", "x.bucket").agg(F.count("*").alias("documents")))


def limits(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Columns ``by``, the number of documents, and the limit of each measure, from
    the merged sketches of each group alone."""
    merged = sketches.groupBy(*by, "measure", "bucket").agg(F.sum("documents").alias("documents"))
    group = Window.partitionBy(*by, "measure")
    some = F.when(F.col("bucket").isNotNull(), F.col("documents")).otherwise(0)
    ranked = (merged.withColumn("upto", F.sum(some).over(group.orderBy(F.col("bucket").asc_nulls_first())))
              .withColumn("some", F.sum(some).over(group)).withColumn("size", F.sum("documents").over(group)))

    def quantile(q: float):
        number = F.min(F.when(F.col("upto") >= q * F.col("some"), F.col("bucket")))
        return 2 * F.pow(F.lit(_FACTOR), number) / (_FACTOR + 1)

    found = ranked.groupBy(*by, "measure").agg(quantile(0.5).alias("middle"), quantile(QUANTILE).alias("high"),
                                               F.max("some").alias("some"), F.max("size").alias("size"))
    limit = F.col("high") * F.pow(F.greatest(F.col("high") / F.col("middle"), F.lit(LEAST_SPREAD)), F.lit(POWER))
    usual = F.coalesce(F.col("some") / F.col("size") * F.col("middle"), F.lit(0.0))
    for name, least in ACCEPTED_ODDS.items():
        limit = F.when(F.col("measure") == name, least + OWN_TIMES * usual).otherwise(limit)
    return found.groupBy(*by).agg(F.max("size").alias("size"), *[F.max(F.when(F.col("measure") == m, limit)).alias(m) for m in MEASURES])


def group_limits(sketches: DataFrame) -> DataFrame:
    """For each language and source its limits, blended with those of its language
    and these with those of all documents. A group's own count for as much as it has
    documents, the others for ``EQUAL_WEIGHT``."""
    def blended(own: DataFrame, other: DataFrame, by: list[str], on) -> DataFrame:
        wider = other.select(*[F.col(c).alias(f"wider_{c}") for c in other.columns])
        share = F.col("size") / (F.col("size") + EQUAL_WEIGHT)
        return own.join(wider, on).select(*by, "size", *[
            (F.pow(F.col(m), share) * F.pow(F.col(f"wider_{m}"), 1 - share)).alias(m) for m in MEASURES])

    # A single row stands for all documents.
    lang = blended(limits(sketches, ["lang"]), F.broadcast(limits(sketches, [])), ["lang"], F.lit(True))
    return blended(limits(sketches, ["lang", "source"]), lang, ["lang", "source"], F.col("lang").eqNullSafe(F.col("wider_lang")))


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the counts of ``measure``, ``base_failed`` and ``kept`` for every row.

    A document fails outright with fewer than ``LEAST_WORDS`` words or more
    than ``MOST_REPEATED_PERCENT`` of them in repeated runs, as null and empty
    texts do. Otherwise it is kept unless one of its measures exceeds the
    limit for its language and source; null is a language or source like any
    other. Repeated rows count each time, and an empty table gives no rows.
    """
    made = annotate(docs, ["doc_id", "lang", "source"], ["text"], lambda texts: [list(c) for c in zip(*map(measure, texts))], _COUNTS)
    measured = materialize(made.select("row.*", *_COUNTS.names))
    found = group_limits(materialize(sketch(measured)))
    own = broadcast_if_small(found.select(F.col("lang").alias("own_lang"), F.col("source").alias("own_source"), *MEASURES))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    within = [amount(m) <= F.col(m) for m in MEASURES]
    return (measured.join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
            .select("doc_id", *_COUNTS.names, failed.alias("base_failed"),
                    (~failed & F.coalesce(within[0] & within[1] & within[2], F.lit(False))).alias("kept")))
