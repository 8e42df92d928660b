"""Mixing sources to target weights with Pareto order sampling.

Each source has a target of words. Where the target is more than the source
has, every document is first taken as often as it fits whole. For what is left
each document has odds of its own: its source's, times the root of its length, so
that connected text is preferred to scraps. Documents get a random number, are
ranked by its odds divided by the odds of being included, and are taken in that
order until the words are reached. The last document is taken if that brings the
sum nearer to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.rows import broadcast_if_small
from canopy.session import materialize

WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most that a source gives
#: as a multiple of its own.
SHARE = 1.5
MOST_REPEATS = 2.0
#: Words of a document that has just the odds of its source.
USUAL_WORDS = 300
_BUCKETS = 4096
_SEED = 20240607
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """source, source_size and target from a row (source, source_size) for each source.

    Sources take ``weights`` in turn, ordered by name with null last, and share
    ``share`` of all words by weight. No target exceeds ``most`` times its
    source; what is cut off is shared among the others in the same way. With
    sources ordered by size over weight, that gives each source its weight
    times one common level, and the level is the largest that results from
    fixing the first 0, 1, 2, ... sources at their limit.
    """
    weight = F.array(*[F.lit(float(w)) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ready = sizes.withColumn("weight", F.get(weight, F.pmod(turn, F.lit(len(weights)))))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    total = F.sum("source_size").over(every) * share
    level = (total - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (ready.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).alias("target")))


def sized(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns``, source, ``size`` (words in the text) and ``draw``, a repeatable
    random number from 0 to 1 for each document."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    mixed = F.xxhash64(F.lit(_SEED), F.col("doc_id"), F.col("source"), F.col("size"))
    return (docs.select(*columns, "source", size.alias("size"), *([] if "doc_id" in columns else ["doc_id"]))
            .withColumn("draw", F.shiftrightunsigned(mixed, 11) / float(1 << 53)))


def pareto_place(draw, chance, size):
    """Place from 0 to 1 in the order of sampling: the odds of the draw divided by
    the odds of being included, which grow with the root of the document's size."""
    odds = chance / (1 - chance) * F.sqrt((size + 1) / USUAL_WORDS)
    rank = draw / (1 - draw) / odds
    return rank / (1 + rank)


def _planned(measured: DataFrame, plan: DataFrame, *columns: str) -> DataFrame:
    """``measured`` with ``columns`` of its source's plan, and the ``place`` of documents
    that may be taken once more."""
    own = plan.select(F.col("source").alias("of"), "chance", *columns)
    place = F.when(F.col("chance") > 0, pareto_place(F.col("draw"), F.col("chance"), F.col("size")))
    return (measured.join(broadcast_if_small(own), F.col("source").eqNullSafe(F.col("of"))).withColumn("place", place).drop("of", "chance"))


def source_plan(measured: DataFrame) -> DataFrame:
    """For each source its size and target, the ``copies`` that every document gets
    for certain, and ``limit``: documents up to that place get one more.

    ``measured`` has source, size and draw. Sizes are summed up within narrow
    ranges of the place first, so no task holds a whole source.
    """
    targets = source_targets(measured.groupBy("source").agg(F.sum("size").alias("source_size")))
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = materialize(targets.withColumn("copies", F.floor(ratio + 1e-12)).withColumn("chance", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
                       .withColumn("rest", F.col("chance") * F.col("source_size")))
    placed = _planned(measured, plan, "rest").where("place is not null").withColumn("range", F.floor(F.col("place") * _BUCKETS))
    per_range = placed.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    inner = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut = (per_range.withColumn("ahead", F.coalesce(F.sum("words").over(inner), F.lit(0)))
           .where("ahead < rest and rest <= ahead + words").select(F.col("source").alias("of"), F.col("range").alias("at"), "ahead"))
    near = placed.join(broadcast_if_small(cut), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    run = F.sum("size").over(Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    limits = (near.withColumn("inside", F.when(F.col("ahead") + run - F.col("size") / 2 <= F.col("rest"), F.col("place")))
              .groupBy("of").agg(F.coalesce(F.max("inside"), F.first("range") / _BUCKETS - 1e-12).alias("limit")))
    return (plan.join(limits, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies", "chance", F.coalesce("limit", F.lit(-1.0)).alias("limit")))


def with_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """``measured`` with ``source_size``, ``target`` and ``copies``, how often the mix
    takes the document."""
    planned = _planned(measured, plan.withColumnRenamed("copies", "certain"), "source_size", "target", "certain", "limit")
    more = F.when(F.col("place") <= F.col("limit"), 1).otherwise(0)
    return planned.withColumn("copies", (F.col("certain") + more).cast("long")).drop("certain", "limit", "place", "draw")


def mix(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every row of ``docs``.

    A null text has no words. Rows alike in id, source and size share one
    draw, so they are taken together. Without documents the result is empty.
    """
    measured = materialize(sized(docs, "doc_id"))
    return (with_copies(measured, source_plan(measured))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` with their columns, each as often as taken.

    Null texts have no words and are kept or left like other empty ones; repeated
    rows are taken together, and an empty table gives an empty mix."""
    measured = materialize(sized(docs, "doc_id"))
    row = docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (with_copies(sized(row, "row", "doc_id"), source_plan(measured)).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
