"""Exact dense positions without a single-partition window.

A window ordered over a whole table runs in one task, and one partitioned by
a hot key (a class holding most rows, one long run) runs that key in one
task. Both helpers here split the ordering into many small, ordered buckets:
they count rows per bucket, turn the counts into running offsets over a
small table, and number rows within each bucket. The result equals
``row_number() - 1`` over the full order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.arrays import col
from canopy.session import materialize

# Rows aimed at per ordered bucket. Buckets of an MD5 key are its leading hex
# digits, equally filled since MD5 is uniform; the digit count is chosen so
# the largest group's buckets hold about this many rows.
ROWS_PER_BUCKET = 1_000_000
MAX_KEY_DIGITS = 8
# Bucket-offset tables up to this many rows are broadcast; larger ones join
# by shuffle.
MAX_BROADCAST_BUCKETS = 1 << 20


def _rank_in_buckets(df: DataFrame, bucket: Column, order: Sequence, groups: Sequence[str],
                     out: str, bounded_buckets: bool) -> DataFrame:
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if bounded_buckets and not groups:
        # One row per bucket, and the caller bounds the bucket count.
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, [*groups, "_bucket"])
    within = Window.partitionBy(*groups, "_bucket").orderBy(*[col(c) for c in order])
    return joined.withColumn(out, F.col("_offset") + F.row_number().over(within) - F.lit(1)) \
        .drop("_bucket", "_offset")


def key_digits(largest_group: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of bucket key so that ``largest_group`` rows spread into
    buckets of about ``rows_per_bucket``."""
    digits = 1
    while digits < MAX_KEY_DIGITS and largest_group > rows_per_bucket * 16 ** digits:
        digits += 1
    return digits


def group_key_digits(df: DataFrame, groups: Sequence[str] = ()) -> int:
    """Bucket digits for the largest group of ``df``; counting rows of the
    raw table gives an upper bound before any de-duplication or join."""
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")) if groups else \
        df.agg(F.count(F.lit(1)).alias("_n"))
    return key_digits(sizes.agg(F.max("_n")).first()[0] or 0)


def rank_by_hex_key(df: DataFrame, key: str, tie: str, groups: Sequence[str] = (),
                    out: str = "position", digits: int | None = None) -> DataFrame:
    """0-based rank by ``(key, tie)`` within ``groups``, where ``key`` is a
    lower-case hex digest (uniformly spread), such as a seeded MD5.

    Without ``digits``, one small aggregate finds the largest group and the
    bucket width follows from it."""
    if digits is None:
        digits = group_key_digits(df, groups)
    bucket = F.conv(F.substring(F.col(key), 1, digits), 16, 10).cast("bigint")
    return _rank_in_buckets(df, bucket, [key, tie], groups, out,
                            bounded_buckets=16 ** digits <= MAX_BROADCAST_BUCKETS)


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``: a bounded top-k, planned as
    TakeOrderedAndProject (each task keeps its own best ``n``)."""
    return df.orderBy(*order).limit(n)


def rank_by_sort(df: DataFrame, order: Sequence, groups: Sequence[str] = (),
                 out: str = "position") -> DataFrame:
    """0-based rank by any orderable columns ``order`` (unique together)
    within ``groups``.

    Rows are range-partitioned on ``groups`` and ``order`` by a sample of the
    data, so partitions are of like size whatever the values, and written to
    the checkpoint folder with their partition number. Counting and numbering
    both read that copy: a second range partitioning would draw other bounds.
    """
    keys = [col(c) for c in (*groups, *order)]
    ranged = materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    return _rank_in_buckets(ranged, F.col("_part"), order, groups, out, bounded_buckets=True).drop("_part")


def latest_per_key(rows: DataFrame, key: Sequence[str], order: str,
                   columns: Sequence[str]) -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` (ties broken by
    the remaining columns, in order). A max over a struct led by ``order`` is
    a partial aggregate, so a key with many rows is reduced inside each task
    before the shuffle."""
    rest = [c for c in columns if c not in key and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])
    return rows.groupBy(*key).agg(F.max(packed).alias("_w")) \
        .select(*key, *[F.col(f"_w.{c}").alias(c) for c in [order, *rest]]) \
        .select(*columns)


def greatest(df: DataFrame, value: str, n: int, bins: int = 1024) -> tuple[float | int | None, int]:
    """The ``n``-th greatest number in column ``value`` and how many are greater.

    Nulls don't count. With fewer than ``n`` numbers, None and their count. Each
    step counts the numbers in equal parts of the range that still can hold the
    answer, which spans them from least to greatest, so it gets smaller each time.
    """
    if n < 1:
        return None, 0
    v, above = F.col(value), 0
    low, high, count = df.agg(F.min(v), F.max(v), F.count(v)).first()
    if count < n:
        return None, count
    while low < high:
        place = F.least(F.floor((v - F.lit(low)) / (F.lit(high) - F.lit(low)) * bins), F.lit(bins - 1))
        parts = (df.where(v.between(low, high)).groupBy(place.alias("_part"))
                 .agg(F.count("*"), F.min(v), F.max(v)).collect())
        for _, size, least, most in sorted(parts, reverse=True):
            if above + size >= n:
                low, high = least, most
                break
            above += size
    return low, above


def running_totals(df: DataFrame, order: Sequence, groups: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows up to this one in
    ``order`` within ``groups``. Rows are range-partitioned, summed by partition,
    and added up within it, so no group is one task."""
    keys = [col(c) for c in (*groups, *order)]
    ranged = materialize(df.repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*groups, "_part").agg(*[F.sum(v).alias(v) for v in values])
    offsets = sums.select(*groups, "_part", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(*groups, "_part").orderBy(*[col(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    kept = [c for c in df.columns if c not in values]
    return ranged.join(offsets, [*groups, "_part"]).select(*kept, *[(F.sum(v).over(within) + F.col(f"_{v}")).alias(v) for v in values])
