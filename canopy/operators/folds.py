"""Seeded shuffle, stratified folds, train/validation splits and batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.arrays import shuffle_key
from canopy.operators.ordering import rank_by_hex_key, rank_by_sort, running_totals, top_rows
from canopy.session import materialize


def seeded_shuffle(rows: DataFrame, seed: int = 42, id_col: str = "row_no") -> DataFrame:
    """Add ``shuffle_key`` (hex MD5 of ``'<seed>:<id>'``) and ``position``,
    the 0-based rank by ``(shuffle_key, id)``. Independent of partitioning
    and input order."""
    keyed = rows.withColumn("shuffle_key", shuffle_key(seed, id_col))
    return rank_by_hex_key(keyed, "shuffle_key", id_col, out="position")


def fold_bounds(class_stats: list[tuple[int, int, object]], k: int) -> dict[int, list[int]]:
    """Cumulative fold ends per class for the stratified rule.

    ``class_stats`` holds ``(label, n_rows, first_seen)``. Classes are taken
    in order of first appearance; class c with n rows after o earlier rows
    gives fold f ``floor((o+n-1-f)/K) - floor((o-1-f)/K)`` rows, filled in
    fold order. Python's ``//`` rounds toward minus infinity, as required.
    """
    if k < 2:
        raise ValueError("need at least two folds")
    if not class_stats:
        raise ValueError("no labelled rows to fold")
    if all(n < k for _, n, _ in class_stats):
        raise ValueError(f"every class has fewer than {k} rows; cannot make {k} folds")
    bounds = {}
    offset = 0
    for label, n, _ in sorted(class_stats, key=lambda s: s[2]):
        ends, total = [], 0
        for f in range(k):
            total += (offset + n - 1 - f) // k - (offset - 1 - f) // k
            ends.append(total)
        bounds[label] = ends
        offset += n
    return bounds


def stratified_folds(rows: DataFrame, order_col: str, k: int = 5,
                     label_col: str = "label") -> DataFrame:
    """Add ``fold``: class-balanced folds following ``order_col``.

    Per-class statistics are one row per class, so the fold bounds are
    computed on the driver and broadcast; the rank of each row within its
    class uses ordered buckets, so a dominant class is not one task.
    """
    stats = rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"),
                                        F.min(order_col).alias("first")).collect()
    bounds = fold_bounds([(r[label_col], r["n"], r["first"]) for r in stats], k)
    table = rows.sparkSession.createDataFrame(
        [(label, ends) for label, ends in bounds.items()],
        f"{label_col} {rows.schema[label_col].dataType.simpleString()}, _ends array<bigint>")
    ranked = rank_by_sort(rows, [order_col], groups=[label_col], out="_class_rank")
    return (ranked.join(F.broadcast(table), label_col)
            .withColumn("fold", F.size(F.filter("_ends", lambda e: e <= F.col("_class_rank")))
                        .cast("int"))
            .drop("_ends", "_class_rank"))


def assign_cv_folds(valid: DataFrame, seed: int = 42, k: int = 5) -> DataFrame:
    """Seeded shuffle, then stratified folds over the shuffled order."""
    shuffled = seeded_shuffle(valid, seed)
    return stratified_folds(shuffled, "position", k) \
        .select("row_no", "image_id", "image_path", "label", "position", "fold")


def deal_groups(patterns: list[tuple[tuple[int, ...], int]], k: int) -> dict[tuple[int, ...], list[int]]:
    """How many groups of each pattern every fold gets.

    A pattern is the number of lines of each label in a group. Groups of several
    labels are dealt in turn. Those of one label follow, the largest first, each to
    a fold that has the fewest lines of the label: so folds differ by one group's
    lines at most, or by what the mixed groups left uneven.
    """
    load = np.zeros((k, len(patterns[0][0]) if patterns else 0), np.int64)
    dealt, turn = {}, 0
    mixed = [p for p in patterns if np.count_nonzero(p[0]) > 1]
    single = [p for p in patterns if np.count_nonzero(p[0]) == 1]
    for pattern, n in sorted(mixed):
        counts = np.array([n // k + ((f - turn) % k < n % k) for f in range(k)])
        turn += n
        load += counts[:, None] * np.array(pattern)
        dealt[pattern] = counts
    for pattern, n in sorted(single, key=lambda p: (-max(p[0]), p[0])):
        label, size = int(np.argmax(pattern)), max(pattern)
        lines = load[:, label]
        # The highest level up to which the groups can fill all folds; then one more for the lowest folds.
        low, high = int(lines.min()), int(lines.max()) + size * (n + 1)
        while high - low > 1:
            level = (low + high) // 2
            low, high = (level, high) if np.maximum((level - lines) // size, 0).sum() <= n else (low, level)
        counts = np.maximum((low - lines) // size, 0)
        while counts.sum() < n:
            counts[np.argmin(lines + counts * size)] += 1
        load[:, label] += counts * size
        dealt[pattern] = counts
    return {pattern: np.cumsum(counts).tolist() for pattern, counts in dealt.items()}


def grouped_folds(lines: DataFrame, key: str, k: int = 5, seed: int = 42, n_classes: int = 5) -> DataFrame:
    """Add ``group_id`` (lowest row_no of the lines with one ``key``) and ``fold``,
    the same for a whole group, with the labels balanced over the folds.

    The driver sees how many groups there are of each make-up, not the groups."""
    counts = F.array(*[F.count_if(F.col("label") == c) for c in range(n_classes)])
    groups = materialize(lines.groupBy(key).agg(F.min("row_no").alias("group_id"), counts.alias("_pattern")))
    patterns = [(tuple(r[0]), r[1]) for r in groups.groupBy("_pattern").agg(F.count("*")).collect()]
    table = lines.sparkSession.createDataFrame([(list(p), ends) for p, ends in deal_groups(patterns, k).items()],
                                               "_pattern array<bigint>, _ends array<bigint>")
    keyed = groups.withColumn("_key", shuffle_key(seed, "group_id"))
    ranked = rank_by_hex_key(keyed, "_key", "group_id", groups=["_pattern"], out="_rank")
    fold = F.size(F.filter("_ends", lambda e: e <= F.col("_rank"))).cast("int")
    return lines.join(ranked.join(table, "_pattern").select(key, "group_id", fold.alias("fold")), key)


def fold_split(folds: DataFrame, k: int = 5) -> DataFrame:
    """Every row once per fold k: 'valid' when its fold is k, else 'train'."""
    return (folds.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
            .withColumn("split", F.when(F.col("fold") == F.col("k"), F.lit("valid"))
                        .otherwise(F.lit("train"))))


def split_sizes(folds: DataFrame, k: int = 5) -> DataFrame:
    """Training and validation row counts per fold, from one count per fold."""
    per_fold = folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n"))
    grid = folds.sparkSession.range(k).select(F.col("id").cast("int").alias("k"))
    # K rows: one per fold, so a window over all of them is small.
    valid = F.coalesce(F.col("n"), F.lit(0))
    sized = (grid.join(F.broadcast(per_fold), grid.k == per_fold.fold, "left")
             .select("k", valid.alias("valid"),
                     (F.sum(valid).over(Window.partitionBy()) - valid).alias("train")))
    return sized.select("k", F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows")),
        F.struct(F.lit("valid").alias("split"), F.col("valid").alias("n_rows")))).alias("s")) \
        .select("k", "s.split", F.col("s.n_rows").cast("long").alias("n_rows"))


def fold_class_counts(folds: DataFrame) -> DataFrame:
    """Rows per fold and label, to show the folds are class-balanced."""
    return folds.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n_rows"))


def assign_batches(folds: DataFrame, k: int = 5, train_batch: int = 12, valid_batch: int = 32,
                   only: tuple[int, str] | None = None) -> DataFrame:
    """Consecutive fixed-size batches per fold and split, in position order.

    ``rank`` is the 0-based rank by position within (k, split) and
    ``batch_id = floor(rank / batch size)``; the last batch may be short.
    ``only`` names one (k, split) to return instead of all.

    Rows are sorted once for all folds: a row's rank among the training rows of
    fold k is its place among all rows less the rows of fold k before it.
    """
    ks = [only[0]] if only else range(k)
    in_fold = {f: F.when(F.col("fold") == f, 1).otherwise(0) for f in ks}
    rows = folds.select("row_no", "position", "fold", F.lit(1).alias("_all"), *[n.alias(f"_in{f}") for f, n in in_fold.items()])
    counted = running_totals(rows, ["position"], [], ["_all", *[f"_in{f}" for f in ks]])

    def place(f: int):
        held_out, so_far = F.coalesce(F.col("fold") == f, F.lit(False)), F.col(f"_in{f}")
        return F.struct(F.lit(f).alias("k"), F.when(held_out, "valid").otherwise("train").alias("split"),
                        (F.when(held_out, so_far).otherwise(F.col("_all") - so_far) - 1).alias("rank"))

    placed = counted.select("row_no", F.explode(F.array(*[place(f) for f in ks])).alias("_at")).select("row_no", "_at.*")
    if only:
        placed = placed.where(F.col("split") == only[1])
    size = F.when(F.col("split") == "valid", F.lit(valid_batch)).otherwise(F.lit(train_batch))
    return placed.select("k", "row_no", "split", "rank", F.floor(F.col("rank") / size).cast("long").alias("batch_id"))


def head_per_split(folds: DataFrame, test: DataFrame, k: int = 0, n_train: int = 100,
                   n_valid: int = 100, n_test: int = 500) -> DataFrame:
    """The first rows of each split, for a quick smoke run."""
    train = top_rows(folds.where(F.col("fold") != k), [F.col("position")], n_train) \
        .select(F.lit("train").alias("split"), F.col("position").alias("_o"),
                F.col("row_no").alias("id"))
    valid = top_rows(folds.where(F.col("fold") == k), [F.col("position")], n_valid) \
        .select(F.lit("valid").alias("split"), F.col("position").alias("_o"),
                F.col("row_no").alias("id"))
    tst = top_rows(test, [F.col("row_no")], n_test) \
        .select(F.lit("test").alias("split"), F.col("row_no").alias("_o"),
                F.col("row_no").alias("id"))
    # At most n_train + n_valid + n_test rows remain, so this window is small.
    w = Window.partitionBy("split").orderBy("_o")
    return train.unionByName(valid).unionByName(tst) \
        .select("split", (F.row_number().over(w) - 1).cast("long").alias("rank"), "id")
