"""Exact ranks, stratified folds, splits and batches on small built tables."""

import hashlib

import pytest
from pyspark.sql import functions as F

from canopy.operators import folds as Fo
from canopy.operators import ordering as O


def _md5(seed, v):
    return hashlib.md5(f"{seed}:{v}".encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_seeded_shuffle_matches_sorting(spark, parts):
    ids = [5, 1, 99, 7, 42, 13, 0, 1000, 77, 8, 64, 3]
    df = spark.createDataFrame([(i,) for i in ids], "row_no long").repartition(parts)
    got = {r.row_no: r.position for r in Fo.seeded_shuffle(df).collect()}
    order = sorted(ids, key=lambda i: (_md5(42, i), i))
    assert got == {i: p for p, i in enumerate(order)}


def test_rank_with_groups_and_gaps(spark):
    rows = [(g, v) for g in ("a", "b") for v in (3, 1000000, 7, 8, 2, 999, 10 ** 9)]
    rows += [("c", 5)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {(r.g, r.v): r.position for r in
           O.rank_by_sort(df, ["v"], groups=["g"]).collect()}
    for g in ("a", "b", "c"):
        vals = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in vals] == list(range(len(vals)))


def test_rank_by_sort_descending_with_nulls(spark):
    rows = [(1, 0.2), (2, 0.9), (3, None), (4, 0.5), (5, 0.5), (6, -1.0)]
    df = spark.createDataFrame(rows, "id long, s double")
    ranked = O.rank_by_sort(df, [F.col("s").desc_nulls_last(), F.col("id").asc()])
    got = [r.id for r in ranked.orderBy("position").collect()]
    assert got == [2, 4, 5, 1, 6, 3]


def test_stratified_folds_example(spark):
    labels = [1, 0, 1, 1, 0, 2, 1, 0, 2, 0, 2, 2]
    df = spark.createDataFrame(list(enumerate(labels)), "pos long, label int").repartition(3)
    got = [r.fold for r in Fo.stratified_folds(df, "pos", 3).orderBy("pos").collect()]
    assert got == [0, 0, 0, 1, 1, 0, 2, 1, 1, 2, 2, 2]


def test_fold_sizes_balanced(spark):
    import random
    rng = random.Random(3)
    labels = [rng.choice([0, 1, 1, 2, 3, 3, 3, 3]) for _ in range(503)]
    df = spark.createDataFrame(list(enumerate(labels)), "pos long, label int")
    folds = Fo.stratified_folds(df, "pos", 5).collect()
    by_fold = {}
    by_class = {}
    for r in folds:
        by_fold[r.fold] = by_fold.get(r.fold, 0) + 1
        by_class.setdefault(r.label, {}).setdefault(r.fold, 0)
        by_class[r.label][r.fold] += 1
    assert max(by_fold.values()) - min(by_fold.values()) <= 1
    for counts in by_class.values():
        assert max(counts.values()) - min(counts.get(f, 0) for f in range(5)) <= 1


def test_fold_rejections():
    with pytest.raises(ValueError):
        Fo.fold_bounds([(0, 10, 0)], 1)
    with pytest.raises(ValueError):
        Fo.fold_bounds([(0, 2, 0), (1, 3, 5)], 5)


def test_batches_and_splits(spark):
    rows = [(i, i, i % 3) for i in range(10)]
    df = spark.createDataFrame(rows, "row_no long, position long, fold int")
    b = Fo.assign_batches(df, k=3, train_batch=2, valid_batch=3).collect()
    valid0 = sorted((r.rank, r.batch_id) for r in b if r.k == 0 and r.split == "valid")
    assert valid0 == [(0, 0), (1, 0), (2, 0), (3, 1)]
    train0 = sorted((r.rank, r.batch_id) for r in b if r.k == 0 and r.split == "train")
    assert train0 == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2), (5, 2)]
    sizes = {(r.k, r.split): r.n_rows for r in Fo.split_sizes(df, 3).collect()}
    assert sizes == {(0, "train"): 6, (0, "valid"): 4, (1, "train"): 7, (1, "valid"): 3,
                     (2, "train"): 7, (2, "valid"): 3}
