"""Current member rows, view/fold/model averaging, names, top-n and submissions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from canopy.operators import ensemble as X
from canopy.sources import sinks

SCHEMA = ("row_no long, model_id string, fold int, view int, logits array<double>, "
          "scored_at timestamp")


def _t(h):
    return dt.datetime(2026, 7, 1, h)


def test_latest_wins_whatever_the_order(spark):
    rows = [(1, "m", 0, 0, [1.0, 2.0], _t(5)), (1, "m", 0, 0, [9.0, 9.0], _t(3)),
            (1, "m", 0, 0, [1.0, 2.0], _t(5)), (2, "m", 0, 0, None, _t(1))]
    for order in (rows, rows[::-1]):
        got = {r.row_no: r for r in X.current_member_rows(spark.createDataFrame(order, SCHEMA))
               .collect()}
        assert got[1].logits == [1.0, 2.0] and got[1].n_copies == 3
        assert got[2].scores is None


def _logit(p):
    import math
    return math.log(p / (1 - p))


def test_views_then_folds_then_models(spark):
    rows = [(1, "a", 0, 0, [_logit(0.9), _logit(0.1)], _t(1)),
            (1, "a", 0, 1, [_logit(0.7), _logit(0.3)], _t(1)),
            (1, "b", 0, 0, [_logit(0.1), _logit(0.9)], _t(1))]
    current = X.current_member_rows(spark.createDataFrame(rows, SCHEMA))
    lines = spark.createDataFrame([(1,), (2,)], "row_no long")
    got = {r.row_no: r for r in X.ensemble_average(current, lines, width=2).collect()}
    assert got[1].scores == pytest.approx([0.45, 0.55]) and got[1].class_id == 1
    assert got[1].n_models == 2
    assert got[2].n_models == 0 and got[2].scores is None and got[2].class_id is None


def test_flag_top_n(spark):
    rows = [(1, [0.2]), (2, [0.9]), (3, [0.5]), (4, [0.5]), (5, [float("nan")]), (6, None)]
    df = spark.createDataFrame(rows, "row_no long, scores array<double>")
    for n, expected in ((2, [0, 1, 1, 0, 0, 0]), (0, [0] * 6), (10, [1] * 6)):
        got = [r.flag for r in X.flag_top_n(df, n).orderBy("row_no").collect()]
        assert got == expected
    many = spark.range(150_000).selectExpr("id as row_no", "array(cast(id % 1000 as double)) as scores")
    flagged = X.flag_top_n(many, 120_000).where("flag = 1")
    assert flagged.count() == 120_000 and flagged.agg({"score": "min"}).first()[0] == 200.0


def test_more_classes_than_expected_are_an_error(spark):
    rows = [(1, "a", 0, 0, [0.0] * 6, _t(1))]
    with pytest.raises(Exception, match="more than 5 values"):
        X.average_views(X.current_member_rows(spark.createDataFrame(rows, SCHEMA))).collect()


def test_names_unknown_is_null(spark):
    names = spark.createDataFrame([(0, "a"), (1, "b")], "class_id int, class_name string")
    df = spark.createDataFrame([(1, 1), (2, 7), (3, None)], "row_no long, class_id int")
    got = {r.row_no: r.class_name for r in X.name_classes(df, names).collect()}
    assert got == {1: "b", 2: None, 3: None}


def test_submission_refuses_null_names(spark, tmp_path):
    df = spark.createDataFrame([(0, "a"), (1, None), (2, "b")], "position long, name string")
    with pytest.raises(sinks.NullLinesError) as err:
        sinks.write_lines(df, "name", "position", str(tmp_path / "s"))
    assert err.value.positions == [1]
    ok = spark.createDataFrame([(i, f"n{9 - i}") for i in range(10)], "position long, name string")
    sinks.write_lines(ok.repartition(4), "name", "position", str(tmp_path / "t"))
    files = [f for f in os.listdir(tmp_path / "t") if f.startswith("part-")]
    assert len(files) == 1
    lines = open(tmp_path / "t" / files[0]).read().splitlines()
    assert lines == [f"n{9 - i}" for i in range(10)]


def test_append_newer_is_idempotent(spark, tmp_path):
    rows = [(1, "m", 0, 0, [1.0], _t(2)), (2, "m", 0, 0, [2.0], _t(2))]
    path = str(tmp_path / "scores")
    cols = ("row_no", "model_id", "fold", "view", "scored_at", "logits")
    first = spark.createDataFrame(rows, SCHEMA)
    sinks.append_newer(first, path, X.MEMBER_KEY, "scored_at", cols, ["model_id"])
    later = spark.createDataFrame([(1, "m", 0, 0, [5.0], _t(9)), (2, "m", 0, 0, [0.0], _t(1))],
                                  SCHEMA)
    out = sinks.append_newer(later, path, X.MEMBER_KEY, "scored_at", cols, ["model_id"])
    again = sinks.append_newer(later, path, X.MEMBER_KEY, "scored_at", cols, ["model_id"])
    got = {r.row_no: r.logits for r in again.collect()}
    assert got == {1: [5.0], 2: [2.0]}
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    assert again.where(F.col("row_no") == 1).count() == 1
    stored = spark.read.parquet(path)
    assert stored.count() == 3


def test_compact_keeps_latest_rows(spark, tmp_path):
    path = str(tmp_path / "scores")
    cols = ("row_no", "model_id", "fold", "view", "scored_at", "logits")
    for hour, value in ((2, 1.0), (5, 2.0), (3, 9.0)):
        batch = spark.createDataFrame([(1, "m", 0, 0, [value], _t(hour))], SCHEMA)
        sinks.append_newer(batch, path, X.MEMBER_KEY, "scored_at", cols, ["model_id"])
    stored = spark.read.parquet(path)
    assert stored.count() == 2
    schema = stored.select(*cols).schema
    out = sinks.compact(spark, path, str(tmp_path / "compact"), schema, X.MEMBER_KEY,
                        "scored_at", cols, ["model_id"])
    rows = out.collect()
    assert len(rows) == 1 and rows[0].logits == [2.0]
    assert spark.read.parquet(path).count() == 2
