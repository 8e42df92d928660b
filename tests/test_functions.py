"""Column expressions against values worked out from their formulas."""

import pytest
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions import losses as L
from canopy.functions import text as TX

ROWS = [([2.0, 1.0, 0.0, -1.0, -2.0], 0), ([0.0] * 5, 3), ([1.0, 3.0, 3.0, 0.0, -1.0], 2),
        ([1000.0, 0.0, 0.0, 0.0, -1000.0], 1)]
EXPECTED = {
    "m5": [0, 0, 1, 0],
    "l1": [0.451914, 1.609438, 0.790019, 1000.0],
    "l2": [1.451914, 1.609438, 1.690019, 1000.0],
    "l3": [3.800715, 8.977710, 5.820373, 1009.210343],
    "l4a": [0.118715, 0.502815, 0.302437, 1.25],
    "l4b": [0.405631, 1.146751, 0.643865, 4.975124],
    "l4c": [0.239580, 0.851131, 0.451284, 4.555436],
}


@pytest.fixture(scope="module")
def losses(spark):
    df = spark.createDataFrame(ROWS, "z array<double>, y int")
    return df.select(
        A.argmax("z").alias("m5"), L.cross_entropy("z", "y").alias("l1"),
        L.label_smoothing("z", "y", 0.4, 5).alias("l2"),
        L.symmetric_cross_entropy("z", "y").alias("l3"),
        L.bi_tempered("z", L.one_hot("y", 5), 0.2, 1.0).alias("l4a"),
        L.bi_tempered("z", L.one_hot("y", 5), 0.8, 1.2).alias("l4b"),
        L.bi_tempered("z", L.one_hot("y", 5), 0.8, 1.2, 0.1, n_classes=5).alias("l4c"),
    ).collect()


@pytest.mark.parametrize("name", list(EXPECTED))
def test_losses(losses, name):
    got = [r[name] for r in losses]
    assert got == pytest.approx(EXPECTED[name], abs=1e-6)


def test_label_smoothing_at_zero_is_cross_entropy(spark):
    df = spark.createDataFrame(ROWS, "z array<double>, y int")
    r = df.select((L.label_smoothing("z", "y", 0.0, 5) - L.cross_entropy("z", "y")).alias("d"))
    assert all(abs(x.d) < 1e-12 for x in r.collect())


def test_bi_tempered_at_one_is_cross_entropy(spark):
    df = spark.createDataFrame(ROWS, "z array<double>, y int")
    r = df.select((L.bi_tempered("z", L.one_hot("y", 5), 1.0, 1.0)
                   - L.cross_entropy("z", "y")).alias("d"))
    assert all(abs(x.d) < 1e-8 for x in r.collect())


def test_bi_tempered_rejects_log_of_zero():
    with pytest.raises(ValueError):
        L.bi_tempered("z", "q", 1.0, 0.5)


def test_probabilities(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0, -1.0, -2.0],)], "z array<double>")
    r = df.select(A.sigmoid_array("z").alias("m4"), A.softmax("z").alias("s"),
                  A.tempered_softmax("z", 1.2).alias("t12"),
                  A.tempered_softmax("z", 0.5).alias("t05")).first()
    assert r.m4 == pytest.approx([0.880797, 0.731059, 0.5, 0.268941, 0.119203], abs=1e-6)
    assert r.s == pytest.approx([0.636409, 0.234122, 0.086129, 0.031685, 0.011656], abs=1e-6)
    assert r.t12 == pytest.approx([0.540225, 0.239339, 0.118861, 0.064334, 0.037241], abs=1e-6)
    assert r.t05 == pytest.approx([0.833655, 0.170608, 0, 0, 0], abs=1e-6)
    assert sum(r.t05) == pytest.approx(1.004264, abs=1e-6)


def test_binary(spark):
    df = spark.createDataFrame([(1.5, 1.0), (1.5, 0.25)], "x double, t double")
    r = df.select(L.bi_tempered_binary("x", "t", 0.8, 1.2).alias("l5"),
                  A.tempered_sigmoid(F.col("x"), 1.0).alias("s1"),
                  A.tempered_sigmoid(F.col("x"), 1.2).alias("s12"),
                  A.tempered_sigmoid(F.col("x"), 0.5).alias("s05")).collect()
    assert [x.l5 for x in r] == pytest.approx([0.164822, 0.529583], abs=1e-6)
    assert r[0].s1 == pytest.approx(0.817574, abs=1e-6)
    assert r[0].s12 == pytest.approx(0.778173, abs=1e-6)
    assert r[0].s05 == pytest.approx(0.954759, abs=1e-6)


def test_sigmoid_does_not_overflow(spark):
    df = spark.createDataFrame([([1000.0, -1000.0],)], "z array<double>")
    r = df.select(A.sigmoid_array("z").alias("s")).first()
    assert r.s[0] == 1.0 and 0.0 <= r.s[1] < 1e-300


def test_argmax_guards(spark):
    rows = [([1.0, float("nan"), 0.5],), (None,), ([],), ([1.0, None],), ([3.0, 3.0, 1.0],)]
    df = spark.createDataFrame(rows, "z array<double>")
    got = [r.p for r in df.select(A.guarded_argmax("z").alias("p")).collect()]
    assert got == [None, None, None, None, 0]


def test_shuffle_key(spark):
    r = spark.range(1).select(A.shuffle_key(42, F.lit(7)).alias("k")).first()
    assert r.k == "54026e1faf1ad60b28b7a5579c853425"


def test_paths_and_labels(spark):
    rows = [("a/", "x.png"), ("a", "/x.png"), ("a", "x.png"), ("", "x.png"), ("a", ""),
            (None, "x"), ("a", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.p for r in df.select(TX.join_path("a", "b").alias("p")).collect()]
    assert got == ["a/x.png", "/x.png", "a/x.png", "x.png", "a/", None, None]
    cells = [" 2", "3.0", None, "", "3,0", "5", "-1", "unknown", "4 ", "0.0", "2.00"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(TX.parse_label("c").alias("v"), TX.label_problem("c").alias("w")).collect()
    assert [r.v for r in got] == [2, 3, None, None, None, None, None, None, 4, 0, None]
    assert [r.w for r in got][2:8] == ["missing", "missing", "bad_label", "bad_label",
                                       "bad_label", "bad_label"]
