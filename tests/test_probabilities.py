"""Staged probability columns equal the inline expressions they replace."""

import pytest
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions import losses as L
from canopy.operators import probabilities as Pr
from canopy.plans import validation as V

ROWS = [([2.0, 1.0, 0.0, -1.0, -2.0],), ([1000.0, 0.0, 0.0, 0.0, -1000.0],), ([0.0] * 5,),
        ([1.0, 3.0, 3.0, 0.0, -1.0],), (None,)]


@pytest.mark.parametrize("t", [0.5, 1.0, 1.2, 2.0])
def test_staged_tempered_softmax(spark, t):
    df = spark.createDataFrame(ROWS, "z array<double>")
    got = Pr.with_tempered_softmax(df, "z", "p", t).select(
        "p", A.tempered_softmax("z", t).alias("q")).collect()
    for r in got:
        assert (r.p is None) == (r.q is None)
        if r.p is not None:
            assert r.p == pytest.approx(r.q, abs=1e-12)


def test_bi_tempered_jobs_match_inline(spark, small):
    got = V.bi_tempered_loss(spark, small, t1=0.8, t2=1.2).collect()
    rows = V.attach_labels(spark, small).withColumn(
        "inline", F.when(A.usable("logits", 5),
                         L.bi_tempered("logits", L.one_hot("label", 5), 0.8, 1.2)))
    want = {(r.run_id, r.fold, r.epoch, r.image_id): r.inline for r in rows.collect()}
    assert len(got) == len(want)
    for r in got:
        w = want[(r.run_id, r.fold, r.epoch, r.image_id)]
        assert (r.loss is None) == (w is None)
        if w is not None:
            assert r.loss == pytest.approx(w, abs=1e-12)
    binary = V.bi_tempered_binary_loss(spark, small, t1=0.8, t2=1.2).collect()
    assert len(binary) == len(got)
    sig = {(r.run_id, r.image_id, r.epoch, r.fold): r.p for r in V.tempered_sigmoid(spark, small)
           .collect()}
    assert all(p is None or 0.0 <= p <= 1.0 for p in sig.values())
