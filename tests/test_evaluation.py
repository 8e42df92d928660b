"""Metrics and losses per group on small built validation rows."""

import pytest
from pyspark.sql import functions as F

from canopy.operators import evaluation as E


def _logits_for(pred):
    z = [0.0] * 5
    z[pred] = 3.0
    return z


def test_accuracy_and_macro_f1(spark):
    labels = [0, 0, 0, 0, 1, 1, 2]
    preds = [0, 0, 0, 1, 1, 3, 0]
    rows = [("r", 0, 0, f"i{i}", _logits_for(p), y) for i, (y, p) in enumerate(zip(labels, preds))]
    rows.append(("r", 0, 0, "bad", None, 1))
    rows.append(("r", 0, 0, "nan", [float("nan")] * 5, 1))
    df = spark.createDataFrame(rows, "run_id string, fold int, epoch int, image_id string, "
                                     "logits array<double>, label int")
    cells = E.plain_cells(E.score_rows(df))
    table = E.metrics_table(cells, batched=False).first()
    assert table.n_rows == 7 and table.n_skipped == 2
    assert table.accuracy == pytest.approx(4 / 7)
    assert table.macro_f1 == pytest.approx(0.3125)
    per = {r.class_id: r for r in E.class_f1(E.confusion(cells)).collect()}
    assert sorted(per) == [0, 1, 2, 3]
    assert per[3].precision == 0.0 and per[3].recall is None


def test_mean_of_batch_means(spark):
    # Rows whose cross-entropy is 1, 2, 3, 4 and 10, in the seeded image order.
    import hashlib
    import math
    ids = sorted([f"img{i}" for i in range(5)],
                 key=lambda s: (hashlib.md5(f"42:{s}".encode()).hexdigest(), s))
    losses = [1.0, 2.0, 3.0, 4.0, 10.0]
    rows = []
    for img, loss in zip(ids, losses):
        # z = [a, 0, 0, 0, 0] with label 1 has CE = ln(e^a + 4); solve for a.
        a = math.log(math.exp(loss) - 4.0) if loss > math.log(5) else None
        z = [a, 0.0, 0.0, 0.0, 0.0] if a is not None else None
        rows.append(("r", 0, 0, img, z, 1))
    df = spark.createDataFrame(rows, "run_id string, fold int, epoch int, image_id string, "
                                     "logits array<double>, label int")
    df = df.where(F.col("logits").isNotNull())
    cells = E.batch_cells(E.score_rows(df), batch_size=2)
    got = E.batch_losses(cells).first()
    kept = [x for x in losses if x > math.log(5)]
    assert got.row_mean_loss == pytest.approx(sum(kept) / len(kept))
    means = [sum(kept[i:i + 2]) / len(kept[i:i + 2]) for i in range(0, len(kept), 2)]
    assert got.batch_mean_loss == pytest.approx(sum(means) / len(means))


def test_batch_mean_example_values(spark):
    """Losses 1, 2, 3, 4, 10 in batches of two: mean of batch means 5, row mean 4."""
    rows = [("r", 0, 0, b, n, s) for b, n, s in [(0, 2, 3.0), (1, 2, 7.0), (2, 1, 10.0)]]
    cells = spark.createDataFrame(rows, "run_id string, fold int, epoch int, batch_id long, "
                                        "n long, loss_sum double").withColumn("ok", F.lit(True))
    got = E.batch_losses(cells).first()
    assert got.batch_mean_loss == pytest.approx(5.0)
    assert got.row_mean_loss == pytest.approx(4.0)


def test_custom_loss_function(spark):
    rows = [("r", 0, 0, "a", [2.0, 1.0, 0.0, -1.0, -2.0], 0)]
    df = spark.createDataFrame(rows, "run_id string, fold int, epoch int, image_id string, "
                                     "logits array<double>, label int")

    def margin(z, y):
        return F.array_max(z) - F.get(z, y)

    got = E.score_rows(df, first=margin).first()
    assert got.loss == 0.0 and got.loss_name == "margin"
