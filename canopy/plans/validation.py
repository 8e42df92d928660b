"""Jobs over validation logits: labels, predictions, probabilities, losses
and the metrics a training loop logs per run, fold and epoch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions import losses as L
from canopy.operators import ensemble as X
from canopy.operators import evaluation as E
from canopy.operators import probabilities as Pr
from canopy.operators.manifests import image_labels, valid_rows
from canopy.session import materialize, new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load

KEY = list(E.LOGIT_KEY)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.attach_labels(load(spark, data_dir, "val_logits"),
                           load(spark, data_dir, "train_manifest"))


def _distinct_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.distinct_copies(load(spark, data_dir, "val_logits"))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct validation logit row paired with its image's label."""
    return _labelled(spark, data_dir)


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of the largest logit (first wins ties) and the largest logit."""
    ok = A.usable("logits")
    return _distinct_logits(spark, data_dir).select(
        *KEY, F.when(ok, A.argmax("logits")).alias("prediction"),
        F.when(ok, F.array_max("logits")).alias("max_logit"))


def softmax_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary softmax of every distinct logit row, shifted by its maximum."""
    rows = _distinct_logits(spark, data_dir).withColumn("_z", F.when(A.usable("logits"), F.col("logits")))
    return Pr.with_softmax(rows, "_z", "p").select(*KEY, "p")


def tempered_softmax(spark: SparkSession, data_dir: str, t: float = 1.2,
                     num_iters: int = 5) -> DataFrame:
    """Tempered softmax at temperature ``t`` with ``num_iters`` normaliser steps."""
    rows = _distinct_logits(spark, data_dir).withColumn("_ok", A.usable("logits"))
    staged = Pr.with_tempered_softmax(
        rows.withColumn("_z", F.when(F.col("_ok"), F.col("logits"))), "_z", "p", t, num_iters)
    return staged.select(*KEY, "p")


def tempered_sigmoid(spark: SparkSession, data_dir: str, t: float = 1.2,
                     num_iters: int = 5) -> DataFrame:
    """Tempered sigmoid of class 0 against the rest, from the first logit."""
    x = F.get(F.col("logits"), 0)
    rows = _distinct_logits(spark, data_dir).select(*KEY, x.alias("x"))
    pair = F.when(A.is_finite(F.col("x")), F.array(F.col("x"), F.lit(0.0)))
    staged = Pr.with_tempered_softmax(rows.withColumn("_z", pair), "_z", "_p", t, num_iters)
    return staged.select(*KEY, "x", F.get(F.col("_p"), 0).alias("p"))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with ``_z`` (usable logits, else null) and its log-sum-exp."""
    rows = _labelled(spark, data_dir).withColumn(
        "_z", F.when(A.usable("logits", E.N_CLASSES), F.col("logits")))
    return Pr.with_lse(rows, "_z")


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """``logsumexp(z) - z[label]`` per labelled row."""
    rows = _staged(spark, data_dir)
    return rows.select(*KEY, "label", L.cross_entropy("_z", "label", "_lse").alias("loss"))


def label_smoothing_loss(spark: SparkSession, data_dir: str, eps: float = 0.4) -> DataFrame:
    """Cross-entropy against a target with ``1 - eps`` on the label and
    ``eps / (C - 1)`` on every other class."""
    rows = _staged(spark, data_dir)
    return rows.select(*KEY, "label", L.label_smoothing("_z", "label", eps, E.N_CLASSES, "_lse")
                       .alias("loss"))


def symmetric_cross_entropy_loss(spark: SparkSession, data_dir: str, alpha: float = 1.0,
                                 beta: float = 1.0) -> DataFrame:
    """Forward cross-entropy plus the clamped reverse term."""
    rows = Pr.with_softmax(_staged(spark, data_dir), "_z", "_p")
    return rows.select(*KEY, "label", L.symmetric_cross_entropy(
        "_z", "label", alpha, beta, lse="_lse", p="_p").alias("loss"))


def bi_tempered_loss(spark: SparkSession, data_dir: str, t1: float = 0.2, t2: float = 1.0,
                     eps: float = 0.0, num_iters: int = 5) -> DataFrame:
    """Bi-tempered logistic loss against the one-hot label."""
    L.check_temperatures(t1, t2)
    rows = _labelled(spark, data_dir).withColumn(
        "_z", F.when(A.usable("logits", E.N_CLASSES), F.col("logits")))
    staged = Pr.with_tempered_softmax(rows, "_z", "_p", t2, num_iters)
    loss = L.bi_tempered("_z", L.one_hot("label", E.N_CLASSES), t1, t2, eps, num_iters,
                         n_classes=E.N_CLASSES, p="_p")
    return staged.select(*KEY, "label", F.when(F.col("_z").isNotNull(), loss).alias("loss"))


def bi_tempered_binary_loss(spark: SparkSession, data_dir: str, t1: float = 0.2,
                            t2: float = 1.0, eps: float = 0.0, num_iters: int = 5) -> DataFrame:
    """Bi-tempered binary loss of class 0 against the rest."""
    L.check_temperatures(t1, t2)
    x = F.get(F.col("logits"), 0)
    target = F.when(F.col("label") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    rows = _labelled(spark, data_dir).select(*KEY, x.alias("x"), target.alias("target"))
    pair = F.when(A.is_finite(F.col("x")), F.array(F.col("x"), F.lit(0.0)))
    staged = Pr.with_tempered_softmax(rows.withColumn("_z", pair), "_z", "_p", t2, num_iters)
    q = F.array(F.col("target"), F.lit(1.0) - F.col("target"))
    loss = L.bi_tempered("_z", q, t1, t2, eps, num_iters, n_classes=2, p="_p")
    return staged.select(*KEY, "x", "target", F.when(F.col("_z").isNotNull(), loss).alias("loss"))


def scheduled_loss(spark: SparkSession, data_dir: str, first: str = "CE",
                   second: str = "Label", threshold: int = 5, eps: float = 0.4) -> DataFrame:
    """Per-row loss under a two-loss schedule: ``first`` before ``threshold``."""
    scored = E.score_rows(_labelled(spark, data_dir), first, second, threshold, eps)
    return scored.select(*KEY, "label", "loss_name", "loss")


def _cells(spark: SparkSession, data_dir: str, second: str | None = "Label",
           batch_size: int = 32) -> DataFrame:
    scored = E.score_rows(_labelled(spark, data_dir), "CE", second, 5, 0.4)
    return materialize(E.batch_cells(scored, batch_size))


def _plain_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(E.plain_cells(E.score_rows(_labelled(spark, data_dir))))


def validation_metrics_table(spark: SparkSession, data_dir: str,
                             batch_size: int = 32) -> DataFrame:
    """Loss (mean of batch means, CE before epoch 5 and label smoothing at
    0.4 after), accuracy and macro-F1 per run, fold and epoch."""
    return E.metrics_table(_cells(spark, data_dir, "Label", batch_size)).select(
        "run_id", "fold", "epoch", "n_rows", "n_skipped", "loss_name", "val_loss",
        "accuracy", "macro_f1")


def validation_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the metrics table, write it partitioned by run_id, and return
    the written table."""
    out_dir = out_dir or new_work_dir(spark, "validation_metrics")
    return sinks.write_new(validation_metrics_table(spark, data_dir),
                           os.path.join(out_dir, "metrics"), ["run_id"])


def epoch_loss(spark: SparkSession, data_dir: str, batch_size: int = 32) -> DataFrame:
    """Cross-entropy per group as the mean of batch means, the row mean and the sum."""
    cells = _cells(spark, data_dir, None, batch_size)
    counts = E.group_counts(cells).select(*E.GROUP, "n_rows")
    losses = E.batch_losses(cells)
    return counts.join(losses, list(E.GROUP), "left").select(
        *E.GROUP, "n_rows", F.coalesce("n_batches", F.lit(0)).alias("n_batches"),
        "batch_mean_loss", "row_mean_loss",
        F.when(F.col("n_rows") > 0, F.col("loss_sum")).alias("loss_sum"))


def accuracy_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of usable validation rows whose prediction equals the label."""
    counts = E.group_counts(_plain_cells(spark, data_dir))
    return counts.select(*E.GROUP, "n_rows", "n_correct",
                         F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
                         .alias("accuracy"))


def macro_f1_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of per-class F1 over the classes in labels or predictions."""
    table = E.metrics_table(_plain_cells(spark, data_dir), batched=False)
    return table.select(*E.GROUP, "n_rows", "n_classes", "macro_f1")


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, predicted count, true positives, precision, recall and F1 per class."""
    return E.class_f1(E.confusion(_plain_cells(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows per (label, prediction) pair that occurs, per group."""
    conf = E.confusion(_plain_cells(spark, data_dir))
    return conf.select(*E.GROUP, "label", F.col("prediction").alias("prediction"), "n_rows")


def concat_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold table: every row of each (run, fold)'s last epoch, repeats kept."""
    return E.last_epoch_rows(load(spark, data_dir, "val_logits")).select(
        "run_id", "fold", "epoch", "image_id", "logits")


def oof_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 per run over all of its out-of-fold rows at once."""
    oof = E.last_epoch_rows(load(spark, data_dir, "val_logits"))
    labelled = E.attach_labels(oof, load(spark, data_dir, "train_manifest"))
    scored = E.score_rows(labelled)
    groups = ["run_id"]
    cells = materialize(E.plain_cells(scored, groups))
    table = E.metrics_table(cells, groups, batched=False)
    folds = labelled.groupBy("run_id").agg(F.countDistinct("fold").cast("int").alias("n_folds"))
    return table.join(folds, "run_id").select("run_id", "n_rows", "n_skipped", "n_folds",
                                              "accuracy", "macro_f1")


def _held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = image_labels(valid_rows(load(spark, data_dir, "train_manifest")))
    return X.held_out_scores(load(spark, data_dir, "member_val_logits"), labels)


def member_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 of each ensemble member and fold on the labelled
    images that the fold held out."""
    key = ["model_id", "fold"]
    scored = materialize(_held_out_scores(spark, data_dir)
                         .select(*key, "label", F.when(F.col("n_views") > 0, A.argmax("scores")).alias("prediction")))
    skipped = scored.groupBy(*key).agg(F.count_if(F.col("prediction").isNull()).alias("n_skipped"))
    metrics = E.accuracy_and_f1(scored.where(F.col("prediction").isNotNull()), key)
    return skipped.join(metrics, key, "left").select(
        *key, F.coalesce("n_images", F.lit(0)).alias("n_images"), "n_skipped", "accuracy", "macro_f1")


def ensemble_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro-F1 of the average of every set of ensemble members,
    over the labelled images that all members scored."""
    members = load(spark, data_dir, "member_val_logits").select("model_id").distinct()
    models = sorted((r[0] for r in members.collect()), key=str.encode)
    sets = [[m for i, m in enumerate(models) if chosen >> i & 1] for chosen in range(1, 2 ** len(models))]
    table = spark.createDataFrame([("+".join(s), len(s)) for s in sets], "members string, n_models int")
    usable = _held_out_scores(spark, data_dir).where(F.col("n_views") > 0)
    metrics = E.accuracy_and_f1(X.subset_predictions(usable, models), ["members"])
    return table.join(metrics, "members", "left").select(
        "members", "n_models", F.coalesce("n_images", F.lit(0)).alias("n_images"), "accuracy", "macro_f1")
