"""Validation rows, per-row predictions and losses, and metrics per group.

Metric jobs reduce the row-level table once, to counts and loss sums per
(group, batch, label, prediction); every metric is then a roll-up of that
small table. All reductions are partial-then-final aggregates, so a run
that holds a large share of the rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.functions import losses as L
from canopy.operators.manifests import image_labels, valid_rows
from canopy.operators.ordering import rank_by_hex_key
from canopy.session import materialize

GROUP = ("run_id", "fold", "epoch")
LOGIT_KEY = ("run_id", "fold", "epoch", "image_id")
N_CLASSES = 5


def distinct_copies(df: DataFrame, key: Sequence[str] = LOGIT_KEY) -> DataFrame:
    """One row per key, for tables whose rows equal in ``key`` are copies."""
    return df.dropDuplicates(list(key))


def attach_labels(val_logits: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each distinct validation logit row with the label of its image.

    An image is labelled when all of its valid manifest lines agree; rows of
    other images are dropped (inner join). Logits are copied unchanged.
    """
    labels = image_labels(valid_rows(manifest))
    return distinct_copies(val_logits).join(labels, "image_id") \
        .select("run_id", "fold", "epoch", "image_id", "logits", "label")


def score_rows(labelled: DataFrame, first="CE", second=None,
               threshold: int = 5, eps: float = 0.4, n_classes: int = N_CLASSES) -> DataFrame:
    """Add ``ok`` (usable logits), ``loss_name``, ``prediction`` and ``loss``.

    The loss is ``first`` while ``epoch < threshold`` and ``second`` after it
    (``first`` throughout when ``second`` is None). Either may be a loss
    name or a function ``(logits, label) -> Column``. ``prediction`` and
    ``loss`` are null for rows that are not usable.
    """
    first_name = first if isinstance(first, str) else getattr(first, "__name__", "custom")
    second_name = second if second is None or isinstance(second, str) else \
        getattr(second, "__name__", "custom")
    def loss(name):
        return L.loss_by_name(name, "logits", "label", n_classes, eps, lse="_lse")

    chosen = loss(first) if second is None else \
        F.when(F.col("epoch") < threshold, loss(first)).otherwise(loss(second))
    return (labelled
            .withColumn("ok", A.usable("logits", n_classes))
            .withColumn("loss_name", L.scheduled("epoch", first_name, second_name, threshold))
            .withColumn("_m", F.when(F.col("ok"), F.array_max("logits")))
            .withColumn("_lse", F.when(F.col("ok"), A.logsumexp("logits", "_m")))
            .withColumn("prediction", F.when(F.col("ok"), A.argmax("logits")))
            .withColumn("loss", F.when(F.col("ok"), chosen))
            .drop("_m", "_lse"))


def batch_cells(scored: DataFrame, batch_size: int = 32, seed: int = 42,
                groups: Sequence[str] = GROUP) -> DataFrame:
    """Counts and loss sums per (group, ok, batch, label, prediction).

    Usable rows of each group are ordered by the seeded MD5 of image_id, then
    image_id, and cut into consecutive batches of ``batch_size``. Sizing,
    counting and ranking all read one written copy of the scored rows, which
    leaves out the logits.
    """
    narrow = materialize(scored.select(*groups, "ok", "image_id", "label", "prediction", "loss", "loss_name"))
    keyed = narrow.withColumn("_key", A.shuffle_key(seed, "image_id"))
    ranked = rank_by_hex_key(keyed, "_key", "image_id", groups=[*groups, "ok"], out="_rank")
    return (ranked
            .withColumn("batch_id", F.when(F.col("ok"), F.floor(F.col("_rank") / batch_size)))
            .groupBy(*groups, "ok", "batch_id", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss_sum"),
                 F.first("loss_name").alias("loss_name")))


def plain_cells(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Counts and loss sums per (group, ok, label, prediction), no batches."""
    return (scored.groupBy(*groups, "ok", "label", "prediction")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("loss").alias("loss_sum"),
                 F.first("loss_name").alias("loss_name")))


def group_counts(cells: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Usable rows, skipped rows and correct predictions per group."""
    return cells.groupBy(*groups).agg(
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).alias("n_rows"),
        F.sum(F.when(~F.col("ok"), F.col("n")).otherwise(0)).alias("n_skipped"),
        F.sum(F.when(F.col("ok") & (F.col("label") == F.col("prediction")), F.col("n"))
              .otherwise(0)).alias("n_correct"),
        F.sum("loss_sum").alias("loss_sum"),
        F.first("loss_name").alias("loss_name"))


def confusion(cells: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Usable rows per (group, label, prediction); absent pairs have no row."""
    return (cells.where(F.col("ok"))
            .groupBy(*groups, "label", "prediction")
            .agg(F.sum("n").alias("n_rows")))


def class_f1(conf: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Per class found among a group's labels or predictions: support,
    predicted, tp, precision, recall and ``f1 = 2 tp / (support + predicted)``."""
    as_label = conf.select(*groups, F.col("label").alias("class_id"),
                           F.col("n_rows").alias("s"), F.lit(0).cast("long").alias("p"),
                           F.when(F.col("label") == F.col("prediction"), F.col("n_rows"))
                           .otherwise(0).alias("tp"))
    as_pred = conf.select(*groups, F.col("prediction").alias("class_id"),
                          F.lit(0).cast("long").alias("s"), F.col("n_rows").alias("p"),
                          F.lit(0).cast("long").alias("tp"))
    per = as_label.unionByName(as_pred).groupBy(*groups, "class_id").agg(
        F.sum("s").alias("support"), F.sum("p").alias("predicted"), F.sum("tp").alias("tp"))
    return per.select(
        *groups, F.col("class_id").cast("int").alias("class_id"), "support", "predicted", "tp",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        (F.lit(2.0) * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"))


def macro_f1(per_class: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Unweighted mean of per-class F1 and the number of classes per group."""
    return per_class.groupBy(*groups).agg(F.avg("f1").alias("macro_f1"),
                                          F.count(F.lit(1)).cast("int").alias("n_classes"))


def batch_losses(cells: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Mean of batch means, number of batches, row mean and sum per group."""
    per_batch = (cells.where(F.col("ok"))
                 .groupBy(*groups, "batch_id")
                 .agg((F.sum("loss_sum") / F.sum("n")).alias("_mean"),
                      F.sum("n").alias("_n"), F.sum("loss_sum").alias("_sum")))
    return per_batch.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("_mean").alias("batch_mean_loss"),
        (F.sum("_sum") / F.sum("_n")).alias("row_mean_loss"), F.sum("_sum").alias("loss_sum"))


def metrics_table(cells: DataFrame, groups: Sequence[str] = GROUP,
                  batched: bool = True) -> DataFrame:
    """One row per group: n_rows, n_skipped, loss_name, val_loss, accuracy, macro_f1.

    ``val_loss`` is the mean of batch means when ``batched``, else the row mean.
    """
    counts = group_counts(cells, groups)
    f1 = macro_f1(class_f1(confusion(cells, groups), groups), groups)
    if batched:
        loss = batch_losses(cells, groups).select(*groups, F.col("batch_mean_loss").alias("val_loss"))
        table = counts.join(loss, list(groups), "left")
    else:
        table = counts.withColumn("val_loss", F.when(F.col("n_rows") > 0,
                                                     F.col("loss_sum") / F.col("n_rows")))
    return (table.join(f1, list(groups), "left")
            .select(*groups, "n_rows", "n_skipped", "loss_name",
                    F.when(F.col("n_rows") > 0, F.col("val_loss")).alias("val_loss"),
                    F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
                    .alias("accuracy"),
                    F.when(F.col("n_rows") > 0, F.col("macro_f1")).alias("macro_f1"),
                    F.coalesce(F.col("n_classes"), F.lit(0)).alias("n_classes"),
                    "n_correct"))


def accuracy_and_f1(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``n_images, accuracy, macro_f1`` per group of ``label, prediction`` rows.
    The rows are read once, to count each pair."""
    cells = materialize(predictions.groupBy(*groups, "label", "prediction").agg(F.count(F.lit(1)).alias("n_rows")))
    right = F.when(F.col("label") == F.col("prediction"), F.col("n_rows")).otherwise(0)
    counts = cells.groupBy(*groups).agg(F.sum("n_rows").alias("n_images"),
                                        (F.sum(right) / F.sum("n_rows")).alias("accuracy"))
    f1 = macro_f1(class_f1(cells, groups), groups).drop("n_classes")
    return counts.join(f1, list(groups))


def last_epoch_rows(val_logits: DataFrame) -> DataFrame:
    """Rows of the greatest epoch of each (run_id, fold), repeats kept."""
    last = val_logits.groupBy("run_id", "fold").agg(F.max("epoch").alias("epoch"))
    return val_logits.join(last, ["run_id", "fold", "epoch"], "left_semi")
