"""Training history: parse log lines, find improving epochs and the
checkpoints a run keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.ordering import latest_per_key

HISTORY_KEY = ("run_id", "fold", "epoch")

# One epoch line of a training log, as the training loop writes it, with an
# optional loss name for two-loss runs.
_NUM = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"
_LOSS = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|nan)"
EPOCH_LINE = (
    r"^Fold ([0-9]+), Epoch ([0-9]+)/([0-9]+), lr: " + _NUM
    + r",tr loss: " + _LOSS + r", val loss: " + _LOSS
    + r",val_acc: " + _NUM + r", val_f1: " + _NUM + r",time: " + _NUM
    + r"(?:, loss: (CE|Label|SCE|BTLL))?\z"
)

HISTORY_COLUMNS = ("run_id", "fold", "epoch", "epochs", "lr", "train_loss", "val_loss",
                   "val_acc", "val_f1", "seconds", "loss_name", "line_no")


def _group(text, i):
    return F.regexp_extract(text, EPOCH_LINE, i)


def _loss(text, i):
    g = _group(text, i)
    return F.when(g == "nan", F.lit(None).cast("double")).otherwise(g.try_cast("double"))


def parse_lines(logs: DataFrame) -> DataFrame:
    """Every log line with ``matched`` and, for epoch lines, typed fields.

    One trailing carriage return is removed first. ``run_id`` is the name of
    the directory holding the file.
    """
    text = F.regexp_replace(F.col("text"), r"\r\z", "")
    lines = logs.select("path", "line_no", text.alias("_text"))
    t = F.col("_text")
    return lines.select(
        "path", "line_no",
        F.regexp_extract("path", r"([^/]+)/[^/]*$", 1).alias("run_id"),
        t.rlike(EPOCH_LINE).alias("matched"),
        _group(t, 1).try_cast("int").alias("fold"),
        _group(t, 2).try_cast("int").alias("epoch"),
        _group(t, 3).try_cast("int").alias("epochs"),
        _group(t, 4).try_cast("double").alias("lr"),
        _loss(t, 5).alias("train_loss"),
        _loss(t, 6).alias("val_loss"),
        _group(t, 7).try_cast("double").alias("val_acc"),
        _group(t, 8).try_cast("double").alias("val_f1"),
        _group(t, 9).try_cast("double").alias("seconds"),
        F.when(_group(t, 10) != "", _group(t, 10)).alias("loss_name"))


def history(logs: DataFrame) -> DataFrame:
    """One row per (run_id, fold, epoch) from its matching line with the
    greatest line_no, so a restarted run's later lines win."""
    parsed = parse_lines(logs).where(F.col("matched"))
    return latest_per_key(parsed, HISTORY_KEY, "line_no", HISTORY_COLUMNS)


def skipped_lines(logs: DataFrame) -> DataFrame:
    """Lines that are not epoch lines, counted per file."""
    return parse_lines(logs).groupBy("path").agg(
        F.sum(F.when(~F.col("matched"), 1).otherwise(0)).alias("n_skipped"),
        F.count(F.lit(1)).alias("n_lines"))


def improving_epochs(hist: DataFrame) -> DataFrame:
    """Epochs whose val_f1 beats 0.0 and every earlier epoch of the run and fold.

    The window holds one (run, fold)'s epochs, a few dozen rows."""
    earlier = Window.partitionBy("run_id", "fold").orderBy("epoch") \
        .rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.coalesce(F.max("val_f1").over(earlier), F.lit(0.0))
    return (hist.select("run_id", "fold", "epoch", "val_f1", best_before.alias("best_before"))
            .where((F.col("val_f1") > 0.0) & (F.col("val_f1") > F.col("best_before"))))


def checkpoint_name(fold, epoch):
    """File name of a saved checkpoint: best_score_fold<f>_<epoch, 3 digits>.pth."""
    return F.format_string("best_score_fold%d_%03d.pth", fold, epoch)


def retained_checkpoints(improving: DataFrame, keep: int = 3) -> DataFrame:
    """The last ``keep`` improving epochs of each run and fold; the latest is
    the best. They need not be the highest scores. Nothing is deleted."""
    latest_first = Window.partitionBy("run_id", "fold").orderBy(F.col("epoch").desc())
    return (improving.withColumn("keep_rank", F.row_number().over(latest_first).cast("int"))
            .where(F.col("keep_rank") <= keep)
            .select("run_id", "fold", "epoch", "keep_rank",
                    (F.col("keep_rank") == 1).alias("is_best"), "val_f1",
                    checkpoint_name(F.col("fold"), F.col("epoch")).alias("name")))


def best_epoch_per_fold(hist: DataFrame) -> DataFrame:
    """Best checkpoint epoch, its val_f1, and how complete the log is."""
    improving = improving_epochs(hist)
    best = improving.groupBy("run_id", "fold").agg(
        F.max(F.struct("epoch", "val_f1")).alias("_b"))
    per_fold = hist.groupBy("run_id", "fold").agg(
        F.countDistinct("epoch").cast("int").alias("n_epochs"),
        F.max(F.struct("epoch", "epochs")).alias("_last"))
    return (per_fold.join(best, ["run_id", "fold"], "left")
            .select("run_id", "fold", F.col("_b.epoch").alias("best_epoch"),
                    F.col("_b.val_f1").alias("best_val_f1"), "n_epochs",
                    F.col("_last.epoch").alias("last_epoch"),
                    F.col("_last.epochs").alias("epochs"),
                    (F.col("n_epochs") == F.col("_last.epochs")).alias("complete")))


def checkpoint_inventory(head_weights: DataFrame) -> DataFrame:
    """Per stored checkpoint: distinct classes and weight length."""
    return head_weights.groupBy("run_id", "fold", "epoch").agg(
        F.countDistinct("class_id").cast("int").alias("n_classes"),
        F.max(F.size("weights")).cast("int").alias("dim"),
        F.min(F.size("weights")).cast("int").alias("_min_dim"),
        F.min("class_id").alias("_min_class"), F.max("class_id").alias("_max_class"))


def select_checkpoints(retained: DataFrame, head_weights: DataFrame,
                       n_classes: int = 5) -> DataFrame:
    """Retained checkpoints with their stored weights' class count and width;
    ``has_weights`` when all ``n_classes`` classes are stored."""
    inv = checkpoint_inventory(head_weights)
    n = F.coalesce(F.col("n_classes"), F.lit(0))
    return (retained.join(inv, ["run_id", "fold", "epoch"], "left")
            .select("run_id", "fold", "epoch", "keep_rank", "is_best",
                    n.alias("n_classes"), (n == n_classes).alias("has_weights"),
                    F.when(n > 0, F.col("dim")).alias("dim")))


def cv_run(run_id):
    """The cross-validation run of a per-fold log directory: its name
    without the trailing ``_fold<f>``."""
    return F.regexp_replace(run_id, r"_fold[0-9]+$", "")


def run_summary(hist: DataFrame) -> DataFrame:
    """Per cross-validation run: folds logged, folds complete, the best
    checkpoint's val_f1 per fold summarised across folds, and training time."""
    per_fold = best_epoch_per_fold(hist).withColumn("cv_run", cv_run(F.col("run_id")))
    seconds = hist.groupBy(cv_run(F.col("run_id")).alias("cv_run")).agg(
        F.sum("seconds").alias("total_seconds"))
    return (per_fold.groupBy("cv_run").agg(
                F.countDistinct("fold").cast("int").alias("n_folds"),
                F.sum(F.col("complete").cast("int")).cast("int").alias("complete_folds"),
                F.avg("best_val_f1").alias("mean_best_val_f1"),
                F.min("best_val_f1").alias("min_best_val_f1"))
            .join(seconds, "cv_run")
            .select("cv_run", "n_folds", "complete_folds", "mean_best_val_f1",
                    "min_best_val_f1", "total_seconds"))


def pruning_report(retained: DataFrame, head_weights: DataFrame) -> DataFrame:
    """Stored checkpoints that are not among the retained ones: what keeping
    only the retained checkpoints would remove."""
    stored = checkpoint_inventory(head_weights).select("run_id", "fold", "epoch", "n_classes")
    return stored.join(retained.select("run_id", "fold", "epoch"), ["run_id", "fold", "epoch"],
                       "left_anti")
