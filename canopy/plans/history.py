"""Jobs over training logs and stored head checkpoints."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import history as H
from canopy.session import new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load


def history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed history parsed from ``train_logs``: one row per run, fold, epoch."""
    return H.history(load(spark, data_dir, "train_logs"))


def ingest_history(logs: DataFrame, history_path: str, report_path: str | None = None) -> DataFrame:
    """Parse ``logs`` and add them to the append-only history table at
    ``history_path`` (partitioned by run_id and fold): only epochs that are
    new, or whose matching line is later than the stored one, are appended,
    so ingesting the same lines twice adds nothing. Returns the resolved
    history. Writes the per-file skipped-line report to the new folder
    ``report_path`` when given."""
    if report_path:
        sinks.write_new(H.skipped_lines(logs), report_path)
    parsed = H.parse_lines(logs).where(F.col("matched"))
    return sinks.append_newer(parsed, history_path, H.HISTORY_KEY, "line_no",
                              H.HISTORY_COLUMNS, ["run_id", "fold"])


def parse_training_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the raw log lines into the history table and return it."""
    out_dir = out_dir or new_work_dir(spark, "parse_training_logs")
    return ingest_history(load(spark, data_dir, "train_logs"),
                          os.path.join(out_dir, "history"), os.path.join(out_dir, "skipped"))


def improving_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs that strictly beat 0.0 and every earlier epoch: checkpoint saves."""
    return H.improving_epochs(history_table(spark, data_dir))


def retained_checkpoints(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """The last ``keep`` improving epochs of every run and fold."""
    return H.retained_checkpoints(improving_epochs(spark, data_dir), keep)


def best_epoch_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and fold: the best checkpoint epoch, its val_f1 and log completeness."""
    return H.best_epoch_per_fold(history_table(spark, data_dir))


def selected_checkpoints(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Retained checkpoints joined to what head_weights stores for them."""
    return H.select_checkpoints(retained_checkpoints(spark, data_dir, keep),
                                load(spark, data_dir, "head_weights"))


def select_checkpoints(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the selected checkpoints table and the report of retained
    checkpoints without weights; return the written table."""
    out_dir = out_dir or new_work_dir(spark, "select_checkpoints")
    table = sinks.write_new(selected_checkpoints(spark, data_dir),
                            os.path.join(out_dir, "selected"), ["run_id"])
    sinks.write_new(table.where(~F.col("has_weights")), os.path.join(out_dir, "without_weights"))
    return table.select("run_id", "fold", "epoch", "keep_rank", "is_best", "n_classes",
                        "has_weights", "dim")


def best_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of each run's best retained checkpoints that are fully stored:
    ``run_id, fold, epoch, class_id, weights, bias``."""
    best = selected_checkpoints(spark, data_dir).where(F.col("is_best") & F.col("has_weights"))
    weights = load(spark, data_dir, "head_weights").dropDuplicates(
        ["run_id", "fold", "epoch", "class_id"])
    return weights.join(best.select("run_id", "fold", "epoch"), ["run_id", "fold", "epoch"],
                        "left_semi")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cross-validation run: folds, completeness, best macro-F1 and time."""
    return H.run_summary(history_table(spark, data_dir))


def checkpoint_pruning_report(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Stored head checkpoints outside the last ``keep`` improving epochs."""
    return H.pruning_report(retained_checkpoints(spark, data_dir, keep),
                            load(spark, data_dir, "head_weights"))
