"""Jobs over ensemble members' test scores: the persisted score table,
averages, class names and submission files."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions import arrays as A
from canopy.operators import ensemble as X
from canopy.operators.manifests import resolve_test_manifest
from canopy.session import new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load

log = logging.getLogger(__name__)

CURRENT_COLUMNS = ("row_no", "model_id", "fold", "view", "scored_at", "logits", "scores",
                   "n_copies")


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every (row_no, model_id, fold, view), with sigmoid scores."""
    return X.current_member_rows(load(spark, data_dir, "member_scores"))


def persist_scores(scores: DataFrame, path: str) -> DataFrame:
    """Add member score rows to the append-only table at ``path``,
    partitioned by model_id, and return its current rows: per key the latest
    scored_at wins, so a re-run's later rows take over, late rows never do,
    and writing the same input again appends nothing."""
    current = X.current_member_rows(scores).withColumn("has_logits", F.col("logits").isNotNull())
    columns = (*CURRENT_COLUMNS[:5], "has_logits", *CURRENT_COLUMNS[5:])
    return sinks.append_newer(current.select(*columns), path, X.MEMBER_KEY, "scored_at",
                              columns, ["model_id"]).select(*CURRENT_COLUMNS)


def persist_member_scores(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the current member scores partitioned by model and return them."""
    out_dir = out_dir or new_work_dir(spark, "persist_member_scores")
    return persist_scores(load(spark, data_dir, "member_scores"),
                          os.path.join(out_dir, "member_scores"))


def sigmoid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class logistic scores of every distinct member score row."""
    rows = load(spark, data_dir, "member_scores").dropDuplicates(list(X.COPY_KEY))
    return rows.select(*X.COPY_KEY, X.sigmoid_scores("logits").alias("scores"))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class index of every distinct member score row and its name."""
    rows = load(spark, data_dir, "member_scores").dropDuplicates(list(X.COPY_KEY))
    classes = rows.select(*X.COPY_KEY, A.guarded_argmax("logits").alias("class_id"))
    return X.name_classes(classes, load(spark, data_dir, "class_names")) \
        .select(*X.COPY_KEY, "class_id", "class_name")


def average_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sigmoid score over each member's non-null test-time views."""
    return X.average_views(current_scores(spark, data_dir))


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Averaged scores per test line: views, then folds, then models."""
    return X.ensemble_average(current_scores(spark, data_dir),
                              load(spark, data_dir, "test_manifest"))


def flag_top_n(spark: SparkSession, data_dir: str, n: int = 100, class_id: int = 0) -> DataFrame:
    """1 for the ``n`` test lines most likely to be ``class_id``, 0 for the rest."""
    return X.flag_top_n(ensemble_average(spark, data_dir), n, class_id)


def _submission_rows(spark: SparkSession, data_dir: str, classes: DataFrame) -> DataFrame:
    lines = resolve_test_manifest(load(spark, data_dir, "test_manifest")) \
        .select("row_no", "position")
    named = X.name_classes(lines.join(classes, "row_no", "left"),
                           load(spark, data_dir, "class_names"))
    return named.select("row_no", "position", "class_id", "class_name")


def write_submission(rows: DataFrame, out_dir: str) -> str | None:
    """Write the one-name-per-line submission in position order.

    Returns its folder, or None after writing the report of lines without a
    name to ``<out_dir>/unnamed_lines`` instead."""
    path = os.path.join(out_dir, "submission")
    try:
        sinks.write_lines(rows, "class_name", "position", path)
    except sinks.NullLinesError as err:
        log.warning("submission not written: %s", err)
        sinks.write_new(rows.where(F.col("class_name").isNull()).select("row_no", "position"),
                        os.path.join(out_dir, "unnamed_lines"))
        return None
    return path


def ensemble_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average all members, name each line's class, persist the averaged
    scores and write the submission file (or the report of unnamed lines)."""
    out_dir = out_dir or new_work_dir(spark, "ensemble_submission")
    averaged = sinks.write_new(ensemble_average(spark, data_dir),
                                    os.path.join(out_dir, "ensemble_scores"))
    rows = sinks.write_new(
        _submission_rows(spark, data_dir, averaged.select("row_no", "class_id")),
        os.path.join(out_dir, "named"))
    write_submission(rows, out_dir)
    return rows


def single_checkpoint_submission(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None, model_id: str = "cnn_large",
                                 fold: int = 0, view: int = 0) -> DataFrame:
    """Submission from one member, fold and view: argmax of its logits, as
    sigmoid scores of large logits tie at 1.0."""
    out_dir = out_dir or new_work_dir(spark, "single_checkpoint_submission")
    current = current_scores(spark, data_dir).where(
        (F.col("model_id") == model_id) & (F.col("fold") == fold) & (F.col("view") == view))
    sinks.write_new(current.select("row_no", "scores"), os.path.join(out_dir, "scores"))
    classes = current.select("row_no", A.guarded_argmax("logits").alias("class_id"))
    rows = sinks.write_new(_submission_rows(spark, data_dir, classes),
                           os.path.join(out_dir, "named"))
    write_submission(rows, out_dir)
    return rows


def member_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test line, the share of ensemble models that pick the ensemble's class."""
    current = current_scores(spark, data_dir)
    ensemble = X.ensemble_average(current, load(spark, data_dir, "test_manifest"))
    return X.member_agreement(current, ensemble)
