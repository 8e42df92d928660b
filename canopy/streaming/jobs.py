"""Incremental versions of the history, ensemble and validation-metric jobs.

Each job reads a table folder as a file stream (new files are new rows, in
any grouping and order) and handles every micro-batch with ``foreachBatch``:
it upserts the batch into a keyed state table and recomputes the outputs for
the keys the batch touched. The upserts are idempotent (latest or distinct
per key), so a batch replayed after a failure changes nothing, and the
stream checkpoint in the shared folder lets a stopped job resume where it
left off. When every row has arrived, the outputs equal the batch jobs'.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import ensemble as X
from canopy.operators import evaluation as E
from canopy.operators import history as H
from canopy.session import materialize, new_work_dir
from canopy.sources import sinks
from canopy.sources.tables import load

# Tables keyed by row_no are laid out in this many hash buckets, so that a
# micro-batch reads and appends only in the buckets its rows fall in.
ROW_BUCKETS = 64


def row_bucket():
    return F.pmod(F.xxhash64("row_no"), F.lit(ROW_BUCKETS))


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: ``name*.parquet``,
    each a file or a folder of part files. The schema is read from those files."""
    files = os.path.join(folder, f"{name}*.parquet")
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def run_available(stream: DataFrame, handle, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def history_handler(history_path: str):
    """Micro-batch handler: parse log lines and append newer epochs to the history."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = H.parse_lines(batch).where(F.col("matched"))
        sinks.append_newer(parsed, history_path, H.HISTORY_KEY, "line_no",
                           H.HISTORY_COLUMNS, ["run_id", "fold"])
    return handle


def stream_history(spark: SparkSession, folder: str, work_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<work_dir>/history`` current from the log-line files in
    ``folder``; the matching line with the greatest line_no wins."""
    history_path = os.path.join(work_dir, "history")
    lines = table_stream(spark, folder, "train_logs", max_files_per_trigger)
    run_available(lines, history_handler(history_path), os.path.join(work_dir, "checkpoint"))
    # Not taken from the stored rows, as there are none until an epoch line arrives.
    schema = H.parse_lines(lines).select(*H.HISTORY_COLUMNS).schema
    return sinks.read_latest(spark, history_path, schema, H.HISTORY_KEY, "line_no",
                             H.HISTORY_COLUMNS)


def streaming_history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream train_logs into the history table and return it."""
    return stream_history(spark, data_dir, new_work_dir(spark, "streaming_history_ingest"))


ENSEMBLE_COLUMNS = ("row_no", "n_models", "scores", "class_id")


def ensemble_handler(state_path: str, ensemble_path: str, test_lines: DataFrame):
    # has_logits sits before logits so that, among rows tied on scored_at,
    # the merge keeps the same row as the batch job.
    """Micro-batch handler: update per-view state and the ensemble of touched lines."""
    current_columns = ("row_no", "model_id", "fold", "view", "scored_at", "has_logits", "logits",
                       "scores", "bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = X.current_member_rows(batch) \
            .withColumn("has_logits", F.col("logits").isNotNull()) \
            .withColumn("bucket", row_bucket()).select(*current_columns)
        # As part of the key, the bucket lets the filter below reach the scan.
        state = sinks.append_newer(incoming, state_path, [*X.MEMBER_KEY, "bucket"], "scored_at",
                                   current_columns, ["bucket"])
        touched = batch.select("row_no").distinct()
        buckets = [r[0] for r in touched.select(row_bucket()).distinct().collect()]
        rows = state.where(F.col("bucket").isin(buckets)).join(touched, "row_no", "left_semi")
        lines = test_lines.join(touched, "row_no", "left_semi")
        fresh = X.ensemble_average(rows, lines).withColumn("bucket", row_bucket())
        sinks.append_newer(fresh.withColumn("version", F.lit(batch_id)), ensemble_path,
                           ["row_no"], "version", ["row_no", "version", "n_models", "scores",
                                                   "class_id", "bucket"], ["bucket"])
    return handle


def stream_ensemble(spark: SparkSession, folder: str, test_lines: DataFrame, work_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-view state and the ensemble of every touched test line
    current while member score files arrive in ``folder``."""
    state_path = os.path.join(work_dir, "member_state")
    ensemble_path = os.path.join(work_dir, "ensemble")
    run_available(table_stream(spark, folder, "member_scores", max_files_per_trigger),
                  ensemble_handler(state_path, ensemble_path, test_lines),
                  os.path.join(work_dir, "checkpoint"))
    columns = ["row_no", "version", "n_models", "scores", "class_id", "bucket"]
    scored = None
    if sinks.table_exists(spark, ensemble_path):
        schema = spark.read.parquet(ensemble_path).select(*columns).schema
        scored = sinks.read_latest(spark, ensemble_path, schema, ["row_no"], "version", columns) \
            .select(*ENSEMBLE_COLUMNS)
    lines = test_lines.select("row_no")
    if scored is None:
        return lines.select("row_no", F.lit(0).alias("n_models"),
                            F.lit(None).cast("array<double>").alias("scores"),
                            F.lit(None).cast("int").alias("class_id"))
    return lines.join(scored, "row_no", "left").select(
        "row_no", F.coalesce("n_models", F.lit(0)).alias("n_models"), "scores", "class_id")


def streaming_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream member_scores into the ensemble of every test line."""
    return stream_ensemble(spark, data_dir, load(spark, data_dir, "test_manifest"),
                           new_work_dir(spark, "streaming_ensemble"))


METRIC_COLUMNS = ("run_id", "fold", "epoch", "n_rows", "n_skipped", "loss_name", "val_loss",
                  "accuracy", "macro_f1")
METRIC_SCHEMA = ("run_id string, fold int, epoch int, n_rows long, n_skipped long, loss_name string, "
                 "val_loss double, accuracy double, macro_f1 double, version int")
LABELLED_COLUMNS = ("run_id", "fold", "epoch", "image_id", "logits", "label")


def metrics_handler(rows_path: str, metrics_path: str, manifest: DataFrame):
    """Micro-batch handler: store new labelled rows and recompute the metrics of
    the runs' folds and epochs that the batch touched."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        labelled = E.attach_labels(batch, manifest)
        stored = sinks.append_missing(labelled, rows_path, E.LOGIT_KEY, LABELLED_COLUMNS, ["run_id", "fold"])
        touched = batch.select(*[F.col(c).alias(f"_{c}") for c in E.GROUP]).distinct()
        rows = stored.join(touched, [stored[c].eqNullSafe(touched[f"_{c}"]) for c in E.GROUP], "left_semi")
        cells = materialize(E.batch_cells(E.score_rows(rows, "CE", "Label", 5, 0.4)))
        fresh = E.metrics_table(cells).select(*METRIC_COLUMNS).withColumn("version", F.lit(batch_id))
        sinks.append_newer(fresh, metrics_path, ["run_id", "fold", "epoch"], "version",
                           [*METRIC_COLUMNS, "version"], ["run_id"])
    return handle


def stream_validation_metrics(spark: SparkSession, folder: str, manifest: DataFrame,
                              work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep validation metrics per run, fold and epoch current while logit
    files arrive in ``folder``; copies count once across batches."""
    rows_path = os.path.join(work_dir, "labelled_rows")
    metrics_path = os.path.join(work_dir, "metrics")
    run_available(table_stream(spark, folder, "val_logits", max_files_per_trigger),
                  metrics_handler(rows_path, metrics_path, manifest),
                  os.path.join(work_dir, "checkpoint"))
    return sinks.read_latest(spark, metrics_path, METRIC_SCHEMA, ["run_id", "fold", "epoch"], "version",
                             [*METRIC_COLUMNS, "version"]).select(*METRIC_COLUMNS)


def streaming_validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream val_logits into per-run, fold and epoch validation metrics."""
    return stream_validation_metrics(spark, data_dir, load(spark, data_dir, "train_manifest"),
                                     new_work_dir(spark, "streaming_validation_metrics"))
