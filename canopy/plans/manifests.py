"""Jobs over the labelled and test manifests: ingest, label checks, the
seeded shuffle, stratified folds, splits and batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import join_path, parse_label
from canopy.operators import folds as Fo
from canopy.operators import manifests as M
from canopy.session import new_work_dir
from canopy.sources import manifests as read
from canopy.sources import sinks
from canopy.sources.tables import load


def with_image_path(spark: SparkSession, data_dir: str, root: str = M.TRAIN_ROOT + "/") -> DataFrame:
    """Every manifest row with its image path under ``root``."""
    return M.with_image_path(load(spark, data_dir, "train_manifest"), root) \
        .select("row_no", "image_id", "image_path")


def ingest_train_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          root: str = M.TRAIN_ROOT, csv: str | None = None) -> DataFrame:
    """Read the labelled manifest (from ``csv``, if given), validate labels, build image paths, write the typed manifest and the
    quarantined lines with their reasons; return the typed manifest."""
    out_dir = out_dir or new_work_dir(spark, "ingest_train_manifest")
    manifest = read.train_manifest(spark, data_dir, csv)
    sinks.write_new(M.quarantined_rows(manifest), os.path.join(out_dir, "quarantine"))
    return sinks.write_new(M.typed_manifest(manifest, root),
                                os.path.join(out_dir, "manifest"))


def ingest_test_manifest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         root: str = M.DATA_ROOT, csv: str | None = None) -> DataFrame:
    """Read the test manifest (from ``csv``, if given), resolve every test line to an absolute path, keep its line order as
    ``position`` and write the resolved manifest."""
    out_dir = out_dir or new_work_dir(spark, "ingest_test_manifest")
    resolved = M.resolve_test_manifest(read.test_manifest(spark, data_dir, csv), root)
    return sinks.write_new(resolved, os.path.join(out_dir, "manifest"))


def read_csv_manifests(spark: SparkSession, train_csv: str, test_csv: str, train_root: str = M.TRAIN_ROOT,
                       data_root: str = M.DATA_ROOT, line_sep: str | None = None) -> DataFrame:
    """Every record of both manifests' CSV files: ``split``, 0-based ``line``,
    image ``path`` and ``label`` (null if not valid, and for test lines)."""
    train = read.read_train_manifest_csv(spark, train_csv, line_sep)
    test = read.read_test_manifest_csv(spark, test_csv, line_sep)
    line = (F.col("row_no") - 1).alias("line")
    return train.select(F.lit("train").alias("split"), line,
                        join_path(F.lit(train_root), "image_id").alias("path"), parse_label("label").alias("label")) \
        .unionByName(test.select(F.lit("test").alias("split"), line, M.test_image_path(data_root).alias("path"),
                                 F.lit(None).cast("int").alias("label")))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose valid manifest lines disagree on the label."""
    return M.label_conflicts(load(spark, data_dir, "train_manifest"))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.valid_rows(load(spark, data_dir, "train_manifest"))


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable pseudo-random position for every validly labelled row."""
    return Fo.seeded_shuffle(_valid(spark, data_dir), seed) \
        .select("row_no", "image_id", "label", "shuffle_key", "position")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Class-balanced folds over the valid rows in row_no order (no shuffle)."""
    return Fo.stratified_folds(_valid(spark, data_dir), "row_no", k) \
        .select("row_no", "label", "fold")


def fold_table(spark: SparkSession, data_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Seeded shuffle then stratified folds: the table training jobs read."""
    return Fo.assign_cv_folds(_valid(spark, data_dir), seed, k)


def assign_cv_folds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    seed: int = 42, k: int = 5) -> DataFrame:
    """Write the fold table partitioned by fold and return it."""
    out_dir = out_dir or new_work_dir(spark, "assign_cv_folds")
    return sinks.write_new(fold_table(spark, data_dir, seed, k),
                                os.path.join(out_dir, "folds"), ["fold"])


def grouped_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Folds in which lines of one image stay together, also where copies of its
    file have other names. Only files that a line names are read."""
    lines = _valid(spark, data_dir).select("row_no", "image_id", "label", "image_path")
    files = load(spark, data_dir, "image_files").select(F.col("path").alias("image_path"), "content")
    copies = (files.join(lines.select("image_path").distinct(), "image_path", "left_semi")
              .select("image_path", F.sha2("content", 256).alias("_bytes")).groupBy("image_path").agg(F.min("_bytes").alias("_bytes")))
    key = F.coalesce(F.concat(F.lit("bytes "), "_bytes"), F.concat(F.lit("path "), "image_path"), F.concat(F.lit("line "), "row_no"))
    keyed = lines.join(copies, "image_path", "left").withColumn("_group", key)
    return Fo.grouped_folds(keyed, "_group", k).select("row_no", "image_id", "label", "group_id", "fold")


def fold_split(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each row once per fold k, as 'valid' in its own fold and 'train' elsewhere."""
    return Fo.fold_split(fold_table(spark, data_dir, k=k), k) \
        .select("k", "row_no", "split", "fold", "label")


def split_sizes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training and validation row counts per fold."""
    return Fo.split_sizes(fold_table(spark, data_dir, k=k), k)


def fold_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per fold and class."""
    return Fo.fold_class_counts(fold_table(spark, data_dir))


def assign_batches(spark: SparkSession, data_dir: str, train_batch: int = 12,
                   valid_batch: int = 32) -> DataFrame:
    """Consecutive loader batches per fold and split in shuffled order."""
    return Fo.assign_batches(fold_table(spark, data_dir), 5, train_batch, valid_batch)


def head_per_split(spark: SparkSession, data_dir: str, k: int = 0) -> DataFrame:
    """First 100 training, 100 validation and 500 test rows, for smoke runs."""
    return Fo.head_per_split(fold_table(spark, data_dir), load(spark, data_dir, "test_manifest"), k)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label distribution of the valid manifest lines per source."""
    return M.class_balance(_valid(spark, data_dir))
