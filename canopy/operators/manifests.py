"""Manifest operators: label validation, image paths, labels per image."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.text import join_path, label_problem, parse_label
from canopy.operators.ordering import rank_by_sort

TRAIN_ROOT = "/data/train_images"
DATA_ROOT = "/data"


def with_image_path(manifest: DataFrame, root: str = TRAIN_ROOT + "/",
                    column: str = "image_id", out: str = "image_path") -> DataFrame:
    """Add ``out`` = root joined with ``column`` as a POSIX path; text is
    used byte for byte."""
    return manifest.withColumn(out, join_path(F.lit(root), F.col(column)))


def valid_rows(manifest: DataFrame, root: str = TRAIN_ROOT) -> DataFrame:
    """Lines of the labelled manifest whose label is valid, typed, with
    ``image_path``. Repeated lines and conflicting labels stay separate."""
    return (manifest
            .withColumn("label", parse_label("label"))
            .where(F.col("label").isNotNull())
            .withColumn("image_path", join_path(F.lit(root), F.col("image_id"))))


def quarantined_rows(manifest: DataFrame) -> DataFrame:
    """Lines set aside by label validation, with the raw cell and the reason."""
    return (manifest
            .select("row_no", F.col("label").alias("raw_label"),
                    label_problem("label").alias("reason"))
            .where(F.col("reason").isNotNull()))


def label_values(valid: DataFrame) -> DataFrame:
    """Per image_id: the distinct valid labels, their count and line count.

    Aggregated in two partial-aggregate steps, so an image repeated on many
    lines never gathers its lines into one task."""
    per_label = valid.groupBy("image_id", "label").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("row_no").alias("_first"))
    return per_label.groupBy("image_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_label_values"),
        F.sort_array(F.collect_list("label")).alias("labels"),
        F.sum("_lines").alias("n_lines"),
        F.min("_first").alias("first_row_no"))


def image_labels(valid: DataFrame) -> DataFrame:
    """``image_id, label`` for images whose valid lines all agree."""
    return (valid.groupBy("image_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("_hi"))
            .where(F.col("label") == F.col("_hi"))
            .select("image_id", "label"))


def typed_manifest(manifest: DataFrame, root: str = TRAIN_ROOT) -> DataFrame:
    """The typed manifest: valid lines with image_path and the number of
    distinct valid labels their image has."""
    valid = valid_rows(manifest, root)
    counts = label_values(valid).select("image_id", "n_label_values")
    return (valid.join(counts, "image_id", "left")
            .select("row_no", "image_id", "label", "image_path", "source", "n_label_values"))


def label_conflicts(manifest: DataFrame) -> DataFrame:
    """Images whose valid lines carry two or more distinct labels."""
    return (label_values(valid_rows(manifest))
            .where(F.col("n_label_values") >= 2)
            .select("image_id", "labels", "n_lines", "first_row_no"))


def test_image_path(root: str = DATA_ROOT) -> Column:
    """Absolute path of a test line; null when its ``dir`` or ``file`` is, even
    if ``file`` is absolute."""
    return F.when(F.col("dir").isNotNull(),
                  join_path(join_path(F.lit(root), F.col("dir")), F.col("file")))


def resolve_test_manifest(test: DataFrame, root: str = DATA_ROOT) -> DataFrame:
    """Each test line with its absolute ``path`` and its ``position``, the
    0-based rank of row_no, which fixes the order of every submission."""
    resolved = test.withColumn("path", test_image_path(root))
    return rank_by_sort(resolved, ["row_no"], out="position") \
        .select("row_no", "position", "dir", "file", "path")


def class_balance(valid: DataFrame) -> DataFrame:
    """Valid lines and distinct images per source and label, with each
    label's share of its source's lines (a null source is its own group)."""
    per = valid.groupBy("source", "label").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("image_id").alias("n_images"))
    totals = valid.groupBy("source").agg(F.count(F.lit(1)).alias("_total"))
    return (per.join(totals, per["source"].eqNullSafe(totals["source"]))
            .select(per["source"], "label", "n_lines", "n_images",
                    (F.col("n_lines") / F.col("_total")).alias("share")))
