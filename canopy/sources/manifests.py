"""Reading manifests from CSV with declared schemas.

The labelled manifest has a header line; the test manifest has none, and its
line order is the order of every later submission, so the reader numbers
lines by their place in the files: file name, then byte offset of the split,
then position within the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.sources.tables import table_path

TRAIN_CSV_SCHEMA = "image_id string, label string, source string"
TEST_CSV_SCHEMA = "dir string, file string"


def train_manifest(spark: SparkSession, data_dir: str, csv: str | None = None) -> DataFrame:
    """The labelled manifest from the CSV file or folder ``csv``, or else from
    the table in ``data_dir``, with the declared columns."""
    if csv:
        return read_train_manifest_csv(spark, csv)
    return spark.read.schema(f"row_no long, {TRAIN_CSV_SCHEMA}").parquet(table_path(data_dir, "train_manifest"))


def test_manifest(spark: SparkSession, data_dir: str, csv: str | None = None) -> DataFrame:
    """The test manifest, from ``csv`` or the table in ``data_dir``."""
    if csv:
        return read_test_manifest_csv(spark, csv)
    return spark.read.schema(f"row_no long, {TEST_CSV_SCHEMA}").parquet(table_path(data_dir, "test_manifest"))


def _csv(spark: SparkSession, header: bool, line_sep: str | None):
    """A reader that keeps each cell as written: quotes are doubled inside
    quoted cells, which may also hold commas and line breaks."""
    reader = spark.read.option("header", header).option("multiLine", True).option("escape", '"')
    return reader.option("lineSep", line_sep) if line_sep else reader


def read_train_manifest_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """The labelled manifest as text columns (labels are validated later),
    with ``row_no`` the 1-based number of the record after the header.

    Columns are found by the name in the header, which all files must share;
    ``source`` may be absent. Empty cells are null. Name the files' ``line_sep``
    if the first cells may hold another kind of line break."""
    found = _csv(spark, True, line_sep).csv(path).columns
    lacking = {"image_id", "label"} - set(found)
    if lacking:
        raise ValueError(f"no column {' or '.join(sorted(lacking))} in the header of {path}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in found])
    rows = _number_lines(_csv(spark, True, line_sep).option("enforceSchema", False).schema(schema).csv(path))
    source = _cell("source") if "source" in found else F.lit(None).cast("string").alias("source")
    return rows.select("row_no", _cell("image_id"), _cell("label"), source)


def read_test_manifest_csv(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """The headerless test manifest: column 0 a directory, column 1 a file
    name, and ``row_no`` the 1-based number of the record in file order."""
    rows = _number_lines(_csv(spark, False, line_sep).schema(TEST_CSV_SCHEMA).csv(path))
    return rows.select("row_no", _cell("dir"), _cell("file"))


def _cell(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name)).alias(name)


def _number_lines(rows: DataFrame) -> DataFrame:
    """Add ``row_no`` by file, then place in the file. Files go by the number
    that Spark gives the parts of a table, if any, then by name.

    Lines are counted per split of a file, which gives the number of lines
    before each split; within a split they are numbered in reading order.
    """
    tagged = rows.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_seq"))
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    part = F.expr(r"try_cast(regexp_extract(_file, '/part-([0-9]+)[^/]*$', 1) AS long)")
    before = Window.orderBy(part, "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_seq"))
    return (tagged.join(offsets, ["_file", "_block"]).withColumn("row_no", F.col("_before") + within)
            .drop("_file", "_block", "_seq", "_before"))
