"""Writers: new tables, append-only keyed tables and ordered text files.

Nothing here deletes or overwrites existing files. A job writes its outputs
into a new folder (``errorifexists``), and tables that are updated over
time (histories, score tables, stream state) are append-only: an update
appends only the rows that are new or newer for their key, and readers
resolve each key to its latest row. Appending the same rows again therefore
appends nothing, and a failed update leaves at most rows that the next
resolution hides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.ordering import latest_per_key


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a path that must not exist yet, and return the written
    table read back with ``df``'s schema and column order."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """The table written under ``path`` by an earlier run, or else ``df``, written
    there. Each attempt has a folder of its own and counts once it is complete,
    so a run stopped while writing leaves nothing in the way of the next."""
    spark, attempt = df.sparkSession, 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while files.exists(path_of(f"{path}/{attempt}")):
        if files.exists(path_of(f"{path}/{attempt}/_SUCCESS")):
            return spark.read.parquet(f"{path}/{attempt}")
        attempt += 1
    return write_new(df, f"{path}/{attempt}")


def read_latest(spark: SparkSession, path: str, schema, key: Sequence[str], order: str,
                columns: Sequence[str]) -> DataFrame:
    """The resolved view of an append-only keyed table."""
    return latest_per_key(spark.read.schema(schema).parquet(path), key, order, columns)


def append_newer(new: DataFrame, path: str, key: Sequence[str], order: str,
                 columns: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """Append to the keyed table at ``path`` the rows of ``new`` whose key is
    not stored yet or whose ``order`` is greater than the stored one; return
    the resolved table (latest row per key).

    The rows to append are checkpointed to the shared checkpoint folder
    first, so the append does not depend on the files it adds to.
    """
    spark = new.sparkSession
    incoming = latest_per_key(new.select(*columns), key, order, columns)
    schema = incoming.schema
    if table_exists(spark, path):
        touched = incoming.select(*partition_by).distinct()
        stored = latest_per_key(
            spark.read.schema(schema).parquet(path).join(touched, list(partition_by), "left_semi"),
            key, order, columns).select(*key, F.col(order).alias("_stored"))
        incoming = (incoming.join(stored, list(key), "left")
                    .where(F.col("_stored").isNull() | (F.col(order) > F.col("_stored")))
                    .select(*columns))
    additions = incoming.checkpoint(eager=True)
    additions.write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_latest(spark, path, schema, key, order, columns)


def append_missing(new: DataFrame, path: str, key: Sequence[str], columns: Sequence[str],
                   partition_by: Sequence[str]) -> DataFrame:
    """Append the rows of ``new`` whose key is not stored yet, for tables
    whose rows equal in ``key`` are copies; return the whole table."""
    spark = new.sparkSession
    incoming = new.select(*columns).dropDuplicates(list(key))
    schema = incoming.schema
    if table_exists(spark, path):
        touched = incoming.select(*partition_by).distinct()
        stored = spark.read.schema(schema).parquet(path) \
            .join(touched, list(partition_by), "left_semi").select(*key)
        incoming = incoming.join(stored, list(key), "left_anti")
    # Rebalancing brings a folder's rows together, in several files if they are many.
    additions = incoming.checkpoint(eager=True).hint("rebalance", *partition_by)
    additions.write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*columns)


class NullLinesError(ValueError):
    """A submission would have lines without a class name."""

    def __init__(self, positions: list[int], total: int):
        self.positions = positions
        self.total = total
        super().__init__(f"{total} lines have no class name; first positions: {positions}")


def write_lines(df: DataFrame, text_col: str, order_col: str, path: str,
                report_limit: int = 20) -> None:
    """Write one ``text_col`` value per line in ``order_col`` order, with no
    header or index, as a single text file in the new folder ``path``.

    Refuses to write when any value is null, since a silently skipped line
    would shift every later one; the error lists the first positions.
    """
    missing = df.where(F.col(text_col).isNull())
    n_missing = missing.count()
    if n_missing:
        first = [r[0] for r in missing.select(order_col).orderBy(order_col)
                 .limit(report_limit).collect()]
        raise NullLinesError(first, n_missing)
    # A single file is the requested format. The writer's own partition is
    # sorted, since merging sorted partitions promises no order.
    df.select(order_col, text_col).repartition(1).sortWithinPartitions(order_col).select(text_col) \
        .write.mode("errorifexists").text(path)


def compact(spark: SparkSession, path: str, out_path: str, schema, key: Sequence[str],
            order: str, columns: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the resolved view of the append-only table at ``path`` (one
    latest row per key) to the new folder ``out_path``. The old table is
    left in place; readers switch to the compacted copy."""
    return write_new(read_latest(spark, path, schema, key, order, columns), out_path, partition_by)
