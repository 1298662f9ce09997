"""Building blocks for idempotent micro-batch writes into date-partitioned
Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Make the folder of a table if there is none, so that it reads as empty before its first row."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


def stream_table(spark: SparkSession, data_dir: str, table: str, schema: StructType, max_files_per_trigger=None) -> DataFrame:
    """A file stream over ``<data_dir>/<table>.parquet``, a file or a folder
    of files, read in file order."""
    path = os.path.join(data_dir, f"{table}.parquet")
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def batch_dates(batch: DataFrame, column: str) -> list:
    """The distinct dates in a micro-batch: at most one per calendar day, so
    the list is small whatever the batch size."""
    return [r[0] for r in batch.select(column).distinct().collect() if r[0] is not None]


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, dates: list) -> DataFrame | None:
    """Rows of the given date partitions of a table, or None before the
    table's first write. Partition pruning keeps the scan to those dates."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(F.col(column).isin(dates))


def clustered(df: DataFrame, column: str) -> DataFrame:
    """Rows grouped by date for writing, by size: a batch of many dates writes
    few files per date, and a date with very many rows is split over tasks."""
    return df.hint("rebalance", F.col(column))


def append_new(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    schema: StructType,
    key: str,
    column: str,
    dates: list,
) -> None:
    """Append the batch's rows whose key is not yet in the table.

    The anti-join runs against the partitions of the batch's dates only; a
    row's date follows from its content, so a repeated row always meets its
    earlier copy there.
    """
    existing = read_partitions(spark, path, schema, column, dates)
    new = batch if existing is None else batch.join(existing.select(key, column), [key, column], "left_anti")
    clustered(new, column).write.mode("append").partitionBy(column).parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Replace exactly the date partitions present in ``df``."""
    (
        clustered(df, column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def compact_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    dates: list,
    transform=None,
) -> None:
    """Rewrite the given date partitions with one file each, optionally
    passing their rows through ``transform`` first (for example to keep only
    the newest version of each row).

    Run it only for dates no stream still writes to, such as dates older
    than the allowed lateness. The rows are checkpointed to the session's
    checkpoint folder before the partitions are replaced, because a table
    cannot be overwritten from a plan that still reads it.
    """
    from shoplens.session import checkpoint_root

    checkpoint_root(spark)
    rows = read_partitions(spark, path, schema, column, dates)
    if rows is None:
        return
    if transform is not None:
        rows = transform(rows)
    frozen = rows.checkpoint(eager=True)
    replace_partitions(frozen, path, column)
