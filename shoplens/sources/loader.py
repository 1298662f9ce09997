"""Ingest of the nine raw tables into clean, published raw tables.

Per table: the declared schema is enforced; rows repeated exactly are kept
once; a row whose key is NULL, or whose key value occurs in distinct rows
that differ in another column, is quarantined with all its versions; every
other distinct row is written unchanged. Clean and quarantined rows of all
tables are published together (see ``publish``), so a rerun replaces the
earlier output with identical tables and a stopped run leaves the earlier
tables readable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.broadcast import broadcast_if_small
from shoplens.schemas import RAW_TABLES
from shoplens.sources.publish import new_version, publish, version_dir
from shoplens.sources.tables import read_raw, written

REPORT_SCHEMA = "table_name string, rows_read bigint, duplicate_rows bigint, quarantined_rows bigint, rows_written bigint"


def classify_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows with their copy count and a flag for a bad key.

    A key has conflicting versions when the smallest and largest of its
    distinct rows differ. Both are plain aggregates, combined before the
    shuffle, so a key held by a large share of the rows is not gathered into
    one task.
    """
    cols = rows.columns
    key = cols[0]
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    row = F.struct(*[F.col(c) for c in cols])
    spread = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    conflicting = spread.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        F.col(key).alias("_conflict_key"), F.lit(True).alias("_conflict")
    )
    flagged = versions.join(conflicting, F.col(key) == F.col("_conflict_key"), "left")
    bad = F.col(key).isNull() | F.coalesce(F.col("_conflict"), F.lit(False))
    return flagged.withColumn("_bad", bad).drop("_conflict_key", "_conflict")


def repeated_keys(raw: DataFrame) -> DataFrame:
    """Keys held by more than one row, found by reading and shuffling the key alone."""
    key = raw.columns[0]
    return raw.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)


def _load_table(spark: SparkSession, src_dir: str, out: str, table: str, fmt: str) -> tuple:
    raw = read_raw(spark, src_dir, table, fmt)
    cols = raw.columns
    key = cols[0]
    repeated = broadcast_if_small(written(repeated_keys(raw), f"{table}-repeated-keys"))
    # Only rows without a key or with a repeated one need a look at all columns.
    doubtful = raw.where(F.col(key).isNull()).unionByName(raw.join(repeated, key, "left_semi"))
    classified = written(classify_rows(doubtful), f"{table}-repeated-rows")
    single = raw.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(*cols)
    single.unionByName(classified.where(~F.col("_bad")).select(*cols)).write.parquet(f"{out}/raw/{table}")
    classified.where(F.col("_bad")).select(*cols).write.parquet(f"{out}/quarantine/{table}")
    copies, distinct, bad = classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)), F.count(F.lit(1)), F.count_if("_bad")
    ).first()
    read = raw.count()
    repeats = copies - distinct
    return (table, read, repeats, bad, read - repeats - bad)


def load_raw_tables(
    spark: SparkSession, src_dir: str, dst_root: str, fmt: str = "parquet", parallel: int = 3
) -> DataFrame:
    """Load every raw table from ``src_dir`` (Parquet, or CSV files with a
    header when ``fmt='csv'``) and publish a new version under ``dst_root``
    with ``raw/<table>`` and ``quarantine/<table>`` Parquet folders.
    Returns the per-table counts. Up to ``parallel`` tables load at once as
    concurrent Spark jobs."""
    version = new_version()
    out = version_dir(dst_root, version)
    # Schemas are checked for every table before any data is written.
    for table in RAW_TABLES:
        read_raw(spark, src_dir, table, fmt)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_load_table, spark, src_dir, out, t, fmt) for t in RAW_TABLES]
        report = [f.result() for f in futures]
    publish(spark, dst_root, version)
    return spark.createDataFrame(report, REPORT_SCHEMA)
