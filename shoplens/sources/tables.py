"""Typed scans of the raw shop tables.

Each raw table is a Parquet file or folder named ``<table>.parquet`` in a data
directory. The file's schema is checked against the declared one before any
data is read, so a column that changed name or type fails the job instead of
flowing silently into the models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens import DEFAULT_AS_OF
from shoplens.schemas import DETAIL_TABLES, RAW_TABLES, REPEATING_TABLES, key_of, schema_of
from shoplens.session import new_run_dir


class SchemaMismatch(ValueError):
    """A raw table's columns differ from its declared schema."""


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def check_schema(df: DataFrame, table: str) -> None:
    declared = [(f.name, f.dataType.simpleString()) for f in schema_of(table).fields]
    found = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if declared != found:
        raise SchemaMismatch(f"{table}: expected columns {declared}, found {found}")


def read_raw(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The raw table as stored, repeats included, after a schema check.

    ``fmt='csv'`` reads ``<table>.csv`` (a file or folder) with a header line
    and the declared schema; a record that does not parse fails the job.
    """
    if fmt == "csv":
        from shoplens.sources.csv import read_csv

        path = os.path.join(data_dir, f"{table}.csv")
        header = spark.read.option("header", True).csv(path).columns
        if header != schema_of(table).fieldNames():
            raise SchemaMismatch(f"{table}: expected columns {schema_of(table).fieldNames()}, found {header}")
        return read_csv(spark, path, schema_of(table))
    if fmt != "parquet":
        raise ValueError("fmt must be 'parquet' or 'csv'")
    df = spark.read.parquet(table_path(data_dir, table))
    check_schema(df, table)
    return df


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read again.

    It is computed once, its lineage ends there, and a lost executor costs no
    more than its own tasks. The folder stays until the checkpoint folder is
    cleared, since the returned DataFrame reads it lazily.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tables whose repeats are removed inside a shuffle on another column, the
# one their rows are most often joined or grouped on. A copy carries the
# same value there, so it still meets its original.
CLUSTER_COLUMN = {"order_items": "order_id"}


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """One row per distinct row.

    A repeated row in these feeds is a full copy, so it lands in the same
    hash partition as its original whether the rows are partitioned on the
    key or on any other column. The rows are hash-partitioned on the key, or
    on the order for order lines, and made distinct inside each partition
    with a hash aggregate; the joins and aggregates on that column that
    follow need no further shuffle. Tables with a unique first column need
    no pass at all.
    """
    if table not in REPEATING_TABLES:
        return df
    return df.repartition(CLUSTER_COLUMN.get(table, key_of(table))).distinct()


class ShopTables:
    """Lazy access to the raw tables of one data directory.

    ``raw(name)`` is the table as stored; ``clean(name)`` keeps each repeated
    row once. DataFrames are built once per instance so that models sharing an
    input share one logical plan node.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.data_dir, table)
        return self._raw[table]

    def clean(self, table: str) -> DataFrame:
        if table not in self._clean:
            self._clean[table] = distinct_rows(self.raw(table), table)
        return self._clean[table]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES or name in DETAIL_TABLES:
            return self.clean(name)
        raise AttributeError(name)
