"""Every version of a table's rows over successive full loads, kept as validity spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import as_of_date
from shoplens.sources.publish import latest_version, new_version, publish, read_published, version_dir

TABLE = "history"


def add_load(history: DataFrame | None, load: DataFrame, loaded_on, key: str) -> DataFrame:
    """``history`` after a full load: the loaded columns with ``valid_from`` and ``valid_to``.

    A row that the load has unchanged stays open. One that changed or is gone ends on the date
    of the load, and each new version begins there. All columns are compared as stored, NULL
    being equal to NULL. Loads have one row per key and come in order of their dates.
    """
    day = as_of_date(loaded_on)
    versions = load.withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    if history is None:
        return versions
    row = F.struct(*load.columns)
    former = history.where("valid_to is null").select(F.col(key).alias("_key"), F.struct("*").alias("_former"), row.alias("_old"))
    loaded = versions.select(F.col(key).alias("_key"), F.struct("*").alias("_loaded"), row.alias("_new"))
    same = F.col("_old").eqNullSafe(F.col("_new"))
    ended = F.col("_former").withField("valid_to", day)
    spans = F.when(same, F.array("_former")).otherwise(
        F.filter(F.array(F.when(F.col("_former").isNotNull(), ended), F.col("_loaded")), lambda x: x.isNotNull())
    )
    current = former.join(loaded, "_key", "full").select(F.inline(spans))
    return history.where("valid_to is not null").unionByName(current)


def take_load(spark: SparkSession, root: str, load: DataFrame, loaded_on, key: str) -> DataFrame:
    """Take a full load into the history stored under ``root``, and return that.

    Nothing is written if the history holds the load already, as when one is taken again. Any other
    load must be later than those before it.
    """
    history = None
    if latest_version(spark, root) is not None:
        history = read_published(spark, root, TABLE)
        day = as_of_date(loaded_on)
        held = history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        if load.exceptAll(held.select(*load.columns)).isEmpty() and held.count() == load.count():
            return history
        if not history.where((F.col("valid_from") >= day) | (F.col("valid_to") >= day)).isEmpty():
            raise ValueError(f"a load of {loaded_on} or later was taken already, with other rows")
    version = new_version()
    add_load(history, load, loaded_on, key).write.parquet(f"{version_dir(root, version)}/{TABLE}")
    publish(spark, root, version)
    return read_published(spark, root, TABLE)
