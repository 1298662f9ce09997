"""Global ranks without gathering all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.sources.tables import written


def with_global_rank(df: DataFrame, order: list[Column], rank: str, parts: int | None = None) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1, and ``_rows``, the number of rows.

    Rows are dealt to partitions by ranges of ``order`` and ranked inside them; a
    partition's ranks begin after the rows of all partitions before it. ``order`` must leave
    no ties, or tied rows share out their ranks in any way.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are chosen from a sample, so they are fixed once by writing the rows.
    dealt = written(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    # One row per partition: small enough for a single window.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_rows"),
    )
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    ranked = dealt.withColumn(rank, inside).join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, (F.col(rank) + F.col("_before")).cast("bigint")).drop("_part", "_before")
