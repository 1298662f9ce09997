"""As-of join: for each row, the latest earlier row of the same keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_latest_before(
    left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str, tie: str, name: str = "latest"
) -> DataFrame:
    """``left`` with a struct column ``name``: the row of ``right`` that has the same keys and
    the greatest ``right_time`` at or before ``left_time``, NULL if there is none.

    Of several rows at that time, the one with the greatest ``tie`` counts. NULL keys match
    nothing. All rows of ``left`` are kept.

    Time is cut into days. Rows meet within one day of their keys, and each day begins with the latest
    row of the days before it. No task therefore sorts more than one day of one key, and what
    is carried from day to day is one row per key and day.
    """
    columns = [right_time, tie, *(c for c in right.columns if c not in (*keys, right_time, tie))]
    found = right.where(_known(keys) & F.col(right_time).isNotNull()).select(
        *keys, F.to_date(right_time).alias("_day"), F.col(right_time).alias("_time"), F.struct(*columns).alias("_found")
    )
    asked = left.select(
        *keys, F.to_date(left_time).alias("_day"), F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row")
    )
    matchable = _known(keys) & F.col("_time").isNotNull()
    slot = [*keys, "_day"]
    latest = found.groupBy(*slot).agg(F.max("_found").alias("_found"))
    none = F.lit(None).cast(found.schema["_found"].dataType)
    days = (
        asked.where(matchable).select(*slot, none.alias("_found"))
        .unionByName(latest)
        .groupBy(*slot)
        .agg(F.max("_found").alias("_found"), F.max(F.col("_found").isNull()).alias("_asked"))
    )
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_found", F.last("_found", ignorenulls=True).over(earlier)).where("_asked and _found is not null")
    start = carried.select(*slot, F.lit(None).cast(found.schema["_time"].dataType).alias("_time"), "_found")
    rows = found.unionByName(start).unionByName(asked.where(matchable), allowMissingColumns=True)
    # Carried rows have no time and come first; at the same time, found rows come before those that ask.
    order = [F.asc_nulls_first("_time"), F.col("_row").isNotNull(), F.col(f"_found.{tie}")]
    so_far = Window.partitionBy(*slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.withColumn(name, F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    rest = asked.where(~matchable).select("_row", none.alias(name))
    return matched.select("_row", name).unionByName(rest).select("_row.*", name)


def _known(keys: list[str]) -> Column:
    out = F.lit(True)
    for key in keys:
        out = out & F.col(key).isNotNull()
    return out
