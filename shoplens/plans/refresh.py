"""Order marts that are kept up to date by rewriting only the periods that change.

Daily revenue, weekly delivery levels and monthly returns are stored by period. A small
table names, for every period, the run that last wrote it, its row count and a checksum
of its rows. When orders arrive late or are corrected, the dates they touch tell which
periods can change; those are computed anew from their own orders, and written only if
their checksum differs. The new table of periods is published last, so a stopped run
leaves the marts as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import DEFAULT_AS_OF
from shoplens.plans import marts, staging
from shoplens.plans.models import ShopModels
from shoplens.sources.publish import latest_version, new_version, publish, read_published, version_dir
from shoplens.sources.tables import written

# Mart -> the column that holds its period.
PERIODS = {
    "revenue_daily": "order_date",
    "delivery_performance_weekly": "order_week",
    "returns_analysis_monthly": "return_month",
}
INDEX = "periods"
INDEX_SCHEMA = "mart_name string, period date, version string, row_count bigint, checksum decimal(38,0)"


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """``orders`` with each row of ``updates`` in place of all rows of its order, or added."""
    return orders.join(updates.select("order_id"), "order_id", "left_anti").select(*orders.columns).unionByName(updates)


def changed_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Former and new versions of the orders that ``updates`` changes or adds: order_id and order_date."""
    former = orders.join(updates.select("order_id"), "order_id", "left_semi").select(*orders.columns)
    differing = former.subtract(updates).unionByName(updates.subtract(former))
    return differing.select("order_id", F.to_date("ordered_at").alias("order_date")).distinct()


def _summed(rows: DataFrame, mart: str, version: str) -> DataFrame:
    """Row count and checksum of every period, whatever the order of its rows."""
    row_hash = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns])
    return rows.groupBy(F.col(PERIODS[mart]).alias("period")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(row_hash.cast("decimal(20,0)")).cast("decimal(38,0)").alias("checksum")
    ).select(F.lit(mart).alias("mart_name"), "period", F.lit(version).alias("version"), "row_count", "checksum")


def _folder(root: str, version: str, mart: str) -> str:
    return f"{version_dir(root, version)}/{mart}"


def _write(rows: DataFrame, mart: str, root: str, version: str) -> None:
    """One folder per period; the period also stays a column of the files."""
    period = F.col(PERIODS[mart])
    rows.withColumn("_period", period).repartition("_period").write.partitionBy("_period").parquet(_folder(root, version, mart))


def _publish(spark: SparkSession, root: str, version: str, index: DataFrame, columns: dict[str, DataFrame]) -> None:
    for mart, df in columns.items():
        df.limit(0).write.parquet(f"{_folder(root, version, mart)}-columns")
    index.coalesce(1).write.parquet(f"{version_dir(root, version)}/{INDEX}")
    publish(spark, root, version)


def read_order_mart(spark: SparkSession, root: str, mart: str) -> DataFrame:
    """The mart as last published: the current folder of each of its periods."""
    periods = read_published(spark, root, INDEX).where(F.col("mart_name") == mart).select("version", "period").collect()
    columns = f"{_folder(root, latest_version(spark, root), mart)}-columns"
    folders = [f"{_folder(root, r.version, mart)}/_period={r.period.isoformat()}" for r in periods]
    return spark.read.schema(spark.read.parquet(columns).schema).parquet(columns, *folders)


def build_order_marts(spark: SparkSession, models: ShopModels, root: str) -> DataFrame:
    """Build all periods of the three marts and publish them under ``root``. Returns the table of periods."""
    models.write_once(("orders_enriched", "order_items_enriched"))
    version = new_version()
    frames = {
        "revenue_daily": marts.revenue_daily(models.orders_enriched, models.order_items_enriched),
        "delivery_performance_weekly": marts.delivery_performance_weekly(models.orders_enriched),
        "returns_analysis_monthly": marts.returns_analysis_monthly(models.stg_returns, models.order_items_enriched),
    }
    index = spark.createDataFrame([], INDEX_SCHEMA)
    for mart, df in frames.items():
        rows = written(df, mart)
        _write(rows, mart, root, version)
        index = index.unionByName(_summed(rows, mart, version))
    _publish(spark, root, version, index, frames)
    return read_published(spark, root, INDEX)


def _dates(df: DataFrame) -> list[dt.date]:
    """Distinct dates; never more than the calendar of the shop has."""
    return sorted(r[0] for r in df.distinct().collect() if r[0] is not None)


def _orders_of_periods(models: ShopModels, returned: DataFrame, concerned: Column) -> ShopModels:
    """The models over orders of some dates, and over those with lines in ``returned``."""
    lines = models.stg_order_items.join(returned.select("order_item_id"), "order_item_id", "left_semi").select("order_id")
    ids = written(models.stg_orders.where(concerned).select("order_id").union(lines).distinct(), "orders-to-refresh")
    part = ShopModels(models.spark, models.tables.data_dir, models.as_of, models.tables)
    for name in ("stg_orders", "stg_order_items", "stg_deliveries"):
        whole = getattr(models, name)
        setattr(part, name, whole.join(ids, "order_id", "left_semi").select(*whole.columns))
    part.stg_returns = returned
    part.write_once(("orders_enriched", "order_items_enriched"))
    return part


def refresh_order_marts(
    spark: SparkSession, raw_dir: str, updates: DataFrame, root: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Bring the marts under ``root`` up to date after ``updates`` to the orders in ``raw_dir``.

    Returns one row per mart and period found before or after: mart_name, period, row_count
    (0 if the period vanished) and changed. Periods whose rows stay the same keep their files;
    if none changes, nothing is written or published.
    """
    models = ShopModels(spark, raw_dir, as_of)
    orders = models.tables.shop_orders
    models.stg_orders = staging.stg_orders(apply_order_updates(orders, updates))
    before = read_published(spark, root, INDEX)
    changed = written(changed_orders(orders, updates), "changed-orders")
    days = _dates(changed.select("order_date"))

    # A return belongs to the month it began in, and counts only once its order is known.
    return_month = F.trunc("initiated_at", "month")
    lines = models.stg_order_items.join(changed.select("order_id"), "order_id", "left_semi").select("order_item_id")
    months = _dates(models.stg_returns.join(lines, "order_item_id", "left_semi").select(return_month))
    months = sorted({*months, *(d.replace(day=1) for d in days)})
    weeks = sorted({d - dt.timedelta(days=d.weekday()) for d in days})
    if not days:
        return _report(before, before)

    order_date = F.col("order_date")
    concerned = F.trunc(order_date, "month").isin(months) | F.trunc(order_date, "week").isin(weeks)
    part = _orders_of_periods(models, models.stg_returns.where(return_month.isin(months)), concerned)
    stored = read_order_mart(spark, root, "revenue_daily")
    kept = stored.where(~order_date.isin(days)).drop("revenue_7d_rolling", "orders_7d_rolling")
    fresh = marts.daily_revenue(part.orders_enriched, part.order_items_enriched).where(order_date.isin(days))
    revenue = marts.with_trailing_revenue(kept.unionByName(written(fresh, "fresh-revenue")))
    frames = {
        "revenue_daily": revenue,
        "delivery_performance_weekly": marts.delivery_performance_weekly(part.orders_enriched),
        "returns_analysis_monthly": marts.returns_analysis_monthly(part.stg_returns, part.order_items_enriched),
    }
    # Periods that can change. Trailing sums reach from a changed date to later rows, never to earlier ones.
    concerned_periods = {
        "revenue_daily": lambda period: period >= days[0],
        "delivery_performance_weekly": lambda period: period.isin(weeks),
        "returns_analysis_monthly": lambda period: period.isin(months),
    }
    version = new_version()
    key = ["mart_name", "period"]
    index, any_changed = before, False
    for mart, df in frames.items():
        concerned = concerned_periods[mart]
        rows = written(df.where(concerned(F.col(PERIODS[mart]))), mart)
        now = written(_summed(rows, mart, version), "period-sums")
        differing = now.join(before, [*key, "row_count", "checksum"], "left_anti").select(*before.columns)
        periods = _dates(differing.select("period"))
        if periods:
            _write(rows.where(F.col(PERIODS[mart]).isin(periods)), mart, root, version)
        vanished = before.where((F.col("mart_name") == mart) & concerned(F.col("period"))).join(now, key, "left_anti")
        any_changed = any_changed or bool(periods) or not vanished.isEmpty()
        replaced = vanished.select(*key).unionByName(differing.select(*key))
        index = index.join(replaced, key, "left_anti").unionByName(differing)
    if not any_changed:
        return _report(before, before)
    _publish(spark, root, version, index.select(*before.columns), frames)
    return _report(before, read_published(spark, root, INDEX))


def _report(before: DataFrame, after: DataFrame) -> DataFrame:
    key = ["mart_name", "period"]
    former = before.select(*key, F.struct("row_count", "checksum").alias("former"))
    now = after.select(*key, "row_count", F.struct("row_count", "checksum").alias("now"))
    return former.join(now, key, "full").select(
        *key,
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        (~F.col("former").eqNullSafe(F.col("now"))).alias("changed"),
    )
