"""Removal of customers' personal traces from the raw tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.publish import new_version, publish, version_dir
from shoplens.sources.tables import written

REPORT = "table_name string, rows_read bigint, rows_deleted bigint, rows_unlinked bigint, rows_written bigint"


def erase_customers(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """``tables`` without the traces of the customers in ``removed`` (distinct customer_id).

    Their rows in customers, web_events and memberships go, and with them what hangs on those: the
    products of their events and the benefits of their memberships. Their orders stay without a
    customer_id. All other rows stay as they are, repeats included.
    """

    def without(name: str, gone: DataFrame, key: str) -> DataFrame:
        return tables[name].join(gone, key, "left_anti").select(*tables[name].columns)

    def unlinked(name: str) -> DataFrame:
        orders = tables[name].join(removed.withColumn("_removed", F.lit(True)), "customer_id", "left")
        owner = F.when(F.col("_removed").isNull(), F.col("customer_id"))
        return orders.withColumn("customer_id", owner).select(*tables[name].columns)

    events, memberships = (
        tables[name].join(removed, "customer_id", "left_semi").select(key).distinct()
        for name, key in (("web_events", "event_id"), ("memberships", "membership_id"))
    )
    return {
        "customers": without("customers", removed, "customer_id"),
        "web_events": without("web_events", removed, "customer_id"),
        "event_products": without("event_products", events, "event_id"),
        "shop_orders": unlinked("shop_orders"),
        "order_updates": unlinked("order_updates"),
        "memberships": without("memberships", removed, "customer_id"),
        "membership_benefits": without("membership_benefits", memberships, "membership_id"),
    }


def publish_without_removed(
    spark: SparkSession, tables: dict[str, DataFrame], customers_later: DataFrame, root: str, parallel: int = 4
) -> DataFrame:
    """Write ``tables`` without the customers that ``customers_later`` lacks, and publish them together.

    ``read_published(spark, root, "customers")`` reads a cleaned table. A run that stops midway
    publishes nothing. Returns each table's rows read, deleted, unlinked and written.
    """
    ids = tables["customers"].select("customer_id").where("customer_id is not null")
    removed = written(ids.join(customers_later, "customer_id", "left_anti").distinct(), "removed-customers")
    version = new_version()

    def write(name: str, cleaned: DataFrame) -> tuple:
        path = f"{version_dir(root, version)}/{name}"
        cleaned.write.parquet(path)
        # Only orders lose their customer_id, so the further NULLs are the unlinked rows.
        owned = F.count("customer_id") if "customer_id" in cleaned.columns else F.lit(0)
        (read, before), (kept, after) = (df.agg(F.count("*"), owned).first() for df in (tables[name], spark.read.parquet(path)))
        return name, read, read - kept, before - after if read == kept else 0, kept

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(write, *zip(*erase_customers(tables, removed).items())))
    publish(spark, root, version)
    return spark.createDataFrame(report, REPORT)
