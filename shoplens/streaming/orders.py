"""Order-feed stream: daily order counts and amounts per status, counting a
re-sent order once."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from shoplens.schemas import SHOP_ORDERS
from shoplens.streaming.incremental import append_new, batch_dates, ensure_folder, replace_partitions

STORED_ORDERS = StructType(SHOP_ORDERS.fields + [StructField("order_date", DateType())])
DAILY = "status string, orders bigint, gross_amount decimal(20,2), net_amount decimal(21,2), order_date date"
DAILY_COLUMNS = ["order_date", "status", "orders", "gross_amount", "net_amount"]


def daily_order_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("gross_amount"),
        F.sum(F.col("total_amount") - F.col("discount_amount")).cast("decimal(21,2)").alias("net_amount"),
    )


def order_revenue_daily(
    orders: DataFrame, store_path: str, daily_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each order once in a store partitioned by order date, then
    recount the dates the batch touched and replace their partitions."""
    ensure_folder(orders.sparkSession, daily_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(["order_id"]).withColumn("order_date", F.to_date("ordered_at"))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = batch_dates(rows, "order_date")
            if not dates:
                return
            append_new(spark, rows, store_path, STORED_ORDERS, "order_id", "order_date", dates)
            stored = spark.read.schema(STORED_ORDERS).parquet(store_path).where(F.col("order_date").isin(dates))
            replace_partitions(daily_order_revenue(stored), daily_path, "order_date")
        finally:
            rows.unpersist()

    w = orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()
