"""How long customers take from filling the cart to buying, from a stream of distinct events.

Carts and purchases of a customer meet in a join of two streams, whose state Spark drops
once the watermark has passed. Events that arrive later than that are told apart beforehand and kept in a
table of their own; they meet all stored events when the result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.streaming.incremental import ensure_folder

CART = "added_to_cart"
PURCHASES = ("payment_submitted", "order_confirmed")
# How far behind the latest event others may arrive and still meet the join's state.
LATENESS = "3 days"
WITHIN = "24 hours"
STEPS = "event_id string, customer_id string, event_name string, event_timestamp timestamp_ntz, batch bigint"
MARKS = "latest timestamp_ntz, batch bigint"
PAIRS = "cart_event_id string, customer_id string, carted_at timestamp_ntz, purchased_at timestamp_ntz"


def split_late_events(
    clean_events: DataFrame, root: str, checkpoint: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Write cart and purchase events of known customers to ``root``/on_time or ``root``/late.

    An event is late if it lies more than ``lateness`` before the latest one of earlier batches.
    Each batch has folders of its own, which it replaces if it is written again.
    """
    for name in ("on_time", "late", "marks"):
        ensure_folder(clean_events.sparkSession, f"{root}/{name}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(F.col("event_name").isin(CART, *PURCHASES) & F.col("customer_id").isNotNull())
        rows = rows.select("event_id", "customer_id", "event_name", "event_timestamp")
        marks = spark.read.schema(MARKS).parquet(f"{root}/marks").where(F.col("batch") < batch_id)
        mark = marks.agg(F.max("latest")).first()[0]
        late = F.lit(False) if mark is None else F.col("event_timestamp") < F.lit(mark) - F.expr(f"interval {lateness}")
        rows.where(~late).write.mode("overwrite").parquet(f"{root}/on_time/batch={batch_id}")
        rows.where(late).write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        rows.agg(F.max("event_timestamp").alias("latest")).write.mode("overwrite").parquet(f"{root}/marks/batch={batch_id}")

    writer = clean_events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _instant(column: str) -> Column:
    """The same clock time as an instant, whatever the session's time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(column)))


def _sides(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    carts = events.where(F.col("event_name") == CART).select(
        F.col("event_id").alias("cart_event_id"), "customer_id", F.col("event_timestamp").alias("carted_at"),
        _instant("event_timestamp").alias("cart_time"),
    )
    purchases = events.where(F.col("event_name").isin(*PURCHASES)).select(
        F.col("customer_id").alias("buyer"), F.col("event_timestamp").alias("purchased_at"),
        _instant("event_timestamp").alias("purchase_time"),
    )
    return carts, purchases


def _pairs(carts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Carts with all purchases of their customer at the same time or up to ``WITHIN`` later."""
    near = F.expr(f"purchase_time >= cart_time and purchase_time <= cart_time + interval {WITHIN}")
    pairs = carts.join(purchases, (F.col("customer_id") == F.col("buyer")) & near)
    return pairs.select("cart_event_id", "customer_id", "carted_at", "purchased_at")


def join_carts_and_purchases(
    spark: SparkSession, root: str, checkpoint: str, lateness: str = LATENESS, trigger: dict | None = None
) -> StreamingQuery:
    """Append pairs of carts and purchases from ``root``/on_time to ``root``/pairs.

    State older than ``lateness`` and ``WITHIN`` together is dropped. The watermark follows the events
    of finished batches, as the split before it does, so no event there is too late.
    """
    ensure_folder(spark, f"{root}/pairs")
    carts, purchases = _sides(spark.readStream.schema(STEPS).parquet(f"{root}/on_time"))
    pairs = _pairs(carts.withWatermark("cart_time", lateness), purchases.withWatermark("purchase_time", lateness))
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", f"{root}/pairs")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_cart_to_purchase_time(spark: SparkSession, root: str) -> DataFrame:
    """Each cart event that a purchase followed, with the earliest one, late events included."""
    on_time, late = (spark.read.schema(STEPS).parquet(f"{root}/{name}") for name in ("on_time", "late"))
    carts, purchases = _sides(on_time)
    late_carts, late_purchases = _sides(late)
    pairs = (
        spark.read.schema(PAIRS).parquet(f"{root}/pairs")
        .unionByName(_pairs(late_carts, purchases.unionByName(late_purchases)))
        .unionByName(_pairs(carts, late_purchases))
    )
    first = pairs.groupBy("cart_event_id", "customer_id", "carted_at").agg(F.min("purchased_at").alias("purchased_at"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("carted_at"), F.col("purchased_at")) / F.lit(60e6)
    return first.withColumn("minutes_to_purchase", minutes)
