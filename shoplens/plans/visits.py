"""Steps of shop visits and where they lead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import absorption_odds
from shoplens.operators.sessionize import gap_bucket, number_buckets
from shoplens.plans.intermediate import FUNNEL_EVENTS, funnel_events
from shoplens.sources.tables import written

PURCHASES = [name for name, stage in FUNNEL_EVENTS.items() if stage == "purchase"]


def session_moves(web_events: DataFrame, event_products: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Every visit to a step before a session's first purchase, with what followed it.

    Returns event_name and product_id of the step, and ``following``, the next event's name
    and product (NULL at the end of the session). Sessions are those of ``session_funnel``;
    events without a customer belong to none. Events are ordered within time buckets as long as the
    session gap, and linked from bucket to bucket, so no task sorts a busy account's whole session.
    """
    names = ["event_id", "customer_id", "event_name", "event_timestamp"]
    events = funnel_events(web_events).where("customer_id is not null").select(*names).distinct()
    # A repeated row is a full copy, so any one of them tells the product.
    products = event_products.groupBy("event_id").agg(F.max("product_id").alias("product_id"))
    place = F.struct("event_timestamp", "event_id", "event_name", "product_id")
    placed = events.join(products, "event_id", "left").select(
        "customer_id", gap_bucket(F.col("event_timestamp"), gap_seconds).alias("_bucket"), place.alias("event")
    )
    placed = written(placed, "session-steps")
    bought = F.col("event.event_name").isin(PURCHASES)
    buckets = placed.groupBy("customer_id", "_bucket").agg(
        F.min("event.event_timestamp").alias("_first"),
        F.max("event.event_timestamp").alias("_last"),
        F.min("event").alias("_opening"),
        F.min(F.when(bought, F.col("event"))).alias("_bought"),
    )
    session = Window.partitionBy("customer_id", "session_number")
    buckets = number_buckets(buckets, "customer_id", gap_seconds).select(
        "customer_id",
        "_bucket",
        F.lead("_opening").over(session.orderBy("_bucket")).alias("_next_opening"),
        F.min("_bought").over(session).alias("_purchase"),
    )
    inside = Window.partitionBy("customer_id", "_bucket").orderBy("event")
    linked = placed.withColumn("_next", F.lead("event").over(inside)).join(buckets, ["customer_id", "_bucket"])
    before = F.col("_purchase").isNull() | (F.col("event") < F.col("_purchase"))
    return linked.where(before).select(
        "event.event_name", "event.product_id", F.coalesce("_next", "_next_opening").alias("following")
    )


def page_step_conversion_odds(web_events: DataFrame, event_products: DataFrame) -> DataFrame:
    """For each step of a visit, the chance that the visit ends in a purchase.

    A step is an event name with the product it was about, if any. From each step a visit is taken to
    go on as all visits to that step did, whatever came before; a session without a purchase ends in exit.
    """
    counted = written(
        session_moves(web_events, event_products).groupBy("event_name", "product_id", "following.event_name", "following.product_id")
        .agg(F.count("*").alias("n")).toDF("event_name", "product_id", "next_name", "next_product", "n"),
        "counted-moves",
    )
    bought = F.col("next_name").isin(PURCHASES)
    steps = counted.groupBy("event_name", "product_id").agg(
        F.sum("n").alias("visits"), F.coalesce(F.sum(F.when(bought, F.col("n"))), F.lit(0)).alias("good")
    )
    # Numbers are given once and then only read.
    steps = written(steps.withColumn("step", F.monotonically_increasing_id()), "visit-steps")
    a, b = (steps.select(F.col("step").alias(s), F.col("event_name").alias(f"{s}_name"), F.col("product_id").alias(f"{s}_product"))
            for s in ("from", "to"))
    moves = (
        counted.where(~bought)
        .join(a, (F.col("event_name") == F.col("from_name")) & F.col("product_id").eqNullSafe(F.col("from_product")))
        .join(b, (F.col("next_name") == F.col("to_name")) & F.col("next_product").eqNullSafe(F.col("to_product")))
        .select(F.col("from").alias("step"), F.col("to").alias("next"), "n")
    )
    odds = absorption_odds(moves, steps)
    return steps.join(odds, "step").select("event_name", "product_id", "visits", F.col("odds").alias("purchase_odds"))
