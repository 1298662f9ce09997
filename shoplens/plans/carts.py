"""Reports on what sessions looked at and put into the cart.

``event_products`` names the product of a view or cart event. Its rows are reduced
to one per customer and time bucket (see ``shoplens.operators.sessionize``) before
they meet the sessions, so events themselves are never joined to sessions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import pct
from shoplens.operators import broadcast_if_small
from shoplens.operators.sessionize import bucket_summaries, gap_bucket, number_buckets, sum_sessions
from shoplens.plans.intermediate import funnel_events, stage_counts

VIEW, CART = "product_viewed", "added_to_cart"


def _events_in_buckets(web_events: DataFrame, names: list[str], gap_seconds: int) -> DataFrame:
    """Distinct events of known customers with one of the names, and their time bucket."""
    wanted = F.col("event_name").isin(names) & F.col("customer_id").isNotNull()
    bucket = gap_bucket(F.col("event_timestamp"), gap_seconds)
    return web_events.where(wanted).select("event_id", "customer_id", "event_name", bucket.alias("_bucket")).distinct()


def _session_buckets(web_events: DataFrame, gap_seconds: int) -> DataFrame:
    """Funnel events of known customers, summed by customer and bucket."""
    events = funnel_events(web_events).where(F.col("customer_id").isNotNull())
    events = events.select("event_id", "customer_id", "event_name", "event_timestamp")
    return bucket_summaries(events, stage_counts(), gap_seconds=gap_seconds, dedupe_on="event_id")


def cart_abandonment_value_daily(web_events: DataFrame, event_products: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Carts filled but not bought, per date on which their session started.

    The value sums quantity times price over what was put into those carts. Lines
    without a quantity or price add nothing, and a date with no priced line has a
    NULL value.
    """
    # In cents, since sessions sum whole numbers.
    cents = F.col("quantity") * (F.col("unit_price") * 100).cast("long")
    filled = (
        _events_in_buckets(web_events, [CART], gap_seconds)
        .join(event_products.select("event_id", cents.alias("cart_cents")), "event_id")
        .groupBy("customer_id", "_bucket")
        .agg(F.sum("cart_cents").alias("cart_cents"))
    )
    buckets = _session_buckets(web_events, gap_seconds).join(filled, ["customer_id", "_bucket"], "left")
    sessions = sum_sessions(buckets, [*stage_counts(), "cart_cents"], gap_seconds=gap_seconds)
    abandoned = sessions.where((F.col("add_to_carts") > 0) & (F.col("purchases") == 0))
    return abandoned.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("abandoned_carts"),
        F.sum(F.col("cart_cents") * F.lit(Decimal("0.01"))).cast("decimal(31,2)").alias("abandoned_value"),
    )


def conversion_funnel_by_category(
    web_events: DataFrame, event_products: DataFrame, products: DataFrame, gap_seconds: int = 1800
) -> DataFrame:
    """Daily funnel of the sessions that viewed or added a product of each category.

    A session counts once in each of its categories; events without a known product
    form the NULL category. Checkouts and purchases are those of sessions that put a
    product of the category into the cart.
    """
    categories = broadcast_if_small(products.select("product_id", "category"))
    touched = (
        _events_in_buckets(web_events, [VIEW, CART], gap_seconds)
        .join(event_products.select("event_id", "product_id"), "event_id", "left")
        .join(categories, "product_id", "left")
        .groupBy("customer_id", "_bucket", "category")
        .agg(*[F.bool_or(F.col("event_name") == name).alias(name) for name in (VIEW, CART)])
    )
    session = Window.partitionBy("customer_id", "session_number")
    buckets = number_buckets(_session_buckets(web_events, gap_seconds), gap_seconds=gap_seconds).select(
        "customer_id",
        "_bucket",
        "session_number",
        F.to_date(F.min("_first").over(session)).alias("session_date"),
        (F.sum("checkout_starts").over(session) > 0).alias("_checkout"),
        (F.sum("purchases").over(session) > 0).alias("_purchase"),
    )
    sessions = (
        touched.join(buckets, ["customer_id", "_bucket"])
        .groupBy("customer_id", "session_number", "session_date", "category", "_checkout", "_purchase")
        .agg(*[F.bool_or(name).alias(name) for name in (VIEW, CART)])
    )
    daily = sessions.groupBy("session_date", "category").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(VIEW).alias("product_view_sessions"),
        F.count_if(CART).alias("add_to_cart_sessions"),
        F.count_if(F.col(CART) & F.col("_checkout")).alias("checkout_start_sessions"),
        F.count_if(F.col(CART) & F.col("_purchase")).alias("purchase_sessions"),
    )
    total, view, cart, checkout, purchase = (F.col(c) for c in daily.columns[2:])
    return daily.select(
        "*",
        pct(cart, view).alias("view_to_cart_rate"),
        pct(checkout, cart).alias("cart_to_checkout_rate"),
        pct(purchase, checkout).alias("checkout_to_purchase_rate"),
        pct(purchase, total).alias("overall_conversion_rate"),
    )
