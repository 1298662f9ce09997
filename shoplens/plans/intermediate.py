"""Intermediate models: orders, order lines, customers and sessions at the
grain the marts share.

Children are aggregated to the parent's grain before they are joined, and
joins on the same key are kept adjacent so that Spark shuffles each side once
per key. The product catalogue has a fixed size and is broadcast; every other
join is left to adaptive execution, which broadcasts only sides whose
measured size is under the threshold and splits skewed partitions otherwise.
The catalogue's size is checked before it is broadcast; a larger one is
joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens import DEFAULT_AS_OF
from shoplens.functions import as_of_date, exact_mean, furthest_stage, order_count_segment
from shoplens.operators import broadcast_if_small, session_rollup, sessionize

ORDERS_ENRICHED_COLUMNS = [
    "order_id", "customer_id", "country", "order_date", "order_status", "total_amount",
    "net_amount", "is_free_shipping", "item_count", "total_units", "carrier", "transit_days",
    "delay_days", "is_on_time", "is_member_order", "membership_plan", "order_year",
    "order_month", "order_week",
]


def orders_enriched(
    stg_orders: DataFrame,
    stg_customers: DataFrame,
    stg_order_items: DataFrame,
    stg_deliveries: DataFrame,
    stg_memberships: DataFrame,
    as_of=DEFAULT_AS_OF,
) -> DataFrame:
    """Each order with country, basket size, delivery metrics and membership.

    One row per order, per delivery and per covering membership: an order
    with two deliveries or two covering memberships appears twice, which the
    model checks report.
    """
    basket = stg_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum("quantity").cast("long").alias("total_units")
    )
    delivery = stg_deliveries.select("order_id", "carrier", "transit_days", "delay_days", "is_on_time")
    by_order = stg_orders.join(basket, "order_id", "left").join(delivery, "order_id", "left")
    # A customer's country and memberships are put into one row first: orders
    # then meet them in a single join, which Spark splits where a customer has
    # very many orders.
    span = F.struct("membership_id", F.col("plan_name").alias("membership_plan"), "started_at", "ended_at")
    spans = stg_memberships.groupBy("customer_id").agg(F.collect_list(span).alias("_spans"))
    people = stg_customers.select("customer_id", "country").join(spans, "customer_id", "full")
    covering = F.filter(
        "_spans", lambda s: F.col("order_date").between(s.started_at, F.coalesce(s.ended_at, as_of_date(as_of)))
    )
    matched = by_order.join(people, "customer_id", "left").select("*", F.inline_outer(covering))
    return matched.select(
        "order_id", "customer_id", "country", "order_date",
        F.col("status").alias("order_status"), "total_amount", "net_amount", "is_free_shipping",
        "item_count", "total_units", "carrier", "transit_days", "delay_days", "is_on_time",
        F.col("membership_id").isNotNull().alias("is_member_order"), "membership_plan",
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
        F.trunc("order_date", "week").alias("order_week"),
    )


def order_items_enriched(stg_order_items: DataFrame, stg_products: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each order line with its product and order; orphan lines are dropped."""
    products = broadcast_if_small(
        stg_products.select("product_id", "brand", "category", "subcategory", F.col("price").alias("current_price"))
    )
    orders = stg_orders.select("order_id", "customer_id", "order_date", F.col("status").alias("order_status"))
    # Products come last, so that their texts aren't shuffled with the lines.
    lines = stg_order_items.join(orders, "order_id", "inner").join(products, "product_id", "inner")
    return lines.select(
        "order_item_id", "order_id", "customer_id", "order_date", "order_status", "product_id",
        "brand", "category", "subcategory", "quantity", "unit_price", "line_total", "current_price",
    )


def customer_order_summary(stg_customers: DataFrame, stg_orders: DataFrame, stg_returns: DataFrame) -> DataFrame:
    """Lifetime metrics and order-count segment for every customer."""
    per_customer = stg_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lifetime_orders"),
        F.sum("net_amount").alias("_revenue"),
        F.count("net_amount").alias("_priced"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(F.col("status") == "completed").alias("completed_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
    )
    returns = (
        stg_returns.select("order_id")
        .join(stg_orders.select("order_id", "customer_id"), "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("lifetime_returns"))
    )
    joined = (
        stg_customers.select("customer_id", "country", "registration_date")
        .join(per_customer, "customer_id", "left")
        .join(returns, "customer_id", "left")
    )
    zero = F.lit(0).cast("long")
    orders = F.coalesce("lifetime_orders", zero)
    return joined.select(
        "customer_id", "country", "registration_date",
        F.trunc("registration_date", "month").alias("signup_cohort"),
        orders.alias("lifetime_orders"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(21,2)").alias("lifetime_revenue"),
        F.coalesce(exact_mean(F.col("_revenue"), F.col("_priced"), total_scale=2), F.lit(0.0)).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.coalesce("completed_orders", zero).alias("completed_orders"),
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        F.coalesce("lifetime_returns", zero).alias("lifetime_returns"),
        order_count_segment(orders).alias("customer_segment"),
        F.datediff("last_order_date", "first_order_date").alias("customer_lifespan_days"),
    )


# Funnel event names and the stage each one counts towards.
FUNNEL_EVENTS = {
    "page_view": "page_view",
    "product_viewed": "product_view",
    "added_to_cart": "add_to_cart",
    "checkout_started": "checkout_start",
    "payment_submitted": "purchase",
    "order_confirmed": "purchase",
}

# Stage -> (count column, reached column)
STAGE_COLUMNS = {
    "page_view": ("page_views", "reached_page_view"),
    "product_view": ("product_views", "reached_product_view"),
    "add_to_cart": ("add_to_carts", "reached_add_to_cart"),
    "checkout_start": ("checkout_starts", "reached_checkout_start"),
    "purchase": ("purchases", "reached_purchase"),
}


def funnel_events(events: DataFrame) -> DataFrame:
    """Only the six funnel event names, matched exactly."""
    return events.where(F.col("event_name").isin(list(FUNNEL_EVENTS)))


def with_stage_flags(sessions: DataFrame) -> DataFrame:
    """Adds the reached_* flags and the furthest stage from stage counts."""
    flags = {reached: F.col(count_col) > 0 for count_col, reached in STAGE_COLUMNS.values()}
    sessions = sessions.withColumns(flags)
    reached = {stage: F.col(r) for stage, (_, r) in STAGE_COLUMNS.items()}
    return sessions.withColumn("furthest_stage", furthest_stage(reached))


def session_funnel(web_events: DataFrame, gap_seconds: int = 1800, repeats: bool = True) -> DataFrame:
    """Browsing sessions with stage counts and the furthest stage reached.

    Takes the event feed as delivered, repeats included: the name filter is
    pushed into the scan, repeated events are dropped inside the one
    event-level shuffle, and sessions are summed from per-bucket summaries.
    Non-funnel events are dropped before gaps are measured, so they never
    bridge two sessions. Events without a customer form one row with NULL
    session and customer ids. Without ``repeats`` in ``web_events`` there is
    no event-level shuffle.
    """
    events = funnel_events(web_events).select("event_id", "customer_id", "event_name", "event_timestamp")
    dedupe_on = "event_id" if repeats else None
    return as_session_funnel(
        session_rollup(events, stage_counts(), "customer_id", "event_timestamp", gap_seconds, dedupe_on=dedupe_on)
    )


def stage_counts() -> dict[str, Column]:
    """The events that each stage's count column counts."""
    return {
        count_col: F.col("event_name").isin([n for n, s in FUNNEL_EVENTS.items() if s == stage])
        for stage, (count_col, _) in STAGE_COLUMNS.items()
    }


def as_session_funnel(sessions: DataFrame) -> DataFrame:
    """Summed sessions with id, duration, stage flags and date."""
    sessions = sessions.withColumn(
        "session_id", F.concat(F.col("customer_id"), F.lit("-"), F.col("session_number").cast("string"))
    )
    minutes = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")).cast("double") / 60e6
    sessions = with_stage_flags(sessions.withColumn("session_duration_minutes", minutes))
    return sessions.select(
        "session_id", "customer_id", "session_start", "session_end", "session_duration_minutes",
        "total_events", "page_views", "product_views", "add_to_carts", "checkout_starts", "purchases",
        "reached_page_view", "reached_product_view", "reached_add_to_cart", "reached_checkout_start",
        "reached_purchase", "furthest_stage", F.to_date("session_start").alias("session_date"),
    )


def sessionize_events(web_events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Every distinct event, any name, tagged with its session number and id.
    Takes the feed as delivered; repeats are dropped inside the sessionizer."""
    events = web_events.select("event_id", "customer_id", "event_name", "event_timestamp")
    return sessionize(events, "customer_id", "event_timestamp", gap_seconds, dedupe_on="event_id")
