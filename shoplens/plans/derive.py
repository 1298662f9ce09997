"""Derived tables: point-in-time matches, membership ticks and overlaps,
implied benefit uses, order pricing, refundable lines, the combined event
log, customers without orders, samples and surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import DEFAULT_AS_OF
from shoplens.functions import surrogate_key
from shoplens.operators import expand_month_ticks, interval_join, overlapping_spans, sample_by_key


def order_membership_matches(stg_orders: DataFrame, stg_memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every (order, membership) pair of one customer whose span covers the
    order date; orders without a match give no row."""
    orders = stg_orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    spans = stg_memberships.select("customer_id", "membership_id", "plan_name", "started_at", "ended_at")
    pairs = interval_join(orders, spans, "customer_id", "order_date", "started_at", "ended_at", as_of, how="inner")
    return pairs.select("order_id", "membership_id", "customer_id", "order_date", "plan_name")


def membership_month_ticks(stg_memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    ticks = expand_month_ticks(stg_memberships, "started_at", "ended_at", as_of)
    return ticks.select("membership_id", "tick_date", "customer_id", "plan_name", "tick_month")


def overlapping_memberships(stg_memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    pairs = overlapping_spans(stg_memberships, "customer_id", "membership_id", "started_at", "ended_at", as_of)
    return pairs.select(
        "first_membership_id", "second_membership_id", "customer_id", "overlap_start", "overlap_end"
    )


def benefit_ledger(stg_orders: DataFrame, stg_memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Benefit uses implied by member orders: free delivery when the shipping
    method contains 'free', the member discount when a discount was given."""
    matches = order_membership_matches(stg_orders, stg_memberships, as_of).select("order_id", "membership_id", "customer_id")
    orders = stg_orders.select("order_id", "ordered_at", "shipping_method", "discount_amount")
    joined = matches.join(orders, "order_id", "inner")
    types = F.array_compact(
        F.array(
            F.when(F.col("shipping_method").contains("free"), F.lit("free_delivery")),
            F.when(F.col("discount_amount") > 0, F.lit("discount_10pct")),
        )
    )
    return joined.select(
        "order_id", "membership_id", F.explode(types).alias("benefit_type"), "customer_id",
        F.col("ordered_at").alias("used_at"),
    )


def price_orders(
    stg_orders: DataFrame, stg_order_items: DataFrame, stg_memberships: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Each order priced from its lines, with the member discount and the
    member shipping upgrade."""
    priced = stg_order_items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    totals = priced.groupBy("order_id").agg(F.sum("line_total").cast("decimal(31,2)").alias("computed_total"))
    member_orders = (
        order_membership_matches(stg_orders, stg_memberships, as_of)
        .select("order_id")
        .distinct()
        .withColumn("_member", F.lit(True))
    )
    out = (
        stg_orders.select("order_id", "shipping_method")
        .join(totals, "order_id", "left")
        .join(member_orders, "order_id", "left")
    )
    is_member = F.coalesce(F.col("_member"), F.lit(False))
    discount = F.when(
        F.col("computed_total").isNotNull(),
        F.when(is_member, F.round(F.col("computed_total") * F.lit(0.10).cast("decimal(3,2)"), 2)).otherwise(F.lit(0)),
    ).cast("decimal(31,2)")
    shipping = F.when(is_member & (F.col("shipping_method") == "standard"), F.lit("standard_free")).otherwise(
        F.col("shipping_method")
    )
    return out.select(
        "order_id", "computed_total", is_member.alias("is_member"), discount.alias("discount"),
        shipping.alias("shipping_method"),
        (F.col("computed_total") - discount).alias("net_total"),
    )


def refundable_lines(stg_order_items: DataFrame, stg_orders: DataFrame, statuses=("returned",)) -> DataFrame:
    """Lines of orders with one of the given statuses, with a full refund value."""
    orders = stg_orders.where(F.col("status").isin(list(statuses))).select("order_id", "ordered_at")
    lines = stg_order_items.join(orders, "order_id", "inner")
    return lines.select(
        "order_item_id", "order_id", "product_id", "quantity", "ordered_at",
        F.col("line_total").alias("refund_amount"),
    )


def event_log_union(stg_events: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Click events plus one registration event per registered customer."""
    registrations = stg_customers.where(F.col("registered_at").isNotNull()).select(
        F.concat(F.lit("reg-"), F.col("customer_id")).alias("event_id"),
        "customer_id",
        F.lit("account_registered").alias("event_name"),
        F.col("registered_at").alias("event_timestamp"),
        F.lit("{}").alias("properties"),
    )
    clicks = stg_events.select("event_id", "customer_id", "event_name", "event_timestamp", "properties")
    return clicks.unionByName(registrations)


def customers_without_orders(customers: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Customers whose id appears on no order of any status."""
    ordered = shop_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(ordered, "customer_id", "left_anti")


def sample_customers(customers: DataFrame, fraction: float, seed: int) -> DataFrame:
    return sample_by_key(customers, "customer_id", fraction, seed)


def return_surrogate_keys(order_returns: DataFrame) -> DataFrame:
    """Each return with a stable key derived from order, line and start date."""
    key = surrogate_key(F.col("order_id"), F.col("order_item_id"), F.col("initiated_at"))
    return order_returns.select("return_id", "order_id", "order_item_id", key.alias("return_key"))
