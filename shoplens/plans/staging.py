"""Staging models: one row per raw row, all raw columns unchanged, plus
derived columns. Text is never trimmed, case-folded or normalised here; the
checks report dirty values instead of hiding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import DEFAULT_AS_OF
from shoplens.functions import as_of_date, flag


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.withColumn("registration_date", F.to_date("registered_at"))


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "category", "subcategory", "brand", "price", "listed_at")


def stg_events(web_events: DataFrame) -> DataFrame:
    return web_events.withColumn("event_date", F.to_date("event_timestamp"))


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    return shop_orders.withColumns(
        {
            "order_date": F.to_date("ordered_at"),
            "net_amount": F.col("total_amount") - F.col("discount_amount"),
            "is_free_shipping": flag(F.col("shipping_method") == "standard_free"),
        }
    )


def stg_order_items(order_items: DataFrame) -> DataFrame:
    return order_items.withColumn("line_total", F.col("quantity") * F.col("unit_price"))


def stg_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumns(
        {
            "transit_days": F.datediff("delivered_at", "shipped_at"),
            "delay_days": F.datediff("delivered_at", "estimated_delivery_at"),
            "is_on_time": flag(F.col("delivered_at") <= F.col("estimated_delivery_at")),
        }
    )


def stg_returns(order_returns: DataFrame) -> DataFrame:
    return order_returns.withColumn("processing_days", F.datediff("received_at", "initiated_at"))


def stg_memberships(memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    end = F.coalesce(F.col("ended_at"), as_of_date(as_of))
    return memberships.withColumn("tenure_days", F.datediff(end, F.col("started_at")))


def stg_membership_benefits(membership_benefits: DataFrame) -> DataFrame:
    return membership_benefits.withColumn("used_date", F.to_date("used_at"))
