"""Sales reports over delivered order lines, prices and buyers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import join_latest_before, with_global_rank

TOP_PRODUCTS = 10
QUINTILES = 5
# A day's baseline: the same weekday in so many weeks before it.
BASELINE_WEEKS = 12
# Scales the median deviation to a standard deviation of normal data, and how many of those are unusual.
NORMAL_SCALE, UNUSUAL = Decimal("0.6745"), 5


def _delivered(order_items_enriched: DataFrame) -> DataFrame:
    lines = order_items_enriched.where(F.col("order_status") == "delivered")
    return lines.withColumn("order_month", F.trunc("order_date", "month"))


def _money(column: str) -> Column:
    return F.sum(column).cast("decimal(31,2)")


def revenue_with_subtotals(order_items_enriched: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Monthly delivered revenue by country and category, with every subtotal and the grand total.

    A column that a row sums over is NULL and its ``all_`` flag true, so a NULL
    country or category of the data stays a value of its own. Lines are summed per order
    and category before they are repeated for the eight levels.
    """
    per_order = _delivered(order_items_enriched).groupBy("order_month", "customer_id", "order_id", "category").agg(
        F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue")
    )
    rows = per_order.join(stg_customers.select("customer_id", "country"), "customer_id", "left")
    keys = {"order_month": "all_months", "country": "all_countries", "category": "all_categories"}
    levels = rows.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum("units").cast("bigint").alias("units_sold"),
        _money("revenue").alias("revenue"),
    )
    # Without lines there is no grand total either.
    return levels.where("order_count > 0")


def top_products_by_category(order_items_enriched: DataFrame, top: int = TOP_PRODUCTS) -> DataFrame:
    """The products with the highest delivered revenue of each month and category.

    Of equal revenues the smaller product_id comes first. Spark keeps each task's first
    ``top`` rows per group before it shuffles them.
    """
    sums = _delivered(order_items_enriched).groupBy("order_month", "category", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"), _money("line_total").alias("revenue")
    )
    best = Window.partitionBy("order_month", "category").orderBy(F.desc("revenue"), "product_id")
    ranked = sums.where("revenue is not null").withColumn("sales_rank", F.row_number().over(best))
    return ranked.where(F.col("sales_rank") <= top).select(
        "order_month", "category", "sales_rank", "product_id", "units_sold", "revenue"
    )


def customer_value_quintiles(customer_order_summary: DataFrame) -> DataFrame:
    """All buyers ranked by lifetime revenue and split into five groups of equal size.

    Of equal revenues the smaller customer_id ranks higher. If the groups can't be equal, the
    first ones have one customer more.
    """
    buyers = customer_order_summary.where("lifetime_orders > 0").select("customer_id", "lifetime_revenue")
    ranked = with_global_rank(buyers, [F.desc("lifetime_revenue"), F.asc("customer_id")], "value_rank")
    size, larger, place = F.expr(f"_rows div {QUINTILES}"), F.col("_rows") % QUINTILES, F.col("value_rank") - 1
    ranked = ranked.withColumns({"_size": size, "_larger": larger, "_place": place})
    quintile = F.when(
        F.col("_place") < F.col("_larger") * (F.col("_size") + 1), F.expr("_place div (_size + 1)")
    ).otherwise(F.expr("_larger + (_place - _larger * (_size + 1)) div nullif(_size, 0)"))
    return ranked.select("customer_id", "lifetime_revenue", "value_rank", (quintile + 1).cast("int").alias("quintile"))


def _median(values: Column, n: int) -> Column:
    """Exact median of an array of ``n`` decimals, ``n`` even; NULL or a wrong value for fewer."""
    ordered = F.sort_array(values)
    return (F.get(ordered, n // 2 - 1) + F.get(ordered, n // 2)) * F.lit(Decimal("0.5"))


def revenue_anomalies(order_items_enriched: DataFrame) -> DataFrame:
    """Days on which a category's revenue departs from what its weekday usually brings.

    The calendar has no gaps: a category earns 0 on days without a delivered line. A date is
    judged once the same weekday of all twelve weeks before it lies in the calendar, by the median
    of those revenues and their median distance from it. Both stay exact decimals until the end.
    """
    delivered = _delivered(order_items_enriched)
    daily = delivered.groupBy("category", "order_date").agg(F.sum("line_total").alias("_sum"))
    span = daily.agg(F.min("order_date").alias("_from"), F.max("order_date").alias("_to")).where("_from is not null")
    calendar = span.select(F.explode(F.sequence("_from", "_to")).alias("order_date"))
    days = daily.select("category").distinct().join(F.broadcast(calendar)).alias("d").join(
        daily.alias("s"), F.col("d.category").eqNullSafe(F.col("s.category")) & (F.col("d.order_date") == F.col("s.order_date")), "left"
    )
    revenue = F.coalesce("_sum", F.lit(0)).cast("decimal(24,2)")
    days = days.select("d.category", "d.order_date", revenue.alias("_revenue"))
    weekday = Window.partitionBy("category", F.weekday("order_date")).orderBy("order_date")
    earlier = weekday.rowsBetween(-BASELINE_WEEKS, -1)
    judged = (
        days.withColumn("_baseline", F.collect_list("_revenue").over(earlier))
        .where(F.size("_baseline") == BASELINE_WEEKS)
        .withColumn("_expected", _median(F.col("_baseline"), BASELINE_WEEKS))
        .withColumn("_apart", F.transform("_baseline", lambda x: F.abs(x - F.col("_expected"))))
        .withColumn("_spread", _median(F.col("_apart"), BASELINE_WEEKS))
    )
    distance = F.abs(F.col("_revenue") - F.col("_expected"))
    return judged.select(
        "category",
        "order_date",
        F.col("_revenue").cast("decimal(31,2)").alias("revenue"),
        F.col("_expected").cast("double").alias("expected"),
        F.col("_spread").cast("double").alias("spread"),
        (distance * F.lit(NORMAL_SCALE) > F.col("_spread") * UNUSUAL).alias("is_anomaly"),
    )


def last_price_seen_before_order(
    order_items: DataFrame, shop_orders: DataFrame, web_events: DataFrame, event_products: DataFrame
) -> DataFrame:
    """The price of each order line beside the one its customer last saw for the product.

    Takes tables without repeats. A price counts as seen at the time of its event, up to the
    second of the order, however long before. Lines without such an event keep their row.
    """
    orders = shop_orders.select("order_id", "customer_id", "ordered_at")
    lines = order_items.select("order_item_id", "order_id", "product_id", "unit_price").join(orders, "order_id")
    shown = event_products.where("product_id is not null").select("event_id", "product_id", F.col("unit_price").alias("price"))
    events = web_events.where("customer_id is not null").select("event_id", "customer_id", "event_timestamp")
    seen = join_latest_before(
        lines, events.join(shown, "event_id"), ["customer_id", "product_id"], "ordered_at", "event_timestamp", "event_id"
    )
    return seen.select(
        "order_item_id",
        "order_id",
        "unit_price",
        F.col("latest.event_timestamp").alias("seen_at"),
        F.col("latest.price").alias("seen_price"),
        (F.col("unit_price") - F.col("latest.price")).cast("decimal(11,2)").alias("price_change"),
    )
