"""The eight marts and their documented variants.

Each mart is a function of staging and intermediate models. Options select
the variant forms: returns charged to the returned line instead of the whole
order, rolling sums over calendar days instead of rows, delivery levels over
arrived parcels only, and a return rate against delivered orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import exact_mean, pct, ratio, run_rate, uplift_pct
from shoplens.operators import broadcast_if_small, expand_month_ticks, rolling_sum_days, rolling_sum_rows


def funnel_sums(session_funnel: DataFrame) -> DataFrame:
    """Sessions of each day that reach each stage, and the sum of their durations.

    Session ids are unique, so distinct counts are plain conditional counts
    of non-NULL ids. The NULL-customer row counts in the mean duration only.
    """
    has_id = F.col("session_id").isNotNull()
    return session_funnel.groupBy("session_date").agg(
        F.count_if(has_id).alias("total_sessions"),
        F.count_if(has_id & F.col("reached_product_view")).alias("product_view_sessions"),
        F.count_if(has_id & F.col("reached_add_to_cart")).alias("add_to_cart_sessions"),
        F.count_if(has_id & F.col("reached_checkout_start")).alias("checkout_start_sessions"),
        F.count_if(has_id & F.col("reached_purchase")).alias("purchase_sessions"),
        # Durations are whole microseconds; summing them as integers keeps
        # the mean independent of how rows are spread over partitions.
        F.sum(F.round(F.col("session_duration_minutes") * 60e6).cast("long")).alias("_micros"),
        F.count("session_duration_minutes").alias("_n"),
    )


def funnel_rates(sums: DataFrame) -> DataFrame:
    """The daily funnel from its sums: mean duration and step-to-step conversion."""
    daily = sums.withColumn(
        "avg_session_duration_minutes",
        F.try_divide(F.col("_micros").cast("double"), F.col("_n").cast("double") * 60e6),
    )
    c = F.col
    return daily.select(
        "session_date", "total_sessions", "product_view_sessions", "add_to_cart_sessions",
        "checkout_start_sessions", "purchase_sessions", "avg_session_duration_minutes",
        pct(c("product_view_sessions"), c("total_sessions")).alias("view_rate"),
        pct(c("add_to_cart_sessions"), c("product_view_sessions")).alias("view_to_cart_rate"),
        pct(c("checkout_start_sessions"), c("add_to_cart_sessions")).alias("cart_to_checkout_rate"),
        pct(c("purchase_sessions"), c("checkout_start_sessions")).alias("checkout_to_purchase_rate"),
        pct(c("purchase_sessions"), c("total_sessions")).alias("overall_conversion_rate"),
    )


def conversion_funnel_daily(session_funnel: DataFrame) -> DataFrame:
    """Sessions reaching each stage per day and step-to-step conversion."""
    return funnel_rates(funnel_sums(session_funnel))


def product_performance(
    order_items_enriched: DataFrame,
    stg_returns: DataFrame,
    stg_order_items: DataFrame,
    stg_products: DataFrame,
    return_key: str = "order_id",
) -> DataFrame:
    """Delivered sales, buyers, first and last sale, and returns per product.

    ``return_key='order_id'`` charges each return to every product of its
    order (the default rule); ``'order_item_id'`` charges it only to the
    product of the returned line.
    """
    sold = order_items_enriched.where(F.col("order_status") == "delivered")
    # Pre-aggregate to (product, order) so that the distinct counts shuffle
    # one row per product and order rather than one per line.
    # The customer is a property of the order, so grouping by it adds no
    # groups and keeps the aggregate hash-based.
    per_order = sold.groupBy("product_id", "order_id", "customer_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum("line_total").alias("_revenue"),
        F.sum("unit_price").alias("_price_sum"),
        F.count("unit_price").alias("_price_n"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    sales = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders_containing_product"),
        F.sum("_units").cast("long").alias("total_units_sold"),
        F.sum("_revenue").cast("decimal(31,2)").alias("total_revenue"),
        F.sum("_price_sum").alias("_price_sum"),
        F.sum("_price_n").alias("_price_n"),
        F.count_distinct("customer_id").alias("unique_buyers"),
        F.min("_first").alias("first_sold_date"),
        F.max("_last").alias("last_sold_date"),
    )
    # The catalogue has a fixed size; its attributes are broadcast after a
    # size check.
    attrs = broadcast_if_small(stg_products.select("product_id", "brand", "category", "subcategory"))
    if return_key == "order_id":
        lines = stg_order_items.select("order_id", "product_id")
        charged = stg_returns.select("order_id").join(lines, "order_id", "inner")
    elif return_key == "order_item_id":
        lines = stg_order_items.select("order_item_id", "product_id")
        charged = stg_returns.select("order_item_id").join(lines, "order_item_id", "inner")
    else:
        raise ValueError("return_key must be 'order_id' or 'order_item_id'")
    returns = charged.groupBy("product_id").agg(F.count(F.lit(1)).alias("return_count"))
    out = sales.join(returns, "product_id", "left").join(attrs, "product_id", "left")
    rc = F.coalesce(F.col("return_count"), F.lit(0).cast("long"))
    return out.select(
        "product_id", "brand", "category", "subcategory", "orders_containing_product",
        "total_units_sold", "total_revenue",
        exact_mean(F.col("_price_sum"), F.col("_price_n"), total_scale=2).alias("avg_selling_price"),
        "unique_buyers", "first_sold_date", "last_sold_date",
        rc.alias("return_count"),
        pct(rc, F.col("total_units_sold")).alias("return_rate"),
        ratio(F.col("total_revenue"), F.col("unique_buyers"), 2, num_scale=2).alias("revenue_per_buyer"),
    )


def delivery_performance_weekly(orders_enriched: DataFrame, arrived_only: bool = False) -> DataFrame:
    """Weekly carrier service levels by country and membership.

    By default a parcel still in transit counts as late; ``arrived_only``
    leaves parcels without ``delivered_at`` out of every column.
    """
    rows = orders_enriched.where(F.col("carrier").isNotNull())
    if arrived_only:
        # shipped_at is always set, so a known transit time means the parcel arrived.
        rows = rows.where(F.col("transit_days").isNotNull())
    keys = ["order_week", "country", "carrier", "is_member_order"]
    g = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("is_on_time")).alias("on_time_deliveries"),
        F.count_if(~F.col("is_on_time")).alias("late_deliveries"),
        F.sum("transit_days").alias("_transit_sum"),
        F.count("transit_days").alias("_transit_n"),
        F.sum("delay_days").alias("_delay_sum"),
        F.count("delay_days").alias("_delay_n"),
        F.percentile("transit_days", 0.5).alias("median_transit_days"),
        F.percentile("transit_days", 0.95).alias("p95_transit_days"),
    )
    return g.select(
        *keys, "total_deliveries", "on_time_deliveries", "late_deliveries",
        pct(F.col("on_time_deliveries"), F.col("total_deliveries")).alias("on_time_rate"),
        exact_mean(F.col("_transit_sum"), F.col("_transit_n"), 1).alias("avg_transit_days"),
        exact_mean(F.col("_delay_sum"), F.col("_delay_n"), 1).alias("avg_delay_days"),
        F.col("median_transit_days").cast("double").alias("median_transit_days"),
        F.col("p95_transit_days").cast("double").alias("p95_transit_days"),
    )


def returns_analysis_monthly(
    stg_returns: DataFrame, order_items_enriched: DataFrame, rate_status: str = "completed"
) -> DataFrame:
    """Monthly returns and refunds by category and reason.

    ``return_rate`` divides by distinct orders of the category with status
    ``rate_status`` placed in the return month. The default rule uses
    ``'completed'``, a status the shop never sets, so the rate is NULL;
    ``'delivered'`` gives the meaningful rate.
    """
    lines = order_items_enriched.select("order_item_id", "category")
    returns = stg_returns.join(lines, "order_item_id", "inner").withColumn(
        "return_month", F.trunc("initiated_at", "month")
    )
    keys = ["return_month", "category", "reason"]
    g = returns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum("refund_amount").cast("decimal(20,2)").alias("total_refund_amount"),
        F.sum("refund_amount").alias("_refund_sum"),
        F.count("refund_amount").alias("_refund_n"),
        F.sum("processing_days").alias("_proc_sum"),
        F.count("processing_days").alias("_proc_n"),
    )
    base = (
        order_items_enriched.where(F.col("order_status") == rate_status)
        .select(F.trunc("order_date", "month").alias("return_month"), "category", "order_id")
        .groupBy("return_month", "category")
        .agg(F.count_distinct("order_id").alias("_base"))
    )
    out = g.join(base, ["return_month", "category"], "left")
    return out.select(
        *keys, "return_count", "total_refund_amount",
        exact_mean(F.col("_refund_sum"), F.col("_refund_n"), total_scale=2).alias("avg_refund_amount"),
        exact_mean(F.col("_proc_sum"), F.col("_proc_n")).alias("avg_processing_days"),
        pct(F.col("return_count"), F.col("_base")).alias("return_rate"),
    )


def active_membership_flags(stg_memberships: DataFrame) -> DataFrame:
    """Per customer: any membership with status exactly 'active', and the
    earliest membership start."""
    return stg_memberships.groupBy("customer_id").agg(
        F.bool_or(F.col("status") == "active").alias("_active"),
        F.min("started_at").alias("first_membership_date"),
    )


def customer_ltv(customer_order_summary: DataFrame, stg_memberships: DataFrame) -> DataFrame:
    """Lifetime value of each ordering customer, with a 30-day run rate."""
    buyers = customer_order_summary.where(F.col("lifetime_orders") > 0)
    members = active_membership_flags(stg_memberships).select("customer_id", "_active")
    out = buyers.join(members, "customer_id", "left")
    return out.select(
        *customer_order_summary.columns,
        F.coalesce(F.col("_active"), F.lit(False)).alias("is_active_member"),
        ratio(F.col("lifetime_revenue"), F.col("lifetime_orders"), 2, num_scale=2).alias("revenue_per_order"),
        run_rate(F.col("lifetime_revenue"), F.col("customer_lifespan_days")).alias("monthly_revenue_run_rate"),
    )


REVENUE_KEYS = ["order_date", "country", "category", "is_member_order"]


def _delivered_pairs(orders_enriched: DataFrame, order_items_enriched: DataFrame) -> DataFrame:
    orders = orders_enriched.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "order_date", "country", "is_member_order", "net_amount"
    )
    lines = order_items_enriched.select("order_id", "category", "line_total", "quantity")
    return orders.join(lines, "order_id", "inner")


def daily_revenue(orders_enriched: DataFrame, order_items_enriched: DataFrame) -> DataFrame:
    """Delivered revenue per day, country, category and membership, without trailing sums."""
    pairs = _delivered_pairs(orders_enriched, order_items_enriched)
    # First roll lines up to one row per group and order: the customer is a
    # property of the order, so distinct customers need only that row set.
    per_order = pairs.groupBy(*REVENUE_KEYS, "order_id", "customer_id").agg(
        F.sum("line_total").alias("_revenue"),
        F.sum("quantity").alias("_units"),
        F.sum("net_amount").alias("_net_sum"),
        F.count("net_amount").alias("_net_n"),
    )
    daily = per_order.groupBy(*REVENUE_KEYS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_revenue").cast("decimal(31,2)").alias("gross_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("_units").cast("long").alias("units_sold"),
        F.sum("_net_sum").alias("_net_sum"),
        F.sum("_net_n").alias("_net_n"),
    )
    return daily.withColumn(
        "avg_order_value", exact_mean(F.col("_net_sum"), F.col("_net_n"), total_scale=2)
    ).drop("_net_sum", "_net_n")


def with_trailing_revenue(daily: DataFrame, frame: str = "rows") -> DataFrame:
    """``daily_revenue`` with its sums over the last seven rows or calendar days."""
    sums = {"revenue_7d_rolling": "gross_revenue", "orders_7d_rolling": "order_count"}
    if frame == "rows":
        order = [F.col("order_date").asc(), F.col("is_member_order").asc_nulls_first()]
        out = rolling_sum_rows(daily, ["country", "category"], order, sums)
    elif frame == "days":
        out = rolling_sum_days(daily, ["country", "category"], "order_date", sums)
    else:
        raise ValueError("frame must be 'rows' or 'days'")
    return out.select(
        *REVENUE_KEYS, "order_count", "gross_revenue", "unique_customers", "units_sold", "avg_order_value",
        F.col("revenue_7d_rolling").cast("decimal(38,2)").alias("revenue_7d_rolling"),
        F.col("orders_7d_rolling").cast("long").alias("orders_7d_rolling"),
    )


def revenue_daily(
    orders_enriched: DataFrame, order_items_enriched: DataFrame, frame: str = "rows"
) -> DataFrame:
    """Daily delivered revenue by country, category and membership.

    ``frame='rows'`` sums the current and six preceding rows per country and
    category (the default rule, ordered by date then membership flag,
    false first); ``frame='days'`` sums the seven calendar days ending on the
    row's date across both membership flags.
    """
    return with_trailing_revenue(daily_revenue(orders_enriched, order_items_enriched), frame)


def membership_impact(
    customer_order_summary: DataFrame,
    stg_memberships: DataFrame,
    stg_membership_benefits: DataFrame,
    orders_enriched: DataFrame,
) -> DataFrame:
    """Order value as member versus non-member, benefit use and uplift."""
    buyers = customer_order_summary.where(F.col("lifetime_orders") > 0).select(
        "customer_id", "country", "signup_cohort", "lifetime_orders", "lifetime_revenue", "customer_segment"
    )
    members = active_membership_flags(stg_memberships)
    member = F.col("is_member_order")
    net = F.col("net_amount")
    split = orders_enriched.groupBy("customer_id").agg(
        F.count_if(member).alias("orders_as_member"),
        F.count_if(~member).alias("orders_as_non_member"),
        F.sum(F.when(member, net)).alias("_m_sum"),
        F.count(F.when(member, net)).alias("_m_n"),
        F.sum(F.when(~member, net)).alias("_n_sum"),
        F.count(F.when(~member, net)).alias("_n_n"),
    )
    btype = F.col("benefit_type")
    benefits = (
        stg_membership_benefits.select("membership_id", "benefit_type")
        .join(stg_memberships.select("membership_id", "customer_id"), "membership_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_benefits_used"),
            F.count_if(btype == "free_delivery").alias("free_delivery_used"),
            F.count_if(btype == "discount_10pct").alias("discount_used"),
        )
    )
    out = buyers.join(members, "customer_id", "left").join(split, "customer_id", "left").join(
        benefits, "customer_id", "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "customer_id", "country", "signup_cohort", "lifetime_orders", "lifetime_revenue", "customer_segment",
        F.coalesce(F.col("_active"), F.lit(False)).alias("is_active_member"),
        "first_membership_date",
        F.coalesce("orders_as_member", zero).alias("orders_as_member"),
        F.coalesce("orders_as_non_member", zero).alias("orders_as_non_member"),
        exact_mean(F.col("_m_sum"), F.col("_m_n"), 2, total_scale=2).alias("avg_order_value_as_member"),
        exact_mean(F.col("_n_sum"), F.col("_n_n"), 2, total_scale=2).alias("avg_order_value_as_non_member"),
        F.coalesce("total_benefits_used", zero).alias("total_benefits_used"),
        F.coalesce("free_delivery_used", zero).alias("free_delivery_used"),
        F.coalesce("discount_used", zero).alias("discount_used"),
        uplift_pct(F.col("_m_sum"), F.col("_m_n"), F.col("_n_sum"), F.col("_n_n")).alias("member_aov_uplift_pct"),
    )


def monthly_active_memberships(stg_memberships: DataFrame, as_of) -> DataFrame:
    """Memberships with a monthly tick in each calendar month, per plan."""
    ticks = expand_month_ticks(stg_memberships, "started_at", "ended_at", as_of)
    # A membership has at most one tick per calendar month, so a row count is
    # the distinct membership count.
    return ticks.groupBy(F.col("tick_month").alias("report_month"), "plan_name").agg(
        F.count(F.lit(1)).alias("active_members_count")
    )


def membership_retention(stg_memberships: DataFrame, as_of) -> DataFrame:
    """Cohorts by start month and plan: signups, churn, retention, tenure and
    members of the plan active in the cohort month."""
    status = F.col("status")
    cohorts = stg_memberships.groupBy(
        F.trunc("started_at", "month").alias("start_cohort"), "plan_name"
    ).agg(
        F.count(F.lit(1)).alias("total_signups"),
        F.count_if(status == "active").alias("active_members"),
        F.count_if(status == "cancelled").alias("cancelled_members"),
        F.sum("tenure_days").alias("_tenure_sum"),
        F.count("tenure_days").alias("_tenure_n"),
        F.percentile("tenure_days", 0.5).alias("median_tenure_days"),
    )
    active = monthly_active_memberships(stg_memberships, as_of).where(F.col("plan_name").isNotNull())
    active = active.select(
        F.col("report_month").alias("start_cohort"), "plan_name",
        F.col("active_members_count").alias("current_month_active"),
    )
    out = cohorts.join(active, ["start_cohort", "plan_name"], "left")
    return out.select(
        "start_cohort", "plan_name", "total_signups", "active_members", "cancelled_members",
        pct(F.col("cancelled_members"), F.col("total_signups")).alias("churn_rate"),
        exact_mean(F.col("_tenure_sum"), F.col("_tenure_n"), 0).alias("avg_tenure_days"),
        F.col("median_tenure_days").cast("double").alias("median_tenure_days"),
        "current_month_active",
        pct(F.col("active_members"), F.col("total_signups")).alias("retention_rate"),
    )
