"""Further reports over the models: customer segments, signup-cohort order
retention, funnel by acquisition channel, reconciliations, and approximate
distinct counts and quantiles for dashboards that trade exactness for a
bounded-memory, single-pass plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import DEFAULT_AS_OF
from shoplens.functions import as_of_date, exact_mean, pct, ratio
from shoplens.operators import expand_month_ticks
from shoplens.operators.intervals import months_between_starts

# Size of the HyperLogLog sketches (Apache DataSketches, 2^16 buckets):
# relative standard error about 0.4%, so an estimate lands within 3% of the
# true count with a margin of about seven standard errors. Sketches start
# sparse, so the many small groups stay cheap, and they merge across tasks.
SKETCH_LG_K = 16
# Size of the KLL quantile sketches (Apache DataSketches): normalized rank
# error about 0.33% at 99% confidence, a third of the 1% allowed. A group with
# fewer values than the sketch holds is answered exactly.
QUANTILE_K = 1000


def customer_segment_counts(customer_order_summary: DataFrame) -> DataFrame:
    return customer_order_summary.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_revenue").cast("decimal(31,2)").alias("lifetime_revenue"),
        F.sum("lifetime_orders").cast("long").alias("lifetime_orders"),
    )


def signup_cohort_order_retention(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Share of each signup-month cohort with a non-cancelled order in each
    later month. Orders are first reduced to distinct (customer, month)
    pairs, so a customer with many orders adds one row per month."""
    customers = stg_customers.where(F.col("registered_at").isNotNull()).select(
        "customer_id", F.trunc(F.to_date("registered_at"), "month").alias("signup_cohort")
    )
    sizes = customers.groupBy("signup_cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = (
        stg_orders.where((F.col("status") != "cancelled") & F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").alias("_month"))
        .distinct()
    )
    offsets = active_months.join(customers, "customer_id", "inner").withColumn(
        "month_offset", months_between_starts(F.col("signup_cohort"), F.col("_month"))
    )
    active = (
        offsets.where(F.col("month_offset") >= 0)
        .groupBy("signup_cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    out = active.join(sizes, "signup_cohort", "inner")
    return out.select(
        "signup_cohort", F.col("month_offset").cast("int"), "active_customers", "cohort_size",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def funnel_by_acquisition_channel(session_funnel: DataFrame, stg_customers: DataFrame) -> DataFrame:
    sessions = session_funnel.where(F.col("session_id").isNotNull()).select(
        "customer_id", "reached_add_to_cart", "reached_purchase", "total_events"
    )
    # Sessions are first reduced per customer so the join to customers moves
    # one row per customer, whatever its session count.
    per_customer = sessions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_if("reached_add_to_cart").alias("_cart"),
        F.count_if("reached_purchase").alias("_purchase"),
        F.sum("total_events").alias("_events"),
    )
    attrs = stg_customers.select("customer_id", "acquisition_channel", "country")
    joined = per_customer.join(attrs, "customer_id", "left")
    g = joined.groupBy("acquisition_channel", "country").agg(
        F.sum("_sessions").alias("sessions"),
        F.sum("_cart").alias("cart_sessions"),
        F.sum("_purchase").alias("purchase_sessions"),
        F.sum("_events").alias("_events"),
    )
    return g.select(
        "acquisition_channel", "country", F.col("sessions").cast("long"),
        F.col("cart_sessions").cast("long"), F.col("purchase_sessions").cast("long"),
        pct(F.col("purchase_sessions"), F.col("sessions")).alias("conversion_rate"),
        (F.col("_events").cast("double") / F.col("sessions").cast("double")).alias("avg_events"),
    )


def benefit_reconciliation(benefit_ledger: DataFrame, stg_membership_benefits: DataFrame) -> DataFrame:
    """Expected benefit uses against recorded ones: 'missing', 'unexpected'
    or 'repeated' per (order, benefit type)."""
    expected = benefit_ledger.select("order_id", "benefit_type").distinct().withColumn("_expected", F.lit(True))
    recorded = (
        stg_membership_benefits.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "benefit_type")
        .agg(F.count(F.lit(1)).alias("recorded_count"))
    )
    both = expected.join(recorded, ["order_id", "benefit_type"], "full_outer")
    exp = F.coalesce(F.col("_expected"), F.lit(False))
    cnt = F.coalesce(F.col("recorded_count"), F.lit(0).cast("long"))
    status = (
        F.when(exp & (cnt == 0), F.lit("missing"))
        .when(~exp, F.lit("unexpected"))
        .when(cnt > 1, F.lit("repeated"))
    )
    out = both.select("order_id", "benefit_type", exp.alias("expected"), cnt.alias("recorded_count"), status.alias("status"))
    return out.where(F.col("status").isNotNull())


def order_total_reconciliation(stg_orders: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Orders whose stated total differs from the sum of their lines."""
    priced = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    lines = stg_order_items.groupBy("order_id").agg(
        F.sum(F.when(priced, F.col("line_total"))).cast("decimal(31,2)").alias("lines_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    out = stg_orders.select("order_id", "total_amount").join(lines, "order_id", "left")
    differs = ~F.col("total_amount").eqNullSafe(F.col("lines_total"))
    return out.where(differs).select(
        "order_id", "total_amount", "lines_total",
        F.coalesce(F.col("line_count"), F.lit(0).cast("long")).alias("line_count"),
        (F.col("total_amount") - F.col("lines_total")).alias("difference"),
    )


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_daily_unique_visitors(web_events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per event date. Repeated rows cannot
    change a distinct count, so the raw table is read without a dedupe
    shuffle; each task keeps one fixed-size sketch per date."""
    return web_events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        approx_distinct("customer_id", lg_k).alias("visitors")
    )


def approx_product_unique_buyers(
    stg_order_items: DataFrame, stg_orders: DataFrame, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    delivered = stg_orders.where(F.col("status") == "delivered").select("order_id", "customer_id")
    lines = stg_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    return lines.join(delivered, "order_id", "inner").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), approx_distinct("customer_id", lg_k).alias("buyers")
    )


def approx_session_duration_quantiles(session_funnel: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Daily session count and approximate median and 90th percentile of the
    duration. Each quantile is one of the day's durations: the smallest whose
    rank reaches the probability."""
    g = session_funnel.where(F.col("session_id").isNotNull()).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.kll_sketch_agg_double("session_duration_minutes", k).alias("_sketch"),
    )
    q = F.kll_sketch_get_quantile_double("_sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return g.select("session_date", "sessions", q.alias("_q")).select(
        "session_date", "sessions", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes")
    )


def approx_transit_quantiles(stg_deliveries: DataFrame, k: int = QUANTILE_K) -> DataFrame:
    """Per carrier and ship month: deliveries with a transit time, and the
    approximate median and 95th percentile transit days."""
    rows = stg_deliveries.where(F.col("transit_days").isNotNull())
    g = rows.groupBy("carrier", F.trunc("shipped_at", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.kll_sketch_agg_bigint(F.col("transit_days").cast("long"), k).alias("_sketch"),
    )
    q = F.kll_sketch_get_quantile_bigint("_sketch", F.array(F.lit(0.5), F.lit(0.95)))
    return g.select("carrier", "ship_month", "deliveries", q.alias("_q")).select(
        "carrier", "ship_month", "deliveries",
        F.col("_q")[0].cast("int").alias("p50_transit_days"), F.col("_q")[1].cast("int").alias("p95_transit_days"),
    )


def membership_fee_revenue_monthly(stg_memberships: DataFrame, as_of) -> DataFrame:
    """Fee income per calendar month and plan: each monthly tick of a
    membership up to ``as_of`` bills its monthly fee once. Ticks of memberships
    without a fee are counted apart so that missing fees stay visible."""
    ticks = expand_month_ticks(stg_memberships, "started_at", "ended_at", as_of)
    ticks = ticks.where(F.col("tick_date") <= as_of_date(as_of))
    fee = F.col("monthly_fee")
    return ticks.groupBy(F.col("tick_month").alias("billing_month"), "plan_name").agg(
        F.count(F.lit(1)).alias("billed_memberships"),
        F.sum(fee).cast("decimal(25,2)").alias("fee_revenue"),
        F.count_if(fee.isNull()).alias("ticks_without_fee"),
    )


def carrier_warehouse_performance(stg_deliveries: DataFrame) -> DataFrame:
    """Per carrier, warehouse city and ship month: parcels, parcels arrived,
    on-time share of arrived parcels and mean transit days (1 place)."""
    arrived = F.col("delivered_at").isNotNull()
    g = stg_deliveries.groupBy("carrier", "warehouse_city", F.trunc("shipped_at", "month").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count_if(arrived).alias("arrived"),
        F.count_if(arrived & F.col("is_on_time")).alias("arrived_on_time"),
        F.sum("transit_days").alias("_t_sum"),
        F.count("transit_days").alias("_t_n"),
    )
    return g.select(
        "carrier", "warehouse_city", "ship_month", "parcels", "arrived", "arrived_on_time",
        pct(F.col("arrived_on_time"), F.col("arrived")).alias("on_time_rate"),
        exact_mean(F.col("_t_sum"), F.col("_t_n"), 1).alias("avg_transit_days"),
    )


def time_to_first_order(customer_order_summary: DataFrame) -> DataFrame:
    """Per signup cohort: customers, those who ordered, and the days from
    registration to the first order (mean to 1 place, interpolated median).
    Customers without a registration date belong to no cohort."""
    days = F.datediff("first_order_date", "registration_date")
    rows = customer_order_summary.where(F.col("signup_cohort").isNotNull()).withColumn("_days", days)
    g = rows.groupBy("signup_cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("lifetime_orders") > 0).alias("ordering_customers"),
        F.sum("_days").alias("_sum"),
        F.count("_days").alias("_n"),
        F.percentile("_days", 0.5).alias("median_days_to_first_order"),
    )
    return g.select(
        "signup_cohort", "customers", "ordering_customers",
        pct(F.col("ordering_customers"), F.col("customers")).alias("ordering_pct"),
        exact_mean(F.col("_sum"), F.col("_n"), 1).alias("avg_days_to_first_order"),
        F.col("median_days_to_first_order").cast("double"),
    )


def carrier_delay_by_route(deliveries: DataFrame, shop_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Arrivals, late arrivals and mean delay per carrier, warehouse city and
    country of the ordering customer, to localise late deliveries. A parcel
    without a known order or customer has a NULL country."""
    delay = F.datediff("delivered_at", "estimated_delivery_at")
    countries = customers.select("customer_id", "country")
    routes = (
        deliveries.select("order_id", "carrier", "warehouse_city", delay.alias("_delay"))
        .join(shop_orders.select("order_id", "customer_id"), "order_id", "left")
        .join(countries, "customer_id", "left")
        .groupBy("carrier", "warehouse_city", "country")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count("_delay").alias("arrived_deliveries"),
            F.count_if(F.col("_delay") > 0).alias("late_deliveries"),
            F.sum("_delay").alias("_sum"),
        )
    )
    return routes.select(
        "carrier", "warehouse_city", "country", "deliveries", "arrived_deliveries", "late_deliveries",
        pct(F.col("late_deliveries"), F.col("arrived_deliveries")).alias("late_rate"),
        exact_mean(F.col("_sum"), F.col("arrived_deliveries"), 1).alias("avg_delay_days"),
    )


def products_bought_together(order_items_enriched: DataFrame) -> DataFrame:
    """Pairs of products in one delivered order, and their lift: how much more
    often they meet than if orders chose products independently. Pairs are made
    within an order only, and an order has few products."""
    delivered = order_items_enriched.where(F.col("order_status") == "delivered")
    bought = delivered.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("_products")
    )
    orders = bought.select(F.explode("_products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    later = F.expr("slice(_products, _place + 2, greatest(size(_products) - _place - 1, 0))")
    pairs = (
        bought.select("_products", F.posexplode("_products").alias("_place", "product_id_a"))
        .select("product_id_a", F.explode(later).alias("product_id_b"))
        .groupBy("product_id_a", "product_id_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    a, b = (orders.select(F.col("product_id").alias(f"product_id_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    total = bought.agg(F.count(F.lit(1))).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(a, "product_id_a").join(b, "product_id_b")
        .select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )


def cohort_lifetime_value_curve(stg_customers: DataFrame, stg_orders: DataFrame, as_of) -> DataFrame:
    """Revenue of each signup-month cohort per month since signup, and its running
    sum per customer of the cohort, up to the month of ``as_of`` without gaps.
    Orders are summed per customer and month before they meet the customers."""
    last = as_of_date(as_of)
    customers = stg_customers.select("customer_id", F.trunc("registration_date", "month").alias("signup_cohort"))
    months = (
        customers.where(F.col("signup_cohort") <= last)
        .groupBy("signup_cohort")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .withColumn("month_offset", F.explode(F.sequence(F.lit(0), months_between_starts(F.col("signup_cohort"), F.trunc(last, "month")).cast("int"))))
    )
    earned = (
        stg_orders.where((F.col("order_date") <= last) & F.col("net_amount").isNotNull())
        .groupBy("customer_id", F.trunc("order_date", "month").alias("_month"))
        .agg(F.sum("net_amount").alias("_revenue"))
        .join(customers, "customer_id")
        .groupBy("signup_cohort", months_between_starts(F.col("signup_cohort"), F.col("_month")).cast("int").alias("month_offset"))
        .agg(F.sum("_revenue").alias("_revenue"))
    )
    so_far = Window.partitionBy("signup_cohort").orderBy("month_offset")
    curve = months.join(earned, ["signup_cohort", "month_offset"], "left").withColumn(
        "revenue", F.coalesce("_revenue", F.lit(0)).cast("decimal(21,2)")
    )
    curve = curve.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(31,2)"))
    return curve.select(
        "signup_cohort", "month_offset", "cohort_size", "revenue", "cumulative_revenue",
        ratio(F.col("cumulative_revenue"), F.col("cohort_size"), 2, num_scale=2).alias("revenue_per_customer"),
    )


def membership_survival_curve(memberships: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of memberships of each plan still running after each number of days.

    Open memberships, and those that end after ``as_of``, count as at risk for as long as they were
    observed and never as ended (the product-limit estimate). Memberships that start after ``as_of``
    or end before they start are left out. One row per plan and day on which a membership ended.
    """
    day = as_of_date(as_of)
    ended = F.coalesce(F.col("ended_at") <= day, F.lit(False))
    known = memberships.where((F.col("started_at") <= day) & F.coalesce(F.col("ended_at") >= F.col("started_at"), F.lit(True)))
    lengths = known.select(
        "plan_name", F.datediff(F.when(ended, F.col("ended_at")).otherwise(day), "started_at").alias("day"), ended.alias("_ended")
    )
    # One row per plan and day, however many memberships there are.
    daily = lengths.groupBy("plan_name", "day").agg(F.count_if("_ended").alias("ended"), F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("plan_name").orderBy("day")
    at_risk = F.sum("_n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = daily.withColumn("at_risk", at_risk).withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
    return rows.where("ended > 0").select("plan_name", "day", "ended", "at_risk", "survival")
