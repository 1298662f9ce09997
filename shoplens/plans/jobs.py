"""Entry points: each job reads the raw tables of a data directory and
returns its result as a DataFrame. Nothing is collected; the caller decides
whether to write, show or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens import DEFAULT_AS_OF
from shoplens.plans import analytics, carts, derive, marts, prediction, quality, sales, visits
from shoplens.schemas import RAW_TABLES
from shoplens.session import lasting_dir, new_run_dir
from shoplens.plans.models import ShopModels


def _m(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> ShopModels:
    return ShopModels(spark, data_dir, as_of)


# staging
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_customers


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_products


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_events


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_orders


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_order_items


def stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_deliveries


def stg_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_returns


def stg_memberships(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _m(spark, data_dir, as_of).stg_memberships


def stg_membership_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).stg_membership_benefits


# intermediate
def orders_enriched(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _m(spark, data_dir, as_of).orders_enriched


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).order_items_enriched


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).customer_order_summary


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).session_funnel


def sessionize_events(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    from shoplens.plans.intermediate import sessionize_events as tag

    return tag(_m(spark, data_dir).tables.raw("web_events"), gap_seconds)


# marts
def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.conversion_funnel_daily(_m(spark, data_dir).session_funnel)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return marts.product_performance(m.order_items_enriched, m.stg_returns, m.stg_order_items, m.stg_products)


def product_returns_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return marts.product_performance(
        m.order_items_enriched, m.stg_returns, m.stg_order_items, m.stg_products, return_key="order_item_id"
    )


def delivery_performance_weekly(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.delivery_performance_weekly(_m(spark, data_dir, as_of).orders_enriched)


def delivery_performance_arrived(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.delivery_performance_weekly(_m(spark, data_dir, as_of).orders_enriched, arrived_only=True)


def returns_analysis_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return marts.returns_analysis_monthly(m.stg_returns, m.order_items_enriched)


def returns_rate_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return marts.returns_analysis_monthly(m.stg_returns, m.order_items_enriched, rate_status="delivered")


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return marts.customer_ltv(m.customer_order_summary, m.stg_memberships)


def revenue_daily(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return marts.revenue_daily(m.orders_enriched, m.order_items_enriched)


def revenue_daily_calendar_window(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return marts.revenue_daily(m.orders_enriched, m.order_items_enriched, frame="days")


def membership_impact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return marts.membership_impact(
        m.customer_order_summary, m.stg_memberships, m.stg_membership_benefits, m.orders_enriched
    )


def membership_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.membership_retention(_m(spark, data_dir, as_of).stg_memberships, as_of)


def monthly_active_memberships(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return marts.monthly_active_memberships(_m(spark, data_dir, as_of).stg_memberships, as_of)


# derived tables
def order_membership_matches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return derive.order_membership_matches(m.stg_orders, m.stg_memberships, as_of)


def membership_month_ticks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return derive.membership_month_ticks(_m(spark, data_dir, as_of).stg_memberships, as_of)


def overlapping_memberships(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return derive.overlapping_memberships(_m(spark, data_dir, as_of).stg_memberships, as_of)


def benefit_ledger(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return derive.benefit_ledger(m.stg_orders, m.stg_memberships, as_of)


def price_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return derive.price_orders(m.stg_orders, m.stg_order_items, m.stg_memberships, as_of)


def refundable_lines(spark: SparkSession, data_dir: str, statuses=("returned",)) -> DataFrame:
    m = _m(spark, data_dir)
    return derive.refundable_lines(m.stg_order_items, m.stg_orders, statuses)


def event_log_union(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return derive.event_log_union(m.stg_events, m.stg_customers)


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return derive.customers_without_orders(t.customers, t.raw("shop_orders"))


def sample_customers(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    return derive.sample_customers(_m(spark, data_dir).tables.customers, fraction, seed)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.return_surrogate_keys(_m(spark, data_dir).tables.order_returns)


# checks
def _raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = _m(spark, data_dir).tables
    return {name: t.raw(name) for name in RAW_TABLES}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_keys(_raw(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(_raw(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(_raw(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return quality.check_relationships(t.raw("order_items"), t.raw("shop_orders"))


def check_all_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_all_references(_raw(spark, data_dir))


def check_event_properties_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_event_properties_json(_m(spark, data_dir).tables.raw("web_events"))


def raw_table_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_table_test_report(_raw(spark, data_dir))


def model_test_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    m.write_once(m.INTERMEDIATE)
    models = {
        "orders_enriched": (m.orders_enriched, "order_id"),
        "order_items_enriched": (m.order_items_enriched, "order_item_id"),
        "customer_order_summary": (m.customer_order_summary, "customer_id"),
        "session_funnel": (m.session_funnel, "session_id"),
        "product_performance": (
            marts.product_performance(m.order_items_enriched, m.stg_returns, m.stg_order_items, m.stg_products),
            "product_id",
        ),
        "customer_ltv": (marts.customer_ltv(m.customer_order_summary, m.stg_memberships), "customer_id"),
        "membership_impact": (
            marts.membership_impact(m.customer_order_summary, m.stg_memberships, m.stg_membership_benefits, m.orders_enriched),
            "customer_id",
        ),
    }
    return quality.model_test_report(models)


# further reports
def customer_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_segment_counts(_m(spark, data_dir).customer_order_summary)


def signup_cohort_order_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analytics.signup_cohort_order_retention(m.stg_customers, m.stg_orders)


def funnel_by_acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analytics.funnel_by_acquisition_channel(m.session_funnel, m.stg_customers)


def benefit_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    ledger = derive.benefit_ledger(m.stg_orders, m.stg_memberships, as_of)
    return analytics.benefit_reconciliation(ledger, m.stg_membership_benefits)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analytics.order_total_reconciliation(m.stg_orders, m.stg_order_items)


def membership_fee_revenue_monthly(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.membership_fee_revenue_monthly(_m(spark, data_dir, as_of).stg_memberships, as_of)


def time_to_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.time_to_first_order(_m(spark, data_dir).customer_order_summary)


def carrier_warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.carrier_warehouse_performance(_m(spark, data_dir).stg_deliveries)


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_daily_unique_visitors(_m(spark, data_dir).tables.raw("web_events"))


def approx_product_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return analytics.approx_product_unique_buyers(m.stg_order_items, m.stg_orders)


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_session_duration_quantiles(_m(spark, data_dir).session_funnel)


def approx_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_transit_quantiles(_m(spark, data_dir).stg_deliveries)


# ingest, build and export: published under "raw", "marts" and "models" in the checkpoint root
def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.sources.loader import load_raw_tables as load

    return load(spark, data_dir, lasting_dir(spark, "raw"))


def build_marts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from shoplens.plans.build import build_marts as build

    return build(spark, data_dir, lasting_dir(spark, "marts"), as_of)


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.sources.csv import read_csv, write_csv

    events = _m(spark, data_dir).tables.raw("web_events")
    path = new_run_dir(spark, "events-csv")
    write_csv(events, path)
    return read_csv(spark, path, events.schema)


def data_test_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every declared assertion of the shop's tables and models, one row
    each. Staging and intermediate models are built and written once, and all
    assertions and marts read those tables."""
    from shoplens.plans.build import compute_marts
    from shoplens.plans.intermediate import session_funnel as session_funnel_of

    m = _m(spark, data_dir, as_of)
    m.write_once(m.STAGING)
    # The written events hold no repeats.
    m.session_funnel = session_funnel_of(m.stg_events, repeats=False)
    m.write_once(m.INTERMEDIATE)
    relations = {f"raw.{t}": m.tables.raw(t) for t in RAW_TABLES}
    for name in m.STAGING + m.INTERMEDIATE:
        relations[name] = getattr(m, name)
    shared = {name: getattr(m, name) for name in m.INTERMEDIATE}
    relations.update(compute_marts(m, shared, as_of))
    return quality.run_checks(relations, quality.shop_assertions())


def carrier_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return analytics.carrier_delay_by_route(t.deliveries, t.shop_orders, t.customers)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.products_bought_together(_m(spark, data_dir).order_items_enriched)


def cohort_lifetime_value_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _m(spark, data_dir, as_of)
    return analytics.cohort_lifetime_value_curve(m.stg_customers, m.stg_orders, as_of)


def cart_abandonment_value_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return carts.cart_abandonment_value_daily(t.raw("web_events"), t.event_products)


def conversion_funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return carts.conversion_funnel_by_category(t.raw("web_events"), t.event_products, t.products)


def publish_models(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from shoplens.plans.build import publish_models as publish

    return publish(spark, data_dir, lasting_dir(spark, "models"), as_of)


def refresh_marts_incrementally(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Order marts built from ``shop_orders`` and then brought up to date with ``order_updates``."""
    from shoplens.plans.refresh import build_order_marts, refresh_order_marts

    m = _m(spark, data_dir, as_of)
    root = lasting_dir(spark, "order-marts")
    build_order_marts(spark, m, root)
    return refresh_order_marts(spark, data_dir, m.tables.order_updates, root, as_of)


def customer_history(
    spark: SparkSession, data_dir: str, loads=(("customers", "2025-06-30"), ("customers_later", "2025-07-31"))
) -> DataFrame:
    """Versions of every customer over the loads: tables of ``data_dir`` and the dates they were loaded."""
    from shoplens.plans.history import take_load

    tables, root = _m(spark, data_dir).tables, new_run_dir(spark, "customer-history")
    for table, loaded_on in loads:
        history = take_load(spark, root, tables.raw(table), loaded_on, "customer_id")
    return history.select("customer_id", "valid_from", "valid_to", "registered_at", "country", "city", "acquisition_channel")


def last_price_seen_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    events = t.raw("web_events").select("event_id", "customer_id", "event_timestamp").distinct()
    return sales.last_price_seen_before_order(t.order_items, t.shop_orders, events, t.event_products)


def membership_survival_curve(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return analytics.membership_survival_curve(_m(spark, data_dir).tables.memberships, as_of)


def revenue_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return sales.revenue_with_subtotals(m.order_items_enriched, m.stg_customers)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_by_category(_m(spark, data_dir).order_items_enriched)


def customer_value_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_value_quintiles(_m(spark, data_dir).customer_order_summary)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.revenue_anomalies(_m(spark, data_dir).order_items_enriched)


def page_step_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _m(spark, data_dir).tables
    return visits.page_step_conversion_odds(t.raw("web_events"), t.raw("event_products"))


def purchase_probability(spark: SparkSession, data_dir: str, as_of="2025-03-31") -> DataFrame:
    t = _m(spark, data_dir).tables
    return prediction.purchase_probability(t.customers, t.shop_orders, as_of)


def erase_removed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables with personal data, without the customers that the later load lacks."""
    from shoplens.plans.erasure import publish_without_removed

    t = _m(spark, data_dir).tables
    names = ("customers", "web_events", "event_products", "shop_orders", "order_updates", "memberships", "membership_benefits")
    return publish_without_removed(spark, {n: t.raw(n) for n in names}, t.customers_later, lasting_dir(spark, "without-removed"))
