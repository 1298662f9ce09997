"""Invariants across models, independence from partitioning and session time
zone, and plan shape."""

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs
from tests.compare import data_dir

BATCH_MODELS = [
    "orders_enriched", "order_items_enriched", "customer_order_summary", "session_funnel",
    "conversion_funnel_daily", "product_performance", "delivery_performance_weekly",
    "returns_analysis_monthly", "customer_ltv", "revenue_daily", "membership_impact",
    "membership_retention", "overlapping_memberships", "benefit_reconciliation",
    "check_unique_keys", "check_all_references", "signup_cohort_order_retention",
]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_funnel_events_add_up(spark, folder):
    sessions = jobs.session_funnel(spark, folder)
    total = sessions.agg(F.sum("total_events")).first()[0]
    parts = sessions.agg(
        F.sum(F.col("page_views") + F.col("product_views") + F.col("add_to_carts") + F.col("checkout_starts") + F.col("purchases"))
    ).first()[0]
    events = jobs.stg_events(spark, folder).where(
        F.col("event_name").isin("page_view", "product_viewed", "added_to_cart", "checkout_started",
                                 "payment_submitted", "order_confirmed")
    ).count()
    assert total == parts == events


def test_product_and_daily_revenue_agree_when_orders_are_unique(spark, folder):
    # Daily revenue counts an order once per covering membership and
    # delivery; product revenue does not. They agree on orders with one row.
    oe = jobs.orders_enriched(spark, folder)
    once = oe.groupBy("order_id").count().where("count = 1").select("order_id")
    lines = jobs.order_items_enriched(spark, folder).where(F.col("order_status") == "delivered")
    product_total = lines.join(once, "order_id").agg(F.sum("line_total")).first()[0]
    daily = jobs.revenue_daily(spark, folder).agg(F.sum("gross_revenue")).first()[0]
    dup = oe.groupBy("order_id").count().where("count > 1").select("order_id", (F.col("count")).alias("k"))
    extra = lines.join(dup, "order_id").agg(F.sum(F.col("line_total") * F.col("k"))).first()[0] or 0
    assert daily == product_total + extra


def test_delivery_counts_and_rates(spark, folder):
    d = jobs.delivery_performance_weekly(spark, folder)
    assert d.where(F.col("on_time_deliveries") + F.col("late_deliveries") != F.col("total_deliveries")).count() == 0
    r = jobs.membership_retention(spark, folder)
    assert r.where(F.col("churn_rate") + F.col("retention_rate") > 100.0001).count() == 0


def test_results_do_not_depend_on_partitions_or_time_zone(spark, folder):
    base = {
        name: sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
        for name in ("conversion_funnel_daily", "revenue_daily", "membership_retention")
    }
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        for name, rows in base.items():
            again = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=str)
            assert again == rows, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


@pytest.mark.parametrize("name", BATCH_MODELS)
def test_plan_has_no_python_or_cartesian_step(spark, folder, name):
    plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_session_funnel_scan_is_pruned_and_filtered(spark, folder):
    plan = jobs.session_funnel(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "properties" not in plan
    assert "PushedFilters: [In(event_name" in plan
    # Events are shuffled once, for removing repeats; everything after works
    # on per-bucket summaries.
    assert plan.count("Exchange hashpartitioning(customer_id") >= 1
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_broadcast_only_below_the_row_limit(spark):
    from shoplens.operators import broadcast_if_small

    small = spark.range(10)
    big = spark.range(1000)
    a = small.join(broadcast_if_small(small, max_rows=100), "id")._jdf.queryExecution().executedPlan().toString()
    b = spark.range(5).join(broadcast_if_small(big, max_rows=100), "id")
    assert "BroadcastHashJoin" in a
    assert b.count() == 5
    hinted = broadcast_if_small(big, max_rows=100)._jdf.queryExecution().logical().toString()
    assert "ResolvedHint" not in hinted and "broadcast" not in hinted.lower()
