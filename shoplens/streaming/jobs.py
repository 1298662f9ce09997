"""Run the streaming jobs over a data directory to the end of the available
input, and return their result tables.

Each run uses fresh folders under the session's checkpoint root. The event
jobs first maintain the clean events table, which the downstream streams
read as their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import SHOP_ORDERS, WEB_EVENTS
from shoplens.session import new_run_dir
from shoplens.streaming import events as ev
from shoplens.streaming import orders as od
from shoplens.streaming import purchases as pu
from shoplens.streaming import sessions as ss
from shoplens.streaming.incremental import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _clean_events(spark: SparkSession, data_dir: str, run: str) -> str:
    clean = f"{run}/clean_events"
    _run(ev.dedupe_events(stream_table(spark, data_dir, "web_events", WEB_EVENTS), clean, f"{run}/_checkpoints/dedupe"))
    return clean


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-dedupe")
    clean = _clean_events(spark, data_dir, run)
    return spark.read.schema(ev.STORED_EVENTS).parquet(clean).select(*WEB_EVENTS.fieldNames())


def stream_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-quarantine")
    source = stream_table(spark, data_dir, "web_events", WEB_EVENTS)
    _run(ev.quarantine_events(source, f"{run}/clean", f"{run}/quarantine", f"{run}/_checkpoints/quarantine"))
    return spark.read.schema(ev.QUARANTINE).parquet(f"{run}/quarantine").drop("event_date")


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-hourly")
    clean = _clean_events(spark, data_dir, run)
    counts = f"{run}/hourly_counts"
    _run(ev.hourly_event_counts(ev.clean_event_stream(spark, clean), clean, counts, f"{run}/_checkpoints/hourly"))
    return spark.read.schema(ev.HOURLY).parquet(counts).drop("event_date")


def _sessions(spark: SparkSession, data_dir: str, name: str, funnel: str | None = None) -> str:
    run = new_run_dir(spark, name)
    clean = _clean_events(spark, data_dir, run)
    summaries, funnel_path = f"{run}/session_summaries", f"{run}/{funnel}" if funnel else None
    stream = ev.clean_event_stream(spark, clean)
    _run(ss.maintain_sessions(stream, summaries, f"{run}/_checkpoints/sessions", funnel_path=funnel_path))
    return funnel_path or summaries


def stream_sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = ss.read_sessions(spark, _sessions(spark, data_dir, "stream-sessions")).where("customer_id is not null")
    return sessions.select("customer_id", "session_start", "session_end", "total_events", "purchases", "furthest_stage")


def stream_conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.read_funnel(spark, _sessions(spark, data_dir, "stream-funnel", funnel="daily_funnel"))


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    # The run has processed all available input, so its last sessions are final.
    return ss.abandoned_carts(ss.read_sessions(spark, _sessions(spark, data_dir, "stream-carts")))


def stream_order_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-orders")
    source = stream_table(spark, data_dir, "shop_orders", SHOP_ORDERS)
    daily = f"{run}/daily"
    _run(od.order_revenue_daily(source, f"{run}/orders", daily, f"{run}/_checkpoints/orders"))
    return spark.read.schema(od.DAILY).parquet(daily).select(*od.DAILY_COLUMNS)


def stream_cart_to_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "stream-purchases")
    clean = _clean_events(spark, data_dir, run)
    _run(pu.split_late_events(ev.clean_event_stream(spark, clean), run, f"{run}/_checkpoints/split"))
    _run(pu.join_carts_and_purchases(spark, run, f"{run}/_checkpoints/join"))
    return pu.read_cart_to_purchase_time(spark, run)
