"""Streaming jobs: the final tables equal the batch results, also when the
feed arrives over several micro-batches with late rows and repeats, and when
a run stops and resumes from its checkpoint."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import sql_statements
from shoplens.schemas import SHOP_ORDERS, WEB_EVENTS
from shoplens.streaming import events as ev
from shoplens.streaming import jobs as sj
from shoplens.streaming import orders as od
from shoplens.streaming import purchases as pu
from shoplens.streaming import sessions as ss
from shoplens.streaming.incremental import stream_table
from tests.compare import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

ODD = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


def _check(df, folder, name):
    con = duck(folder)
    cols = df.columns
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql_statements.statement(name), cols), cols, name)


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedupe_events",
        "stream_event_quarantine",
        "stream_hourly_event_counts",
        "stream_order_revenue_daily",
        "stream_sessionize_events",
        "stream_conversion_funnel_daily",
        "stream_abandoned_carts",
        "stream_cart_to_purchase_time",
    ],
)
def test_single_run_matches_batch(spark, name):
    _check(getattr(sj, name)(spark, ODD), ODD, name)


@pytest.mark.parametrize("name", [n for n in dir(sj) if n.startswith("stream_") and n != "stream_table"])
def test_an_empty_feed_gives_no_rows(spark, name):
    folder = tempfile.mkdtemp(prefix="shoplens-empty-")
    for table, schema in (("web_events", WEB_EVENTS), ("shop_orders", SHOP_ORDERS)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{table}.parquet")
    assert getattr(sj, name)(spark, folder).count() == 0


def _split_feed(spark, folder, table, schema, pieces):
    """Write the table's rows, in stored (arrival) order, as ``pieces``
    files of a feed folder, oldest first."""
    import pyarrow.parquet as pq

    feed = tempfile.mkdtemp(prefix="shoplens-feed-")
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet"))
    step = (rows.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = os.path.join(feed, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return feed, paths


def _hide(paths):
    hidden = []
    for p in paths:
        h = os.path.join(os.path.dirname(p), "." + os.path.basename(p))
        os.rename(p, h)
        hidden.append((h, p))
    return hidden


def test_sessions_over_many_batches_with_restart(spark):
    folder = data_dir("sf0.01")
    feed, paths = _split_feed(spark, folder, "web_events", WEB_EVENTS, 6)
    root = os.path.dirname(feed)
    events_dir = tempfile.mkdtemp(prefix="shoplens-stream-")
    os.rename(feed, os.path.join(events_dir, "web_events.parquet"))
    paths = [os.path.join(events_dir, "web_events.parquet", os.path.basename(p)) for p in paths]
    hidden = _hide(paths[3:])
    work = tempfile.mkdtemp(prefix="shoplens-run-")
    clean, summaries, funnel = f"{work}/clean", f"{work}/summaries", f"{work}/funnel"

    def run_once():
        src = stream_table(spark, events_dir, "web_events", WEB_EVENTS, max_files_per_trigger=1)
        sj._run(ev.dedupe_events(src, clean, f"{work}/ck/dedupe"))
        stream = ev.clean_event_stream(spark, clean)
        sj._run(ss.maintain_sessions(stream, summaries, f"{work}/ck/sessions", funnel_path=funnel))
        sj._run(pu.split_late_events(ev.clean_event_stream(spark, clean), f"{work}/carts", f"{work}/ck/split"))
        sj._run(pu.join_carts_and_purchases(spark, f"{work}/carts", f"{work}/ck/join"))

    run_once()
    for h, p in hidden:
        os.rename(h, p)
        os.utime(p, (1_700_000_100, 1_700_000_100))
    run_once()
    clean_rows = spark.read.schema(ev.STORED_EVENTS).parquet(clean)
    assert clean_rows.count() == clean_rows.select("event_id").distinct().count()
    sessions = ss.read_sessions(spark, summaries).where("customer_id is not null")
    got = sessions.select("customer_id", "session_start", "session_end", "total_events", "purchases", "furthest_stage")
    _check(got, folder, "stream_sessionize_events")
    _check(ss.read_funnel(spark, funnel), folder, "stream_conversion_funnel_daily")
    _check(pu.read_cart_to_purchase_time(spark, f"{work}/carts"), folder, "stream_cart_to_purchase_time")
    carts = ss.abandoned_carts(ss.read_sessions(spark, summaries))
    _check(carts, folder, "stream_abandoned_carts")


def test_order_stream_counts_resent_orders_once(spark):
    folder = data_dir("sf0.01")
    feed, paths = _split_feed(spark, folder, "shop_orders", SHOP_ORDERS, 3)
    src_dir = tempfile.mkdtemp(prefix="shoplens-stream-")
    os.rename(feed, os.path.join(src_dir, "shop_orders.parquet"))
    work = tempfile.mkdtemp(prefix="shoplens-run-")
    src = stream_table(spark, src_dir, "shop_orders", SHOP_ORDERS, max_files_per_trigger=1)
    sj._run(od.order_revenue_daily(src, f"{work}/store", f"{work}/daily", f"{work}/ck"))
    daily = spark.read.parquet(f"{work}/daily").select(*od.DAILY_COLUMNS)
    _check(daily, folder, "stream_order_revenue_daily")


def test_hourly_counts_over_many_batches(spark):
    folder = data_dir("sf0.01")
    feed, _ = _split_feed(spark, folder, "web_events", WEB_EVENTS, 4)
    src_dir = tempfile.mkdtemp(prefix="shoplens-stream-")
    os.rename(feed, os.path.join(src_dir, "web_events.parquet"))
    work = tempfile.mkdtemp(prefix="shoplens-run-")
    clean, counts = f"{work}/clean", f"{work}/counts"
    src = stream_table(spark, src_dir, "web_events", WEB_EVENTS, max_files_per_trigger=1)
    sj._run(ev.dedupe_events(src, clean, f"{work}/ck/dedupe"))
    # A file limit feeds the dates over several batches in no particular
    # order; each batch recounts the dates it touched.
    stream = spark.readStream.schema(ev.STORED_EVENTS).option("maxFilesPerTrigger", 200).parquet(clean)
    sj._run(ev.hourly_event_counts(stream, clean, counts, f"{work}/ck/hourly"))
    got = spark.read.schema(ev.HOURLY).parquet(counts).drop("event_date")
    _check(got, folder, "stream_hourly_event_counts")


def _feed_sessions(spark, batches):
    """Sessions after each batch of (event_id, customer, event name, time) is streamed in turn."""
    work = tempfile.mkdtemp(prefix="shoplens-run-")
    columns = "event_id string, customer_id string, event_name string, event_timestamp timestamp_ntz, properties string"
    for rows in batches:
        rows = spark.createDataFrame([(*r[:3], None, None) for r in rows], columns).drop("event_timestamp").join(
            spark.createDataFrame([(r[0], r[3]) for r in rows], "event_id string, t string"), "event_id"
        )
        day = F.to_date("event_timestamp")
        rows = rows.withColumn("event_timestamp", F.col("t").cast("timestamp_ntz")).withColumn("event_date", day)
        rows.select(*ev.STORED_EVENTS.fieldNames()).write.mode("append").partitionBy("event_date").parquet(f"{work}/clean")
        sj._run(ss.maintain_sessions(ev.clean_event_stream(spark, f"{work}/clean"), f"{work}/s", f"{work}/ck"))
    return f"{work}/s"


def _spans(spark, path):
    rows = ss.read_sessions(spark, path).orderBy("session_start").collect()
    return [(r.session_start.strftime("%d %H:%M"), r.session_end.strftime("%d %H:%M"), r.total_events) for r in rows]


def test_late_events_count_and_merge_sessions(spark):
    """Made-up events: one arrives ten days late, one bridges two sessions over midnight."""
    first = [("a", "c", "page_view", "2024-01-01 23:40:00"), ("b", "c", "page_view", "2024-01-02 00:35:00")]
    much_later = [("d", "c", "page_view", "2024-01-12 09:00:00")]
    late = [("e", "c", "order_confirmed", "2024-01-02 00:10:00"), ("f", "c", "page_view", "2024-01-02 05:00:00")]
    path = _feed_sessions(spark, [first, much_later, late])
    want = [("01 23:40", "02 00:35", 3), ("02 05:00", "02 05:00", 1), ("12 09:00", "12 09:00", 1)]
    assert _spans(spark, path) == want
    # A batch written a second time, as after a failure behind its write, changes nothing.
    again = spark.read.schema(ss.SUMMARIES).parquet(path).where("batch = 2").checkpoint()
    again.write.mode("append").partitionBy("event_date").parquet(path)
    assert _spans(spark, path) == want
    dates = [r[0] for r in spark.read.schema(ss.SUMMARIES).parquet(path).select("event_date").distinct().collect()]
    ss.compact_summaries(spark, path, dates)
    assert _spans(spark, path) == want


def test_one_large_date_is_written_by_several_tasks(spark):
    from shoplens.streaming.incremental import append_new
    from pyspark.sql.types import DateType, LongType, StructField, StructType

    work = tempfile.mkdtemp(prefix="shoplens-run-")
    spark.range(2_000_000).write.parquet(f"{work}/in")
    schema = StructType([StructField("id", LongType()), StructField("day", DateType())])
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m")

    def write(batch, _):
        append_new(batch.sparkSession, batch.withColumn("day", F.lit("2024-01-01").cast("date")), f"{work}/out", schema, "id", "day", ["2024-01-01"])

    try:
        stream = spark.readStream.schema("id bigint").parquet(f"{work}/in").writeStream.foreachBatch(write)
        sj._run(stream.option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == out.select("id").distinct().count() == 2_000_000
    assert len(out.inputFiles()) > 2


def test_late_carts_and_purchases_count_and_have_a_table_of_their_own(spark):
    """Made-up events: after a purchase in March, a cart and a purchase of January arrive."""
    batches = [
        [("c1", "a", "added_to_cart", "2024-01-01 10:00:00"), ("x", "b", "page_view", "2024-01-01 11:00:00")],
        [("p9", "b", "order_confirmed", "2024-03-01 10:00:00")],
        [
            ("p1", "a", "payment_submitted", "2024-01-02 10:00:00"),
            ("p2", "a", "order_confirmed", "2024-01-02 10:00:01"),
            ("c2", "a", "added_to_cart", "2024-01-02 10:00:00"),
            ("c3", "a", "added_to_cart", "2024-01-01 09:59:59"),
            ("c4", "b", "added_to_cart", "2024-03-01 09:59:30"),
        ],
    ]
    work = tempfile.mkdtemp(prefix="shoplens-run-")
    for rows in batches:
        df = spark.createDataFrame(rows, "event_id string, customer_id string, event_name string, t string")
        df = df.withColumn("event_timestamp", F.col("t").cast("timestamp_ntz")).withColumn("properties", F.lit(""))
        df = df.withColumn("event_date", F.to_date("event_timestamp")).select(*ev.STORED_EVENTS.fieldNames())
        df.write.mode("append").partitionBy("event_date").parquet(f"{work}/clean")
        sj._run(pu.split_late_events(ev.clean_event_stream(spark, f"{work}/clean"), f"{work}/carts", f"{work}/ck/split"))
        sj._run(pu.join_carts_and_purchases(spark, f"{work}/carts", f"{work}/ck/join"))
    late = spark.read.schema(pu.STEPS).parquet(f"{work}/carts/late")
    assert {r.event_id for r in late.collect()} == {"p1", "p2", "c2", "c3"}
    got = {r.cart_event_id: r.minutes_to_purchase for r in pu.read_cart_to_purchase_time(spark, f"{work}/carts").collect()}
    assert got == {"c1": 1440.0, "c2": 0.0, "c4": 0.5}
