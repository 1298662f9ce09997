"""Results written out by hand, for rules whose edges are easily missed."""

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.functions.columns import uplift_pct
from shoplens.functions.json_text import is_json_text
from shoplens.plans import analytics, derive, intermediate, quality
from shoplens.sources.csv import read_csv, write_csv


def test_uplift_is_rounded_once(spark):
    row = spark.createDataFrame([("300.04", 2, "100.01", 1)], "a string, n int, b string, m int")
    total = [F.col(c).cast("decimal(12,2)") for c in "ab"]
    assert row.select(uplift_pct(total[0], F.col("n"), total[1], F.col("m"))).first()[0] == 50.0


def test_json_of_any_size():
    assert is_json_text("9" * 5000) and is_json_text("[" * 20_000 + "]" * 20_000)
    assert is_json_text('{"a":[' * 9000 + '"]}{"' + "]}" * 9000)
    for bad in ("[" * 20_000 + "]" * 19_999, "1" + "[" * 9000 + "]" * 9000, "[" * 9000 + "," + "]" * 9000, "NaN", "{} 1"):
        assert not is_json_text(bad)


def test_csv_keeps_nul_text_and_empty_tables_their_header(spark):
    rows = spark.createDataFrame([("\x00", 1), (None, 2), ("", 3)], "t string, n int")
    for df, want in ((rows, [("\x00", 1), (None, 2), ("", 3)]), (rows.limit(0), [])):
        path = os.path.join(tempfile.mkdtemp(prefix="shoplens-csv-"), "t")
        write_csv(df, path)
        assert [tuple(r) for r in read_csv(spark, path, df.schema).orderBy("n").collect()] == want
        files = [open(name).read() for name in glob.glob(f"{path}/part-*")]
        assert any(files) and all(f.startswith("t,n\n") for f in files if f)


def test_csv_files_stay_small(spark):
    """A partition is written as several files, each with its header, so that no task must read it whole."""
    rows = spark.range(0, 5000, 1, 2).selectExpr("id", "concat('two\\nlines ', id) as t")
    path = os.path.join(tempfile.mkdtemp(prefix="shoplens-csv-"), "t")
    write_csv(rows, path, file_bytes=10_000)
    files = [open(name).read() for name in glob.glob(f"{path}/part-*")]
    assert len(files) > 8 and all(f.startswith("id,t\n") and len(f) < 15_000 for f in files)
    assert sorted(map(tuple, read_csv(spark, path, rows.schema).collect())) == sorted(map(tuple, rows.collect()))


def test_lines_without_order(spark):
    lines = spark.createDataFrame([("i1", "o1", "p", 1), ("i2", "o2", "p", 1)], "order_item_id string, order_id string, product_id string, quantity int")
    got = quality.check_relationships(lines, spark.createDataFrame([("o1",)], "order_id string"))
    assert got.columns == ["order_item_id", "order_id", "product_id"] and [tuple(r) for r in got.collect()] == [("i2", "o2", "p")]


def test_no_fee_after_the_as_of_date(spark):
    day = datetime.date
    members = spark.createDataFrame(
        [("plus", day(2024, 1, 31), day(2025, 3, 1), 8)], "plan_name string, started_at date, ended_at date, monthly_fee int"
    )
    got = analytics.membership_fee_revenue_monthly(members, "2024-03-15").orderBy("billing_month").collect()
    assert [(r.billing_month, r.fee_revenue) for r in got] == [(day(2024, 1, 1), 8), (day(2024, 2, 1), 8)]


@pytest.fixture
def busy_customer(spark):
    """Orders of which one customer has nearly all; small limits make Spark split large partitions."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    customer = F.when(F.col("id") % 10 > 0, "busy").otherwise(F.col("id").cast("string"))
    yield spark.range(0, 200_000, 1, 8).select(F.col("id").cast("string").alias("order_id"), customer.alias("customer_id"))
    for k, v in old.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_orders_of_a_busy_customer_are_split(spark, busy_customer):
    order = {"order_date": "date'2024-05-01'", "status": "'delivered'", "total_amount": "1.0", "net_amount": "1.0", "is_free_shipping": "false"}
    orders = busy_customer.withColumns({k: F.expr(v) for k, v in order.items()})
    people = spark.createDataFrame([("busy", "DE"), ("10", "AT")], "customer_id string, country string")
    items = spark.createDataFrame([], "order_id string, quantity int")
    sent = spark.createDataFrame([], "order_id string, carrier string, transit_days int, delay_days int, is_on_time boolean")
    spans = spark.createDataFrame([("busy", "m", "plus")], "customer_id string, membership_id string, plan_name string")
    spans = spans.withColumns({"started_at": F.expr("date'2024-05-01'"), "ended_at": F.expr("cast(null as date)")})
    got = intermediate.orders_enriched(orders, people, items, sent, spans)
    assert [r.n for r in got.groupBy("is_member_order").agg(F.count("country").alias("n")).orderBy("is_member_order").collect()] == [1, 180_000]
    got.write.format("noop").mode("overwrite").save()
    got.collect()
    assert "skew=true" in got._jdf.queryExecution().executedPlan().toString()


def test_customers_without_orders_reduces_orders_first(spark, busy_customer):
    people = spark.createDataFrame([("busy",), ("never",)], "customer_id string")
    got = derive.customers_without_orders(people, busy_customer)
    assert [r[0] for r in got.collect()] == ["never"]
