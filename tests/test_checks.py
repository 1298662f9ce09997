"""Generic assertions pass on clean rows and fail on corrupted ones."""

import datetime
from types import SimpleNamespace

from pyspark.sql import functions as F

from shoplens.__main__ import main
from shoplens.plans import jobs, quality
from shoplens.plans.intermediate import session_funnel
from shoplens.plans.models import ShopModels
from shoplens.plans.quality import Assertion, run_checks
from tests.compare import data_dir


def test_each_kind_of_assertion_passes_and_fails(spark):
    parent = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    clean = spark.createDataFrame([("a", "o1", "x"), ("b", "o2", "y"), ("c", None, None)], "id string, order_id string, kind string")
    # Made-up corrupted rows for the test: a repeated id, a NULL id, an
    # unknown kind twice and an order that does not exist.
    dirty = clean.unionByName(
        spark.createDataFrame([("a", "o1", "x"), (None, "o9", "z"), ("d", "o2", "z")], clean.schema)
    )
    checks = [
        Assertion("t", "id", "unique"),
        Assertion("t", "id", "not_null"),
        Assertion("t", "kind", "accepted_values", ("x", "y")),
        Assertion("t", "order_id", "relationships", parent="p", parent_column="order_id"),
    ]
    ok = {(r.column_name, r.test_name): (r.failures, r.status) for r in run_checks({"t": clean, "p": parent}, checks).collect()}
    assert all(v == (0, "pass") for v in ok.values()) and len(ok) == 4
    bad = {(r.column_name, r.test_name): r.failures for r in run_checks({"t": dirty, "p": parent}, checks).collect()}
    assert bad == {("id", "unique"): 1, ("id", "not_null"): 1, ("kind", "accepted_values"): 1, ("order_id", "relationships"): 1}


def test_declared_assertions_agree_with_the_raw_key_report(spark):
    folder = data_dir("sf0.01")
    assert len(quality.shop_assertions()) == 69
    report = {(r.relation, r.test_name): r.failures for r in jobs.data_test_report(spark, folder).collect()}
    raw = {(f"raw.{r.table_name}", r.test_name): r.failures for r in jobs.raw_table_test_report(spark, folder).collect()}
    assert all(report[k] == v for k, v in raw.items())
    models = {(r.model, r.test_name): r.failures for r in jobs.model_test_report(spark, folder).collect()}
    for (model, test), failures in models.items():
        assert report[(model, test)] == failures


def test_command_fails_when_an_assertion_does(spark, capsys, monkeypatch):
    """The raw feeds hold repeated keys, so some assertions fail on them."""
    monkeypatch.setattr("shoplens.__main__._session", lambda: spark)
    assert main(["test", "--raw", data_dir("sf0.001")]) == 1
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("raw.web_events.event_id unique: ") for line in lines)
    assert lines[-1] == f"{69 - len(lines) + 1} of 69 assertions hold"


def test_staged_events_keep_a_customers_day_together(spark):
    """They then need less room, and make the same sessions as the feed with its repeats."""
    start = datetime.datetime(2024, 1, 1)
    rows = [(f"e{i}", f"c{i % 7}" if i % 9 else None, "page_view", start + datetime.timedelta(minutes=11 * i), "{}") for i in range(600)]
    feed = spark.createDataFrame(
        rows + rows[::5], "event_id string, customer_id string, event_name string, event_timestamp timestamp_ntz, properties string"
    )
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join the few rows into one partition
    try:
        events = ShopModels(spark, "", tables=SimpleNamespace(raw=lambda table: feed)).stg_events
        places = events.withColumn("part", F.spark_partition_id()).groupBy("customer_id", "event_date")
        assert {r[0] for r in places.agg(F.count_distinct("part").alias("parts")).select("parts").collect()} == {1}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert events.count() == len(rows)
    once, repeated = session_funnel(events, repeats=False), session_funnel(feed)
    assert once.exceptAll(repeated).isEmpty() and repeated.exceptAll(once).isEmpty()
