"""Ingest, full build, publication and CSV export."""

import datetime as dt
import os
import tempfile

import pytest

from shoplens.plans import jobs
from shoplens.plans.build import build_marts, publish_models
from shoplens.schemas import RAW_TABLES
from shoplens.sources.csv import read_csv, write_csv
from shoplens.sources.loader import load_raw_tables, repeated_keys
from shoplens.sources.publish import latest_version, read_published
from shoplens.sources.tables import SchemaMismatch, read_raw
from tests.compare import data_dir


def _copy_tables(spark, src, dst, replace=None):
    for t in RAW_TABLES:
        df = read_raw(spark, src, t)
        if replace and t in replace:
            df = replace[t](df)
        df.write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_load_quarantines_conflicting_keys_and_counts_add_up(spark):
    work = tempfile.mkdtemp(prefix="shoplens-test-")
    src = os.path.join(work, "src")
    # Made-up rows for the test: one exact repeat, one key with two versions
    # and one NULL key.
    extra = spark.createDataFrame(
        [
            ("c-dup", dt.datetime(2024, 1, 1), "DE", "Berlin", "direct"),
            ("c-dup", dt.datetime(2024, 1, 1), "DE", "Berlin", "direct"),
            ("c-two", dt.datetime(2024, 1, 1), "DE", "Berlin", "direct"),
            ("c-two", dt.datetime(2024, 1, 1), "AT", "Wien", "direct"),
            (None, dt.datetime(2024, 1, 1), "CH", "Basel", "email"),
        ],
        RAW_TABLES["customers"],
    )
    _copy_tables(spark, data_dir("sf0.001"), src, {"customers": lambda df: df.unionByName(extra)})
    dst = os.path.join(work, "dst")
    report = {r["table_name"]: r for r in load_raw_tables(spark, src, dst).collect()}
    c = report["customers"]
    assert c["duplicate_rows"] == 1 and c["quarantined_rows"] == 3
    for r in report.values():
        assert r["rows_written"] + r["quarantined_rows"] + r["duplicate_rows"] == r["rows_read"]
    first = latest_version(spark, dst)
    clean = read_published(spark, dst, "raw/customers")
    assert clean.where("customer_id in ('c-two') or customer_id is null").count() == 0
    assert clean.where("customer_id = 'c-dup'").count() == 1
    load_raw_tables(spark, src, dst)
    assert latest_version(spark, dst) > first
    again = read_published(spark, dst, "raw/customers")
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_repeated_keys_are_found_by_the_key_alone(spark):
    plan = repeated_keys(read_raw(spark, data_dir("sf0.001"), "web_events"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<event_id:string>" in text


def test_load_rejects_a_changed_schema(spark):
    work = tempfile.mkdtemp(prefix="shoplens-test-")
    _copy_tables(
        spark, data_dir("sf0.001"), work, {"products": lambda df: df.withColumn("price", df.price.cast("double"))}
    )
    with pytest.raises(SchemaMismatch):
        load_raw_tables(spark, work, os.path.join(work, "dst"))


def test_build_publishes_marts_equal_to_the_models(spark):
    folder = data_dir("sf0.01")
    dst = tempfile.mkdtemp(prefix="shoplens-test-")
    report = {r["mart_name"]: r for r in build_marts(spark, folder, dst).collect()}
    assert len(report) == 8
    for name, domain in [("revenue_daily", "revenue"), ("conversion_funnel_daily", "product")]:
        built = read_published(spark, dst, f"{domain}/{name}")
        direct = getattr(jobs, name)(spark, folder)
        assert built.count() == report[name]["row_count"] == direct.count()
        assert built.exceptAll(direct).count() == 0
    assert spark.table("stg_orders").count() > 0 and spark.table("orders_enriched").count() > 0


def test_csv_round_trip_keeps_every_row(spark):
    events = read_raw(spark, data_dir("sf0.01"), "web_events")
    # Made-up awkward texts for the test.
    awkward = spark.createDataFrame(
        [
            ("x1", None, " padded ", dt.datetime(2024, 5, 1, 0, 0, 0, 1), ""),
            ("x2", "", 'say "hi"', None, 'a,b\nc\r\nd'),
            ("x3", "\\N", "ümlaut", dt.datetime(2024, 5, 1), None),
        ],
        events.schema,
    )
    rows = events.unionByName(awkward)
    path = os.path.join(tempfile.mkdtemp(prefix="shoplens-test-"), "csv")
    write_csv(rows.repartition(4), path)
    back = read_csv(spark, path, rows.schema)
    assert back.count() == rows.count()
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    first_file = sorted(p for p in os.listdir(path) if p.startswith("part"))[0]
    with open(os.path.join(path, first_file), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(rows.columns)


def test_load_from_csv_equals_load_from_parquet(spark):
    work = tempfile.mkdtemp(prefix="shoplens-test-")
    src = data_dir("sf0.001")
    for t in RAW_TABLES:
        write_csv(read_raw(spark, src, t), os.path.join(work, f"{t}.csv"))
    from_csv = {r["table_name"]: tuple(r) for r in load_raw_tables(spark, work, os.path.join(work, "a"), "csv").collect()}
    from_parquet = {r["table_name"]: tuple(r) for r in load_raw_tables(spark, src, os.path.join(work, "b")).collect()}
    assert from_csv == from_parquet
    for t in ("web_events", "order_items", "memberships"):
        a = read_published(spark, os.path.join(work, "a"), f"raw/{t}")
        b = read_published(spark, os.path.join(work, "b"), f"raw/{t}")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_models_are_read_by_name_and_replaced_together(spark):
    folder, dst = data_dir("sf0.001"), tempfile.mkdtemp(prefix="shoplens-test-")
    report = publish_models(spark, folder, dst).collect()
    assert len(report) == 13 and {r["layer"] for r in report} == {"staging", "intermediate"}
    for r in report:
        published, direct = read_published(spark, dst, r["model"]), getattr(jobs, r["model"])(spark, folder)
        assert published.count() == r["row_count"]
        assert published.exceptAll(direct).isEmpty() and direct.exceptAll(published).isEmpty()
    first = latest_version(spark, dst)
    # A run that fails midway, here for want of a table, leaves the published one in place.
    with pytest.raises(Exception):
        publish_models(spark, os.path.join(dst, "missing"), dst)
    assert latest_version(spark, dst) == first
