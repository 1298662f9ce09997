"""Reports on prices, ranks, history and unusual days, on small rows made up for the tests."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.operators import join_latest_before, with_global_rank
from shoplens.plans import jobs, sales
from shoplens.plans.analytics import membership_survival_curve
from shoplens.plans.history import take_load
from shoplens.sources.publish import latest_version, superseded_versions
from tests.compare import data_dir


def test_latest_before_against_brute_force(spark):
    """Ties, NULL keys and times, repeated rows, and one key with a fifth of all rows."""
    r = random.Random(4)
    start = dt.datetime(2024, 1, 1)

    def row(i):
        key = "busy" if r.random() < 0.2 else r.choice(["a", "b", "c", None])
        when = None if r.random() < 0.02 else start + dt.timedelta(hours=r.randint(0, 240))
        return key, r.choice([1, 1, 2, None]), when, f"e{r.randint(0, 500):03}"

    left, right = [row(i) for i in range(400)], [(*row(i), r.choice([None, 5, 7])) for i in range(600)]
    got = join_latest_before(
        spark.createDataFrame(left, "k string, p int, asked timestamp_ntz, id string"),
        spark.createDataFrame(right, "k string, p int, at timestamp_ntz, event string, price int"),
        ["k", "p"], "asked", "at", "event",
    )
    assert got.columns == ["k", "p", "asked", "id", "latest"]

    def latest(k, p, asked, _):
        if None in (k, p, asked):
            return None
        found = [(at, e) for rk, rp, at, e, _ in right if (rk, rp) == (k, p) and at is not None and at <= asked]
        return max(found, default=None)

    key = lambda r: tuple(str(v) for v in r)
    rows = [(*r[:4], None if r.latest is None else (r.latest["at"], r.latest.event)) for r in got.collect()]
    assert sorted(rows, key=key) == sorted([(*x, latest(*x)) for x in left], key=key)


def test_global_rank_has_no_unpartitioned_sort_of_rows(spark):
    df = spark.range(5000).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(50)))
    got = with_global_rank(df, [F.desc("v"), F.asc("id")], "place", parts=7).collect()
    want = sorted(((r.v, r.id) for r in got), key=lambda x: (-x[0], x[1]))
    assert [(r.v, r.id) for r in sorted(got, key=lambda r: r.place)] == want
    assert [r.place for r in sorted(got, key=lambda r: r.place)] == list(range(1, 5001)) and {r._rows for r in got} == {5000}
    assert with_global_rank(df.limit(0), [F.asc("id")], "place").count() == 0


@pytest.mark.parametrize("n, sizes", [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1]), (10, [2] * 5), (0, [])])
def test_quintile_sizes(spark, n, sizes):
    rows = [(f"c{i}", 1, 10) for i in range(n)] + [("none", 0, 0)]
    df = spark.createDataFrame(rows, "customer_id string, lifetime_orders bigint, lifetime_revenue int")
    got = sales.customer_value_quintiles(df).groupBy("quintile").count().orderBy("quintile").collect()
    assert [tuple(r) for r in got] == list(enumerate(sizes, 1))


def test_survival_by_hand(spark):
    day = dt.date(2025, 1, 1)
    rows = [
        ("plus", day, day + dt.timedelta(10)),
        ("plus", dt.date(2025, 6, 10), None),
        ("plus", day, day + dt.timedelta(30)),
        ("plus", day, day - dt.timedelta(1)),
        ("plus", dt.date(2025, 7, 1), None),
        ("premium", dt.date(2025, 6, 20), dt.date(2025, 7, 20)),
    ]
    got = membership_survival_curve(spark.createDataFrame(rows, "plan_name string, started_at date, ended_at date"), "2025-06-30")
    assert [(r.day, r.ended, r.at_risk, round(r.survival, 4)) for r in got.orderBy("day").collect()] == [(10, 1, 3, 0.6667), (30, 1, 1, 0.0)]


def test_history_over_several_loads(spark):
    root = tempfile.mkdtemp(prefix="shoplens-test-")
    loads = {
        "2025-01-01": [("a", "Wien"), ("b", None), ("c", "Bern"), ("d", "Graz")],
        "2025-02-01": [("a", "Wien"), ("b", "Linz"), ("d", "graz")],
        "2025-03-01": [("a", "Wien"), ("b", "Linz"), ("c", "Bern"), ("d", "Graz")],
    }
    frames = {day: spark.createDataFrame(rows, "id string, city string") for day, rows in loads.items()}
    for day, df in frames.items():
        take_load(spark, root, df, day, "id")
    version = latest_version(spark, root)
    for day, df in frames.items():
        history = take_load(spark, root, df, day, "id")
    assert latest_version(spark, root) == version
    got = sorted((r.id, str(r.valid_from)[5:7], "" if r.valid_to is None else str(r.valid_to)[5:7], r.city) for r in history.collect())
    assert got == [
        ("a", "01", "", "Wien"), ("b", "01", "02", None), ("b", "02", "", "Linz"), ("c", "01", "02", "Bern"),
        ("c", "03", "", "Bern"), ("d", "01", "02", "Graz"), ("d", "02", "03", "graz"), ("d", "03", "", "Graz"),
    ]
    with pytest.raises(ValueError):
        take_load(spark, root, frames["2025-01-01"], "2025-02-15", "id")


def test_top_products_are_limited_before_the_shuffle(spark):
    plan = sales.top_products_by_category(jobs.order_items_enriched(spark, data_dir("sf0.001")))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_planted_days_are_found_and_weekly_rhythm_is_not(spark):
    start, rows = dt.date(2024, 1, 1), []
    for i in range(140):
        amount = (500 if i % 7 == 5 else 100) + (i * 7919) % 11
        amount = {100: 900, 120: 0}.get(i, amount)
        if amount:
            rows.append(("fashion", start + dt.timedelta(i), "delivered", float(amount)))
    df = spark.createDataFrame(rows, "category string, order_date date, order_status string, v double")
    got = sales.revenue_anomalies(df.withColumn("line_total", F.col("v").cast("decimal(12,2)")))
    assert got.count() == 140 - 84
    assert {(r.order_date - start).days for r in got.where("is_anomaly").collect()} == {100, 120}


@pytest.mark.parametrize("job, table", [("load_raw_tables", "raw/products"), ("build_marts", "revenue/revenue_daily"), ("publish_models", "stg_orders")])
def test_second_run_replaces_the_first_under_one_folder(spark, job, table):
    """A new session without anything built finds the second result by its name."""
    from shoplens.session import lasting_dir
    from shoplens.sources.publish import read_published

    names = {"load_raw_tables": "raw", "build_marts": "marts", "publish_models": "models"}
    root = lasting_dir(spark, names[job])
    getattr(jobs, job)(spark, data_dir("sf0.001"))
    first = latest_version(spark, root)
    report = getattr(jobs, job)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).collect()
    assert latest_version(spark, root) > first and superseded_versions(spark, root) == []
    assert any(first in folder for folder in superseded_versions(spark, root, days=0))
    rows = {r[0]: r[-1] for r in report}[table.split("/")[-1]]
    assert read_published(spark.newSession(), root, table).count() == rows
