"""Conversion odds of visit steps, purchase predictions and the removal of customers."""

import datetime as dt
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import absorption_odds
from shoplens.plans import jobs
from shoplens.plans.erasure import erase_customers, publish_without_removed
from shoplens.plans.prediction import purchase_probability
from shoplens.plans.visits import page_step_conversion_odds
from shoplens.schemas import RAW_TABLES
from shoplens.sources.publish import latest_version, read_published
from tests.compare import data_dir

PURCHASE = ("payment_submitted", "order_confirmed")
FUNNEL = ("page_view", "product_viewed", "added_to_cart", "checkout_started", *PURCHASE)
EVENTS = "event_id string, customer_id string, event_name string, event_timestamp timestamp_ntz"


def solved_directly(events, products):
    """(visits, odds) by step, from sorted walks and one dense linear system."""
    walks, last = [], None
    for customer, at, event, name in sorted({(c, t, e, n) for e, c, n, t in events if c is not None and n in FUNNEL}):
        if last is None or last[0] != customer or at - last[1] > dt.timedelta(minutes=30):
            walks.append([])
        walks[-1].append((name, products.get(event)))
        last = (customer, at)
    visits, moves = Counter(), Counter()
    for walk in walks:
        for i, step in enumerate(walk):
            if step[0] in PURCHASE:
                break
            visits[step] += 1
            following = walk[i + 1] if i + 1 < len(walk) else "exit"
            moves[step, "purchase" if following[0] in PURCHASE else following] += 1
    steps = list(visits)
    place = {s: i for i, s in enumerate(steps)}
    system, good = np.eye(len(steps)), np.zeros(len(steps))
    for (a, b), n in moves.items():
        if b == "purchase":
            good[place[a]] = n / visits[a]
        elif b != "exit":
            system[place[a], place[b]] -= n / visits[a]
    return {s: (visits[s], odds) for s, odds in zip(steps, np.linalg.solve(system, good))}


def test_step_odds_equal_a_direct_solution(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    events = spark.read.parquet(f"{path}/web_events.parquet").select("event_id", "customer_id", "event_name", "event_timestamp")
    products = spark.read.parquet(f"{path}/event_products.parquet").select("event_id", "product_id")
    want = solved_directly([tuple(r) for r in events.collect()], {r[0]: r[1] for r in products.collect()})
    got = {(r.event_name, r.product_id): r for r in jobs.page_step_conversion_odds(spark, path).collect()}
    assert got.keys() == want.keys()
    for step, (visits, odds) in want.items():
        assert got[step].visits == visits and math.isclose(got[step].purchase_odds, odds, abs_tol=1e-9)


def test_step_odds_of_two_made_up_walks(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [("1", "a", "page_view", at), ("2", "a", "order_confirmed", at), ("3", "b", "page_view", at), ("4", "b", "page_view", at)]
    none = spark.createDataFrame([], "event_id string, product_id string")
    got = page_step_conversion_odds(spark.createDataFrame(rows, EVENTS), none).collect()
    assert [(r.event_name, r.product_id, r.visits) for r in got] == [("page_view", None, 3)]
    assert math.isclose(got[0].purchase_odds, 0.5, abs_tol=1e-12)
    assert page_step_conversion_odds(spark.createDataFrame([], EVENTS), none).count() == 0


def test_odds_along_a_long_chain(spark):
    """A walk to and fro over 10 places, which single passes would need hundreds of rounds for."""
    n = 10
    steps = spark.createDataFrame([(i, 2, int(i == n - 1)) for i in range(n)], "step bigint, visits bigint, good bigint")
    moves = [(i, j, 1) for i in range(n) for j in (i - 1, i + 1) if 0 <= j < n]
    got = {r.step: r.odds for r in absorption_odds(spark.createDataFrame(moves, "step bigint, next bigint, n bigint"), steps).collect()}
    assert all(math.isclose(got[i], (i + 1) / (n + 1), abs_tol=1e-8) for i in range(n))


def test_predictions_beat_the_overall_share_and_ignore_later_orders(spark):
    folder, day = data_dir("sf0.01"), dt.date(2025, 3, 31)
    customers, orders = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("customers", "shop_orders"))
    ordered = F.to_date("ordered_at")
    buyers = {r[0] for r in orders.where((ordered > day) & (ordered <= day + dt.timedelta(91))).select("customer_id").collect()}
    got = dict(jobs.purchase_probability(spark, folder).collect())
    assert len(got) == customers.where(F.to_date("registered_at") <= day).count()
    assert all(0 < p < 1 for p in got.values())
    loss = lambda chance: -sum(math.log(chance(c) if c in buyers else 1 - chance(c)) for c in got) / len(got)
    share = len(buyers & got.keys()) / len(got)
    assert loss(got.get) <= 0.85 * loss(lambda _: share)
    past = dict(purchase_probability(customers, orders.where(ordered <= day).distinct(), day).collect())
    assert all(math.isclose(past[c], p, rel_tol=1e-6) for c, p in got.items())


def test_predictions_without_any_order(spark):
    customers = spark.createDataFrame([("a", dt.datetime(2024, 1, 1)), ("b", dt.datetime(2026, 1, 1))], "customer_id string, registered_at timestamp_ntz")
    orders = spark.createDataFrame([], RAW_TABLES["shop_orders"])
    assert [tuple(r) for r in purchase_probability(customers, orders, "2025-03-31").collect()] == [("a", 1 / 3)]


def test_removed_customers_leave_no_trace(spark, tmp_path):
    from shoplens.sources.tables import ShopTables

    tables = ShopTables(spark, data_dir("sf0.01"))
    names = ("customers", "web_events", "event_products", "shop_orders", "order_updates", "memberships", "membership_benefits")
    raw = {n: tables.raw(n) for n in names}
    report = {r.table_name: r for r in publish_without_removed(spark, raw, tables.customers_later, str(tmp_path)).collect()}
    rows = {n: [tuple(r) for r in raw[n].collect()] for n in names}
    gone = {r[0] for r in rows["customers"]} - {r.customer_id for r in tables.customers_later.collect()}
    owner = {n: raw[n].columns.index("customer_id") for n in names if "customer_id" in raw[n].columns}
    events = {r[0] for r in rows["web_events"] if r[owner["web_events"]] in gone}
    plans = {r[0] for r in rows["memberships"] if r[owner["memberships"]] in gone}
    assert gone and events and plans
    for name in names:
        want, unlinked = [], 0
        for r in rows[name]:
            removed = name in owner and r[owner[name]] in gone
            if name in ("shop_orders", "order_updates"):
                at = owner[name]
                unlinked += removed
                want.append((*r[:at], None, *r[at + 1 :]) if removed else r)
            elif not removed and not (name == "event_products" and r[0] in events) and not (name == "membership_benefits" and r[1] in plans):
                want.append(r)
        stored = read_published(spark, str(tmp_path), name)
        assert stored.columns == raw[name].columns
        assert Counter(tuple(r) for r in stored.collect()) == Counter(want), name
        counts = (report[name].rows_read, report[name].rows_deleted, report[name].rows_unlinked, report[name].rows_written)
        assert counts == (len(rows[name]), len(rows[name]) - len(want), unlinked, len(want))


def test_a_stopped_removal_publishes_nothing(spark, tmp_path, monkeypatch):
    from shoplens.sources.tables import ShopTables

    def broken(tables, removed):
        cleaned = erase_customers(tables, removed)
        return cleaned | {"memberships": cleaned["memberships"].select(F.raise_error(F.lit("stopped")).alias("x"))}

    tables = ShopTables(spark, data_dir("sf0.001"))
    names = ("customers", "web_events", "event_products", "shop_orders", "order_updates", "memberships", "membership_benefits")
    monkeypatch.setattr("shoplens.plans.erasure.erase_customers", broken)
    with pytest.raises(Exception, match="stopped"):
        publish_without_removed(spark, {n: tables.raw(n) for n in names}, tables.customers_later, str(tmp_path))
    assert latest_version(spark, str(tmp_path)) is None
