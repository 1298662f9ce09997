"""Approximate reports stay within their stated error of exact answers
computed by brute force in DuckDB."""


import pytest

from shoplens.plans import jobs, sql_statements
from tests.compare import data_dir, duck


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


def _within(est, exact, rel=0.03):
    return abs(est - exact) <= round(rel * exact) or abs(est - exact) <= rel * exact


def test_daily_unique_visitors(spark, folder):
    est = {r["event_date"]: r["visitors"] for r in jobs.approx_daily_unique_visitors(spark, folder).collect()}
    con = duck(folder)
    exact = dict(
        con.execute(
            "select cast(event_timestamp as date), count(distinct customer_id) from web_events group by 1"
        ).fetchall()
    )
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d]) for d in exact)


def test_product_unique_buyers(spark, folder):
    got = {r["product_id"]: (r["lines"], r["buyers"]) for r in jobs.approx_product_unique_buyers(spark, folder).collect()}
    con = duck(folder)
    exact = {
        p: (n, b)
        for p, n, b in con.execute(
            """select i.product_id, count(*), count(distinct o.customer_id)
               from (select distinct * from order_items) i join (select distinct * from shop_orders) o
                 on o.order_id = i.order_id
               where o.status = 'delivered' and i.product_id is not null group by 1"""
        ).fetchall()
    }
    assert set(got) == set(exact)
    for p, (n, b) in exact.items():
        assert got[p][0] == n
        assert _within(got[p][1], b)


def _rank_ok(values, v, p, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= p * n + slack * n and at_or_below >= p * n - slack * n


def test_session_duration_quantiles(spark, folder):
    got = {r["session_date"]: r for r in jobs.approx_session_duration_quantiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(
        f"select session_date, session_duration_minutes from {'(' + sql_statements.statement('session_funnel') + ')'}"
        " where session_id is not null"
    ).fetchall()
    by_day = {}
    for d, x in rows:
        by_day.setdefault(d, []).append(x)
    assert set(got) == set(by_day)
    for d, xs in by_day.items():
        r = got[d]
        assert r["sessions"] == len(xs)
        assert r["p50_minutes"] in xs and r["p90_minutes"] in xs
        assert _rank_ok(xs, r["p50_minutes"], 0.5), (d, len(xs), r["p50_minutes"], sorted(xs))
        assert _rank_ok(xs, r["p90_minutes"], 0.9), (d, len(xs), r["p90_minutes"], sorted(xs))


def test_transit_quantiles(spark, folder):
    got = {(r["carrier"], r["ship_month"]): r for r in jobs.approx_transit_quantiles(spark, folder).collect()}
    con = duck(folder)
    rows = con.execute(
        """select carrier, cast(date_trunc('month', shipped_at) as date), delivered_at - shipped_at
           from (select distinct * from deliveries) where delivered_at is not null"""
    ).fetchall()
    groups = {}
    for c, m, x in rows:
        groups.setdefault((c, m), []).append(x)
    assert set(got) == set(groups)
    for k, xs in groups.items():
        r = got[k]
        assert r["deliveries"] == len(xs)
        assert _rank_ok(xs, r["p50_transit_days"], 0.5) and _rank_ok(xs, r["p95_transit_days"], 0.95)
