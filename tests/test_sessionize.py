"""Sessionization equals a brute-force version on made-up events with ties,
exact gaps, bucket boundaries, long sessions spanning many buckets, repeats
and NULL keys."""

import datetime as dt
import random

from shoplens.operators import sessionize


def _brute(rows, gap_s=1800):
    by_key = {}
    for eid, k, ts in rows:
        by_key.setdefault(k, []).append((ts, eid))
    out = {}
    for k, evs in by_key.items():
        evs.sort()
        n, prev = 0, None
        for ts, eid in evs:
            if k is None:
                out[eid] = None
                continue
            if prev is None or (ts - prev) > dt.timedelta(seconds=gap_s):
                n += 1
            out[eid] = n
            prev = ts
    return out


def _events():
    base = dt.datetime(2024, 3, 1, 9, 0, 0)
    rows = []
    rnd = random.Random(5)
    # A hot key with bursts 1-20 s apart across many hours, broken by long gaps.
    t = base
    for i in range(3000):
        t += dt.timedelta(seconds=rnd.randint(1, 20)) if rnd.random() > 0.01 else dt.timedelta(minutes=45)
        rows.append((f"h{i}", "hot", t))
    # Edge cases around an hour boundary.
    b = dt.datetime(2024, 3, 2, 10, 0, 0)
    edge = [
        b - dt.timedelta(seconds=1), b, b, b + dt.timedelta(minutes=30), b + dt.timedelta(minutes=60, microseconds=1),
        b + dt.timedelta(hours=3), b + dt.timedelta(hours=3, minutes=30), b + dt.timedelta(hours=4, seconds=1),
        b + dt.timedelta(hours=4, minutes=30, seconds=1, microseconds=1),
    ]
    rows += [(f"e{i}", "edge", ts) for i, ts in enumerate(edge)]
    for c in range(40):
        t = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        for j in range(rnd.randint(1, 30)):
            t += dt.timedelta(minutes=rnd.choice([0, 1, 5, 29, 30, 31, 90]))
            rows.append((f"c{c}-{j}", f"cust{c}", t))
    rows += [(f"n{i}", None, base + dt.timedelta(hours=i)) for i in range(5)]
    return rows


def test_bucketed_plan_equals_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "event_id string, customer_id string, event_timestamp timestamp_ntz")
    for gap in (1800, 60, 7200):
        expected = _brute(rows, gap)
        got = {r["event_id"]: r["session_number"] for r in sessionize(df.repartition(7), gap_seconds=gap).collect()}
        assert got == expected, gap


def test_repeated_events_are_dropped_inside(spark):
    rows = _events()
    repeated = rows + rows[:500]
    df = spark.createDataFrame(repeated, "event_id string, customer_id string, event_timestamp timestamp_ntz")
    out = sessionize(df, dedupe_on="event_id")
    assert out.count() == len(rows)
    got = {r["event_id"]: r["session_number"] for r in out.collect()}
    assert got == _brute(rows)
    ids = {r["event_id"]: r["session_id"] for r in out.collect()}
    assert ids["e0"] == "edge-1" and ids["n0"] is None


def test_session_rollup_equals_tagging_then_grouping(spark):
    from pyspark.sql import functions as F

    from shoplens.operators import session_rollup

    rows = _events()
    df = spark.createDataFrame(rows + rows[:200], "event_id string, customer_id string, event_timestamp timestamp_ntz")
    df = df.withColumn("odd", (F.hash("event_id") % 2) == 0)
    rolled = session_rollup(df, {"odd_events": F.col("odd")}, dedupe_on="event_id")
    tagged = sessionize(df, dedupe_on="event_id")
    grouped = tagged.groupBy("customer_id", "session_number").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if("odd").alias("odd_events"),
    )
    a = sorted(map(tuple, rolled.select(grouped.columns).collect()), key=str)
    b = sorted(map(tuple, grouped.collect()), key=str)
    assert a == b
    assert rolled.where("customer_id is null").count() == 1
