"""Property tests for queries whose result is not a fixed set of rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shoplens.plans import derive, jobs
from tests.compare import data_dir


def test_sample_customers_is_repeatable_nested_and_sized(spark):
    folder = data_dir("sf0.1")
    customers = jobs._m(spark, folder).tables.customers
    n = customers.count()
    ids = {}
    for f in (0.0, 0.1, 0.5, 1.0):
        rows = derive.sample_customers(customers, f, 7).select("customer_id").collect()
        ids[f] = {r[0] for r in rows}
        assert abs(len(ids[f]) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert ids[0.0] == set() and len(ids[1.0]) == n
    assert ids[0.1] <= ids[0.5] <= ids[1.0]
    shuffled = customers.repartition(13, "city").orderBy(F.rand(3))
    again = {r[0] for r in derive.sample_customers(shuffled, 0.5, 7).select("customer_id").collect()}
    assert again == ids[0.5]
    other_seed = {r[0] for r in derive.sample_customers(customers, 0.5, 8).select("customer_id").collect()}
    assert other_seed != ids[0.5]


def test_surrogate_keys_are_stable_and_separate_nulls(spark):
    rows = [
        ("r1", "o1", "i1", dt.date(2024, 1, 1)),
        ("r2", "o1", "i1", dt.date(2024, 1, 1)),
        ("r3", "o1", None, dt.date(2024, 1, 1)),
        ("r4", "o1", "", dt.date(2024, 1, 1)),
        ("r5", "o1", "N", dt.date(2024, 1, 1)),
        ("r6", "o1|i1", None, dt.date(2024, 1, 1)),
        ("r7", "o1", "i1|", None),
        ("r8", None, None, None),
    ]
    df = spark.createDataFrame(rows, "return_id string, order_id string, order_item_id string, initiated_at date")
    keys = {r["return_id"]: r["return_key"] for r in derive.return_surrogate_keys(df).collect()}
    assert all(len(k) == 32 and all(c in "0123456789abcdef" for c in k) for k in keys.values())
    assert keys["r1"] == keys["r2"]
    others = [keys[r] for r in ("r1", "r3", "r4", "r5", "r6", "r7", "r8")]
    assert len(set(others)) == len(others)
    again = {r["return_id"]: r["return_key"] for r in derive.return_surrogate_keys(df.repartition(3)).collect()}
    assert again == keys


def test_surrogate_keys_cover_every_return(spark):
    folder = data_dir("sf0.01")
    out = jobs.surrogate_keys(spark, folder)
    returns = jobs._m(spark, folder).tables.order_returns
    assert out.count() == returns.count()
    distinct_inputs = returns.select("order_id", "order_item_id", "initiated_at").distinct().count()
    assert out.select("return_key").distinct().count() == distinct_inputs
