"""Order marts that are refreshed equal a full build, and only changed periods are rewritten."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.plans import jobs, refresh
from shoplens.plans.models import ShopModels
from shoplens.schemas import SHOP_ORDERS
from shoplens.sources.publish import latest_version
from tests.compare import assert_same_rows, data_dir, rows_of_spark


def full_build(spark, folder, updates):
    """Rows of each mart and period from scratch, over the updated orders written as a table."""
    work = tempfile.mkdtemp(prefix="shoplens-test-")
    for name in os.listdir(folder):
        if name != "shop_orders.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(work, name))
    orders = spark.read.parquet(os.path.join(folder, "shop_orders.parquet"))
    refresh.apply_order_updates(orders, updates).write.parquet(os.path.join(work, "shop_orders.parquet"))
    return {mart: getattr(jobs, mart)(spark, work) for mart in refresh.PERIODS}


def files_of(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_refresh_equals_a_full_build(spark, sf):
    folder, root = data_dir(sf), tempfile.mkdtemp(prefix="shoplens-test-")
    models = ShopModels(spark, folder)
    updates = models.tables.order_updates
    refresh.build_order_marts(spark, models, root)
    before = {mart: rows_of_spark(refresh.read_order_mart(spark, root, mart)) for mart in refresh.PERIODS}
    built = files_of(root)
    report = refresh.refresh_order_marts(spark, folder, updates, root).collect()
    rewritten = {(p.split(os.sep)[-3], p.split("_period=")[1][:10]) for p in files_of(root) - built if "_period=" in p}
    assert rewritten == {(r.mart_name, r.period.isoformat()) for r in report if r.changed and r.row_count}
    assert any(r.changed for r in report) and not all(r.changed for r in report)
    for mart, want in full_build(spark, folder, updates).items():
        got = refresh.read_order_mart(spark, root, mart)
        assert got.columns == want.columns
        rows = rows_of_spark(got)
        assert_same_rows(rows, rows_of_spark(want), want.columns, mart)
        # The report names exactly the periods whose rows differ.
        at = want.columns.index(refresh.PERIODS[mart])
        periods = {r[at] for r in [*rows, *before[mart]]}
        mine = {r.period.isoformat(): r for r in report if r.mart_name == mart}
        assert set(mine) == periods
        for p in periods:
            old, new = ({r for r in part if r[at] == p} for part in (before[mart], rows))
            assert (mine[p].row_count, mine[p].changed) == (len(new), old != new)
    # The same updates again write nothing.
    files, version = files_of(root), latest_version(spark, root)
    again = refresh.refresh_order_marts(spark, folder, updates, root).collect()
    assert not any(r.changed for r in again) and len(again) == len([r for r in report if r.row_count])
    assert files_of(root) == files and latest_version(spark, root) == version


def test_no_updates_and_a_stopped_refresh(spark, monkeypatch):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="shoplens-test-")
    models = ShopModels(spark, folder)
    refresh.build_order_marts(spark, models, root)
    none = spark.createDataFrame([], SHOP_ORDERS)
    unchanged = models.tables.shop_orders.limit(5)
    for updates in (none, unchanged):
        assert not refresh.refresh_order_marts(spark, folder, updates, root).where("changed").count()
    before = rows_of_spark(refresh.read_order_mart(spark, root, "revenue_daily"))

    def stop(*args):
        raise RuntimeError("stopped")

    moved = unchanged.withColumn("ordered_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp_ntz"))
    monkeypatch.setattr(refresh, "publish", stop)
    with pytest.raises(RuntimeError):
        refresh.refresh_order_marts(spark, folder, moved, root)
    assert rows_of_spark(refresh.read_order_mart(spark, root, "revenue_daily")) == before
