"""The model graph over one data directory.

``ShopModels`` builds every staging and intermediate model once, lazily, so
that marts sharing a model share one plan node; ``write_once`` computes those that
many jobs read ahead of them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens import DEFAULT_AS_OF
from shoplens.plans import intermediate as im
from shoplens.plans import staging as st
from shoplens.sources.tables import ShopTables, written


class ShopModels:
    def __init__(self, spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, tables: ShopTables | None = None):
        self.spark = spark
        self.as_of = as_of
        self.tables = tables or ShopTables(spark, data_dir, as_of)

    def write_once(self, names: tuple[str, ...], parallel: int = 4) -> None:
        """Compute the named models now; they, and models built on them later, read the written tables."""
        frames = [getattr(self, name) for name in names]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            tables = list(pool.map(lambda df, name: written(df, name, "zstd"), frames, names))
            for name, df in zip(names, tables, strict=True):
                setattr(self, name, df)

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return st.stg_customers(self.tables.customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return st.stg_products(self.tables.products)

    @cached_property
    def stg_events(self) -> DataFrame:
        # A customer's events of a day share most of their values. Kept together they take less room in the
        # shuffle that removes repeats and in written tables, and can be summed before the next shuffle.
        events = st.stg_events(self.tables.raw("web_events"))
        return events.repartition("customer_id", "event_date").distinct()

    @cached_property
    def stg_orders(self) -> DataFrame:
        return st.stg_orders(self.tables.shop_orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return st.stg_order_items(self.tables.order_items)

    @cached_property
    def stg_deliveries(self) -> DataFrame:
        return st.stg_deliveries(self.tables.deliveries)

    @cached_property
    def stg_returns(self) -> DataFrame:
        return st.stg_returns(self.tables.order_returns)

    @cached_property
    def stg_memberships(self) -> DataFrame:
        return st.stg_memberships(self.tables.memberships, self.as_of)

    @cached_property
    def stg_membership_benefits(self) -> DataFrame:
        return st.stg_membership_benefits(self.tables.membership_benefits)

    # intermediate
    @cached_property
    def orders_enriched(self) -> DataFrame:
        return im.orders_enriched(
            self.stg_orders, self.stg_customers, self.stg_order_items, self.stg_deliveries,
            self.stg_memberships, self.as_of,
        )

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return im.order_items_enriched(self.stg_order_items, self.stg_products, self.stg_orders)

    @cached_property
    def customer_order_summary(self) -> DataFrame:
        return im.customer_order_summary(self.stg_customers, self.stg_orders, self.stg_returns)

    @cached_property
    def session_funnel(self) -> DataFrame:
        return im.session_funnel(self.tables.raw("web_events"))

    STAGING = (
        "stg_customers", "stg_products", "stg_events", "stg_orders", "stg_order_items",
        "stg_deliveries", "stg_returns", "stg_memberships", "stg_membership_benefits",
    )
    INTERMEDIATE = ("orders_enriched", "order_items_enriched", "customer_order_summary", "session_funnel")
