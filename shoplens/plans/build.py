"""Full build: staging and intermediate models, then the eight marts in
their four domain folders, published together.

The four intermediate models that several marts share are written once into
the build's folder and read back. That cuts their lineage (a lost executor
re-reads them instead of recomputing sessions and joins) and lets ad hoc
queries use them; staging and intermediate models are also registered as
temporary views under their names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shoplens import DEFAULT_AS_OF
from shoplens.plans import marts
from shoplens.plans.models import ShopModels
from shoplens.sources.publish import new_version, publish, version_dir

# mart -> domain folder
MART_DOMAINS = {
    "conversion_funnel_daily": "product",
    "product_performance": "product",
    "delivery_performance_weekly": "operations",
    "returns_analysis_monthly": "operations",
    "customer_ltv": "revenue",
    "revenue_daily": "revenue",
    "membership_impact": "membership",
    "membership_retention": "membership",
}

SHARED = ("orders_enriched", "order_items_enriched", "customer_order_summary", "session_funnel")


def compute_marts(m: ShopModels, shared: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    oe, oie = shared["orders_enriched"], shared["order_items_enriched"]
    cos, sf = shared["customer_order_summary"], shared["session_funnel"]
    return {
        "conversion_funnel_daily": marts.conversion_funnel_daily(sf),
        "product_performance": marts.product_performance(oie, m.stg_returns, m.stg_order_items, m.stg_products),
        "delivery_performance_weekly": marts.delivery_performance_weekly(oe),
        "returns_analysis_monthly": marts.returns_analysis_monthly(m.stg_returns, oie),
        "customer_ltv": marts.customer_ltv(cos, m.stg_memberships),
        "revenue_daily": marts.revenue_daily(oe, oie),
        "membership_impact": marts.membership_impact(cos, m.stg_memberships, m.stg_membership_benefits, oe),
        "membership_retention": marts.membership_retention(m.stg_memberships, as_of),
    }


def _write_all(frames: dict[str, tuple[DataFrame, str]], parallel: int) -> None:
    """Write independent DataFrames as concurrent Spark jobs, so small ones
    do not leave the cluster idle while others run."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(df.write.parquet, path) for df, path in frames.values()]
        for f in futures:
            f.result()


def build_marts(
    spark: SparkSession, raw_dir: str, dst_root: str, as_of=DEFAULT_AS_OF, parallel: int = 4
) -> DataFrame:
    """Build every mart from the raw tables in ``raw_dir`` and publish them
    under ``dst_root``. Returns (mart_name, domain, row_count).

    The shared intermediate models are written first, then the marts; within
    each phase up to ``parallel`` tables are written at once.
    """
    m = ShopModels(spark, raw_dir, as_of)
    version = new_version()
    out = version_dir(dst_root, version)
    paths = {name: f"{out}/intermediate/{name}" for name in SHARED}
    _write_all({name: (getattr(m, name), paths[name]) for name in SHARED}, parallel)
    shared = {name: spark.read.parquet(path) for name, path in paths.items()}
    marts = compute_marts(m, shared, as_of)
    mart_paths = {name: f"{out}/{MART_DOMAINS[name]}/{name}" for name in marts}
    _write_all({name: (df, mart_paths[name]) for name, df in marts.items()}, parallel)
    report = [(name, MART_DOMAINS[name], spark.read.parquet(mart_paths[name]).count()) for name in marts]
    publish(spark, dst_root, version)
    for name, df in shared.items():
        df.createOrReplaceTempView(name)
    for name in ShopModels.STAGING:
        getattr(m, name).createOrReplaceTempView(name)
    return spark.createDataFrame(report, "mart_name string, domain string, row_count bigint")


def publish_models(
    spark: SparkSession, raw_dir: str, dst_root: str, as_of=DEFAULT_AS_OF, parallel: int = 4
) -> DataFrame:
    """Write the staging and intermediate models as tables that outlive the session.

    All are published together under ``dst_root``, where ``read_published`` finds
    each by its name. Intermediate models are computed from the written staging
    tables. Returns (model, layer, row_count). Older versions stay in place.
    """
    m = ShopModels(spark, raw_dir, as_of)
    version = new_version()
    out = version_dir(dst_root, version)
    report = []
    for layer, names in (("staging", m.STAGING), ("intermediate", m.INTERMEDIATE)):
        _write_all({name: (getattr(m, name), f"{out}/{name}") for name in names}, parallel)
        for name in names:
            setattr(m, name, spark.read.parquet(f"{out}/{name}"))
            report.append((name, layer, getattr(m, name).count()))
    publish(spark, dst_root, version)
    return spark.createDataFrame(report, "model string, layer string, row_count bigint")
