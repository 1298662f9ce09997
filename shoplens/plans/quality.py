"""Data-quality checks. Each returns the violations (or a per-assertion
report) as a DataFrame; a check passes when it reports nothing or 'pass'.

Every check over several tables is one aggregate per table, combined with
``unionByName``, so the whole report is a single Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.json_text import invalid_json_rows
from shoplens.schemas import RAW_TABLES, REPEATING_TABLES, key_of

# Allowed values per (table, column), compared exactly.
ACCEPTED_VALUES = {
    ("customers", "country"): ["DE", "AT", "CH"],
    ("products", "category"): ["fashion", "electronics", "home_living"],
    ("web_events", "event_name"): [
        "account_registered", "page_view", "product_viewed", "added_to_cart",
        "checkout_started", "payment_submitted", "order_confirmed",
    ],
    ("shop_orders", "status"): ["delivered", "shipped", "cancelled", "returned"],
    ("memberships", "status"): ["active", "cancelled"],
    ("membership_benefits", "benefit_type"): ["free_delivery", "discount_10pct"],
}

# Columns declared not null beyond each table's first column.
NOT_NULL_EXTRA = [
    ("shop_orders", "total_amount"),
    ("shop_orders", "discount_amount"),
    ("order_items", "order_id"),
    ("deliveries", "order_id"),
    ("memberships", "customer_id"),
]

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("web_events", "customer_id", "customers", "customer_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("memberships", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("deliveries", "order_id", "shop_orders", "order_id"),
    ("order_returns", "order_id", "shop_orders", "order_id"),
    ("membership_benefits", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_returns", "order_item_id", "order_items", "order_item_id"),
    ("membership_benefits", "membership_id", "memberships", "membership_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _status(failures: str) -> F.Column:
    return F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.lit("fail"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values held by more than one row, with the number of rows
    and of distinct row versions. Keys are counted alone first; only rows of
    repeated keys are read in full and compared."""
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    repeated = repeated.where(F.col("occurrences") > 1)
    versions = df.join(repeated.select(key), key, "left_semi").distinct()
    per_key = versions.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_versions"))
    return repeated.join(per_key, key)


def check_unique_keys(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in RAW_TABLES:
        key = key_of(table)
        frames.append(
            duplicate_keys(raw[table], key).select(
                F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                F.col("occurrences").cast("long").alias("occurrences"),
                F.col("distinct_versions").cast("long").alias("distinct_versions"),
            )
        )
    return _union(frames)


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    checked: dict[str, list[str]] = {t: [key_of(t)] for t in RAW_TABLES}
    for table, column in NOT_NULL_EXTRA:
        checked[table].append(column)
    frames = []
    for table, columns in checked.items():
        counts = raw[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
            ).alias("s")
        )
        frames.append(
            stacked.select(F.lit(table).alias("table_name"), "s.column_name", F.col("s.null_rows").cast("long").alias("null_rows"))
        )
    return _union(frames).withColumn("status", _status("null_rows"))


def check_accepted_values(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for (table, column), allowed in ACCEPTED_VALUES.items():
        c = F.col(column)
        bad = raw[table].where(c.isNotNull() & ~c.isin(allowed)).groupBy(c.alias("bad_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        frames.append(
            bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value", "rows")
        )
    return _union(frames)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no exactly equal parent key."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationships(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Distinct order lines whose order does not exist."""
    lines = distinct_on(order_items, "order_items", ["order_item_id", "order_id", "product_id"])
    return orphans(lines, "order_id", shop_orders, "order_id").select("order_item_id", "order_id", "product_id")


def distinct_on(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Distinct rows of the table, reduced to ``columns`` (which hold its key).

    Repeated rows are full copies, so projecting first and then removing
    repeats gives the same rows while the scan reads only these columns.
    """
    out = df.select(*columns)
    return out.distinct() if table in REPEATING_TABLES else out


def _rows_where(condition: F.Column) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))


def check_all_references(raw: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for child, column, parent, parent_column in REFERENCES:
        keys = raw[parent].select(F.col(parent_column).alias("_p")).where(F.col("_p").isNotNull()).distinct()
        # One row per value before the join, so a value with very many rows is one row of it.
        rows = distinct_on(raw[child], child, [key_of(child), column]).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        hits = rows.join(keys, F.col(column) == F.col("_p"), "left")
        frames.append(
            hits.agg(
                _rows_where(F.col(column).isNotNull() & F.col("_p").isNull()).alias("orphan_rows"),
                _rows_where(F.col(column).isNull()).alias("null_rows"),
            ).select(
                F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{parent_column}").alias("parent"),
                F.col("orphan_rows").cast("long"), F.col("null_rows").cast("long"),
            )
        )
    return _union(frames).withColumn("status", _status("orphan_rows"))


def check_event_properties_json(web_events: DataFrame) -> DataFrame:
    """Distinct events whose properties are not valid JSON. The JSON test
    runs before repeats are removed, on the few rows other than NULL and
    '{}', so only failing rows are shuffled."""
    bad = invalid_json_rows(web_events.select("event_id", "properties"), "properties")
    return bad.dropDuplicates(["event_id"])


def key_test_rows(name_col: str, name: str, df: DataFrame, key: str) -> DataFrame:
    """unique and not_null assertions on one key column, as two report rows,
    from one aggregation pass over the table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col(key)
    failures = per_key.agg(
        F.count_if(k.isNotNull() & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
    )
    rows = failures.select(
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("test_name"), F.col("unique").cast("long").alias("failures")),
                F.struct(F.lit("not_null").alias("test_name"), F.col("not_null").cast("long").alias("failures")),
            )
        ).alias("r")
    )
    return rows.select(
        F.lit(name).alias(name_col), "r.test_name", F.lit(key).alias("column_name"), "r.failures"
    )


def raw_table_test_report(raw: dict[str, DataFrame]) -> DataFrame:
    frames = [key_test_rows("table_name", t, raw[t], key_of(t)) for t in RAW_TABLES]
    out = _union(frames).withColumn("status", _status("failures"))
    return out.select("table_name", "test_name", "column_name", "failures", "status")


def model_test_report(models: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``models`` maps a model name to (DataFrame, key column)."""
    frames = [key_test_rows("model", name, df, key) for name, (df, key) in models.items()]
    out = _union(frames).withColumn("status", _status("failures"))
    return out.select("model", "column_name", "test_name", "failures", "status")


@dataclass(frozen=True)
class Assertion:
    """One declared column assertion on a named relation.

    ``test`` is ``unique``, ``not_null``, ``accepted_values`` (with
    ``values``) or ``relationships`` (with ``parent`` and ``parent_column``).
    Failures count offending rows, except ``unique`` (values held by more
    than one row) and ``accepted_values`` (distinct values outside the list).
    NULL passes every test but ``not_null``.
    """

    relation: str
    column: str
    test: str
    values: tuple = ()
    parent: str | None = None
    parent_column: str | None = None


def _row_level_failures(df: DataFrame, relation: str, tests: list[Assertion]) -> DataFrame:
    """not_null and accepted_values assertions of one relation, one pass."""
    aggs = []
    for i, a in enumerate(tests):
        c = F.col(a.column)
        if a.test == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
        else:
            aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(a.values)), c)).alias(f"f{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(a.column).alias("column_name"), F.lit(a.test).alias("test_name"), F.col(f"f{i}").cast("long").alias("failures"))
            for i, a in enumerate(tests)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(relation).alias("relation"), "r.column_name", "r.test_name", "r.failures"
    )


def _relationship_failures(df: DataFrame, parent: DataFrame, a: Assertion) -> DataFrame:
    bad = orphans(df.select(a.column), a.column, parent, a.parent_column)
    return bad.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(a.relation).alias("relation"), F.lit(a.column).alias("column_name"),
        F.lit("relationships").alias("test_name"), "failures",
    )


def run_checks(relations: dict[str, DataFrame], assertions: list[Assertion]) -> DataFrame:
    """Report with one row per assertion: relation, column_name, test_name,
    failures and status. Assertions of one relation share aggregate passes,
    and the whole report is one Spark job."""
    frames = []
    by_relation: dict[str, list[Assertion]] = {}
    for a in assertions:
        by_relation.setdefault(a.relation, []).append(a)
    for relation, tests in by_relation.items():
        df = relations[relation]
        keyed = {a.column for a in tests if a.test == "unique"}
        for column in sorted(keyed):
            pair = key_test_rows("relation", relation, df, column)
            wanted = {a.test for a in tests if a.column == column and a.test in ("unique", "not_null")}
            frames.append(pair.where(F.col("test_name").isin(list(wanted))))
        rest = [a for a in tests if a.test in ("not_null", "accepted_values") and not (a.test == "not_null" and a.column in keyed)]
        if rest:
            frames.append(_row_level_failures(df, relation, rest))
        for a in tests:
            if a.test == "relationships":
                frames.append(_relationship_failures(df, relations[a.parent], a))
    out = _union([f.select("relation", "column_name", "test_name", "failures") for f in frames])
    return out.withColumn("status", _status("failures"))


def _key(relation: str, column: str) -> list[Assertion]:
    return [Assertion(relation, column, "unique"), Assertion(relation, column, "not_null")]


SEGMENTS = ("never_ordered", "one_time", "repeat", "loyal")
FURTHEST_STAGES = ("page_view", "product_view", "add_to_cart", "checkout_start", "purchase")


def shop_assertions() -> list[Assertion]:
    """The shop's declared assertions on raw tables, staging and
    intermediate models and marts."""
    out: list[Assertion] = []
    for table in RAW_TABLES:
        out += _key(f"raw.{table}", key_of(table))
    staging = {
        "stg_customers": "customer_id", "stg_products": "product_id", "stg_events": "event_id",
        "stg_orders": "order_id", "stg_order_items": "order_item_id", "stg_deliveries": "delivery_id",
        "stg_returns": "return_id", "stg_memberships": "membership_id", "stg_membership_benefits": "benefit_id",
    }
    for relation, column in staging.items():
        out += _key(relation, column)

    def accepted(relation, column, table_column):
        return Assertion(relation, column, "accepted_values", tuple(ACCEPTED_VALUES[table_column]))

    out += [
        accepted("stg_customers", "country", ("customers", "country")),
        accepted("stg_products", "category", ("products", "category")),
        accepted("stg_events", "event_name", ("web_events", "event_name")),
        accepted("stg_orders", "status", ("shop_orders", "status")),
        Assertion("stg_orders", "net_amount", "not_null"),
        Assertion("stg_order_items", "order_id", "not_null"),
        Assertion("stg_order_items", "order_id", "relationships", parent="stg_orders", parent_column="order_id"),
        Assertion("stg_deliveries", "order_id", "not_null"),
        Assertion("stg_memberships", "customer_id", "not_null"),
        accepted("stg_memberships", "status", ("memberships", "status")),
        accepted("stg_membership_benefits", "benefit_type", ("membership_benefits", "benefit_type")),
    ]
    out += _key("orders_enriched", "order_id") + _key("order_items_enriched", "order_item_id")
    out += _key("customer_order_summary", "customer_id") + _key("session_funnel", "session_id")
    out += [
        Assertion("customer_order_summary", "customer_segment", "accepted_values", SEGMENTS),
        Assertion("session_funnel", "furthest_stage", "accepted_values", FURTHEST_STAGES),
        Assertion("conversion_funnel_daily", "session_date", "not_null"),
    ]
    out += _key("product_performance", "product_id")
    out += [
        Assertion("delivery_performance_weekly", "order_week", "not_null"),
        Assertion("returns_analysis_monthly", "return_month", "not_null"),
    ]
    out += _key("customer_ltv", "customer_id")
    out += [
        Assertion("customer_ltv", "customer_segment", "accepted_values", SEGMENTS[1:]),
        Assertion("revenue_daily", "order_date", "not_null"),
    ]
    out += _key("membership_impact", "customer_id")
    out += [Assertion("membership_retention", "start_cohort", "not_null")]
    return out
