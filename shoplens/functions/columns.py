"""Column helpers built only from Spark's built-in expressions.

Ratios are computed on exact decimals and rounded once, half away from zero,
then returned as doubles, so results do not depend on floating-point
accumulation order across partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-count segments: (lowest count, label), highest bound first.
SEGMENTS = [(5, "loyal"), (2, "repeat"), (1, "one_time"), (0, "never_ordered")]

# Funnel stages from the deepest to the shallowest; the first one reached wins.
STAGES_DEEPEST_FIRST = ["purchase", "checkout_start", "add_to_cart", "product_view", "page_view"]


def as_of_date(as_of) -> Column:
    """A date literal from a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("date")


def flag(cond: Column) -> Column:
    """A boolean where an unknown result counts as false."""
    return F.coalesce(cond, F.lit(False))


def _dec(c: Column, scale: int = 0, precision: int = 20) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def ratio(num: Column, den: Column, scale: int = 2, num_scale: int = 0) -> Column:
    """``round(num / den, scale)`` as a double; NULL when ``den`` is 0 or NULL."""
    q = F.try_divide(_dec(num, num_scale, 24 + num_scale), _dec(den))
    return F.round(q, scale).cast("double")


def pct(num: Column, den: Column, scale: int = 2) -> Column:
    """``round(100 * num / den, 2)``, NULL on a zero denominator."""
    return ratio(num * F.lit(100), den, scale)


def exact_mean(total: Column, count: Column, scale: int | None = None, total_scale: int = 0) -> Column:
    """Mean from an exact sum and a count, as a double, NULL when the count is 0.

    With ``scale`` the mean is rounded half away from zero first.
    """
    q = F.try_divide(_dec(total, total_scale, 24 + total_scale), _dec(count))
    if scale is not None:
        q = F.round(q, scale)
    return q.cast("double")


def run_rate(revenue: Column, days: Column) -> Column:
    """Revenue scaled to 30 days; plain revenue when ``days`` is 0 or NULL."""
    scaled = F.round(F.try_divide(revenue * F.lit(30), _dec(days, 0, 10)), 2)
    return F.coalesce(scaled, revenue).cast("double")


def uplift_pct(sum_a: Column, n_a: Column, sum_b: Column, n_b: Column) -> Column:
    """``round(100 * (a - b) / b, 2)`` for means a = sum_a/n_a and b = sum_b/n_b.

    Worked on the exact sums so that unrounded means are compared; NULL unless
    both means exist and b is positive.
    """
    # Narrow enough that the quotient keeps its places: of 38 digits Spark would
    # spend so many on the whole part that it would round twice.
    num = ((sum_a * _dec(n_b) - sum_b * _dec(n_a)) * F.lit(100)).cast("decimal(26,2)")
    den = (sum_b * _dec(n_a)).cast("decimal(24,2)")
    ok = (n_a > 0) & (n_b > 0) & (sum_b > 0)
    return F.when(ok, F.round(F.try_divide(num, den), 2).cast("double"))


def order_count_segment(orders: Column) -> Column:
    expr = None
    for low, label in SEGMENTS:
        expr = F.when(orders >= low, F.lit(label)) if expr is None else expr.when(orders >= low, F.lit(label))
    return expr


def furthest_stage(reached: dict[str, Column]) -> Column:
    """Label of the deepest stage whose flag is true, regardless of event order; NULL without one."""
    expr = None
    for stage in STAGES_DEEPEST_FIRST:
        cond = reached[stage]
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr


def surrogate_key(*cols: Column) -> Column:
    """32 hex digits from the columns, with NULL kept distinct from any text.

    Each value is tagged with its length so that no two different tuples map
    to the same text before hashing; the hash is stable across runs and task
    retries.
    """
    parts = []
    for c in cols:
        s = c.cast("string")
        parts.append(F.when(s.isNull(), F.lit("N")).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s)))
    return F.md5(F.concat_ws("|", *parts))
