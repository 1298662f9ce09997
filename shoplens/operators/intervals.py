"""Operators on date spans: point-in-time joins, monthly ticks and overlaps.

A span runs from ``start`` to ``end`` inclusive; a NULL end is open and is
closed at the as-of date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions import as_of_date


def span_end(end: str, as_of) -> Column:
    return F.coalesce(F.col(end), as_of_date(as_of))


def interval_join(
    facts: DataFrame,
    spans: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    as_of,
    how: str = "left",
) -> DataFrame:
    """Join each fact to every span with an equal key that covers ``at``.

    Unlike an as-of join this returns every covering span. Spark runs it as
    an equi-join on the key with a range residual, never a nested loop. The
    spans' key column is not repeated in the output.
    """
    sk = f"_span_{key}"
    sp = spans.withColumnRenamed(key, sk)
    cond = (
        (F.col(key) == F.col(sk))
        & (F.col(at) >= F.col(start))
        & (F.col(at) <= span_end(end, as_of))
    )
    return facts.join(sp, cond, how).drop(sk)


def months_between_starts(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to that of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def expand_month_ticks(spans: DataFrame, start: str, end: str, as_of, tick: str = "tick_date") -> DataFrame:
    """One row per monthly tick of each span.

    The first tick is the start; each next tick adds one calendar month to
    the previous tick, with the day clamped to the end of a shorter month and
    not restored (January 31, February 29, March 29). Ticks run while on or
    before the end, or the as-of date for open spans. Spans ending before
    they start give no rows. The expansion is a per-row array built on the
    executors and exploded; nothing is shuffled.
    """
    stop = span_end(end, as_of)
    n = months_between_starts(F.col(start), stop)
    steps = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    ticks = F.aggregate(
        steps,
        F.array(F.col(start)),
        lambda acc, _: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), 1))),
    )
    valid = spans.where(F.col(start) <= stop)
    exploded = valid.withColumn(tick, F.explode(ticks)).where(F.col(tick) <= stop)
    return exploded.withColumn("tick_month", F.trunc(tick, "month"))


def overlapping_spans(
    spans: DataFrame,
    key: str,
    span_id: str,
    start: str,
    end: str,
    as_of,
) -> DataFrame:
    """Pairs of spans with the same key that share at least one day.

    Each pair is found exactly once, in the month where the later span
    starts: every span is expanded to the months it covers and joined on
    (key, month) with the spans that start in that month. Candidate pairs are
    therefore only spans that start inside another span's months, not all
    pairs of a key.
    Output: ``key``, ``first_<span_id>``, ``second_<span_id>`` (ordered ids),
    ``overlap_start``, ``overlap_end``.
    """
    stop = span_end(end, as_of)
    valid = spans.where(F.col(key).isNotNull() & (F.col(start) <= stop)).select(
        F.col(key), F.col(span_id), F.col(start).alias("_s"), stop.alias("_e")
    )
    first_month = F.trunc("_s", "month")
    months = valid.withColumn(
        "_m",
        F.explode(F.sequence(first_month, F.trunc("_e", "month"), F.expr("INTERVAL 1 MONTH"))),
    )
    a = months.select(
        F.col(key).alias("_ka"), F.col(span_id).alias("_ia"), F.col("_s").alias("_sa"),
        F.col("_e").alias("_ea"), F.col("_m"),
    )
    b = valid.select(
        F.col(key).alias("_kb"), F.col(span_id).alias("_ib"), F.col("_s").alias("_sb"),
        F.col("_e").alias("_eb"), first_month.alias("_mb"),
    )
    earlier = (F.col("_sa") < F.col("_sb")) | ((F.col("_sa") == F.col("_sb")) & (F.col("_ia") < F.col("_ib")))
    pairs = a.join(
        b,
        (F.col("_ka") == F.col("_kb")) & (F.col("_m") == F.col("_mb")) & earlier & (F.col("_sb") <= F.col("_ea")),
        "inner",
    )
    return pairs.select(
        F.least("_ia", "_ib").alias(f"first_{span_id}"),
        F.greatest("_ia", "_ib").alias(f"second_{span_id}"),
        F.col("_ka").alias(key),
        F.col("_sb").alias("overlap_start"),
        F.least("_ea", "_eb").alias("overlap_end"),
    )
