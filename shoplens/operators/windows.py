"""Trailing sums over ordered rows or calendar days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rolling_sum_rows(
    df: DataFrame, keys: list[str], order: list[Column], cols: dict[str, str], size: int = 7
) -> DataFrame:
    """Sum of each column over the current row and ``size - 1`` rows before it."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(size - 1), Window.currentRow)
    return df.withColumns({out: F.sum(src).over(w) for out, src in cols.items()})


def rolling_sum_days(
    df: DataFrame, keys: list[str], day: str, cols: dict[str, str], days: int = 7
) -> DataFrame:
    """Sum over all rows of the same keys whose date lies in the ``days``
    calendar days ending on this row's date. Empty days add nothing."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return df.withColumns({out: F.sum(src).over(w) for out, src in cols.items()})
