"""Column expressions shared by the models: flags, exact ratios and keys."""

from shoplens.functions.columns import (
    as_of_date,
    exact_mean,
    flag,
    furthest_stage,
    order_count_segment,
    pct,
    ratio,
    run_rate,
    surrogate_key,
    uplift_pct,
)

__all__ = [
    "as_of_date",
    "exact_mean",
    "flag",
    "furthest_stage",
    "order_count_segment",
    "pct",
    "ratio",
    "run_rate",
    "surrogate_key",
    "uplift_pct",
]
