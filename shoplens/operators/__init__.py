"""Reusable table operators, independent of the shop's schema."""

from shoplens.operators.absorption import absorption_odds
from shoplens.operators.asof import join_latest_before
from shoplens.operators.broadcast import broadcast_if_small
from shoplens.operators.intervals import (
    expand_month_ticks,
    interval_join,
    overlapping_spans,
)
from shoplens.operators.ranking import with_global_rank
from shoplens.operators.sampling import sample_by_key
from shoplens.operators.sessionize import bucket_summaries, merge_summaries, session_rollup, sessionize, sum_sessions
from shoplens.operators.windows import rolling_sum_days, rolling_sum_rows

__all__ = [
    "absorption_odds",
    "broadcast_if_small",
    "expand_month_ticks",
    "interval_join",
    "join_latest_before",
    "overlapping_spans",
    "rolling_sum_days",
    "rolling_sum_rows",
    "sample_by_key",
    "bucket_summaries",
    "merge_summaries",
    "session_rollup",
    "sum_sessions",
    "sessionize",
    "with_global_rank",
]
