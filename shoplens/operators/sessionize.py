"""Gap-based sessionization of an event log.

A key's events, ordered by time, start a new session at the first event and
at every event more than ``gap_seconds`` after the previous one (compared in
microseconds, so a gap of exactly ``gap_seconds`` or a tie stays in the
session). Session numbers count from 1 per key.

Time is cut into buckets exactly ``gap_seconds`` long. Two events of one
bucket are less than the gap apart, so a bucket never contains a session
boundary: all of a key's events in one bucket belong to one session, and a
session can only start at a bucket's first event. Sessionization therefore
needs, per (key, bucket), just the first and last event time, which are
combinable aggregates computed before any shuffle:

1. per (key, bucket): first and last time (partial aggregation map-side);
2. per key, buckets in time order: a bucket opens a session when its first
   event is more than the gap after the previous bucket's last event; a
   running count of openings numbers the sessions;
3. the bucket numbers are joined back to the events on (key, bucket), or,
   for a session summary, bucket-level counts are summed per session.

No event-level window or sort is needed, and a key holding a large share of
all events is spread over its buckets; only bucket summaries are grouped by
key, and a key has at most one per bucket of its active time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def _gap_over(prev: Column, cur: Column, gap_seconds: int) -> Column:
    return F.timestamp_diff("MICROSECOND", prev, cur) > F.lit(int(gap_seconds) * 1_000_000)


def gap_bucket(ts: Column, gap_seconds: int) -> Column:
    """Number of the ``gap_seconds``-long time bucket holding ``ts``."""
    width = F.lit(int(gap_seconds) * 1_000_000)
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts.cast("timestamp_ntz"))
    return ((micros - F.pmod(micros, width)) / width).cast("long")


def _distinct_events(events: DataFrame, key: str, bucket: str, dedupe_on: str | None) -> DataFrame:
    """Repeated events are full copies with the same key and bucket, so a
    distinct pass inside a (key, bucket) partitioning removes them."""
    if dedupe_on is None:
        return events
    return events.repartition(F.col(key), F.col(bucket)).distinct()


def _number_buckets(buckets: DataFrame, key: str, bucket: str, gap_seconds: int) -> DataFrame:
    """Adds ``_n``, the session number of each (key, bucket) summary row."""
    w = Window.partitionBy(key).orderBy(bucket)
    prev_last = F.lag("_last").over(w)
    opens = F.when(prev_last.isNull() | _gap_over(prev_last, F.col("_first"), gap_seconds), 1).otherwise(0)
    return buckets.withColumn("_open", opens).withColumn(
        "_n", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long")
    )


def sessionize(
    events: DataFrame,
    key: str = "customer_id",
    ts: str = "event_timestamp",
    gap_seconds: int = 1800,
    id_col: str = "session_id",
    number_col: str = "session_number",
    dedupe_on: str | None = None,
) -> DataFrame:
    """Add ``session_number`` (bigint) and ``session_id`` (``<key>-<n>``).

    Rows with a NULL key get NULL for both. ``dedupe_on`` names an id column
    whose repeated rows are full copies; one row per id is kept.
    """
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    k, b = F.col(key), "_bucket"
    with_bucket = events.withColumn(b, gap_bucket(F.col(ts), gap_seconds))
    rows = _distinct_events(with_bucket, key, b, dedupe_on)
    # First and last times do not change when repeats are dropped, so the
    # summary reads the events before the distinct pass and aggregates
    # map-side.
    buckets = with_bucket.groupBy(key, b).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    numbers = _number_buckets(buckets, key, b, gap_seconds).select(
        F.col(key).alias("_k"), F.col(b).alias("_b"), "_n"
    )
    # NULL keys find no bucket row and get no session number.
    tagged = rows.join(numbers, (k == F.col("_k")) & (F.col(b) == F.col("_b")), "left")
    tagged = tagged.withColumn(number_col, F.when(k.isNotNull(), F.col("_n"))).drop("_k", "_b", "_n", b)
    return tagged.withColumn(id_col, F.concat(k, F.lit("-"), F.col(number_col).cast("string")))


def session_rollup(
    events: DataFrame,
    counts: dict[str, Column],
    key: str = "customer_id",
    ts: str = "event_timestamp",
    gap_seconds: int = 1800,
    dedupe_on: str | None = None,
) -> DataFrame:
    """One row per session with its start, end and event counts, without
    tagging every event.

    Events are reduced to one summary per (key, bucket), see
    ``bucket_summaries``, and those are summed per session.
    ``counts`` maps output names to per-event conditions; each becomes the
    number of the session's events meeting it. Output columns: ``key``,
    ``session_number`` (NULL for a NULL key, whose events form one row),
    ``session_start``, ``session_end``, ``total_events`` and the counts.
    """
    return sum_sessions(bucket_summaries(events, counts, key, ts, gap_seconds, dedupe_on), list(counts), key, gap_seconds)


def bucket_summaries(
    events: DataFrame,
    counts: dict[str, Column],
    key: str = "customer_id",
    ts: str = "event_timestamp",
    gap_seconds: int = 1800,
    dedupe_on: str | None = None,
) -> DataFrame:
    """One row per key and bucket: ``_bucket``, ``_first`` and ``_last`` event
    time, ``total_events`` and ``counts``. Summaries of different events of
    one bucket can be merged, so they may be kept and added to."""
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    with_bucket = events.withColumn("_bucket", gap_bucket(F.col(ts), gap_seconds))
    return _distinct_events(with_bucket, key, "_bucket", dedupe_on).groupBy(key, "_bucket").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("total_events"),
        *[F.count_if(cond).alias(name) for name, cond in counts.items()],
    )


def merge_summaries(summaries: DataFrame, counts: list[str], key: str = "customer_id") -> DataFrame:
    """One row per key and bucket from summaries made of separate events."""
    return summaries.groupBy(key, "_bucket").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        *[F.sum(c).cast("long").alias(c) for c in ["total_events", *counts]],
    )


def number_buckets(buckets: DataFrame, key: str = "customer_id", gap_seconds: int = 1800) -> DataFrame:
    """Adds ``session_number`` to one summary per key and bucket; NULL for a NULL key."""
    numbered = _number_buckets(buckets, key, "_bucket", gap_seconds)
    return numbered.withColumn("session_number", F.when(F.col(key).isNotNull(), F.col("_n"))).drop("_open", "_n")


def sum_sessions(
    buckets: DataFrame, counts: list[str], key: str = "customer_id", gap_seconds: int = 1800
) -> DataFrame:
    """Sessions from one summary per key and bucket, as ``session_rollup`` gives them."""
    sums = ["total_events", *counts]
    return number_buckets(buckets, key, gap_seconds).groupBy(key, "session_number").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        *[F.sum(c).cast("long").alias(c) for c in sums],
    )
