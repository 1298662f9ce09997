"""Sessions maintained from a stream of distinct events.

Time is cut into buckets as long as the session gap, which no session boundary
can fall into. Each batch adds one summary per customer and bucket (first and
last event time, stage counts) to a table; sessions are summed from the merged
summaries when they are read. An event counts however late it is, a late event
that bridges two sessions merges them, and a very active customer is spread over
their buckets. No state is kept between batches besides the table.

A daily funnel can be kept along with it: each batch looks at the sessions of its customers
before and after its events, and adds the difference to the dates concerned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import bucket_summaries, merge_summaries, sum_sessions
from shoplens.operators.sessionize import number_buckets
from shoplens.plans.intermediate import STAGE_COLUMNS, as_session_funnel, funnel_events, stage_counts
from shoplens.plans.marts import funnel_rates, funnel_sums
from shoplens.streaming.incremental import clustered, compact_partitions, ensure_folder

COUNT_COLUMNS = [count for count, _ in STAGE_COLUMNS.values()]
SUMMARIES = (
    "customer_id string, _bucket bigint, _first timestamp_ntz, _last timestamp_ntz, total_events bigint, "
    + "".join(f"{c} bigint, " for c in COUNT_COLUMNS)
    + "batch bigint, event_date date"
)
FUNNEL_SUMS = [
    "total_sessions", "product_view_sessions", "add_to_cart_sessions", "checkout_start_sessions", "purchase_sessions",
    "_micros", "_n",
]
FUNNEL_CHANGES = "session_date date, " + "".join(f"{c} bigint, " for c in FUNNEL_SUMS) + "batch bigint"
# Batch number of summaries that compaction has merged.
_COMPACTED = -1


def maintain_sessions(
    clean_events: DataFrame,
    summaries_path: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    trigger: dict | None = None,
    funnel_path: str | None = None,
) -> StreamingQuery:
    """Append the summaries of each batch's funnel events to ``summaries_path``, and
    keep the daily funnel at ``funnel_path`` if one is given.

    Rows carry their batch's number: a batch that is written again after a
    failure repeats its rows exactly, and readers take each once. Use one path
    for one stream and gap.
    """
    for path in filter(None, (summaries_path, funnel_path)):
        ensure_folder(clean_events.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = bucket_summaries(funnel_events(batch), stage_counts(), gap_seconds=gap_seconds)
        rows = rows.withColumns({"batch": F.lit(batch_id).cast("bigint"), "event_date": F.to_date("_first")})
        clustered(rows, "event_date").write.mode("append").partitionBy("event_date").parquet(summaries_path)
        if funnel_path:
            changes = _funnel_changes(batch.sparkSession, summaries_path, batch_id, gap_seconds)
            if changes is not None:
                changes.coalesce(1).write.mode("append").parquet(funnel_path)

    writer = clean_events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _merged(rows: DataFrame) -> DataFrame:
    return merge_summaries(rows.dropDuplicates(["customer_id", "_bucket", "batch"]), COUNT_COLUMNS)


def read_sessions(spark: SparkSession, summaries_path: str, gap_seconds: int = 1800) -> DataFrame:
    """All sessions so far, in the shape of the batch session model."""
    rows = spark.read.schema(SUMMARIES).parquet(summaries_path)
    return as_session_funnel(sum_sessions(_merged(rows), COUNT_COLUMNS, gap_seconds=gap_seconds))


def _daily_sums(summaries: DataFrame, gap_seconds: int) -> DataFrame:
    return funnel_sums(as_session_funnel(sum_sessions(_merged(summaries), COUNT_COLUMNS, gap_seconds=gap_seconds)))


def _funnel_changes(spark: SparkSession, summaries_path: str, batch_id: int, gap_seconds: int) -> DataFrame | None:
    """What a batch adds to, and takes from, the funnel sums of each date.

    Only sessions that hold events of the batch can change. Summaries are read from the day
    before its first event on, and from further back only if such a session began there.
    """
    stored = spark.read.schema(SUMMARIES).parquet(summaries_path)
    own = stored.where(F.col("batch") == batch_id)
    first_day, nameless = own.agg(F.min("event_date"), F.max(F.col("customer_id").isNull())).first()
    if first_day is None:
        return None
    customers = own.where("customer_id is not null").select("customer_id").distinct()
    days = 1
    while True:
        start = first_day - dt.timedelta(days=days)
        rows = stored.where(F.col("event_date") >= start).join(customers, "customer_id", "left_semi")
        touched = own.select("customer_id", "_bucket").distinct().withColumn("_own", F.lit(True))
        buckets = number_buckets(_merged(rows), gap_seconds=gap_seconds).join(touched, ["customer_id", "_bucket"], "left")
        sessions = buckets.groupBy("customer_id", "session_number").agg(F.min("_first").alias("first"), F.max("_own").alias("own"))
        edge = F.lit(start).cast("timestamp_ntz") + F.expr(f"interval {gap_seconds} seconds")
        if sessions.where(F.col("own") & (F.col("first") <= edge)).isEmpty() or stored.where(F.col("event_date") < start).isEmpty():
            break
        days *= 4
    if nameless:
        # Events without a customer form a single row, however far apart they are.
        rows = rows.unionByName(stored.where("customer_id is null"))
    after, before = (_daily_sums(part, gap_seconds) for part in (rows, rows.where(F.col("batch") != batch_id)))
    taken = before.select("session_date", *[(-F.col(c)).alias(c) for c in FUNNEL_SUMS])
    changes = after.unionByName(taken).groupBy("session_date").agg(*[F.sum(c).alias(c) for c in FUNNEL_SUMS])
    changed = F.array_max(F.array(*[F.abs(c) for c in FUNNEL_SUMS])) > 0
    return changes.where(changed).withColumn("batch", F.lit(batch_id).cast("bigint"))


def read_funnel(spark: SparkSession, funnel_path: str) -> DataFrame:
    """The daily conversion funnel so far; a batch written twice counts once."""
    changes = spark.read.schema(FUNNEL_CHANGES).parquet(funnel_path).dropDuplicates(["session_date", "batch"])
    sums = changes.groupBy("session_date").agg(*[F.sum(c).alias(c) for c in FUNNEL_SUMS])
    return funnel_rates(sums.where("_n > 0"))


def abandoned_carts(sessions: DataFrame, ended_before=None) -> DataFrame:
    """Sessions with an add-to-cart and no purchase.

    While events still arrive, pass ``ended_before``, a time at least the gap and
    the usual lateness ago: later sessions may go on. Without it the input is
    taken as complete.
    """
    carts = sessions.where("customer_id is not null and add_to_carts > 0 and purchases = 0")
    if ended_before is not None:
        carts = carts.where(F.col("session_end") < F.lit(ended_before).cast("timestamp_ntz"))
    return carts.select("customer_id", "session_start", "session_end", "add_to_carts")


def compact_summaries(spark: SparkSession, summaries_path: str, dates: list) -> None:
    """Merge the summaries of the given dates into one per customer and bucket.
    Run it only while no batch is being written or waits to be written again."""

    def merge(rows: DataFrame) -> DataFrame:
        added = {"batch": F.lit(_COMPACTED).cast("bigint"), "event_date": F.to_date("_first")}
        return _merged(rows).withColumns(added)

    compact_partitions(spark, summaries_path, SUMMARIES, "event_date", dates, transform=merge)
