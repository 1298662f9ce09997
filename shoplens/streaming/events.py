"""Event-feed streams: dedupe into a clean table, quarantine of bad events,
and hourly counts per event name."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType, StringType

from shoplens.functions.json_text import valid_json
from shoplens.plans.quality import ACCEPTED_VALUES
from shoplens.schemas import WEB_EVENTS
from shoplens.streaming.incremental import append_new, batch_dates, ensure_folder, replace_partitions

# Clean and quarantined events are stored partitioned by event date.
STORED_EVENTS = StructType(WEB_EVENTS.fields + [StructField("event_date", DateType())])
QUARANTINE = StructType(
    [
        StructField("event_id", StringType()),
        StructField("reason", StringType()),
        StructField("event_name", StringType()),
        StructField("customer_id", StringType()),
        StructField("properties", StringType()),
        StructField("event_date", DateType()),
    ]
)
HOURLY = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("event_name", StringType()),
        StructField("events", LongType()),
        StructField("customers", LongType()),
        StructField("event_date", DateType()),
    ]
)
EVENT_NAMES = ACCEPTED_VALUES[("web_events", "event_name")]


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("event_timestamp"))


def _start(query_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = query_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def dedupe_events(events: DataFrame, clean_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each event once to the clean events table at ``clean_path``."""
    ensure_folder(events.sparkSession, clean_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _with_date(batch.dropDuplicates(["event_id"])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = batch_dates(rows, "event_date")
            if dates:
                append_new(spark, rows, clean_path, STORED_EVENTS, "event_id", "event_date", dates)
        finally:
            rows.unpersist()

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def quarantine_reason() -> F.Column:
    """The first failing check of an event, NULL when it passes all."""
    props = F.col("properties")
    return (
        F.when(~F.coalesce(F.col("event_name").isin(EVENT_NAMES), F.lit(False)), F.lit("bad_event_name"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(props.isNotNull() & ~valid_json(props), F.lit("bad_properties"))
    )


def quarantine_events(
    events: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Route each distinct event once: to the clean table when it passes all
    checks, else to the quarantine with the reason it failed."""
    for path in (clean_path, quarantine_path):
        ensure_folder(events.sparkSession, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _with_date(batch.dropDuplicates(["event_id"])).withColumn("reason", quarantine_reason())
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            dates = batch_dates(rows, "event_date")
            if dates:
                good = rows.where(F.col("reason").isNull()).select(*STORED_EVENTS.fieldNames())
                bad = rows.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())
                append_new(spark, good, clean_path, STORED_EVENTS, "event_id", "event_date", dates)
                append_new(spark, bad, quarantine_path, QUARANTINE, "event_id", "event_date", dates)
        finally:
            rows.unpersist()

    return _start(events.writeStream.foreachBatch(write), checkpoint, trigger)


def hourly_counts(stored: DataFrame) -> DataFrame:
    return stored.groupBy(F.date_trunc("hour", "event_timestamp").alias("window_start"), "event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("customer_id").alias("customers"),
        F.first("event_date").alias("event_date"),
    )


def hourly_event_counts(
    clean_events: DataFrame, clean_path: str, counts_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain per-hour, per-name counts from the clean events stream.

    Each batch names the dates it touched; those dates are recounted from the
    clean table and their partitions replaced, so late events of any age are
    counted and a replayed batch writes the same result again.
    """
    ensure_folder(clean_events.sparkSession, counts_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = batch_dates(batch, "event_date")
        if not dates:
            return
        stored = spark.read.schema(STORED_EVENTS).parquet(clean_path).where(F.col("event_date").isin(dates))
        replace_partitions(hourly_counts(stored).select(*HOURLY.fieldNames()), counts_path, "event_date")

    return _start(clean_events.writeStream.foreachBatch(write), checkpoint, trigger)


def clean_event_stream(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean events table as a stream. Its files are laid out by event
    date, not arrival, so every trigger takes all new files: a file-count
    limit would feed dates out of order and push the watermark past events
    that are not late."""
    return spark.readStream.schema(STORED_EVENTS).parquet(clean_path)
