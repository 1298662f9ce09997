"""Structured Streaming jobs over the event and order feeds.

The feeds are read as file streams. A clean events table, written once per
event, feeds the downstream streams: hourly counts, sessions and the daily
funnel. Results are maintained in Parquet tables partitioned by date:

* appends are made idempotent by an anti-join against the rows already
  written for the batch's dates, so replaying a micro-batch after a failure
  neither loses nor repeats rows, and no unbounded dedupe state is kept;
* aggregates are recomputed for the dates a batch touched and replace those
  partitions, so late rows of any age are counted;
* sessions are summed from one summary per customer and time bucket, so no state is kept for them;
* carts meet purchases in a join of two streams, whose state expires with the watermark.
"""
