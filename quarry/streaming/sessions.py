"""Spells of activity of each database session, found while the trace streams in.

A spell ends when the session makes no call for the length of the gap. Events may be late by
any time and can join two spells into one, so all spells stay open and the newest result
replaces the one before. A deployment that knows how late its events can be gives that bound:
finished spells then leave the state and are written once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import RunSpace
from quarry.sources.tables import read_stream
from quarry.streaming.epochs import committed_epochs, first_epoch

GAP_MINUTES = 30

EPOCH = dt.datetime(1970, 1, 1)

SPELLS = ("session_id long, first_ts timestamp_ntz, last_ts timestamp_ntz, calls long, queries long, "
          "total_ms decimal(28,2)")


def call_spells(events: DataFrame, gap_minutes: int = GAP_MINUTES, latest: str | None = None) -> DataFrame:
    """One row per session and spell, for tables and streams: its first and last time, calls,
    distinct queries and total duration. Events without a session or time are left out.

    ``latest`` says how late an event can come, such as ``6 hours``; null: any time.
    """
    # A call exactly one gap after the last one begins a new spell.
    gap = f"{gap_minutes * 60_000_000 - 1} microseconds"
    calls = events.select("event_id", "session_id", "ts", "query_hash", "duration_ms").where(
        "session_id is not null and ts is not null")
    at = "ts"
    if latest:
        # Watermarks need an instant; local times are taken as UTC.
        since_epoch = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ts"))
        at = "instant"
        calls = (calls.withColumn(at, F.timestamp_micros(since_epoch)).withWatermark(at, latest)
                 .dropDuplicatesWithinWatermark(["event_id"]))
    else:
        calls = calls.dropDuplicates(["event_id"])
    return (calls.groupBy("session_id", F.session_window(at, gap))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("calls"),
                 F.size(F.collect_set("query_hash")).cast("long").alias("queries"),
                 F.sum("duration_ms").alias("total_ms"))
            .drop("session_window"))


def start_call_spells(events: DataFrame, folder: str, checkpoint: str, gap_minutes: int = GAP_MINUTES,
                      latest: str | None = None, available_now: bool = False,
                      processing_time: str = "10 seconds") -> StreamingQuery:
    """Start finding spells in the stream ``events``. Each batch writes an ``epoch=<n>`` folder
    with all spells, or with ``latest`` only those that have ended since the batch before."""
    first = first_epoch(events.sparkSession, checkpoint, folder)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/epoch={first + epoch_id}")

    writer = (call_spells(events, gap_minutes, latest).writeStream.outputMode("append" if latest else "complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_call_spells(spark: SparkSession, folder: str) -> DataFrame:
    """The newest published result of a stream without a bound on lateness."""
    epochs = committed_epochs(spark, folder)
    return (spark.read.schema(SPELLS).parquet(f"{folder}/epoch={epochs[-1]}") if epochs
            else spark.createDataFrame([], SPELLS))


def call_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The spells of activity of every database session in the trace, read as a stream."""
    space = RunSpace(spark, "call_sessions")
    events = read_stream(spark, root, "rpc_events")
    start_call_spells(events, space.path("spells"), space.path("checkpoint"), available_now=True).awaitTermination()
    return read_call_spells(spark, space.path("spells"))


CALL_SESSIONS_SQL = """
WITH e AS (
  SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY session_id ORDER BY ts), ts)
                     >= 1800000000, true) AS starts
  FROM (SELECT DISTINCT event_id, session_id, ts, query_hash, duration_ms FROM rpc_events)),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY session_id ORDER BY ts) AS spell FROM e)
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS calls,
       count(DISTINCT query_hash) AS queries, sum(duration_ms) AS total_ms
FROM s GROUP BY session_id, spell
"""
