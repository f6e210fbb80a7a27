"""Capture completed user calls to the login database from the trace stream.

The capture is stateless: a filter and a projection written to a Parquet file
sink. The sink's metadata log and the checkpoint make it exactly-once, so a
restart neither loses nor repeats rows. Captures are named; starting one
under a name already running stops the old one first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.workload import login_calls
from quarry.session import RunSpace
from quarry.sources.tables import read_stream

CAPTURE_FIELDS = ["event_id", "ts", "client_app_name", "database_id", "query_hash", "session_id"]


def stop_capture(spark: SparkSession, name: str) -> bool:
    """Stop the running capture called ``name``; True if one was running."""
    stopped = False
    for q in spark.streams.active:
        if q.name == name:
            q.stop()
            stopped = True
    return stopped


def start_capture(events: DataFrame, name: str, sink: str, checkpoint: str,
                  database: str = "LoginApp", processing_time: str | None = "3 seconds",
                  available_now: bool = False, predicate: Column | None = None,
                  fields: Sequence[str] = CAPTURE_FIELDS) -> StreamingQuery:
    """Start capturing calls from the streaming DataFrame ``events``.

    Kept are rows matching ``predicate`` (default: completed user calls to
    ``database``), projected to ``fields``. ``available_now=True`` processes
    what is there and stops; otherwise a micro-batch runs every
    ``processing_time``.
    """
    spark = events.sparkSession
    stop_capture(spark, name)
    keep = predicate if predicate is not None else login_calls(events, database)
    kept = events.where(keep).select(*fields)
    writer = (kept.writeStream.queryName(name).format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_capture(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The rows a capture has committed (read through the sink's metadata log)."""
    return spark.read.schema(schema).parquet(sink)


def event_capture_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the login-call capture over the trace read as a stream until it
    has caught up, and return the sink's content."""
    space = RunSpace(spark, "event_capture")
    events = read_stream(spark, root, "rpc_events")
    name = f"capture_{space.database}"
    query = start_capture(events, name, space.path("sink"), space.path("checkpoint"),
                          available_now=True)
    query.awaitTermination()
    schema = events.select(*CAPTURE_FIELDS).schema
    return read_capture(spark, space.path("sink"), schema)


EVENT_CAPTURE_STREAM_SQL = """
SELECT event_id, ts, client_app_name, database_id, query_hash, session_id FROM rpc_events
WHERE event_name = 'rpc_completed' AND lower(database_name) = 'loginapp'
  AND NOT is_system AND connection_reset_option = 'None'
"""
