"""Per-query call statistics kept up to date over the trace stream.

Redelivered events are dropped with streaming deduplication on event_id,
whose state lives in the checkpoint, so an event redelivered in a later
micro-batch, or replayed after a restart, is counted once. The trace gives no
bound on how late a redelivery may come, so that state is never expired; a
deployment with a known bound can switch to dropDuplicatesWithinWatermark.
The aggregate runs in complete mode and every micro-batch writes the full,
small per-query result to a folder of its own. Readers take the newest folder
whose write has committed, so they find a whole result at any time, also while
a batch is written or replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.session import RunSpace
from quarry.sources.tables import read_stream
from quarry.streaming.epochs import committed_epochs, first_epoch

STATS_SCHEMA = T.StructType([
    T.StructField("query_hash", T.StringType()),
    T.StructField("executions", T.LongType()),
    T.StructField("total_ms", T.DecimalType(28, 2)),
    T.StructField("max_ms", T.DecimalType(18, 2)),
])


def start_query_stats(events: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = False,
                      processing_time: str = "10 seconds") -> StreamingQuery:
    """Start maintaining per-query executions, total and maximum duration."""
    unique = events.select("event_id", "query_hash", "duration_ms").dropDuplicates(["event_id"])
    stats = (unique.groupBy("query_hash")
             .agg(F.count(F.lit(1)).alias("executions"),
                  F.sum("duration_ms").alias("total_ms"),
                  F.max("duration_ms").alias("max_ms")))

    first = first_epoch(events.sparkSession, checkpoint, table_path)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/epoch={first + epoch_id}")

    writer = (stats.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_query_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest published statistics with the mean duration per execution.

    Empty before the first micro-batch has been published.
    """
    epochs = committed_epochs(spark, table_path)
    stats = (spark.read.schema(STATS_SCHEMA).parquet(f"{table_path}/epoch={epochs[-1]}") if epochs
             else spark.createDataFrame([], STATS_SCHEMA))
    return stats.select("query_hash", "executions", "total_ms",
                        (F.col("total_ms") / F.col("executions")).cast("double").alias("mean_ms"),
                        "max_ms")


def streaming_query_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the statistics stream over the trace until caught up; return the table."""
    space = RunSpace(spark, "streaming_query_stats")
    events = read_stream(spark, root, "rpc_events")
    query = start_query_stats(events, space.path("stats"), space.path("checkpoint"),
                              available_now=True)
    query.awaitTermination()
    return read_query_stats(spark, space.path("stats"))
