"""The most frequent values of a stream, found in fixed memory.

Each micro-batch is counted exactly and added to the stored counts. Then the count in
place ``kept + 1`` is taken from all, and values left without a count are forgotten. What a
value loses this way, all ``kept`` others lose too, so no count ends up more than
1 / kept of the stream too low. Every batch writes its counts to a folder of its own; a batch
that runs again after a failure starts from the same counts as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import RunSpace
from quarry.sources.tables import read_stream
from quarry.streaming.epochs import committed_epochs, first_epoch

KEPT = 10_000

# Values with at least this share of the stream are reported. Counts may be 1 / KEPT of the
# stream too low, so all values from 0.1 % on are found, and none below 0.08 %.
HOT_SHARE = 0.0009


def add_counts(stored: DataFrame | None, batch: DataFrame, values: Sequence[str], kept: int = KEPT) -> DataFrame:
    """Counts of a stream and one more batch: ``values``, calls and ``n``, the rows of the
    stream so far. ``stored`` is what this returned for all batches before, if any."""
    counts = batch.groupBy(*values).agg(F.count("*").alias("calls"))
    rows = F.coalesce(counts.agg(F.sum("calls")).scalar(), F.lit(0))
    if stored is not None:
        counts = stored.select(*values, "calls").unionByName(counts).groupBy(*values).agg(F.sum("calls").alias("calls"))
        rows = rows + F.coalesce(stored.agg(F.max("n")).scalar(), F.lit(0))
    top = counts.orderBy(F.desc("calls"), *values).limit(kept + 1)
    whole = Window.partitionBy()  # at most kept + 1 rows
    surplus = F.when(F.count("*").over(whole) > kept, F.min("calls").over(whole)).otherwise(0)
    return top.select(*values, (F.col("calls") - surplus).alias("calls"), rows.alias("n")).where("calls > 0")


def start_hot_values(events: DataFrame, values: Sequence[str], folder: str, checkpoint: str, kept: int = KEPT,
                     available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
    """Start counting the distinct combinations of ``values`` in the stream ``events``."""
    spark = events.sparkSession
    first = first_epoch(spark, checkpoint, folder)

    def count(batch: DataFrame, epoch_id: int) -> None:
        epoch = first + epoch_id
        before = [e for e in committed_epochs(spark, folder) if e < epoch]
        stored = spark.read.parquet(f"{folder}/epoch={before[-1]}") if before else None
        add_counts(stored, batch, values, kept).write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")

    writer = events.select(*values).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_hot_values(spark: SparkSession, folder: str, values: Sequence[str], share: float = HOT_SHARE) -> DataFrame | None:
    """Values with at least ``share`` of the stream and their counts; None before the first batch."""
    epochs = committed_epochs(spark, folder)
    if not epochs:
        return None
    return (spark.read.parquet(f"{folder}/epoch={epochs[-1]}").where(F.col("calls") >= share * F.col("n"))
            .select(*values, "calls"))


def hot_parameters(spark: SparkSession, root: str) -> DataFrame:
    """The parameter values that clients send most, per query, counted while the trace streams in."""
    space, values = RunSpace(spark, "hot_parameters"), ["query_hash", "parameter"]
    sent = read_stream(spark, root, "rpc_events").where("parameter is not null")
    start_hot_values(sent, values, space.path("counts"), space.path("checkpoint"), available_now=True).awaitTermination()
    found = read_hot_values(spark, space.path("counts"), values)
    return found if found is not None else spark.createDataFrame([], "query_hash string, parameter string, calls long")
