"""Continuous upsert of the login log from a stream.

Each micro-batch is reduced to its newest version per log_id and merged into
the current log table as one change set, written to ``changes/epoch=<n>``.
Every ``compact_every`` epochs the batch also writes the resolved table to
``snapshots/epoch=<n>``. Reading the table resolves every log_id to its
greatest version over the newest complete snapshot and the change sets after
it (merge on read); the merge is a maximum, so late older versions and
repeats change nothing.

A replayed epoch overwrites only its own folders with the same rows, so a
restart neither loses nor applies a batch twice; a snapshot counts only once
its write has committed (its ``_SUCCESS`` marker exists). Nothing is deleted:
older change sets and snapshots stay until a retention job of the
deployment removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry import schemas
from quarry.operators.versions import latest_versions
from quarry.session import RunSpace, path_exists
from quarry.sources.tables import read_stream
from quarry.streaming.epochs import committed_epochs, first_epoch

LOG_COLUMNS = schemas.EMPLOYEE_LOG.names


def _changes(table_path: str) -> str:
    return f"{table_path}/changes"


def _snapshots(table_path: str) -> str:
    return f"{table_path}/snapshots"


def latest_snapshot(spark: SparkSession, table_path: str, below: int | None = None) -> int | None:
    """Epoch of the newest committed snapshot (older than ``below`` if given), or None."""
    epochs = committed_epochs(spark, _snapshots(table_path))
    return max((e for e in epochs if below is None or e < below), default=None)


def resolve_current_log(spark: SparkSession, table_path: str,
                        up_to: int | None = None) -> DataFrame:
    """Greatest version per log_id over the newest snapshot and later change
    sets. With ``up_to``, only change sets up to that epoch and snapshots
    older than it count, so the snapshot of epoch ``up_to`` can be rebuilt
    (on a replay) without reading itself."""
    snapshot = latest_snapshot(spark, table_path, below=up_to)
    parts = []
    if snapshot is not None:
        parts.append(spark.read.schema(schemas.EMPLOYEE_LOG)
                     .parquet(f"{_snapshots(table_path)}/epoch={snapshot}"))
    if path_exists(spark, _changes(table_path)):
        changes = spark.read.parquet(_changes(table_path))
        if snapshot is not None:
            changes = changes.where(F.col("epoch") > snapshot)
        if up_to is not None:
            changes = changes.where(F.col("epoch") <= up_to)
        parts.append(changes.select(
            *[F.col(f.name).cast(f.dataType) for f in schemas.EMPLOYEE_LOG]))
    if not parts:
        return spark.createDataFrame([], schemas.EMPLOYEE_LOG)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return latest_versions(merged)


def start_log_upsert(log: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = False, processing_time: str = "10 seconds",
                     compact_every: int | None = 20) -> StreamingQuery:
    """Start merging the streaming login log into the table at ``table_path``.

    The table may exist already: a stream with a new checkpoint adds its change sets
    after those of earlier streams.
    """
    spark = log.sparkSession
    first = first_epoch(spark, checkpoint, _changes(table_path), _snapshots(table_path))

    def merge(batch: DataFrame, epoch_id: int) -> None:
        epoch_id += first
        newest = latest_versions(batch.select(*LOG_COLUMNS))
        newest.write.mode("overwrite").parquet(f"{_changes(table_path)}/epoch={epoch_id}")
        if compact_every and (epoch_id + 1) % compact_every == 0:
            (resolve_current_log(spark, table_path, up_to=epoch_id)
             .write.mode("overwrite").parquet(f"{_snapshots(table_path)}/epoch={epoch_id}"))

    writer = log.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_current_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The current log: one row per log_id, its greatest version."""
    return resolve_current_log(spark, table_path)


def compact(spark: SparkSession, table_path: str, target: str) -> DataFrame:
    """Write the resolved current log to ``target`` and return it read back."""
    read_current_log(spark, table_path).write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.EMPLOYEE_LOG).parquet(target)


def login_log_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the upsert stream over the delivered log until caught up; return
    the current log table."""
    space = RunSpace(spark, "login_log_stream_upsert")
    log = read_stream(spark, root, "employee_log")
    query = start_log_upsert(log, space.path("current"), space.path("checkpoint"),
                             available_now=True)
    query.awaitTermination()
    return read_current_log(spark, space.path("current"))
