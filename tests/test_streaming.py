"""Streams: results equal the batch jobs over the whole table, also after a
stop and restart from the checkpoint with more files arriving, and a capture
started under a running capture's name replaces it."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry import schemas
from quarry.plans import login_loading, trace
from quarry.sources.tables import read_stream
from quarry.streaming import capture, stats, upsert
from tests.oracle import duck, same_rows


def landing(tmp_path, root: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files of a landing folder, in file order."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet"))
    folder = tmp_path / "landing"
    (folder / f"{name}.parquet").mkdir(parents=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = tmp_path / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return str(folder), paths


def deliver(folder: str, name: str, paths) -> None:
    for p in paths:
        os.replace(p, os.path.join(folder, f"{name}.parquet", os.path.basename(p)))


@pytest.fixture
def events_landing(tmp_path, sf001):
    return landing(tmp_path, sf001, "rpc_events", 6)


def test_capture_survives_restart(spark, tmp_path, sf001, events_landing):
    folder, paths = events_landing
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    deliver(folder, "rpc_events", paths[:3])
    q = capture.start_capture(read_stream(spark, folder, "rpc_events", max_files_per_trigger=1),
                              "capture_restart", sink, cp, available_now=True)
    q.awaitTermination()
    deliver(folder, "rpc_events", paths[3:])
    q = capture.start_capture(read_stream(spark, folder, "rpc_events", max_files_per_trigger=1),
                              "capture_restart", sink, cp, available_now=True)
    q.awaitTermination()
    schema = spark.read.parquet(os.path.join(sf001, "rpc_events.parquet")).select(
        *capture.CAPTURE_FIELDS).schema
    got = [tuple(r) for r in capture.read_capture(spark, sink, schema).collect()]
    expected = duck(sf001).execute(capture.EVENT_CAPTURE_STREAM_SQL).fetchall()
    assert same_rows(got, expected)


def test_capture_with_same_name_replaces_running_one(spark, tmp_path, sf001):
    events = read_stream(spark, sf001, "rpc_events")
    first = capture.start_capture(events, "capture_named", str(tmp_path / "s1"),
                                  str(tmp_path / "c1"), processing_time="1 second")
    second = capture.start_capture(events, "capture_named", str(tmp_path / "s2"),
                                   str(tmp_path / "c2"), processing_time="1 second")
    try:
        assert not first.isActive and second.isActive
        assert [q.name for q in spark.streams.active].count("capture_named") == 1
    finally:
        assert capture.stop_capture(spark, "capture_named")


def test_query_stats_stream_counts_each_event_once_across_restarts(spark, tmp_path, sf001,
                                                                   events_landing):
    folder, paths = events_landing
    table, cp = str(tmp_path / "stats"), str(tmp_path / "cp")
    deliver(folder, "rpc_events", paths[:2])
    q = stats.start_query_stats(read_stream(spark, folder, "rpc_events", max_files_per_trigger=1),
                                table, cp, available_now=True)
    q.awaitTermination()
    deliver(folder, "rpc_events", paths[2:])
    q = stats.start_query_stats(read_stream(spark, folder, "rpc_events", max_files_per_trigger=1),
                                table, cp, available_now=True)
    q.awaitTermination()
    got = [tuple(r) for r in stats.read_query_stats(spark, table).collect()]
    expected = duck(sf001).execute(trace.QUERY_LOG_STATS_SQL).fetchall()
    assert same_rows(got, expected, rel=1e-9)


def test_log_upsert_stream_survives_restart(spark, tmp_path, sf001):
    folder, paths = landing(tmp_path, sf001, "employee_log", 5)
    table, cp = str(tmp_path / "current"), str(tmp_path / "cp")
    deliver(folder, "employee_log", paths[:2])
    q = upsert.start_log_upsert(read_stream(spark, folder, "employee_log", max_files_per_trigger=1),
                                table, cp, available_now=True, compact_every=2)
    q.awaitTermination()
    deliver(folder, "employee_log", paths[2:])
    q = upsert.start_log_upsert(read_stream(spark, folder, "employee_log", max_files_per_trigger=1),
                                table, cp, available_now=True, compact_every=2)
    q.awaitTermination()
    assert upsert.latest_snapshot(spark, table) == 3
    got = [tuple(r) for r in upsert.read_current_log(spark, table).collect()]
    expected = duck(sf001).execute(login_loading.LOGIN_LOG_UPSERT_SQL).fetchall()
    assert same_rows(got, expected)
    again = upsert.start_log_upsert(read_stream(spark, folder, "employee_log"), table, cp,
                                    available_now=True)
    again.awaitTermination()
    assert len(got) == upsert.read_current_log(spark, table).count()
    # A stream with a new checkpoint adds to the table and overwrites nothing.
    (upsert.read_current_log(spark, table).limit(1)
     .withColumn("log_id", F.lit(10 ** 12)).write.parquet(str(tmp_path / "new")))
    new = spark.readStream.schema(schemas.EMPLOYEE_LOG).parquet(str(tmp_path / "new"))
    upsert.start_log_upsert(new, table, str(tmp_path / "cp2"), available_now=True).awaitTermination()
    assert upsert.read_current_log(spark, table).count() == len(got) + 1
    compacted = upsert.compact(spark, table, str(tmp_path / "compacted")).where(f"log_id < {10 ** 12}")
    assert same_rows([tuple(r) for r in compacted.collect()], expected)


def test_replayed_compaction_rebuilds_its_snapshot(spark, tmp_path, sf001):
    folder, paths = landing(tmp_path, sf001, "employee_log", 4)
    table, cp = str(tmp_path / "current"), str(tmp_path / "cp")
    deliver(folder, "employee_log", paths)
    q = upsert.start_log_upsert(read_stream(spark, folder, "employee_log", max_files_per_trigger=1),
                                table, cp, available_now=True, compact_every=2)
    q.awaitTermination()
    before = [tuple(r) for r in upsert.read_current_log(spark, table).collect()]
    # Rebuild the newest snapshot as a replay of its epoch would.
    newest = upsert.latest_snapshot(spark, table)
    (upsert.resolve_current_log(spark, table, up_to=newest)
     .write.mode("overwrite").parquet(f"{table}/snapshots/epoch={newest}"))
    after = [tuple(r) for r in upsert.read_current_log(spark, table).collect()]
    assert same_rows(before, after)


def test_capture_restarts_cleanly_after_a_crashed_batch(spark, tmp_path, sf001):
    from pyspark.sql import functions as F
    from pyspark.sql.utils import StreamingQueryException

    from quarry.operators.workload import login_calls

    @F.udf("boolean")
    def crash(event_id):
        # A made-up fault: every task of the first run fails part-way through its rows.
        if event_id is not None and event_id % 97 == 5:
            raise RuntimeError("simulated crash while writing a batch")
        return True

    events = read_stream(spark, sf001, "rpc_events")
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    failing = capture.start_capture(events, "capture_crash", sink, cp, available_now=True,
                                    predicate=login_calls(events) & crash(F.col("event_id")))
    with pytest.raises(StreamingQueryException):
        failing.awaitTermination()
    again = capture.start_capture(read_stream(spark, sf001, "rpc_events"), "capture_crash", sink, cp,
                                  available_now=True)
    again.awaitTermination()
    schema = spark.read.parquet(os.path.join(sf001, "rpc_events.parquet")).select(
        *capture.CAPTURE_FIELDS).schema
    got = [tuple(r) for r in capture.read_capture(spark, sink, schema).collect()]
    expected = duck(sf001).execute(capture.EVENT_CAPTURE_STREAM_SQL).fetchall()
    assert same_rows(got, expected)


def test_log_upsert_restarts_cleanly_after_a_crashed_batch(spark, tmp_path, sf001):
    from pyspark.sql import functions as F
    from pyspark.sql.utils import StreamingQueryException

    @F.udf("long")
    def crash(log_id):
        # A made-up fault: the batch dies part-way through writing its change set.
        if log_id is not None and log_id % 89 == 3:
            raise RuntimeError("simulated crash while merging a batch")
        return log_id

    table, cp = str(tmp_path / "current"), str(tmp_path / "cp")
    faulty = read_stream(spark, sf001, "employee_log").withColumn("log_id", crash(F.col("log_id")))
    failing = upsert.start_log_upsert(faulty, table, cp, available_now=True)
    with pytest.raises(StreamingQueryException):
        failing.awaitTermination()
    again = upsert.start_log_upsert(read_stream(spark, sf001, "employee_log"), table, cp,
                                    available_now=True)
    again.awaitTermination()
    got = [tuple(r) for r in upsert.read_current_log(spark, table).collect()]
    expected = duck(sf001).execute(login_loading.LOGIN_LOG_UPSERT_SQL).fetchall()
    assert same_rows(got, expected)
