"""Core operators against brute-force Python on generated rows with NULLs,
ties and repeats, under different partitionings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quarry.operators.numbering import number_rows
from quarry.operators.versions import latest_versions

CASES = settings(max_examples=8, deadline=None)
KEYS = st.one_of(st.none(), st.integers(0, 6))


@CASES
@given(rows=st.lists(st.tuples(KEYS, KEYS), max_size=60), parts=st.integers(1, 7))
def test_number_rows_matches_sorted_positions(spark, rows, parts):
    df = spark.createDataFrame(rows, "a long, b long").repartition(parts)
    order = [F.col("a").asc_nulls_first(), F.col("b").desc_nulls_last()]
    got = [(r.a, r.b, r.rn) for r in number_rows(df, order).collect()]
    assert sorted(rn for _, _, rn in got) == list(range(1, len(rows) + 1))

    def key(r):
        a, b = r[0], r[1]
        return (a is not None, a if a is not None else 0, b is None, -(b or 0))
    expected = sorted(rows, key=key)
    assert [(a, b) for a, b, _ in sorted(got, key=lambda r: r[2])] == expected


@CASES
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3))),
                     max_size=60), parts=st.integers(1, 5))
def test_latest_versions_keeps_greatest_version(spark, rows, parts):
    # Versions equal in key and version carry the same payload, as the log promises.
    full = [(k, v, f"{k}:{v}") for k, v in rows]
    df = spark.createDataFrame(full, "k long, v long, payload string").repartition(parts)
    got = sorted(tuple(r) for r in latest_versions(df, "k", "v").collect())
    best = {}
    for k, v, p in full:
        if k not in best or (v is not None and (best[k][1] is None or v > best[k][1])):
            best[k] = (k, v, p)
    assert got == sorted(best.values())


def _late_profile_by_replay(path: str) -> dict:
    """Replays the trace file row by row: each event at its first delivery is
    late when its ts is below the latest ts delivered before it."""
    import datetime as dt
    from collections import defaultdict

    import pyarrow.parquet as pq
    run_max, first = None, {}
    for r in pq.read_table(path, columns=["event_id", "query_hash", "ts"]).to_pylist():
        key = (r["event_id"], r["query_hash"], r["ts"])
        if key not in first:
            first[key] = run_max
        if r["ts"] is not None and (run_max is None or r["ts"] > run_max):
            run_max = r["ts"]
    out = defaultdict(lambda: [0, 0, None])
    for (_, qh, ts), before in first.items():
        g = out[(qh, ts.date() if ts else None)]
        g[0] += 1
        if ts is not None and before is not None and ts < before:
            g[1] += 1
            lag = (before - ts) / dt.timedelta(microseconds=1) / 1e6
            g[2] = lag if g[2] is None else max(g[2], lag)
    return out


def _same_late_profile(got: dict, expected: dict) -> bool:
    def close(a, b):
        return a is b if a is None or b is None else abs(a - b) < 1e-6
    return got.keys() == expected.keys() and all(
        got[k][:2] == expected[k][:2] and close(got[k][2], expected[k][2]) for k in expected)


def test_late_event_profile_matches_file_replay(spark, sf001, odd):
    import os

    from quarry.plans.trace import late_event_profile
    for root in (sf001, odd):
        expected = _late_profile_by_replay(os.path.join(root, "rpc_events.parquet"))
        # Default chunks (one per file here) and chunks of 7 rows, so the
        # carry-over between chunks is exercised thousands of times.
        for chunk_rows in (1 << 20, 7):
            got = {(r.query_hash, r.day): [r.events, r.late_events, r.max_lag_sec]
                   for r in late_event_profile(spark, root, chunk_rows=chunk_rows).collect()}
            assert _same_late_profile(got, expected), (root, chunk_rows)
            assert sum(v[1] for v in got.values()) > 0


def test_late_arrivals_on_hand_rows(spark, tmp_path):
    import datetime as dt

    from quarry.operators.workload import late_arrivals
    from quarry.sources.tables import with_arrival_order
    # Made-up trace in arrival order: event 3 arrives after the later event 2,
    # event 2 is redelivered at the end (its copy is not a late event), and
    # event 5 ties the running maximum (not late).
    t = [dt.datetime(2026, 11, 1, 0, m) for m in range(6)]
    rows = [(1, "q", t[1]), (2, "q", t[4]), (3, "q", t[2]), (4, "r", t[5]),
            (5, "r", t[5]), (2, "q", t[4]), (6, "r", t[0])]
    path = str(tmp_path / "trace")
    (spark.createDataFrame(rows, "event_id long, query_hash string, ts timestamp_ntz")
          .coalesce(1).write.parquet(path))
    events = with_arrival_order(spark.read.parquet(path))
    got = {r.event_id: (r.is_late, r.lag_us) for r in late_arrivals(events, chunk_rows=2).collect()}
    minute = 60_000_000
    assert got == {1: (False, None), 2: (False, None), 3: (True, 2 * minute),
                   4: (False, None), 5: (False, None), 6: (True, 5 * minute)}


def test_late_profile_sends_only_chunk_maxima_to_one_partition(spark, sf001):
    import re

    from quarry.plans.trace import late_event_profile
    df = late_event_profile(spark, sf001, chunk_rows=1000)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    for block in plan.split("\n\n"):
        if "Arguments: SinglePartition" in block:
            inputs = re.search(r"Input \[\d+\]: \[(.*)\]", block).group(1)
            names = sorted(c.strip().split("#")[0] for c in inputs.split(","))
            assert names == ["_chunk", "_chunk_max", "arrival_file"], block
