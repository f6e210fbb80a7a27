"""Which queries run at the same time, and for how long.

Calls are cut at the borders of time slices. Inside a slice, every start and end of a call
begins a new stretch of time in which the running queries stay the same. One matrix product
of "runs in this stretch" with itself, weighted by length, gives the time of all pairs, so
no pair of calls is ever listed.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.workload import TRACE, TraceColumns, as_trace, distinct_events

# Calls that a slice holds on average, and cells of the matrix held at once.
CALLS_PER_SLICE = 50_000
CELLS = 1 << 22

EPOCH = dt.datetime(1970, 1, 1)


def _time_together(names: np.ndarray, start: np.ndarray, end: np.ndarray, query: np.ndarray):
    """For the queries ``names``: microseconds in which each runs, in which two or more of its
    calls do, and in which each pair does. Call i is ``query[i]`` from start[i] to end[i]."""
    at = np.concatenate([start, end])
    order = np.argsort(at, kind="stable")
    at, who = at[order], np.concatenate([query, query])[order]
    step = np.repeat([1, -1], len(start))[order]
    length = np.diff(at, append=at[-1]).astype(float)
    k, level = len(names), np.zeros(len(names))
    pairs, twice = np.zeros((k, k)), np.zeros(k)
    rows = max(1, CELLS // k)
    for first in range(0, len(at), rows):
        part = slice(first, first + rows)
        calls = np.zeros((len(at[part]), k))
        calls[np.arange(len(calls)), who[part]] = step[part]
        calls = calls.cumsum(axis=0) + level
        level = calls[-1]
        runs = (calls > 0).astype(float)
        pairs += (runs * length[part, None]).T @ runs
        twice += length[part] @ (calls > 1)
    return np.diag(pairs).copy(), twice, pairs


def overlapping_queries(events: DataFrame, calls_per_slice: int = CALLS_PER_SLICE,
                        columns: TraceColumns = TRACE) -> DataFrame:
    """Per pair query_a <= query_b that ran at the same time: together_ms, and its share of
    the time in which query_a and query_b ran.

    A call runs from ``ts`` minus its duration up to, not including, ``ts``. A query runs
    while one of its calls does, and with itself while two or more do. Each event counts
    once; events without a time or duration don't.
    """
    micros = (F.col("duration_ms") * 1000).cast("long")
    end = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col("ts"))
    calls = (distinct_events(as_trace(events, columns), "query_hash", "ts", "duration_ms")
             .select("query_hash", (end - micros).alias("start"), end.alias("end")).where("start < end"))
    span = calls.agg(F.count("*"), F.min("start"), F.max("end")).first()
    width = max(1, int((span[2] - span[1]) * calls_per_slice / span[0])) if span[0] else 1
    floor = lambda at: F.call_function("div", at - F.lit(span[1] or 0), F.lit(width))
    sliced = (calls.select("*", F.explode(F.sequence(floor(F.col("start")), floor(F.col("end") - 1))).alias("slice"))
              .withColumn("border", F.col("slice") * width + F.lit(span[1] or 0))
              .select("slice", "query_hash", F.greatest("start", "border").alias("start"),
                      F.least("end", F.col("border") + width).alias("end")))

    def together(group: pa.Table) -> pa.Table:
        names, query = np.unique(group.column("query_hash").to_numpy(), return_inverse=True)
        runs, twice, pairs = _time_together(names, group.column("start").to_numpy(), group.column("end").to_numpy(), query)
        a, b = np.nonzero(np.triu(pairs, 1))
        own = np.arange(len(names))
        return pa.table({"query_a": names[np.concatenate([own, a])], "query_b": names[np.concatenate([own, b])],
                         "micros": np.concatenate([twice, pairs[a, b]]).astype(np.int64),
                         "running": np.concatenate([runs, np.zeros(len(a))]).astype(np.int64)})

    found = (sliced.groupBy("slice").applyInArrow(together, "query_a string, query_b string, micros long, running long")
             .groupBy("query_a", "query_b").agg(F.sum("micros").alias("micros"), F.sum("running").alias("running")))
    # The time a query runs, from the rows that pair it with itself.
    running = found.where("query_a = query_b").select("query_a", "running")
    share = lambda total: (F.col("micros") / F.col(total)).cast("double")
    return (found.where("micros > 0").drop("running")
            .join(running.toDF("query_a", "running_a"), "query_a").join(running.toDF("query_b", "running_b"), "query_b")
            .select("query_a", "query_b", (F.col("micros").cast("decimal(28,0)") / 1000).cast("decimal(28,3)").alias("together_ms"),
                    share("running_a").alias("share_a"), share("running_b").alias("share_b")))
