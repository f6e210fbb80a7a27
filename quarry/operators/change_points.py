"""When a query became slower or faster, found from its calls alone.

The calls of a query are split where the calls before and after differ most in rank: every
call counts how many others took less time, less how many took more, and the sum of these
counts over all calls before a time is greatest, up or down, where durations change. If
chance can't explain the sum, that time is a change and both parts are searched again.

All open parts of all queries are searched together, one round after the other. Prefix
sums are taken in two steps, inside short stretches and over one row for each stretch, so
that a query with most of the calls isn't sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.workload import TRACE, TraceColumns, as_trace, distinct_events
from quarry.session import checkpoint_dir

# Start of the part before a query's first change.
START = dt.datetime(1, 1, 1)

PART = ["query_hash", "since"]


def sum_before(df: DataFrame, groups: list[str], stretch: Column, order: str, value: str, into: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows of the group with a smaller ``order``.

    ``order`` is distinct in a group, and ``stretch`` must grow with it.
    """
    df = df.withColumn("stretch", stretch)
    own = Window.partitionBy(*groups, "stretch").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    earlier = df.groupBy(*groups, "stretch").agg(F.sum(value).alias("total")).select(
        *groups, "stretch", F.coalesce(F.sum("total").over(whole), F.lit(0)).alias("earlier"))
    return (df.withColumn(into, F.coalesce(F.sum(value).over(own), F.lit(0)))
            .join(earlier, [*groups, "stretch"])
            .withColumn(into, F.col(into) + F.col("earlier")).drop("stretch", "earlier"))


def strongest_splits(calls: DataFrame) -> DataFrame:
    """For every part of ``calls``: its number of calls ``n``, the time ``changed_at`` at
    which ``balance`` is farthest from 0, and ``balance``: the pairs across that time whose
    first call took longer, less those whose second did."""
    by_duration = calls.groupBy(*PART, "duration_ms").agg(F.sum("n").alias("n"))
    size = calls.groupBy(*PART).agg(F.sum("n").alias("n_part"))
    ranked = (sum_before(by_duration, PART, F.floor("duration_ms"), "duration_ms", "n", "faster").join(size, PART)
              # Calls that took less time, less those that took more.
              .select(*PART, "duration_ms", "n_part", (2 * F.col("faster") + F.col("n") - F.col("n_part")).alias("rank")))
    by_time = (calls.join(ranked, [*PART, "duration_ms"]).groupBy(*PART, "n_part", "ts")
               .agg(F.sum(F.col("rank") * F.col("n")).alias("rank")))
    balance = sum_before(by_time, [*PART, "n_part"], F.date_trunc("hour", F.col("ts")), "ts", "rank", "balance")
    best = F.min(F.struct((-F.abs("balance")).alias("least"), "ts", "balance")).alias("best")
    return balance.groupBy(*PART, F.col("n_part").alias("n")).agg(best).select(
        *PART, "n", F.col("best.ts").alias("changed_at"), "best.balance")


def change_points(events: DataFrame, chance: float = 0.001, columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash and change: its time and direction, and the number and median duration
    of the calls back to the previous change and on to the next.

    A part is split while the chance of a balance as great in unchanged durations is below
    ``chance``. Events without a time or duration don't count. Of times that split a part
    equally well, the earliest is taken.
    """
    spark = events.sparkSession
    checkpoint_dir(spark)
    every = (distinct_events(as_trace(events, columns), "query_hash", "ts", "duration_ms")
             .where("ts is not null and duration_ms is not null")
             .groupBy("query_hash", "ts", "duration_ms").agg(F.count("*").alias("n")).checkpoint())
    open_ = every.withColumn("since", F.lit(START).cast("timestamp_ntz"))
    n, balance = F.col("n").cast("double"), F.col("balance").cast("double")
    by_chance = 2 * F.exp(-6 * balance * balance / (n * n * n + n * n))
    changes = None
    while True:
        found = strongest_splits(open_).where(by_chance < chance).select(*PART, "changed_at", "balance").checkpoint()
        changes = found if changes is None else changes.unionByName(found)
        if found.isEmpty():
            break
        after = F.when(F.col("ts") >= F.col("changed_at"), F.col("changed_at")).otherwise(F.col("since"))
        open_ = open_.join(found, PART).select("query_hash", "ts", "duration_ms", "n", after.alias("since")).checkpoint()
    return _with_both_sides(every, changes)


def _with_both_sides(calls: DataFrame, changes: DataFrame) -> DataFrame:
    direction = F.when(F.col("balance") > 0, "faster").otherwise("slower").alias("direction")
    dated = changes.groupBy("query_hash").agg(
        F.array_sort(F.collect_list(F.struct("changed_at", direction))).alias("changes"))
    part = F.size(F.filter("changes", lambda c: c["changed_at"] <= F.col("ts"))).alias("part")
    parts = (calls.join(dated, "query_hash").groupBy("query_hash", "changes", part)
             .agg(F.sum("n").alias("calls"), F.percentile("duration_ms", F.lit(0.5), F.col("n")).alias("median_ms")))
    before = Window.partitionBy("query_hash").orderBy("part")
    change = F.element_at("changes", F.greatest("part", F.lit(1)))
    return (parts.select("query_hash", "part", change["changed_at"].alias("changed_at"), change["direction"].alias("direction"),
                         F.lag("calls").over(before).alias("calls_before"),
                         F.lag("median_ms").over(before).alias("median_ms_before"),
                         F.col("calls").alias("calls_after"), F.col("median_ms").alias("median_ms_after"))
            .where("part > 0").drop("part"))
