"""How far the parameter value of a call decides how long it takes.

Durations are compared by rank, so that a few timeouts hardly count. Equal durations share
a rank and repeat often: calls are first counted per duration, and ranks come from running
totals of these counts, never from sorting all calls of one query in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.workload import TRACE, TraceColumns, as_trace, distinct_events


def _duration_ranks(counts: DataFrame) -> DataFrame:
    """query_hash, duration_ms and ``rank``: twice the distance of the duration's mean rank
    from the mean rank of all calls of the query, a whole number.

    Running totals go over whole milliseconds first and then inside each, so a window
    holds one row for each millisecond up to the longest call.
    """
    slot = F.floor("duration_ms").alias("slot")
    per_slot = counts.groupBy("query_hash", slot).agg(F.sum("n").alias("n"))
    query = Window.partitionBy("query_hash")
    so_far = F.sum("n").over(query.orderBy("slot")) - F.col("n")
    starts = per_slot.select("query_hash", "slot", so_far.alias("before"), F.sum("n").over(query).alias("calls"))
    per_duration = counts.groupBy("query_hash", slot, "duration_ms").agg(F.sum("n").alias("n"))
    inside = F.sum("n").over(Window.partitionBy("query_hash", "slot").orderBy("duration_ms")) - F.col("n")
    return (per_duration.withColumn("inside", inside).join(starts, ["query_hash", "slot"])
            .select("query_hash", "duration_ms",
                    (2 * (F.col("before") + F.col("inside")) + F.col("n") - F.col("calls")).alias("rank")))


def parameter_sensitivity(events: DataFrame, columns: TraceColumns = TRACE) -> DataFrame:
    """Per query with parameters: executions, distinct_parameters and ``explained``.

    ``explained`` is the share of the variance of duration ranks that the parameter value
    accounts for, less what chance would give: 1 if the value alone decides the duration,
    about 0 or below if it doesn't matter, and null if no value repeats or all durations
    are equal. Blanks around a value don't count, each event counts once, and events
    without a query, parameter or duration are left out.
    """
    calls = distinct_events(as_trace(events, columns), "query_hash", "duration_ms", "parameter")
    counts = (calls.where("parameter is not null and duration_ms is not null")
              .groupBy("query_hash", F.trim("parameter").alias("value"), "duration_ms").agg(F.count("*").alias("n")))
    n, rank = F.col("n"), F.col("rank").cast("double")
    values = (counts.join(_duration_ranks(counts), ["query_hash", "duration_ms"])
              .groupBy("query_hash", "value")
              .agg(F.sum("n").alias("n"), F.sum(n * rank).alias("total"), F.sum(n * rank * rank).alias("squares")))
    # What is left of the squares around a value's own mean.
    within = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0))
    queries = values.groupBy("query_hash").agg(
        F.sum("n").alias("executions"), F.count("*").alias("distinct_parameters"),
        F.sum("squares").alias("squares"), F.sum(within).alias("within"))
    n, k = F.col("executions"), F.col("distinct_parameters")
    left = (F.col("within") / F.nullif(n - k, F.lit(0))) / (F.nullif(F.col("squares"), F.lit(0.0)) / F.nullif(n - 1, F.lit(0)))
    return queries.select("query_hash", "executions", "distinct_parameters", (1 - left).alias("explained"))
