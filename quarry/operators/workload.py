"""Analysis of a completed-call trace: per-query statistics, daily series,
before/after impact, parameter coverage and duration quantiles.

Delivery is at least once and a redelivered event is an identical row, so
``distinct()`` over the columns a report needs (the event id among them)
counts every event once. That is a hash aggregation keyed on narrow rows;
the later per-query aggregations combine map-side first, so the query that
owns a third of all events never lands in one task.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import text_equals


@dataclasses.dataclass(frozen=True)
class TraceColumns:
    """Column names of a call log. Reports rename them to the trace's names
    (the defaults), so their output columns always carry those names."""

    event_id: str = "event_id"
    query_hash: str = "query_hash"
    ts: str = "ts"
    duration_ms: str = "duration_ms"
    parameter: str = "parameter"
    client_app_name: str = "client_app_name"


TRACE = TraceColumns()


def as_trace(events: DataFrame, columns: TraceColumns = TRACE) -> DataFrame:
    """A call log with its columns renamed to the trace names."""
    mapping = {getattr(columns, f.name): f.name for f in dataclasses.fields(TraceColumns)
               if getattr(columns, f.name) != f.name and getattr(columns, f.name) in events.columns}
    return events.withColumnsRenamed(mapping) if mapping else events


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event_id with ``columns``, redeliveries removed."""
    return events.select("event_id", *columns).distinct()


def _mean(total: Column, n: Column) -> Column:
    return (total / n).cast("double")


def query_stats(events: DataFrame, columns: TraceColumns = TRACE) -> DataFrame:
    """Executions and total, mean and maximum duration per query_hash."""
    events = as_trace(events, columns)
    d = distinct_events(events, "query_hash", "duration_ms")
    return (d.groupBy("query_hash")
             .agg(F.count(F.lit(1)).alias("executions"),
                  F.sum("duration_ms").alias("total_ms"),
                  F.max("duration_ms").alias("max_ms"))
             .select("query_hash", "executions", "total_ms",
                     _mean(F.col("total_ms"), F.col("executions")).alias("mean_ms"), "max_ms"))


def daily_query_time(events: DataFrame, columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash and calendar day of ts: executions, total and mean duration."""
    events = as_trace(events, columns)
    d = distinct_events(events, "query_hash", "ts", "duration_ms")
    return (d.groupBy("query_hash", F.to_date("ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("executions"), F.sum("duration_ms").alias("total_ms"))
             .withColumn("mean_ms", _mean(F.col("total_ms"), F.col("executions"))))


def busiest_query(unique_events: DataFrame) -> DataFrame:
    """One row: the query_hash with most events, ties to the smallest hash.

    ``unique_events`` holds one row per event_id.
    """
    return (unique_events.groupBy("query_hash").agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), F.col("query_hash").asc())
             .limit(1).select("query_hash"))


def of_query(events: DataFrame, query_hash: str | None) -> DataFrame:
    """Events of one query, the busiest if none is given.

    The busiest is found from event ids and hashes alone, as a subquery whose
    value filters the scan before any other column is shuffled.
    """
    wanted = (F.lit(query_hash) if query_hash is not None
              else busiest_query(distinct_events(events, "query_hash")).scalar())
    return events.where(F.col("query_hash") == wanted)


def query_regressions(events: DataFrame, change_time: dt.datetime,
                      columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash: executions and mean duration before and after
    ``change_time``, the slowdown and the minutes lost since, worst first."""
    d = distinct_events(as_trace(events, columns), "query_hash", "ts", "duration_ms")
    early = F.col("ts") < F.lit(change_time).cast("timestamp_ntz")
    phases = d.groupBy("query_hash").agg(
        F.count_if(early).alias("executions_before"), F.count_if(~early).alias("executions_after"),
        F.sum(F.when(early, F.col("duration_ms"))).alias("ms_before"),
        F.sum(F.when(~early, F.col("duration_ms"))).alias("ms_after"))
    before, after = F.col("mean_ms_before"), F.col("mean_ms_after")
    mean = lambda phase: F.when(F.col(f"executions_{phase}") > 0, F.col(f"ms_{phase}").cast("double")
                                / F.col(f"executions_{phase}")).alias(f"mean_ms_{phase}")
    return (phases.select("query_hash", "executions_before", "executions_after", mean("before"), mean("after"))
            .withColumn("slowdown", F.when(before != 0, after / before))
            .withColumn("extra_minutes", (after - before) * F.col("executions_after") / 60000)
            .orderBy(F.desc_nulls_last("slowdown"), "query_hash"))


def workload_impact(events: DataFrame, change_time: dt.datetime,
                    query_hash: str | None = None,
                    columns: TraceColumns = TRACE) -> DataFrame:
    """Mean duration per phase (before / after ``change_time``), daily time at
    the observed daily rate, speed-up and minutes saved per day."""
    events = as_trace(events, columns)
    d = distinct_events(of_query(events, query_hash), "query_hash", "ts", "duration_ms")
    change = F.lit(change_time).cast("timestamp_ntz")
    phase = F.when(F.col("ts") < change, F.lit("before")).otherwise(F.lit("after"))
    per_day = (d.groupBy(F.to_date("ts").alias("day"), phase.alias("phase"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("total")))

    def phase_sum(col: str, name: str) -> Column:
        return F.sum(F.when(F.col("phase") == name, F.col(col))).alias(f"{col}_{name}")

    overall = per_day.agg(
        F.sum("n").alias("n_all"), F.count_distinct("day").alias("n_days"),
        phase_sum("n", "before"), phase_sum("total", "before"),
        phase_sum("n", "after"), phase_sum("total", "after"))
    daily = (F.col("n_all") / F.col("n_days")).cast("double")
    mean_b = _mean(F.col("total_before"), F.col("n_before"))
    mean_a = _mean(F.col("total_after"), F.col("n_after"))
    minutes_b = mean_b * daily / F.lit(60000.0)
    minutes_a = mean_a * daily / F.lit(60000.0)
    wide = overall.select(
        daily.alias("daily_executions"),
        F.col("n_before"), mean_b.alias("mean_before"), minutes_b.alias("minutes_before"),
        F.col("n_after"), mean_a.alias("mean_after"), minutes_a.alias("minutes_after"),
        (mean_b / mean_a).alias("speedup"), (minutes_b - minutes_a).alias("minutes_saved_per_day"))
    rows = wide.select(
        F.explode(F.array(
            F.struct(F.lit("before").alias("phase"), F.col("n_before").alias("executions"),
                     F.col("mean_before").alias("mean_ms"),
                     F.col("minutes_before").alias("daily_minutes")),
            F.struct(F.lit("after").alias("phase"), F.col("n_after").alias("executions"),
                     F.col("mean_after").alias("mean_ms"),
                     F.col("minutes_after").alias("daily_minutes")))).alias("p"),
        "daily_executions", "speedup", "minutes_saved_per_day")
    return (rows.where(F.col("p.executions") > 0)
                .select("p.phase", F.col("p.executions").cast("long").alias("executions"),
                        "p.mean_ms", "daily_executions", "p.daily_minutes",
                        "speedup", "minutes_saved_per_day"))


def parameter_coverage(events: DataFrame, columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash: executions, executions with a parameter and distinct
    parameter texts exactly as sent."""
    events = as_trace(events, columns)
    d = distinct_events(events, "query_hash", "parameter")
    per_value = d.groupBy("query_hash", "parameter").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("query_hash")
                     .agg(F.sum("n").alias("executions"),
                          F.coalesce(F.sum(F.when(F.col("parameter").isNotNull(), F.col("n"))),
                                     F.lit(0)).cast("long").alias("with_parameter"),
                          F.count("parameter").alias("distinct_parameters")))


def approx_parameter_coverage(events: DataFrame, rsd: float = 0.01,
                              columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash: exact executions and a HyperLogLog++ estimate of distinct
    parameter texts.

    One pass over the trace: parameters are hashed at the scan, so their texts are
    never shuffled.
    """
    hashed = F.when(F.col("parameter").isNotNull(), F.xxhash64("parameter")).alias("parameter")
    return (as_trace(events, columns).select("event_id", "query_hash", hashed).distinct()
            .groupBy("query_hash")
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.approx_count_distinct("parameter", rsd).cast("long").alias("approx_distinct_parameters")))


def duration_quantiles(events: DataFrame, accuracy: int = 10000,
                       columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash: executions and approximate p50, p95 and p99 durations.

    percentile_approx returns values that occur in the data, with a rank
    error of at most n / accuracy, and merges its sketches map-side.
    """
    events = as_trace(events, columns)
    d = distinct_events(events, "query_hash", "duration_ms")
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (d.groupBy("query_hash")
             .agg(F.count(F.lit(1)).alias("executions"), q.alias("_q"))
             .select("query_hash", "executions",
                     F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                     F.col("_q")[2].alias("p99_ms")))


def top_queries_by_time(events: DataFrame, n: int, columns: TraceColumns = TRACE) -> DataFrame:
    """The ``n`` queries with most total time, ranked 1..n (ties by hash)."""
    events = as_trace(events, columns)
    totals = (distinct_events(events, "query_hash", "duration_ms")
              .groupBy("query_hash").agg(F.sum("duration_ms").alias("total_ms")))
    keys = [F.col("total_ms").desc(), F.col("query_hash").asc()]
    top = totals.orderBy(*keys).limit(n)
    # The window runs on the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("rank"),
                      "query_hash", "total_ms")


def login_calls(events: DataFrame, database: str = "LoginApp") -> Column:
    """Completed user RPC calls to ``database`` (name compared ignoring case)
    that did not reset their connection."""
    return ((F.col("event_name") == F.lit("rpc_completed"))
            & text_equals("database_name", database, ignore_case=True)
            & (~F.col("is_system"))
            & (F.col("connection_reset_option") == F.lit("None")))


def substitution_check(events: DataFrame, database: str = "LoginApp",
                       columns: TraceColumns = TRACE) -> DataFrame:
    """Per (query_hash, client_app_name) of captured login calls: executions,
    distinct parameters after trimming blanks at both ends, and whether more
    than one value was sent (substitution took effect)."""
    events = as_trace(events, columns)
    kept = events.where(login_calls(events, database))
    d = kept.select("event_id", "query_hash", "client_app_name",
                    F.trim(F.col("parameter")).alias("parameter")).distinct()
    per_value = (d.groupBy("query_hash", "client_app_name", "parameter")
                  .agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("query_hash", "client_app_name")
                     .agg(F.sum("n").alias("executions"),
                          F.count("parameter").alias("distinct_parameters"))
                     .withColumn("substituted", F.col("distinct_parameters") > 1))


def late_arrivals(events: DataFrame, chunk_rows: int = 1 << 20,
                  columns: TraceColumns = TRACE) -> DataFrame:
    """Per event, at its first delivery: whether it arrived late, i.e. after
    an event with a later ts had been delivered, and the gap in microseconds
    between its ts and the latest ts delivered before it.

    ``events`` carries ``arrival_file`` and ``arrival_row`` (see
    ``quarry.sources.tables.with_arrival_order``); files are taken in name
    order. The running maximum of ts along the arrival order is built without
    a single-task window over the rows: rows are cut into chunks of
    ``chunk_rows`` consecutive positions, a prefix maximum over the chunk
    maxima (one row per chunk) gives each chunk what was delivered before it,
    and a window inside each chunk adds the rows before each row.
    """
    events = as_trace(events, columns)
    chunk_key = ["arrival_file", "_chunk"]
    tagged = events.withColumn("_chunk", F.floor(F.col("arrival_row") / F.lit(chunk_rows)))
    earlier_chunks = Window.orderBy(*chunk_key).rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = (tagged.groupBy(*chunk_key).agg(F.max("ts").alias("_chunk_max"))
                    .select(*chunk_key,
                            F.max("_chunk_max").over(earlier_chunks).alias("_before_chunk")))
    earlier_rows = (Window.partitionBy(*chunk_key).orderBy("arrival_row")
                    .rowsBetween(Window.unboundedPreceding, -1))
    delivered = (tagged.join(before_chunk, chunk_key, "left")
                 .select("event_id", "query_hash", "ts",
                         F.greatest(F.col("_before_chunk"),
                                    F.max("ts").over(earlier_rows)).alias("_before")))
    # Copies of an event are identical rows and the running maximum only
    # grows along the arrival order, so the smallest maximum over an event's
    # copies is the one its first delivery saw.
    first = (delivered.groupBy("event_id", "query_hash", "ts")
                      .agg(F.min("_before").alias("delivered_before")))
    # Nothing delivered before (the first event) or no ts: not late.
    late = F.coalesce(F.col("ts") < F.col("delivered_before"), F.lit(False))
    return first.select("event_id", "query_hash", "ts", late.alias("is_late"),
                        F.when(late, F.timestamp_diff("MICROSECOND", F.col("ts"),
                                                      F.col("delivered_before")))
                         .alias("lag_us"))


def late_profile(events: DataFrame, chunk_rows: int = 1 << 20,
                 columns: TraceColumns = TRACE) -> DataFrame:
    """Per query_hash and calendar day of ts: events, late events (see
    late_arrivals), their share and the largest lag in seconds."""
    per_event = late_arrivals(events, chunk_rows, columns)
    return (per_event.groupBy("query_hash", F.to_date("ts").alias("day"))
                     .agg(F.count(F.lit(1)).alias("events"),
                          F.count(F.when(F.col("is_late"), 1)).alias("late_events"),
                          F.max("lag_us").alias("_max_lag_us"))
                     .select("query_hash", "day", "events", "late_events",
                             _mean(F.col("late_events"), F.col("events")).alias("late_share"),
                             (F.col("_max_lag_us") / F.lit(1_000_000)).alias("max_lag_sec")))


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Per database_id and calendar day, the largest number of calls in progress at
    one instant and the first instant with that number.

    A call is in progress from ``ts`` minus its duration up to, not including, ``ts``.

    Every call adds one at its start and takes one away at its end, summed per
    instant. Running sums are taken inside each minute, which has at most 60 million
    distinct instants however many calls there are, and over one row per minute.
    """
    calls = distinct_events(events, "database_id", "ts", "duration_ms").where("duration_ms > 0")
    start = F.expr("ts - INTERVAL '0.001' SECOND * duration_ms")
    # Midnights inside a call change nothing but give each later day a first instant.
    points = F.expr("""
        concat(array(named_struct('at', start, 'step', 1L), named_struct('at', ts, 'step', -1L)),
               transform(filter(sequence(to_date(start), to_date(ts)),
                                d -> cast(d AS timestamp_ntz) > start AND cast(d AS timestamp_ntz) < ts),
                         d -> named_struct('at', cast(d AS timestamp_ntz), 'step', 0L)))""")
    minute = ["database_id", "day", "minute"]
    steps = (calls.withColumn("start", start).select("database_id", F.inline(points))
             .groupBy("database_id", "at").agg(F.sum("step").alias("step"))
             .withColumns({"day": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")}))
    level = F.sum("step").over(
        Window.partitionBy(*minute).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    # The least (negative level, instant) is the highest level at its first instant.
    minutes = (steps.withColumn("level", level).groupBy(*minute)
               .agg(F.sum("step").alias("step"),
                    F.min(F.struct((-F.col("level")).alias("below"), "at")).alias("peak")))
    before = F.coalesce(F.sum("step").over(
        Window.partitionBy("database_id").orderBy("day", "minute")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (minutes.withColumn("before", before).groupBy("database_id", "day")
            .agg(F.min(F.struct((F.col("peak.below") - F.col("before")).alias("below"),
                                F.col("peak.at").alias("at"))).alias("peak"))
            .select("database_id", "day", (-F.col("peak.below")).alias("peak_calls"),
                    F.col("peak.at").alias("peak_at"))
            .where("peak_calls > 0"))
