"""Jobs over the completed-call trace (``rpc_events``): query-store style
statistics, daily series, before/after impact, parameter coverage, duration
quantiles, top queries, an existence test and a rounding cast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import cast_decimal
from quarry.operators import change_points as changes
from quarry.operators import overlaps, sensitivity, workload
from quarry.operators.relational import exists, text_equals
from quarry.operators.replay import proportional_draws
from quarry.sources.tables import read_table, with_arrival_order

# When the lookup's index was added in the recorded workload.
CHANGE_TIME = dt.datetime(2026, 11, 16, 0, 0, 0)

_DISTINCT_EVENTS_SQL = "(SELECT DISTINCT * FROM rpc_events)"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rpc_events")


def query_log_stats(spark: SparkSession, root: str) -> DataFrame:
    """Executions and total, mean and maximum duration per query."""
    return workload.query_stats(_events(spark, root))


QUERY_LOG_STATS_SQL = f"""
SELECT query_hash, count(*) AS executions, sum(duration_ms) AS total_ms,
       CAST(sum(duration_ms) AS DOUBLE) / count(*) AS mean_ms, max(duration_ms) AS max_ms
FROM {_DISTINCT_EVENTS_SQL} GROUP BY query_hash
"""


def daily_query_time(spark: SparkSession, root: str) -> DataFrame:
    """Executions, total and mean duration per query and calendar day."""
    return workload.daily_query_time(_events(spark, root)).select(
        "query_hash", "day", "executions", "total_ms", "mean_ms")


DAILY_QUERY_TIME_SQL = f"""
SELECT query_hash, CAST(ts AS DATE) AS day, count(*) AS executions, sum(duration_ms) AS total_ms,
       CAST(sum(duration_ms) AS DOUBLE) / count(*) AS mean_ms
FROM {_DISTINCT_EVENTS_SQL} GROUP BY query_hash, CAST(ts AS DATE)
"""


def query_regressions(spark: SparkSession, root: str,
                      change_time: dt.datetime = CHANGE_TIME) -> DataFrame:
    """Every traced query's time before and after the change, the worst slowdowns first."""
    return workload.query_regressions(_events(spark, root), change_time)


QUERY_REGRESSIONS_SQL = f"""
WITH phases AS (
  SELECT query_hash, count(*) FILTER (early) AS executions_before,
         count(*) FILTER (NOT early) AS executions_after,
         CAST(sum(duration_ms) FILTER (early) AS DOUBLE) / count(*) FILTER (early) AS mean_ms_before,
         CAST(sum(duration_ms) FILTER (NOT early) AS DOUBLE) / count(*) FILTER (NOT early) AS mean_ms_after
  FROM (SELECT *, ts < TIMESTAMP '2026-11-16 00:00:00' AS early FROM {_DISTINCT_EVENTS_SQL})
  GROUP BY query_hash)
SELECT *, mean_ms_after / nullif(mean_ms_before, 0) AS slowdown,
       (mean_ms_after - mean_ms_before) * executions_after / 60000 AS extra_minutes
FROM phases
"""


def workload_impact(spark: SparkSession, root: str, query_hash: str | None = None,
                    change_time: dt.datetime = CHANGE_TIME) -> DataFrame:
    """The busiest query's time before and after the change: mean duration,
    daily minutes, speed-up and minutes saved per day."""
    return workload.workload_impact(_events(spark, root), change_time, query_hash)


WORKLOAD_IMPACT_SQL = f"""
WITH d AS {_DISTINCT_EVENTS_SQL},
top AS (SELECT query_hash FROM d GROUP BY query_hash ORDER BY count(*) DESC, query_hash LIMIT 1),
e AS (SELECT * FROM d WHERE query_hash IN (SELECT query_hash FROM top)),
rate AS (SELECT CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(ts AS DATE)) AS daily FROM e),
ph AS (SELECT CASE WHEN ts < TIMESTAMP '2026-11-16 00:00:00' THEN 'before' ELSE 'after' END AS phase,
              count(*) AS executions, CAST(sum(duration_ms) AS DOUBLE) / count(*) AS mean_ms
       FROM e GROUP BY 1),
b AS (SELECT mean_ms FROM ph WHERE phase = 'before'),
a AS (SELECT mean_ms FROM ph WHERE phase = 'after')
SELECT ph.phase, ph.executions, ph.mean_ms, rate.daily AS daily_executions,
       ph.mean_ms * rate.daily / 60000 AS daily_minutes,
       (SELECT mean_ms FROM b) / (SELECT mean_ms FROM a) AS speedup,
       ((SELECT mean_ms FROM b) - (SELECT mean_ms FROM a)) * rate.daily / 60000 AS minutes_saved_per_day
FROM ph, rate
"""


def parameter_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Executions, executions with a parameter and distinct parameter texts per query."""
    return workload.parameter_coverage(_events(spark, root)).select(
        "query_hash", "executions", "with_parameter", "distinct_parameters")


PARAMETER_COVERAGE_SQL = f"""
SELECT query_hash, count(*) AS executions, count(parameter) AS with_parameter,
       count(DISTINCT parameter) AS distinct_parameters
FROM {_DISTINCT_EVENTS_SQL} GROUP BY query_hash
"""


def approx_parameter_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Exact executions and estimated distinct parameter texts per query."""
    return workload.approx_parameter_coverage(_events(spark, root))


def query_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile duration per query."""
    return workload.duration_quantiles(_events(spark, root))


def top_n_ordered(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n queries with the most total time, ranked."""
    return workload.top_queries_by_time(_events(spark, root), n)


TOP_N_ORDERED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(duration_ms) DESC, query_hash) AS INTEGER) AS rank,
       query_hash, sum(duration_ms) AS total_ms
FROM {_DISTINCT_EVENTS_SQL} GROUP BY query_hash
ORDER BY total_ms DESC, query_hash LIMIT 20
"""


def exists_subquery(spark: SparkSession, root: str) -> DataFrame:
    """One row: whether any system RPC call to the login database is in the trace."""
    events = _events(spark, root)
    system_login_calls = events.where(
        (F.col("event_name") == F.lit("rpc_completed"))
        & text_equals("database_name", "LoginApp", ignore_case=True)
        & F.col("is_system"))
    return spark.range(1).select(exists(system_login_calls).alias("found"))


EXISTS_SUBQUERY_SQL = """
SELECT EXISTS (SELECT 1 FROM rpc_events WHERE event_name = 'rpc_completed'
               AND lower(database_name) = 'loginapp' AND is_system) AS found
"""


def cast_decimal_job(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered event's duration times 1.1 as a double, converted to a
    two-place decimal rounded half away from zero."""
    events = _events(spark, root)
    adjusted = cast_decimal(F.col("duration_ms").cast("double") * F.lit(1.1), 18, 2)
    return events.select("event_id", adjusted.alias("adjusted"))


# The double is rounded from its shortest decimal text, as Spark's cast does;
# a value within a hair of a half cent may round either way.
CAST_DECIMAL_SQL = """
SELECT event_id, CAST(CAST(CAST(duration_ms AS DOUBLE) * 1.1 AS VARCHAR) AS DECIMAL(18,2)) AS adjusted
FROM rpc_events
"""


def substitution_check(spark: SparkSession, root: str) -> DataFrame:
    """Per query and client of captured login calls: whether substitution
    varied the parameter values sent."""
    return workload.substitution_check(_events(spark, root)).select(
        "query_hash", "client_app_name", "executions", "distinct_parameters", "substituted")


SUBSTITUTION_CHECK_SQL = """
WITH d AS (SELECT DISTINCT event_id, query_hash, client_app_name, trim(parameter, ' ') AS parameter
           FROM rpc_events
           WHERE event_name = 'rpc_completed' AND lower(database_name) = 'loginapp'
             AND NOT is_system AND connection_reset_option = 'None')
SELECT query_hash, client_app_name, count(*) AS executions,
       count(DISTINCT parameter) AS distinct_parameters, count(DISTINCT parameter) > 1 AS substituted
FROM d GROUP BY query_hash, client_app_name
"""


def redelivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """At-least-once delivery per query: rows delivered, distinct events,
    events delivered more than once and the extra copies."""
    events = _events(spark, root)
    per_event = (events.groupBy("query_hash", "event_id")
                 .agg(F.count(F.lit(1)).alias("copies")))
    return (per_event.groupBy("query_hash")
            .agg(F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("copies") > 1).alias("redelivered_events"))
            .withColumn("extra_copies", F.col("delivered") - F.col("events")))


REDELIVERY_PROFILE_SQL = """
SELECT query_hash, sum(copies) AS delivered, count(*) AS events,
       count(*) FILTER (WHERE copies > 1) AS redelivered_events, sum(copies) - count(*) AS extra_copies
FROM (SELECT query_hash, event_id, count(*) AS copies FROM rpc_events GROUP BY query_hash, event_id)
GROUP BY query_hash
"""

# Duration the client reports when a call is cut off by its timeout.
TIMEOUT_MS = "30000.00"


def timeout_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per query: executions, calls that ran into the timeout and their share."""
    d = workload.distinct_events(_events(spark, root), "query_hash", "duration_ms")
    timed_out = F.col("duration_ms") >= F.lit(TIMEOUT_MS).cast("decimal(18,2)")
    return (d.groupBy("query_hash")
            .agg(F.count(F.lit(1)).alias("executions"), F.count_if(timed_out).alias("timeouts"))
            .withColumn("timeout_share", (F.col("timeouts") / F.col("executions")).cast("double")))


TIMEOUT_PROFILE_SQL = f"""
SELECT query_hash, count(*) AS executions, count(*) FILTER (WHERE duration_ms >= 30000.00) AS timeouts,
       (count(*) FILTER (WHERE duration_ms >= 30000.00)) / count(*) AS timeout_share
FROM {_DISTINCT_EVENTS_SQL} GROUP BY query_hash
"""


def lookup_parameter_ids(events: DataFrame) -> Column:
    """The user id a lookup call sent: blanks at both ends and a leading
    '@EmployeeId=' removed, then read as an integer (NULL when it is not one)."""
    text = F.regexp_replace(F.trim(F.col("parameter")), r"^@EmployeeId=", "")
    return text.try_cast("long")


def lookup_replay(spark: SparkSession, root: str, query_hash: str | None = None) -> DataFrame:
    """Replay the recorded lookup workload against the current log: for every
    user id the lookup (the busiest query unless ``query_hash`` is given) was
    called with, the number of calls in the trace and the rows one lookup
    returns. Both sides are reduced to one row per id before they meet."""
    from quarry.plans.login import current_log

    events = workload.of_query(_events(spark, root), query_hash)
    d = workload.distinct_events(events, "query_hash", "parameter")
    calls = (d.select(lookup_parameter_ids(d).alias("employee_id"))
             .where(F.col("employee_id").isNotNull())
             .groupBy("employee_id").agg(F.count(F.lit(1)).alias("calls")))
    rows = (current_log(spark, root).where(F.col("employee_id").isNotNull())
            .groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows_returned")))
    return (calls.join(rows, "employee_id", "left")
            .select("employee_id", "calls",
                    F.coalesce(F.col("rows_returned"), F.lit(0)).cast("long").alias("rows_returned")))


LOOKUP_REPLAY_SQL = f"""
WITH d AS {_DISTINCT_EVENTS_SQL},
top AS (SELECT query_hash FROM d GROUP BY query_hash ORDER BY count(*) DESC, query_hash LIMIT 1),
calls AS (
  SELECT TRY_CAST(regexp_replace(trim(parameter, ' '), '^@EmployeeId=', '') AS BIGINT) AS employee_id,
         count(*) AS calls
  FROM d WHERE query_hash IN (SELECT query_hash FROM top) GROUP BY 1),
cur AS (SELECT * FROM employee_log
        QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY modified_date DESC NULLS LAST) = 1),
rows AS (SELECT employee_id, count(*) AS rows_returned FROM cur
         WHERE employee_id IS NOT NULL GROUP BY employee_id)
SELECT c.employee_id, c.calls, coalesce(r.rows_returned, 0) AS rows_returned
FROM calls c LEFT JOIN rows r ON r.employee_id = c.employee_id
WHERE c.employee_id IS NOT NULL
"""


def late_event_profile(spark: SparkSession, root: str, chunk_rows: int = 1 << 20) -> DataFrame:
    """Per query and calendar day: events (each once, at its first delivery),
    events that arrived after an event with a later timestamp had been
    delivered, their share and the largest lag in seconds. Arrival order is
    the order of rows in the trace's files."""
    return workload.late_profile(with_arrival_order(_events(spark, root)), chunk_rows)


def peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """The most calls in progress at one instant, per database and day."""
    return workload.peak_concurrency(_events(spark, root))


PEAK_CONCURRENCY_SQL = """
WITH calls AS (
  SELECT database_id, ts - to_microseconds(CAST(duration_ms * 1000 AS BIGINT)) AS started, ts AS ended
  FROM (SELECT DISTINCT event_id, database_id, ts, duration_ms FROM rpc_events) WHERE duration_ms > 0),
instants AS (
  SELECT DISTINCT database_id, started AS moment FROM calls
  UNION
  SELECT database_id, unnest(generate_series(date_trunc('day', started) + INTERVAL 1 DAY,
                                             ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM calls),
levels AS (
  SELECT i.database_id, i.moment, count(*) AS n FROM instants i JOIN calls c
  ON c.database_id = i.database_id AND c.started <= i.moment AND c.ended > i.moment GROUP BY ALL)
SELECT database_id, CAST(moment AS DATE) AS day, max(n) AS peak_calls, arg_min(moment, (-n, moment)) AS peak_at
FROM levels GROUP BY database_id, CAST(moment AS DATE)
"""


def change_points(spark: SparkSession, root: str) -> DataFrame:
    """When each traced query became slower or faster, with its calls on both sides."""
    return changes.change_points(_events(spark, root))


def overlapping_queries(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of queries that ran at the same time, and for how long."""
    return overlaps.overlapping_queries(_events(spark, root))


OVERLAPPING_QUERIES_SQL = """
WITH calls AS (
  SELECT query_hash AS q, epoch_us(ts) - CAST(duration_ms * 1000 AS BIGINT) AS s, epoch_us(ts) AS e
  FROM (SELECT DISTINCT event_id, query_hash, ts, duration_ms FROM rpc_events) WHERE duration_ms > 0),
steps AS (
  SELECT q, moment, sum(step) AS step FROM (
    SELECT q, s AS moment, 1 AS step FROM calls UNION ALL SELECT q, e, -1 FROM calls) GROUP BY q, moment),
levels AS (
  SELECT q, moment AS s, lead(moment) OVER w AS e, sum(step) OVER w AS n FROM steps
  WINDOW w AS (PARTITION BY q ORDER BY moment)),
running AS (SELECT q, sum(e - s) AS total FROM levels WHERE n > 0 GROUP BY q),
times AS (
  SELECT a.q AS query_a, b.q AS query_b, sum(least(a.e, b.e) - greatest(a.s, b.s)) AS us
  FROM levels a JOIN levels b ON a.q < b.q AND a.s < b.e AND b.s < a.e WHERE a.n > 0 AND b.n > 0 GROUP BY ALL
  UNION ALL
  SELECT q, q, sum(e - s) FROM levels WHERE n > 1 GROUP BY q)
SELECT query_a, query_b, CAST(us / 1000 AS DECIMAL(28, 3)) AS together_ms,
       us / a.total AS share_a, us / b.total AS share_b
FROM times JOIN running a ON a.q = query_a JOIN running b ON b.q = query_b
"""


def replay_sample(spark: SparkSession, root: str, n: int = 2500, seed: int = 7) -> DataFrame:
    """``n`` user ids for a stress test of the login lookup, in the proportions of real calls."""
    calls = workload.distinct_events(workload.of_query(_events(spark, root), None), "parameter")
    digits = F.regexp_extract(F.trim("parameter"), r"^(?:@EmployeeId=)?([0-9]{1,18})\z", 1)
    counts = (calls.select(F.nullif(digits, F.lit("")).cast("long").alias("employee_id"))
              .where("employee_id is not null").groupBy("employee_id").agg(F.count("*").alias("calls")))
    return proportional_draws(counts, "employee_id", n, seed)


def parameter_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How far each query's duration depends on the parameter value sent, and so which
    queries a benchmark with one fixed value misjudges."""
    return sensitivity.parameter_sensitivity(_events(spark, root))


PARAMETER_SENSITIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, query_hash, trim(parameter, ' ') AS p, duration_ms AS d
           FROM rpc_events WHERE parameter IS NOT NULL),
ranks AS (
  SELECT query_hash, p, rank() OVER (PARTITION BY query_hash ORDER BY d)
                        + (count(*) OVER (PARTITION BY query_hash, d) - 1) / 2 AS r FROM e),
means AS (
  SELECT *, avg(r) OVER (PARTITION BY query_hash) AS of_all, avg(r) OVER (PARTITION BY query_hash, p) AS of_value
  FROM ranks),
sums AS (
  SELECT query_hash, count(*) AS n, count(DISTINCT p) AS k, sum((r - of_all) ** 2) AS t, sum((r - of_value) ** 2) AS w
  FROM means GROUP BY query_hash)
SELECT query_hash, n AS executions, k AS distinct_parameters,
       CASE WHEN n > k AND t > 0 THEN 1 - (w / (n - k)) / (t / (n - 1)) END AS explained
FROM sums
"""
