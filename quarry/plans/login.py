"""Queries over the login application: users (``employee``) and the login
log (``employee_log``) as delivered, or resolved to its current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import str_substring
from quarry.operators import relational as rel
from quarry.operators.lookups import parameter_sweep as sweep
from quarry.operators.lookups import selectivity
from quarry.operators.numbering import number_rows
from quarry.operators.versions import latest_versions
from quarry.sources.tables import read_table

# The current log in DuckDB: per log_id the version with the greatest
# modified_date, NULL lowest.
CURRENT_LOG_SQL = """
SELECT * FROM employee_log
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY modified_date DESC NULLS LAST) = 1
"""


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """The login log with each log_id resolved to its latest version."""
    return latest_versions(read_table(spark, root, "employee_log"))


def login_report(spark: SparkSession, root: str, level: int = 20) -> DataFrame:
    """Logins of every user at one permission level with the user's name,
    sorted by login time (NULL first), then user name descending.

    The user side is filtered before the join; adaptive execution broadcasts
    it when its measured size is small and splits the hot user's partition
    when it is not. log_id, unique in the current log, is a last sort key:
    the order among tied rows is open, and it lets the range partitioning
    split a large group of equal (login, name) rows.
    """
    return logins_at_level(current_log(spark, root), read_table(spark, root, "employee"), level)


def logins_at_level(log: DataFrame, users: DataFrame, level: int) -> DataFrame:
    """The login report over a current log and a user table (see login_report)."""
    at_level = users.where(F.col("permission_level") == level).select("id", "user_name")
    rows = log.select("log_id", "employee_id", "last_login", "notes", "created_date")
    joined = rows.join(at_level, rows["employee_id"] == at_level["id"], "inner")
    return (joined.orderBy(F.col("last_login").asc_nulls_first(), F.col("user_name").desc(),
                           F.col("log_id"))
                  .select("user_name", "last_login", "notes", "created_date"))


LOGIN_REPORT_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL})
SELECT e.user_name, c.last_login, c.notes, c.created_date
FROM cur c JOIN employee e ON e.id = c.employee_id
WHERE e.permission_level = 20
ORDER BY c.last_login ASC NULLS FIRST, e.user_name DESC
"""


def table_scan(spark: SparkSession, root: str, name: str = "employee") -> DataFrame:
    """Every stored row of a named table, all columns with their stored types."""
    return read_table(spark, root, name)


TABLE_SCAN_SQL = "SELECT * FROM employee"


def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """The user dimension with renamed and computed columns."""
    users = read_table(spark, root, "employee")
    return rel.project_alias(users, employee_id="id", name="user_name", level="permission_level",
                             created_day=F.to_date("created_date"))


PROJECT_ALIAS_SQL = """
SELECT id AS employee_id, user_name AS name, permission_level AS level,
       CAST(created_date AS DATE) AS created_day
FROM employee
"""


def point_lookup(spark: SparkSession, root: str, employee_id: int | None = 50) -> DataFrame:
    """Login time and notes of every delivered log row of one user."""
    log = read_table(spark, root, "employee_log")
    return rel.point_lookup(log, "employee_id", employee_id, ["last_login", "notes"])


POINT_LOOKUP_SQL = "SELECT last_login, notes FROM employee_log WHERE employee_id = 50"


def range_filter(spark: SparkSession, root: str, low: int = 0, high: int = 100) -> DataFrame:
    """Users with low < id <= high: the range read of the recorded workload."""
    users = read_table(spark, root, "employee")
    return rel.range_filter(users, "id", low, high).select("id", "user_name")


RANGE_FILTER_SQL = "SELECT id, user_name FROM employee WHERE id > 0 AND id <= 100"


def top_n(spark: SparkSession, root: str, n: int = 100, low: int = 0, high: int = 100) -> DataFrame:
    """Up to n users from an id range, in no order (TOP n)."""
    users = read_table(spark, root, "employee")
    return rel.top_n(rel.range_filter(users, "id", low, high).select("id", "user_name"), n)


TOP_N_SQL = "SELECT id, user_name FROM employee WHERE id > 0 AND id <= 100 LIMIT 100"


def null_predicate(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log rows that carry notes (empty or blank notes are not NULL)."""
    log = read_table(spark, root, "employee_log")
    return rel.null_predicate(log, "notes").select("log_id", "notes")


NULL_PREDICATE_SQL = "SELECT log_id, notes FROM employee_log WHERE notes IS NOT NULL"


def str_substring_job(spark: SparkSession, root: str, start: int = 5,
                      length: int = 20) -> DataFrame:
    """A fixed excerpt of each login note by 1-based character position."""
    log = read_table(spark, root, "employee_log")
    return (rel.null_predicate(log, "notes")
            .select("log_id", str_substring("notes", start, length).alias("excerpt")))


STR_SUBSTRING_SQL = """
SELECT log_id, substring(notes, 5, 20) AS excerpt FROM employee_log WHERE notes IS NOT NULL
"""


def scalar_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log rows whose login equals the latest login in the whole log.

    The latest login is a one-value subquery, computed once by its own job.
    """
    log = read_table(spark, root, "employee_log")
    return (rel.scalar_filter(log, "last_login", log.select(F.max("last_login")))
            .select("log_id", "employee_id", "last_login"))


SCALAR_SUBQUERY_SQL = """
SELECT log_id, employee_id, last_login FROM employee_log
WHERE last_login = (SELECT max(last_login) FROM employee_log)
"""


def cte_chain(spark: SparkSession, root: str) -> DataFrame:
    """Users with no login row at all, as a chain of named results.

    Step one reduces the log to its distinct user ids (a map-side
    aggregation); step two anti-joins the users against them.
    """
    return spark.sql(
        """
        WITH logged_in AS (
            SELECT DISTINCT employee_id FROM {log} WHERE employee_id IS NOT NULL
        ),
        never_logged_in AS (
            SELECT u.id, u.user_name, u.permission_level
            FROM {users} u LEFT ANTI JOIN logged_in l ON u.id = l.employee_id
        )
        SELECT id, user_name, permission_level FROM never_logged_in
        """,
        log=read_table(spark, root, "employee_log"),
        users=read_table(spark, root, "employee"),
    )


CTE_CHAIN_SQL = """
WITH logged_in AS (SELECT DISTINCT employee_id FROM employee_log WHERE employee_id IS NOT NULL)
SELECT id, user_name, permission_level FROM employee
WHERE id NOT IN (SELECT employee_id FROM logged_in)
"""


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log rows joined to their users; NULL and orphan ids drop out."""
    log = read_table(spark, root, "employee_log").select("log_id", "employee_id", "last_login")
    users = read_table(spark, root, "employee").select("id", "user_name", "permission_level")
    return (rel.inner_join(log, users, "employee_id", "id")
            .select("log_id", "employee_id", "last_login", "user_name", "permission_level"))


INNER_JOIN_SQL = """
SELECT l.log_id, l.employee_id, l.last_login, e.user_name, e.permission_level
FROM employee_log l JOIN employee e ON e.id = l.employee_id
"""

def _order_by_keys():
    return [F.col("employee_id").asc_nulls_first(), F.col("last_login").desc_nulls_last(),
            F.col("log_id").asc_nulls_first(), F.col("modified_date").asc_nulls_first()]


def order_by(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log rows sorted by user, latest login first, log id and
    version, NULL lowest, with each row's position, returned in position order."""
    log = read_table(spark, root, "employee_log").select(
        "log_id", "employee_id", "last_login", "modified_date")
    return (rel.order_by(log, _order_by_keys(), position="position")
            .select("position", "log_id", "employee_id", "last_login", "modified_date"))


ORDER_BY_SQL = """
SELECT row_number() OVER (ORDER BY employee_id ASC NULLS FIRST, last_login DESC NULLS LAST,
                                   log_id ASC NULLS FIRST, modified_date ASC NULLS FIRST) AS position,
       log_id, employee_id, last_login, modified_date
FROM employee_log ORDER BY position
"""


def row_number_ordered(spark: SparkSession, root: str) -> DataFrame:
    """All delivered log rows numbered 1..N by load time, log id and version."""
    log = read_table(spark, root, "employee_log").select(
        "log_id", "employee_id", "created_date", "modified_date")
    keys = [F.col("created_date").asc(), F.col("log_id").asc(),
            F.col("modified_date").asc_nulls_first()]
    return number_rows(log, keys, name="rn").select(
        "rn", "log_id", "employee_id", "created_date", "modified_date")


ROW_NUMBER_ORDERED_SQL = """
SELECT row_number() OVER (ORDER BY created_date, log_id, modified_date NULLS FIRST) AS rn,
       log_id, employee_id, created_date, modified_date
FROM employee_log
"""


def selectivity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current login rows per user id and their share of all current rows.

    The per-user counts combine map-side, so the heavy user costs no more
    than any other; the total is a one-value subquery over those counts.
    """
    return selectivity(current_log(spark, root), "employee_id")


SELECTIVITY_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL})
SELECT employee_id, count(*) AS n_rows, count(*) / (SELECT count(*) FROM cur) AS share
FROM cur GROUP BY employee_id
"""


def level_selectivity(spark: SparkSession, root: str) -> DataFrame:
    """Current login rows per permission level through the user join.

    The log is first reduced to one row per user id, so the join sees one row
    per user however skewed the log is.
    """
    per_user = (current_log(spark, root).where(F.col("employee_id").isNotNull())
                .groupBy("employee_id").agg(F.count(F.lit(1)).alias("n")))
    users = read_table(spark, root, "employee").select("id", "permission_level")
    joined = per_user.join(users, per_user["employee_id"] == users["id"], "inner")
    # One row per (level, user) first, so counting users needs no distinct expansion.
    per_level_user = (joined.groupBy("permission_level", "employee_id")
                      .agg(F.sum("n").alias("n")))
    levels = (per_level_user.groupBy("permission_level")
              .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_employees")))
    total = levels.select(F.sum("n_rows")).scalar()
    return levels.select("permission_level", "n_rows", "n_employees",
                         (F.col("n_rows") / total).cast("double").alias("share"))


LEVEL_SELECTIVITY_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
j AS (SELECT e.permission_level, c.employee_id FROM cur c JOIN employee e ON e.id = c.employee_id)
SELECT permission_level, count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees,
       count(*) / (SELECT count(*) FROM j) AS share
FROM j GROUP BY permission_level
"""


def parameter_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The single-user login lookup answered for every id of the parameter
    list in one job: one join of the current log with the distinct ids."""
    return sweep(current_log(spark, root), read_table(spark, root, "param_list"),
                 "employee_id", "id", ["log_id", "last_login", "notes"])


PARAMETER_SWEEP_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
p AS (SELECT DISTINCT id FROM param_list WHERE id IS NOT NULL)
SELECT p.id AS param_id, c.log_id, c.last_login, c.notes
FROM cur c JOIN p ON c.employee_id = p.id
"""


def login_burst_report(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Per user of the current log: logins, active days, the most logins on
    one day and the earliest day with that many, the days above
    ``threshold`` logins, and whether there are any (``is_burst``).

    Rows without a user or a login time are left out; orphan users keep a
    NULL name. Logins are first counted per (user, day) with a map-side
    partial count, so a user holding a large share of the log is spread over
    its days; the per-user step then sees at most one row per day.
    """
    return login_bursts(current_log(spark, root), read_table(spark, root, "employee"), threshold)


def login_bursts(log: DataFrame, users: DataFrame, threshold: int) -> DataFrame:
    """The burst report over a current log and a user table (see login_burst_report)."""
    daily = (log.where(F.col("employee_id").isNotNull() & F.col("last_login").isNotNull())
                .groupBy("employee_id", F.to_date("last_login").alias("login_day"))
                .agg(F.count(F.lit(1)).alias("logins")))
    # Orders days by logins, then earlier day first, as one long, so the
    # busiest day is a max_by that hash aggregation can run. Days since 1970
    # of years 1..9999 span fewer than 2^23 values, so counts never overlap.
    rank = F.col("logins") * F.lit(1 << 23) - F.unix_date("login_day")
    per_user = (daily.groupBy("employee_id")
                     .agg(F.sum("logins").alias("logins"),
                          F.count(F.lit(1)).alias("active_days"),
                          F.max("logins").alias("max_daily_logins"),
                          F.max_by("login_day", rank).alias("busiest_day"),
                          F.count(F.when(F.col("logins") > threshold, 1)).alias("burst_days")))
    names = users.select(F.col("id").alias("employee_id"), "user_name")
    return (per_user.join(names, "employee_id", "left")
                    .select("employee_id", "user_name", "logins", "active_days",
                            "max_daily_logins", "busiest_day", "burst_days",
                            (F.col("burst_days") > 0).alias("is_burst")))


LOGIN_BURST_REPORT_SQL = f"""
WITH daily AS (
  SELECT employee_id, CAST(last_login AS DATE) AS login_day, count(*) AS logins
  FROM ({CURRENT_LOG_SQL}) c
  WHERE employee_id IS NOT NULL AND last_login IS NOT NULL
  GROUP BY 1, 2
), per_user AS (
  SELECT employee_id, sum(logins) AS logins, count(*) AS active_days,
         max(logins) AS max_daily_logins,
         arg_max(login_day, (logins, -(login_day - DATE '1970-01-01'))) AS busiest_day,
         count(*) FILTER (WHERE logins > 10) AS burst_days
  FROM daily GROUP BY 1
)
SELECT p.employee_id, e.user_name, CAST(p.logins AS BIGINT) AS logins, p.active_days,
       p.max_daily_logins, p.busiest_day, p.burst_days, p.burst_days > 0 AS is_burst
FROM per_user p LEFT JOIN employee e ON e.id = p.employee_id
"""



def dormant_users(spark: SparkSession, root: str, days: int = 365) -> DataFrame:
    """Users idle for more than ``days`` days before the end of the current
    log (its latest login), or with no login at all: id, name, permission
    level, their latest login (NULL if none) and the days idle (NULL if none).

    The log is reduced to each user's latest login with a map-side partial
    max, so a heavy user's rows collapse before the shuffle; the end of the
    log is the maximum over those rows, a scalar subquery.
    """
    return idle_users(current_log(spark, root), read_table(spark, root, "employee"), days)


def idle_users(log: DataFrame, users: DataFrame, days: int) -> DataFrame:
    """Users of ``users`` idle for more than ``days`` days in ``log`` (see dormant_users)."""
    per_user = log.groupBy("employee_id").agg(F.max("last_login").alias("last_login"))
    log_end = per_user.select(F.max("last_login")).scalar()
    seen = per_user.where(F.col("employee_id").isNotNull())
    joined = users.join(seen, users["id"] == seen["employee_id"], "left")
    idle = F.datediff(log_end, F.col("last_login"))
    return (joined.where(F.col("last_login").isNull() | (idle > days))
                  .select("id", "user_name", "permission_level", "last_login",
                          idle.alias("days_idle")))


DORMANT_USERS_SQL = f"""
WITH cur AS ({CURRENT_LOG_SQL}),
per_user AS (SELECT employee_id, max(last_login) AS last_login FROM cur
             WHERE employee_id IS NOT NULL GROUP BY 1),
log_end AS (SELECT max(last_login) AS t FROM cur)
SELECT e.id, e.user_name, e.permission_level, p.last_login,
       CAST(datediff('day', p.last_login, (SELECT t FROM log_end)) AS INTEGER) AS days_idle
FROM employee e LEFT JOIN per_user p ON p.employee_id = e.id
WHERE p.last_login IS NULL OR datediff('day', p.last_login, (SELECT t FROM log_end)) > 365
"""
