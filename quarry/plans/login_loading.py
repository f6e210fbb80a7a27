"""Loading the login data: surrogate keys, defaults, constraint checks,
checked loads, the current-log merge, catalog writes and the narrow copy of
the log laid out by user."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import schemas
from quarry.operators import constraints as cons
from quarry.operators.copy_upkeep import NarrowCopy, daily_changes, is_changed, is_new
from quarry.operators.deliveries import load_deliveries
from quarry.operators.layout import (bucket_count, bucket_id, lookup, same_multiset, write_covering_copy,
                                     write_with_filter)
from quarry.operators.versions import latest_versions, merge_versions, version_history
from quarry.plans.login import CURRENT_LOG_SQL, current_log
from quarry.session import RunSpace, input_bytes
from quarry.sources import catalog
from quarry.sources.tables import read_table, table_path

# Load clock used when a job is run without one, so reruns are repeatable.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def identity_assign(spark: SparkSession, root: str, existing_max: int = 0) -> DataFrame:
    """Delivered log rows with consecutive surrogate keys after ``existing_max``,
    in log_id then version order (NULL version first)."""
    log = read_table(spark, root, "employee_log")
    order = [F.col("log_id").asc(), F.col("modified_date").asc_nulls_first()]
    return cons.identity_assign(log, order, existing_max, name="surrogate_id")


IDENTITY_ASSIGN_SQL = """
SELECT row_number() OVER (ORDER BY log_id, modified_date NULLS FIRST) AS surrogate_id, *
FROM employee_log
"""


def default_fill(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A load supplying log_id, employee_id, last_login and notes, with the
    omitted created_date set to the load clock and modified_date NULL."""
    supplied = read_table(spark, root, "employee_log").select(
        "log_id", "employee_id", "last_login", "notes")
    defaults = {"created_date": F.lit(as_of).cast("timestamp_ntz")}
    return cons.default_fill(supplied, schemas.EMPLOYEE_LOG, defaults)


DEFAULT_FILL_SQL = """
SELECT log_id, employee_id, last_login, notes,
       TIMESTAMP '2027-01-01 00:00:00' AS created_date, CAST(NULL AS TIMESTAMP) AS modified_date
FROM employee_log
"""

LOG_REQUIRED = ["log_id", "employee_id", "created_date"]


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Delivered log rows with NULLs in required columns, per (log_id, column)."""
    log = read_table(spark, root, "employee_log")
    return cons.not_null_violations(log, "log_id", LOG_REQUIRED).select(
        "log_id", "column_name", "n_rows")


NOT_NULL_CHECK_SQL = """
SELECT log_id, column_name, count(*) AS n_rows FROM (
  SELECT log_id, 'log_id' AS column_name FROM employee_log WHERE log_id IS NULL
  UNION ALL SELECT log_id, 'employee_id' FROM employee_log WHERE employee_id IS NULL
  UNION ALL SELECT log_id, 'created_date' FROM employee_log WHERE created_date IS NULL)
GROUP BY log_id, column_name
"""


def foreign_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL user ids of the delivered log that match no user."""
    log = read_table(spark, root, "employee_log")
    users = read_table(spark, root, "employee")
    return cons.orphan_keys(log, "employee_id", users, "id").select("employee_id", "n_rows")


FOREIGN_KEY_CHECK_SQL = """
SELECT employee_id, count(*) AS n_rows FROM employee_log
WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employee)
GROUP BY employee_id
"""


def log_violations(batch: DataFrame, users: DataFrame,
                   stored: DataFrame | None = None) -> DataFrame:
    """(log_id, rule, n_rows) for every constraint a delivered batch breaks.

    Rules: null_employee_id, orphan_employee_id (non-NULL, matching no user),
    duplicate_log_id (the log_id is on more than one row) and, if ``stored``
    is given, stored_log_id (a row there has the log_id). One pass over the
    batch: rows meet the users once and are counted once per log_id.
    """
    known = users.select(F.col("id").alias("employee_id"), F.lit(True).alias("known")).distinct()
    is_null = F.col("employee_id").isNull()
    counts = (batch.select("log_id", "employee_id").join(known, "employee_id", "left")
              .groupBy("log_id").agg(
                  F.count(F.lit(1)).alias("n_all"), F.count_if(is_null).alias("n_null"),
                  F.count_if(~is_null & F.col("known").isNull()).alias("n_orphan")))
    rules = [("null_employee_id", "n_null", F.col("n_null") > 0),
             ("orphan_employee_id", "n_orphan", F.col("n_orphan") > 0),
             ("duplicate_log_id", "n_all", F.col("n_all") > 1)]
    if stored is not None:
        counts = counts.join(stored.select("log_id", F.lit(True).alias("stored")).distinct(), "log_id", "left")
        rules.append(("stored_log_id", "n_all", F.col("stored")))
    broken = F.array_compact(F.array(*(
        F.when(is_broken, F.struct(F.lit(rule).alias("rule"), F.col(n).alias("n_rows")))
        for rule, n, is_broken in rules)))
    return counts.select("log_id", F.inline(broken))


def checked_log_load(batch: DataFrame, users: DataFrame, space: RunSpace, table: str) -> DataFrame:
    """Check a batch and append it to ``table`` only if it breaks no rule.

    All checks run first and their result is written once; the load decision
    reads that table, so the rows checked are the rows written. Ids that the
    table holds already break the rule stored_log_id. Assumes one writer per
    table. Returns the violations; every load writes its own table of them.
    """
    violations_table = space.table(f"{table}_violations_{uuid.uuid4().hex[:12]}")
    stored = batch.sparkSession.table(space.table(table))
    log_violations(batch, users, stored).write.format("parquet").saveAsTable(violations_table)
    violations = batch.sparkSession.table(violations_table)
    if violations.isEmpty():
        columns = batch.sparkSession.table(space.table(table)).columns
        catalog.insert_select(batch.select(*columns), space.table(table))
    return violations


def login_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate the delivered log against the log table's constraints; load
    it only if every row passes. Returns each violation."""
    space = RunSpace(spark, "login_log_load")
    catalog.create_table(spark, space.table("employee_log"), schemas.EMPLOYEE_LOG,
                         not_null=["log_id", "employee_id"])
    batch = read_table(spark, root, "employee_log")
    users = read_table(spark, root, "employee")
    return checked_log_load(batch, users, space, "employee_log")


LOGIN_LOG_LOAD_SQL = """
SELECT log_id, rule, n_rows FROM (
  SELECT log_id, 'null_employee_id' AS rule, count(*) AS n_rows FROM employee_log
  WHERE employee_id IS NULL GROUP BY log_id
  UNION ALL
  SELECT log_id, 'orphan_employee_id', count(*) FROM employee_log
  WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT id FROM employee) GROUP BY log_id
  UNION ALL
  SELECT log_id, 'duplicate_log_id', count(*) FROM employee_log GROUP BY log_id HAVING count(*) > 1)
"""


def login_delivery_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the waiting deliveries of login rows into a log that already holds the
    delivered log, each whole or not at all. Reports every delivery."""
    space = RunSpace(spark, "login_delivery_load")
    table = space.table("employee_log")
    catalog.select_into(read_table(spark, root, "employee_log"), table)
    return load_deliveries(read_table(spark, root, "log_deliveries"),
                           read_table(spark, root, "employee"), table, space.path("checked"))


# Table property with the number of buckets that the current log is stored in.
BUCKETS_PROPERTY = "quarry.buckets"


def upsert_current_log(batch: DataFrame, table: str, buckets: int = 16) -> DataFrame:
    """Merge a batch of log versions into the current log table ``table``.

    The table is stored in buckets of log_id, ``buckets`` of them if this call makes it,
    and only those that the batch touches are written anew. Each bucket points to its new
    files once all of them are written. A merge that stops on the way leaves whole
    buckets, old or new; merging is idempotent, so a rerun gives the same table. Outdated
    files stay in the table's database until that is dropped, for readers that started
    before.
    """
    spark = batch.sparkSession
    database, name = table.replace("`", "").split(".")
    if catalog.table_exists(spark, table):
        buckets = int(catalog.table_properties(spark, table)[BUCKETS_PROPERTY])
    else:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.EMPLOYEE_LOG)
        spark.sql(f"CREATE TABLE {table} ({columns}, bucket INT) USING parquet PARTITIONED BY (bucket) "
                  f"TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
    shaped = batch.select(*schemas.EMPLOYEE_LOG.names, bucket_id("log_id", buckets).alias("bucket"))
    touched = [r[0] for r in shaped.select("bucket").distinct().collect()]
    stored = spark.table(table).where(F.col("bucket").isin(touched))
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{name}_{uuid.uuid4().hex[:12]}"
    merge_versions(stored, shaped).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    for bucket in touched:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (bucket = {bucket})")
        spark.sql(f"ALTER TABLE {table} PARTITION (bucket = {bucket}) SET LOCATION '{folder}/bucket={bucket}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).drop("bucket")


def login_log_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered inserts and updates into a current log table with
    one row per log_id; the merge is run twice to show that a rerun changes
    nothing."""
    space = RunSpace(spark, "login_log_upsert")
    table = space.table("employee_log_current")
    batch = read_table(spark, root, "employee_log")
    upsert_current_log(batch, table)
    return upsert_current_log(batch, table)


LOGIN_LOG_UPSERT_SQL = CURRENT_LOG_SQL


def select_into(spark: SparkSession, root: str) -> DataFrame:
    """A new table created from the delivered log rows that carry notes."""
    space = RunSpace(spark, "select_into")
    query = read_table(spark, root, "employee_log").where(F.col("notes").isNotNull())
    return catalog.select_into(query, space.table("employee_log_notes"))


SELECT_INTO_SQL = "SELECT * FROM employee_log WHERE notes IS NOT NULL"


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the users into a table twice, dropping it first each time."""
    space = RunSpace(spark, "replace_table")
    users = read_table(spark, root, "employee")
    catalog.replace_table(users, space.table("employee"))
    return catalog.replace_table(users, space.table("employee"))


REPLACE_TABLE_SQL = "SELECT * FROM employee"


def reset_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Reset the login database (drop with its tables, create, make current,
    load users and log) twice, and report the row count of each table."""
    space = RunSpace(spark, "reset_dataset")
    database = f"{space.database}_login"
    location = space.path("login_db")
    tables = {"employee": read_table(spark, root, "employee"),
              "employee_log": read_table(spark, root, "employee_log")}
    previous = spark.catalog.currentDatabase()
    try:
        reset = catalog.reset_database(spark, database, location, tables)
        spark.table(f"`{database}`.`employee`").write.format("parquet").saveAsTable(
            f"`{database}`.`not_reloaded`")
        reset = catalog.reset_database(spark, database, location, tables)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return reset


RESET_DATASET_SQL = """
SELECT 'employee' AS table_name, count(*) AS n_rows FROM employee
UNION ALL SELECT 'employee_log', count(*) FROM employee_log
"""

COPY_COLUMNS = ["employee_id", "log_id", "last_login", "notes"]


def _copy_buckets(spark: SparkSession, root: str) -> int:
    return bucket_count(input_bytes(spark, [table_path(root, "employee_log")]))


def covering_copy(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """A narrow copy of the current log stored by user id, read back. The log's
    size sets the number of buckets unless it is given."""
    space = RunSpace(spark, "covering_copy")
    buckets = buckets or _copy_buckets(spark, root)
    return write_covering_copy(current_log(spark, root), space.table("employee_log_by_user"),
                               "employee_id", COPY_COLUMNS[1:], buckets=buckets, tiebreak="log_id")


COVERING_COPY_SQL = f"SELECT employee_id, log_id, last_login, notes FROM ({CURRENT_LOG_SQL})"


def _stored_size(table: DataFrame, layout: str, stored_bytes: int) -> DataFrame:
    """One row with the rows, value bytes and file bytes of a written log layout."""
    widths = [F.when(F.col(f.name).isNotNull(),
                     F.octet_length(f.name) if f.name == "notes" else F.lit(8)) for f in table.schema]
    row_bytes = sum((F.coalesce(w, F.lit(0)) for w in widths), F.lit(0).cast("long"))
    return table.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.coalesce(F.sum(row_bytes), F.lit(0)).alias("data_bytes")).select(
        F.lit(layout).alias("layout"), "n_rows", "data_bytes",
        F.lit(stored_bytes).cast("long").alias("stored_bytes"))


def covering_copy_size(spark: SparkSession, root: str) -> DataFrame:
    """Write the current log and its narrow copy by user, and report the size of both.

    The copy is made from the written log, so versions are resolved once.
    """
    space = RunSpace(spark, "covering_copy_size")
    base_path = space.path("employee_log_current")
    current_log(spark, root).write.parquet(base_path)
    base = spark.read.schema(schemas.EMPLOYEE_LOG).parquet(base_path)
    copy = write_covering_copy(base, space.table("employee_log_by_user"), "employee_id",
                               COPY_COLUMNS[1:], _copy_buckets(spark, root), tiebreak="log_id")
    sizes = _stored_size(base, "base", input_bytes(spark, [base_path])).unionByName(
        _stored_size(copy, "copy", input_bytes(spark, [space.table_path("employee_log_by_user")])))
    # A window over two rows.
    base_bytes = F.max(F.when(F.col("layout") == "base", F.col("data_bytes"))).over(Window.partitionBy())
    share = F.col("data_bytes") / F.nullif(base_bytes, F.lit(0))
    return sizes.select("layout", "n_rows", "data_bytes", share.alias("share_of_base"), "stored_bytes")


COVERING_COPY_SIZE_SQL = f"""
WITH current_log AS ({CURRENT_LOG_SQL}),
narrow AS (
  SELECT count(*) AS n_rows, 8 * (count(employee_id) + count(log_id) + count(last_login))
         + coalesce(sum(strlen(notes)), 0) AS data_bytes FROM current_log),
base AS (
  SELECT n_rows, data_bytes + 8 * (SELECT count(created_date) + count(modified_date) FROM current_log)
         AS data_bytes FROM narrow)
SELECT 'base' AS layout, n_rows, CAST(data_bytes AS BIGINT) AS data_bytes, 1.0::DOUBLE AS share_of_base
FROM base
UNION ALL
SELECT 'copy', n_rows, CAST(data_bytes AS BIGINT), data_bytes / (SELECT data_bytes FROM base) FROM narrow
"""


class AccessPathMismatch(RuntimeError):
    """The lookup on the narrow copy differs from the lookup on the base log."""


def lookup_index_compare(spark: SparkSession, root: str, employee_id: int | None = 50,
                         buckets: int | None = None) -> DataFrame:
    """Answer the single-user lookup from the current log and from its narrow
    copy by user; fail if the two differ as multisets."""
    buckets = buckets or _copy_buckets(spark, root)
    space = RunSpace(spark, "lookup_index_compare")
    table = space.table("employee_log_by_user")
    current = current_log(spark, root)
    write_covering_copy(current, table, "employee_id", COPY_COLUMNS[1:], buckets=buckets,
                        tiebreak="log_id")
    columns = ["log_id", "last_login", "notes"]
    if employee_id is None:
        base = current.where(F.lit(False)).select(*columns)
    else:
        base = current.where(F.col("employee_id") == F.lit(employee_id)).select(*columns)
    on_copy = lookup(spark, table, "employee_id", employee_id, columns)
    if not same_multiset(base, on_copy):
        raise AccessPathMismatch(f"lookups for employee_id={employee_id} differ")
    return on_copy


LOOKUP_INDEX_COMPARE_SQL = f"""
SELECT log_id, last_login, notes FROM ({CURRENT_LOG_SQL}) WHERE employee_id = 50
"""


def filtered_lookup(spark: SparkSession, root: str, employee_id: int | None = 1) -> DataFrame:
    """Every delivered log row of a rare user, from a log in arrival order whose row groups
    tell by a Bloom filter whether they can hold the user."""
    path = RunSpace(spark, "filtered_lookup").path("employee_log")
    log = write_with_filter(read_table(spark, root, "employee_log"), path, "employee_id")
    return log.where(F.col("employee_id") == F.lit(employee_id))


FILTERED_LOOKUP_SQL = "SELECT * FROM employee_log WHERE employee_id = 1"


def version_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How the delivered log spreads over versions: for each number of
    distinct versions a log_id has, how many log_ids have it and how many
    delivered rows they account for (repeats included)."""
    log = read_table(spark, root, "employee_log")
    per_version = (log.groupBy("log_id", "modified_date").agg(F.count(F.lit(1)).alias("rows")))
    per_key = (per_version.groupBy("log_id")
               .agg(F.count(F.lit(1)).alias("versions"), F.sum("rows").alias("rows")))
    return (per_key.groupBy("versions")
            .agg(F.count(F.lit(1)).alias("log_ids"), F.sum("rows").alias("delivered_rows")))


VERSION_HISTOGRAM_SQL = """
SELECT versions, count(*) AS log_ids, sum(rows) AS delivered_rows FROM (
  SELECT log_id, count(*) AS versions, sum(rows) AS rows FROM (
    SELECT log_id, modified_date, count(*) AS rows FROM employee_log GROUP BY log_id, modified_date)
  GROUP BY log_id)
GROUP BY versions
"""


def login_log_history(spark: SparkSession, root: str) -> DataFrame:
    """Each version of each log row with the time it was valid and what it changed."""
    return version_history(read_table(spark, root, "employee_log"),
                           tracked=["employee_id", "last_login", "notes"]).select(
        "log_id", "version", "employee_id", "last_login", "notes", "valid_from", "valid_to", "changed")


LOGIN_LOG_HISTORY_SQL = """
SELECT log_id, row_number() OVER w AS version, employee_id, last_login, notes,
       coalesce(modified_date, created_date) AS valid_from, lead(modified_date) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
         CASE WHEN employee_id IS DISTINCT FROM lag(employee_id) OVER w THEN 'employee_id' END,
         CASE WHEN last_login IS DISTINCT FROM lag(last_login) OVER w THEN 'last_login' END,
         CASE WHEN notes IS DISTINCT FROM lag(notes) OVER w THEN 'notes' END],
         lambda name: name IS NOT NULL) END AS changed
FROM (SELECT DISTINCT * FROM employee_log)
WINDOW w AS (PARTITION BY log_id ORDER BY modified_date NULLS FIRST)
"""


# Days after which buckets of the narrow copy with outdated rows are rewritten.
TIDY_DAYS = 10


class CopyMismatch(RuntimeError):
    """The kept copy differs from one made anew."""


def narrow_copy_upkeep(spark: SparkSession, root: str, tidy_days: int = TIDY_DAYS) -> DataFrame:
    """Keep the narrow copy of the login log up to date, day by day, and report for each day
    the rows that were new, changed and unchanged, and how many the copy's files took.

    Fails if the kept copy differs from one made anew.
    """
    space = RunSpace(spark, "narrow_copy_upkeep")
    log = read_table(spark, root, "employee_log")
    changes_path = space.path("changes")
    (daily_changes(log, COPY_COLUMNS).hint("rebalance", "day").write.partitionBy("day").parquet(changes_path))
    changes = spark.read.parquet(changes_path)
    days = (changes.groupBy("day").agg(F.count_if(is_new()).alias("inserted"), F.count_if(is_changed()).alias("changed"),
                                       F.count("*").alias("versions")).orderBy("day").collect())
    copy = NarrowCopy(space, log.select(*COPY_COLUMNS).schema, "employee_id", buckets=_copy_buckets(spark, root))
    report, copy_rows = [], 0
    for number, day in enumerate(days, 1):
        written = copy.apply(changes.where(F.col("day") == day["day"]))
        if number % tidy_days == 0:
            written += copy.tidy()
        copy_rows += day["inserted"]
        report.append((day["day"], day["inserted"], day["changed"], day["versions"] - day["inserted"] - day["changed"],
                       copy_rows, written))
    if not same_multiset(copy.read(), current_log(spark, root).select(*COPY_COLUMNS)):
        raise CopyMismatch("the kept copy of the login log differs from a new one")
    return spark.createDataFrame(report, "day date, inserted long, changed long, unchanged long, copy_rows long, "
                                         "rows_written long")


NARROW_COPY_UPKEEP_SQL = """
WITH v AS (SELECT DISTINCT *, CAST(coalesce(modified_date, created_date) AS DATE) AS day FROM employee_log),
days AS (SELECT DISTINCT log_id, day FROM v),
current_rows AS (
  SELECT d.log_id, d.day, v.employee_id, v.last_login, v.notes
  FROM days d JOIN v ON v.log_id = d.log_id AND v.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.log_id, d.day ORDER BY v.modified_date DESC NULLS LAST) = 1),
steps AS (
  SELECT day, row_number() OVER w = 1 AS is_new,
         employee_id IS DISTINCT FROM lag(employee_id) OVER w OR last_login IS DISTINCT FROM lag(last_login) OVER w
         OR notes IS DISTINCT FROM lag(notes) OVER w AS differs
  FROM current_rows WINDOW w AS (PARTITION BY log_id ORDER BY day))
SELECT day, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new AND differs) AS changed,
       count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
       CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY day) AS BIGINT) AS copy_rows
FROM steps GROUP BY day
"""
