"""Jobs over exported missing-index advice: one row per suggested column,
the per-database report with advice groups, and statement renaming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import schemas
from quarry.functions import str_replace
from quarry.operators import relational as rel
from quarry.operators.index_choice import advised_indexes, choose_indexes, column_bytes
from quarry.operators.versions import latest_versions
from quarry.sources.tables import read_table

# The login database's id in the advice export.
LOGIN_DATABASE_ID = 7


def cross_apply(spark: SparkSession, root: str) -> DataFrame:
    """Each advice row expanded to one row per suggested column; advice with
    no columns vanishes."""
    advice = read_table(spark, root, "index_advice")
    return rel.cross_apply(advice, "columns", ["index_handle", "statement"]).select(
        "index_handle", "statement", "column_id", "column_name", "column_usage")


CROSS_APPLY_SQL = """
SELECT index_handle, statement, c.column_id, c.column_name, c.column_usage
FROM (SELECT index_handle, statement, unnest(columns) AS c FROM index_advice)
"""


def index_advice_report(spark: SparkSession, root: str,
                        database_id: int = LOGIN_DATABASE_ID) -> DataFrame:
    """Suggested columns of one database's advice with their groups, ordered
    by group, index and column."""
    return advice_report(read_table(spark, root, "index_advice"),
                         read_table(spark, root, "index_groups"), database_id)


def advice_report(details: DataFrame, groups: DataFrame, database_id: int) -> DataFrame:
    """One row per suggested column of ``database_id``'s advice, joined to its
    groups, ordered by group, index and column (see index_advice_report)."""
    advice = details.where(F.col("database_id") == database_id)
    columns = rel.cross_apply(advice, "columns", ["index_handle", "statement"])
    return (columns.join(groups, "index_handle", "inner")
                   .select(F.col("statement").alias("table_name"), "column_name", "column_usage",
                           "index_group_handle", "index_handle", "column_id")
                   .orderBy("index_group_handle", "index_handle", "column_id"))


INDEX_ADVICE_REPORT_SQL = """
SELECT a.statement AS table_name, a.c.column_name, a.c.column_usage, g.index_group_handle,
       a.index_handle, a.c.column_id
FROM (SELECT index_handle, statement, unnest(columns) AS c FROM index_advice WHERE database_id = 7) a
JOIN index_groups g ON g.index_handle = a.index_handle
ORDER BY g.index_group_handle, a.index_handle, a.c.column_id
"""


def str_replace_job(spark: SparkSession, root: str, old: str = "].[", new: str = ".") -> DataFrame:
    """Advice statements with every literal ``old`` replaced by ``new``."""
    advice = read_table(spark, root, "index_advice")
    return advice.select("index_handle", str_replace("statement", old, new).alias("name"))


STR_REPLACE_SQL = "SELECT index_handle, replace(statement, '].[', '.') AS name FROM index_advice"


def _bare_table(name) -> Column:
    """A table name without schema, brackets, semicolon and blanks, in lower case."""
    last = F.element_at(F.split(name, r"\."), -1)
    return F.lower(F.regexp_replace(F.regexp_replace(last, r"[\[\];]", ""), r"^\s+|\s+$", ""))


def index_advice_priority(spark: SparkSession, root: str) -> DataFrame:
    """Tables with missing-index advice by the time that traced queries spend on them."""
    table = ["database_id", "table_name"]
    advice = (read_table(spark, root, "index_advice")
              .groupBy("database_id", _bare_table("statement").alias("table_name"))
              .agg(F.count(F.lit(1)).alias("advice")))
    source = _bare_table(F.regexp_extract("statement", r"(?i)(?:^|\s)from\s+(\S+)", 1)).alias("table_name")
    # The table is cut out at the scan, so long statements are never shuffled.
    reads = (read_table(spark, root, "rpc_events")
             .select("event_id", "database_id", source, "query_hash", "duration_ms")
             .join(advice, table, "left_semi").distinct()
             .groupBy(*table, "query_hash").agg(F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("ms"))
             .groupBy(*table).agg(F.count(F.lit(1)).alias("queries"), F.sum("n").alias("executions"),
                                  F.sum("ms").alias("total_ms")))
    number = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)
    return (advice.join(reads, table, "left")
            .select(*table, "advice", number("queries", "long"), number("executions", "long"),
                    number("total_ms", "decimal(28,2)"))
            .orderBy(F.desc("total_ms"), *table))


INDEX_ADVICE_PRIORITY_SQL = r"""
WITH a AS (
  SELECT database_id, count(*) AS advice,
         lower(trim(regexp_replace(split_part(statement, '.', -1), '[\[\];]', '', 'g'), E' \t\n\r')) AS table_name
  FROM index_advice GROUP BY ALL),
e AS (
  SELECT database_id, query_hash, duration_ms,
         lower(regexp_replace(split_part(regexp_extract(statement, '(?i)(?:^|\s)from\s+(\S+)', 1), '.', -1),
                              '[\[\];]', '', 'g')) AS table_name
  FROM (SELECT DISTINCT * FROM rpc_events))
SELECT a.database_id, a.table_name, advice, count(DISTINCT query_hash) AS queries,
       count(query_hash) AS executions, CAST(coalesce(sum(duration_ms), 0) AS DECIMAL(28, 2)) AS total_ms
FROM a LEFT JOIN e ON a.database_id = e.database_id AND a.table_name = e.table_name
GROUP BY a.database_id, a.table_name, advice ORDER BY total_ms DESC, a.database_id, a.table_name
"""


def index_selection(spark: SparkSession, root: str, database_id: int = LOGIN_DATABASE_ID) -> DataFrame:
    """The advised indexes of the login tables in the order to build them, with the advice
    each one serves and the bytes needed up to there."""
    tables = {"employee": read_table(spark, root, "employee"),
              "employee_log": latest_versions(read_table(spark, root, "employee_log"))}
    names = F.create_map(*(F.lit(x) for t in tables for x in (f"[LoginApp].[dbo].[{t}]", t)))
    columns = F.create_map(*(x for t in tables for x in (
        F.lit(t), F.array(*(F.lit(c) for c in schemas.TABLES[t].names)))))
    advice = (read_table(spark, root, "index_advice").where(F.col("database_id") == database_id)
              .select(F.element_at(names, F.col("statement")).alias("table_name"), "columns")
              .where("table_name is not null"))
    sizes = reduce(DataFrame.unionByName, (column_bytes(df, name) for name, df in tables.items()))
    return choose_indexes(advised_indexes(advice, F.element_at(columns, F.col("table_name"))), sizes)
