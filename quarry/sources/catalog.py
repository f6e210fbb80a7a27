"""Catalog writes with the semantics of table DDL and DML.

Parquet tables in the Spark catalog accept neither identity nor key clauses and
do not enforce NOT NULL, so required columns are checked here before a write.
Each write is one Spark job; nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConstraintViolation(RuntimeError):
    """A write was refused because rows break a declared constraint."""


def _ddl(schema: T.StructType, not_null: Iterable[str] = ()) -> str:
    required = set(not_null)
    cols = []
    for field in schema.fields:
        suffix = " NOT NULL" if field.name in required else ""
        cols.append(f"`{field.name}` {field.dataType.simpleString()}{suffix}")
    return ", ".join(cols)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.replace("`", ""))


# Table property listing the NOT NULL columns; Parquet catalog tables drop
# the clause itself, so inserts read it from here.
NOT_NULL_PROPERTY = "quarry.not_null"


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 not_null: Sequence[str] = ()) -> DataFrame:
    """Create an empty Parquet table; fails, changing nothing, if it exists.

    ``not_null`` columns are declared NOT NULL and recorded in a table
    property, which every insert through this module enforces.
    """
    props = ""
    if not_null:
        props = f" TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{','.join(not_null)}')"
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema, not_null)}) USING parquet{props}")
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def required_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns declared NOT NULL on a table made by ``create_table``."""
    value = table_properties(spark, name).get(NOT_NULL_PROPERTY, "")
    return [c for c in value.split(",") if c]


_NULL_MARK = "NULL in required column"


def _require(column: str, table: str):
    """The column itself, or a task error on a NULL value."""
    message = F.lit(f"{_NULL_MARK} {column} of {table}")
    return F.coalesce(F.col(column), F.raise_error(message)).alias(column)


def insert_select(df: DataFrame, table: str, columns: Sequence[str] | None = None) -> None:
    """Append a query result, matched by position to ``columns``.

    Table columns left out of the list receive NULL. The query's own column
    names are ignored; only positions count. Required columns are enforced
    inside the write job: a NULL fails its task, the job aborts without
    committing any file, and ConstraintViolation is raised.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    columns = list(columns) if columns is not None else target.names
    if len(columns) != len(df.columns):
        raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
    unknown = set(columns) - set(target.names)
    if unknown:
        raise ValueError(f"no such columns in {table}: {sorted(unknown)}")
    renamed = df.toDF(*columns)
    shaped = renamed.select([
        (F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])
    required = set(required_columns(spark, table))
    if required:
        shaped = shaped.select([_require(c, table) if c in required else F.col(c)
                                for c in shaped.columns])
    try:
        shaped.write.insertInto(table)
    except Exception as exc:
        if _NULL_MARK in str(exc):
            raise ConstraintViolation(f"NULL in a required column of {table}") from exc
        raise


def insert_partial(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """Append rows supplying only ``columns``; the others become NULL."""
    insert_select(df, table, columns)


def insert_values(spark: SparkSession, table: str, columns: Sequence[str],
                  rows: Sequence[Sequence]) -> None:
    """Append literal rows given for ``columns``."""
    target = spark.table(table).schema
    fields = [target[c] for c in columns]
    literal = spark.createDataFrame([tuple(r) for r in rows], T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in fields]))
    insert_select(literal, table, columns)


def select_into(df: DataFrame, table: str) -> DataFrame:
    """Create ``table`` from a query with the schema the query implies.

    Fails without writing when the table exists.
    """
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Drop ``table`` if present and load it again from ``df``.

    Reruns give the same rows rather than doubled ones. ``df`` must not read
    from ``table`` itself.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def reset_database(spark: SparkSession, database: str, location: str,
                   tables: dict[str, DataFrame]) -> DataFrame:
    """Drop ``database`` with every table in it if it exists, create it empty
    at ``location``, make it current and load ``tables`` into it.

    Returns one row per table in the database after the reset with its stored
    row count (repeats included).
    """
    if spark.catalog.databaseExists(database):
        spark.sql(f"DROP DATABASE `{database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    spark.catalog.setCurrentDatabase(database)
    for name, df in tables.items():
        df.write.format("parquet").saveAsTable(f"`{database}`.`{name}`")
    counts = [
        spark.table(f"`{database}`.`{t.name}`").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(t.name).alias("table_name"), "n_rows")
        for t in spark.catalog.listTables(database)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
