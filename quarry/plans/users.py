"""Per-row functions over the user dimension: checksums, identifiers,
seeded random numbers, the load clock, identifier quoting and id labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (cast_text, current_time, new_id, row_checksum, seeded_rand,
                              str_quotename)
from quarry.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def row_checksum_job(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic 32-bit checksum of (id, user_name) per user."""
    users = read_table(spark, root, "employee")
    return users.select("id", row_checksum("id", "user_name").alias("checksum"))


def new_id_job(spark: SparkSession, root: str, seed: int | None = 7) -> DataFrame:
    """A GUID per user: random without a seed, reproducible from (seed, id) with one."""
    users = read_table(spark, root, "employee")
    return users.select("id", new_id("id", seed).alias("guid"))


def seeded_rand_job(spark: SparkSession, root: str, seed: int = 7, salt: str = "r") -> DataFrame:
    """A uniform [0, 1) number per user, reproducible from (id, seed, salt)."""
    users = read_table(spark, root, "employee")
    return users.select("id", seeded_rand("id", seed, salt).alias("r"))


def current_time_job(spark: SparkSession, root: str,
                     as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Every user stamped with the load clock (``as_of``, or the query start time)."""
    users = read_table(spark, root, "employee")
    return users.select("id", current_time(as_of).alias("loaded_at"))


CURRENT_TIME_SQL = "SELECT id, TIMESTAMP '2027-01-01 00:00:00' AS loaded_at FROM employee"


def str_quotename_job(spark: SparkSession, root: str) -> DataFrame:
    """User names quoted as bracketed identifiers; NULL past 128 characters."""
    users = read_table(spark, root, "employee")
    return users.select("id", str_quotename("user_name").alias("quoted"))


STR_QUOTENAME_SQL = """
SELECT id, CASE WHEN length(user_name) <= 128 THEN '[' || replace(user_name, ']', ']]') || ']' END AS quoted
FROM employee
"""


def cast_text_job(spark: SparkSession, root: str) -> DataFrame:
    """User ids as decimal text and 'User<id>' labels."""
    users = read_table(spark, root, "employee")
    text = cast_text("id")
    return users.select("id", text.alias("id_text"), F.concat(F.lit("User"), text).alias("label"))


CAST_TEXT_SQL = "SELECT id, CAST(id AS VARCHAR) AS id_text, 'User' || CAST(id AS VARCHAR) AS label FROM employee"


def shared_user_names(spark: SparkSession, root: str) -> DataFrame:
    """User names held by more than one user once blanks at both ends are
    trimmed and case is folded: the names a login by name cannot tell apart.
    One row per folded name with its number of users and of distinct stored
    spellings."""
    users = read_table(spark, root, "employee")
    folded = users.select("id", "user_name", F.lower(F.trim("user_name")).alias("folded_name"))
    per_spelling = (folded.groupBy("folded_name", "user_name")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("folded_name")
            .agg(F.sum("n").alias("n_users"), F.count(F.lit(1)).alias("n_spellings"))
            .where(F.col("n_users") > 1))


SHARED_USER_NAMES_SQL = """
SELECT lower(trim(user_name, ' ')) AS folded_name, count(*) AS n_users,
       count(DISTINCT user_name) AS n_spellings
FROM employee GROUP BY 1 HAVING count(*) > 1
"""
