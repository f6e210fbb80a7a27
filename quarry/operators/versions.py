"""Resolve a delivered change log to its current rows.

The login log arrives as inserts and updates: an update repeats a ``log_id``
with ``modified_date`` set, and some rows arrive twice. The current version of
a key is the one with the greatest version column, a NULL version ranking
below every value. Versions equal in key and version column are identical
rows, so picking any one of them is exact.

Plan: one shuffle on the key. ``row_number() ... = 1`` lets Spark insert a
partial group limit before the exchange, so repeats and superseded versions
are dropped map-side. Keys are near-unique, so the shuffle has no hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "log_id",
                    version: str = "modified_date") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (NULL lowest)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def merge_versions(current: DataFrame, batch: DataFrame, key: str = "log_id",
                   version: str = "modified_date") -> DataFrame:
    """Merge a batch of versions into a current table.

    The merge keeps the greatest version per key, so it is associative,
    commutative and idempotent: any split of the input into batches, in any
    order, merged any number of times, gives the same table.
    """
    return latest_versions(current.unionByName(batch), key, version)


def version_history(df: DataFrame, tracked: Sequence[str], key: str = "log_id",
                    version: str = "modified_date", created: str = "created_date") -> DataFrame:
    """Every distinct version of a key with the time it was valid.

    Adds ``version`` (1, 2, ... in the order of ``version``'s values, NULL first),
    ``valid_from``, ``valid_to`` (NULL for the newest) and ``changed``, the names of
    the ``tracked`` columns that differ from the version before.

    The rows are shuffled once, by key: removing repeats and the window both use
    that partitioning.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    number = F.row_number().over(w)
    changed = F.array_compact(F.array(*(
        F.when((number > 1) & ~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in tracked)))
    return (df.select(key, version, created, *tracked)
              .repartition(key).dropDuplicates([key, version])
              .select(key, number.cast("long").alias("version"), *tracked,
                      F.coalesce(version, created).alias("valid_from"),
                      F.lead(version).over(w).alias("valid_to"), changed.alias("changed")))
