"""Lookup workloads as single jobs: a lookup answered for a whole list of
parameter values, and how rows spread over the values a lookup can take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parameter_sweep(df: DataFrame, params: DataFrame, key: str, param: str,
                    columns: Sequence[str], name: str = "param_id") -> DataFrame:
    """The lookup ``key = p`` for every distinct non-NULL value p of
    ``params[param]``, answered by one join: rows (name = p, *columns).

    The parameter side is reduced to distinct values first. Adaptive
    execution broadcasts it when its measured size is small; otherwise the
    join is sort-merge with the partition of a hot value split.
    """
    values = (params.where(F.col(param).isNotNull())
              .select(F.col(param).alias(name)).distinct())
    rows = df.select(key, *[c for c in columns if c != key])
    return rows.join(values, rows[key] == values[name], "inner").select(name, *columns)


def selectivity(df: DataFrame, key: str, count: str = "n_rows", share: str = "share") -> DataFrame:
    """Rows per value of ``key`` (NULL a value of its own) and their share of
    all rows. The counts combine map-side, so a hot value costs one row; the
    total is a one-value subquery over the counts, sharing their exchange."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count))
    total = counts.select(F.sum(count)).scalar()
    return counts.select(key, count, (F.col(count) / total).cast("double").alias(share))
