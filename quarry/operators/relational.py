"""Relational building blocks: projections, predicates, joins, ordering,
limits and set operations, written so Catalyst can push filters and prune
columns down to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.numbering import number_rows


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_alias(df: DataFrame, **exprs) -> DataFrame:
    """Select, compute and rename: each keyword is an output column."""
    return df.select([_col(e).alias(name) for name, e in exprs.items()])


def point_lookup(df: DataFrame, key: str, value, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``key`` equals ``value``; a NULL value matches nothing.

    The equality reaches the Parquet scan as a pushed filter.
    """
    if value is None:
        return df.where(F.lit(False)).select(*columns)
    return df.where(F.col(key) == F.lit(value)).select(*columns)


def range_filter(df: DataFrame, column: str, low=None, high=None,
                 low_inclusive: bool = False, high_inclusive: bool = True) -> DataFrame:
    """Rows with ``low < column <= high`` by default; either bound may be open."""
    c = F.col(column)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((c >= low) if low_inclusive else (c > low))
    if high is not None:
        cond = cond & ((c <= high) if high_inclusive else (c < high))
    return df.where(cond)


def null_predicate(df: DataFrame, column: str, is_null: bool = False) -> DataFrame:
    """Rows where ``column`` IS NOT NULL (or IS NULL with ``is_null=True``)."""
    c = F.col(column)
    return df.where(c.isNull() if is_null else c.isNotNull())


def text_equals(column, value: str, ignore_case: bool = False) -> Column:
    """String equality. Exact (same code points) by default; ``ignore_case``
    compares lower-cased text, which does not trim blanks."""
    c = _col(column)
    if ignore_case:
        return F.lower(c) == F.lit(value.lower())
    return c == F.lit(value)


def case_when(branches: Sequence[tuple[Column, object]], default) -> Column:
    """Searched CASE: the first true condition wins; NULL conditions fall through."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join. Catalyst plans a sort-merge join; adaptive execution
    turns it into a broadcast when a side's measured size is small and splits
    skewed key partitions otherwise."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product. The planner broadcasts a side that it knows to be small."""
    return left.crossJoin(right)


def cross_apply(df: DataFrame, array_column: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of an array of structs, the struct's fields as
    columns; rows with an empty or NULL array vanish."""
    return df.select(*keep, F.inline(array_column))


def order_by(df: DataFrame, keys: Sequence[Column], position: str | None = None) -> DataFrame:
    """Global multi-key sort; with ``position``, also each row's 1-based place.

    Ascending keys put NULL first and descending keys put it last, so NULL
    sorts as the lowest value. The numbered result is already in order: its
    partitions are consecutive key ranges, each sorted, and the numbering
    only streams them through a broadcast join. Sorting again would add a
    second range shuffle of the whole table.
    """
    if position is None:
        return df.orderBy(*keys)
    return number_rows(df, keys, name=position)


def top_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (TOP n with no order)."""
    return df.limit(n)


def top_n_ordered(df: DataFrame, n: int, keys: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``keys`` order, planned as a per-partition top-n
    followed by a merge of at most n rows per partition."""
    return df.orderBy(*keys).limit(n)


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Concatenate by column position, keeping duplicates; names come from ``first``."""
    out = first
    for other in others:
        out = out.union(other.toDF(*first.columns))
    return out


def scalar_filter(df: DataFrame, column: str, sub: DataFrame, op: str = "==") -> DataFrame:
    """Rows whose ``column`` compares true with the single value of ``sub``
    (an uncorrelated scalar subquery, computed once by its own job)."""
    value = sub.scalar()
    c = F.col(column)
    cond = {"==": c == value, "<": c < value, "<=": c <= value, ">": c > value,
            ">=": c >= value, "!=": c != value}[op]
    return df.where(cond)


def exists(df: DataFrame) -> Column:
    """Uncorrelated EXISTS over ``df`` as a boolean Column.

    Spark evaluates it as a subquery with LIMIT 1, so the scan stops early.
    """
    return df.exists()
