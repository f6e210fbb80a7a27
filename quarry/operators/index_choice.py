"""Which advised indexes to build first.

Advice comes one row at a time, but one index can serve much of it: its key begins with
the keys of others and it holds their columns. Indexes are taken in the order of advice
served per byte, so any storage budget is spent on a first part of the list.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_USAGES = ("EQUALITY", "INEQUALITY")

# Bytes of a row's locator in an index and of a stored number or timestamp.
LOCATOR_BYTES = VALUE_BYTES = 8

CHOICE = ("build_order long, table_name string, key_columns array<string>, included_columns array<string>, "
          "advice_served long, index_bytes long, bytes_so_far long")


def _names(columns: Column, keep, *order: str) -> Column:
    """Names of the columns that ``keep`` accepts, sorted by the fields ``order``."""
    kept = F.transform(F.filter(columns, keep),
                       lambda c: F.struct(*(c[f].alias(f) for f in order), c["column_name"].alias("name")))
    return F.transform(F.array_sort(kept), lambda c: c["name"])


def advised_indexes(advice: DataFrame, known: Column) -> DataFrame:
    """table_name, key_columns, included_columns and ``advice``, the number of rows that
    ask for this index.

    ``advice`` has table_name and columns, ``known`` lists the table's column names.
    Advice that names other columns, one column twice, nothing to search by, or lacks a
    field, can't be built and is left out.
    """
    columns = F.col("columns")
    sound = F.forall(columns, lambda c: F.coalesce(
        c["column_id"].isNotNull() & c["column_usage"].isNotNull() & F.array_contains(known, c["column_name"]),
        F.lit(False)))
    once = [F.size(F.array_distinct(columns[f])) == F.size(columns) for f in ("column_id", "column_name")]
    used_for = lambda usage: lambda c: c["column_usage"] == usage
    key = F.concat(*(_names(columns, used_for(usage), "column_id") for usage in KEY_USAGES))
    included = _names(columns, lambda c: ~c["column_usage"].isin(*KEY_USAGES))
    return (advice.where(sound & once[0] & once[1])
            .select("table_name", key.alias("key_columns"), included.alias("included_columns"))
            .where(F.size("key_columns") > 0)
            .groupBy("table_name", "key_columns", "included_columns").agg(F.count("*").alias("advice")))


def column_bytes(table: DataFrame, name: str) -> DataFrame:
    """One row: table_name, its n_rows and ``sizes``, the bytes that each column's values take."""
    def size(field: T.StructField) -> Column:
        own = F.octet_length(field.name) if isinstance(field.dataType, T.StringType) else F.lit(VALUE_BYTES)
        return F.coalesce(F.sum(F.when(F.col(field.name).isNotNull(), own)), F.lit(0)).cast("long")

    sizes = F.map_from_arrays(F.array(*(F.lit(f.name) for f in table.schema)), F.array(*map(size, table.schema)))
    return table.agg(F.count("*").alias("n_rows"), sizes.alias("sizes")).select(
        F.lit(name).alias("table_name"), "n_rows", "sizes")


def _serves(index, advised) -> bool:
    own, asked = list(index.key_columns), list(advised.key_columns)
    return (index.table_name == advised.table_name and own[:len(asked)] == asked
            and {*own, *index.included_columns} >= {*asked, *advised.included_columns})


def _build_order(indexes: pd.DataFrame) -> pd.DataFrame:
    """Greedy cover: always the index that serves most unserved advice per byte."""
    rows = list(indexes.itertuples())
    serves = [[i for i, other in enumerate(rows) if _serves(row, other)] for row in rows]
    unserved, found, so_far = {i: int(row.advice) for i, row in enumerate(rows)}, [], 0

    def rank(i: int):
        served = sum(unserved.get(j, 0) for j in serves[i])
        row, size = rows[i], int(rows[i].index_bytes)
        # Indexes on an empty table cost nothing and come first.
        return (0, -served) if not served else (-1, -Fraction(served, size)) if size else (-2, 0), size, \
            row.table_name, list(row.key_columns), list(row.included_columns)

    while unserved:
        best = min(range(len(rows)), key=rank)
        served = sum(unserved.pop(j, 0) for j in serves[best])
        row, so_far = rows[best], so_far + int(rows[best].index_bytes)
        found.append((len(found) + 1, row.table_name, row.key_columns, row.included_columns, served,
                      int(row.index_bytes), so_far))
    return pd.DataFrame(found, columns=[c.split()[0] for c in CHOICE.split(", ")])


def choose_indexes(indexes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Advised indexes in the order to build them, until all advice is served.

    ``indexes`` come from ``advised_indexes``, ``sizes`` from ``column_bytes``. Ties go to
    the smaller index, then by table and columns. The order is found in one task, from one
    row for each distinct index; equal advice was counted before.
    """
    held = F.aggregate(F.concat("key_columns", "included_columns"), F.col("n_rows") * LOCATOR_BYTES,
                       lambda total, c: total + F.element_at("sizes", c))
    sized = indexes.join(sizes, "table_name").select(*indexes.columns, held.alias("index_bytes"))
    return sized.groupBy().applyInPandas(_build_order, CHOICE)
