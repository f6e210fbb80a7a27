"""Gap-free row numbering over a whole table without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order keys (one
shuffle), each partition's size is counted, and each row's number is its
partition's offset plus its position inside the partition. The offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.

The partition position comes from ``monotonically_increasing_id()``, whose
documented layout puts the partition index in the upper 31 bits and the
record number inside the partition in the lower 33 bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

_PART = "_number_part"
_MONO = "_number_mono"
_TIE = "_number_tie"


def number_rows(df: DataFrame, order: Sequence[Column] | None = None, name: str = "rn",
                start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... over all rows, in ``order`` if given.

    With ``order``, rows tied on every key get consecutive numbers in an
    unspecified order; the input position is added as a last sort key, so a
    large group of tied rows is spread over several range partitions instead
    of landing in one. Without ``order``, numbers follow the input's
    partitions.
    The tagged rows are checkpointed so that the sizes and the numbering see
    the same partitions. Rows straight from a scan need no checkpoint with
    ``number_scanned_rows``.
    The result keeps the sort: it is range-partitioned and sorted by ``order``.
    """
    if order:
        base = (df.withColumn(_TIE, F.monotonically_increasing_id())
                  .orderBy(*order, F.col(_TIE)).drop(_TIE))
    else:
        base = df
    tagged = (base.withColumn(_PART, F.spark_partition_id())
                  .withColumn(_MONO, F.monotonically_increasing_id()))
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window's single task sees only the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = (tagged.join(F.broadcast(offsets), _PART)
                .withColumn(name, (start_col + F.col("_before") + local).cast("long"))
                .drop(_PART, _MONO, "_before"))
    return numbered


def number_scanned_rows(scan: DataFrame, name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... to the rows of a whole Parquet scan, in file order.

    ``scan`` carries ``arrival_file`` and ``arrival_row`` (see
    ``quarry.sources.tables.with_arrival_order``), which are dropped, and is not
    filtered. A row's place in its file is the same however Spark splits the
    file, so reading the table twice gives the same numbers.
    """
    # One row per file.
    before = Window.orderBy("arrival_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (scan.groupBy("arrival_file").agg(F.count(F.lit(1)).alias("_n"))
               .select("arrival_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (scan.join(F.broadcast(offsets), "arrival_file")
            .withColumn(name, F.col("_before") + F.col("arrival_row") + 1)
            .drop("arrival_file", "arrival_row", "_before"))
