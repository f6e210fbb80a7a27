"""Access to whole texts as byte arrays inside Arrow batches.

Spark hands a task its rows as Arrow batches. The text column of a batch is one
byte buffer with an offset per row, which numpy reads without copying.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

import quarry

# Rows that Spark puts in one Arrow batch. Texts average a few KB but may reach
# many MB, so a batch is kept far below Spark's default of 10,000 rows.
ROWS_PER_BATCH = 500

# Bytes worked on at once; temporary arrays take some 50 times as much.
WINDOW_BYTES = 1 << 19


def prepare_workers(spark: SparkSession) -> None:
    """Limit Arrow batches to ``ROWS_PER_BATCH`` rows for the session, and let Python
    workers on this machine find the package where the driver found it."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > ROWS_PER_BATCH:
        spark.conf.set(key, str(ROWS_PER_BATCH))
    root = str(Path(quarry.__file__).resolve().parents[1])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def append_result(df: DataFrame, into: str, result_type: T.DataType,
                  prepare: Callable[[], Callable[[pa.RecordBatch], pa.Array]]) -> DataFrame:
    """``df`` with the column ``into`` computed batch by batch in Python.

    ``prepare`` runs once per task and returns the function that maps a batch to
    its result. All other columns pass through; one named ``into`` is replaced.
    """
    prepare_workers(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name.lower() != into.lower()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), compute(batch)], [*names, into])

    return df.mapInArrow(run, T.StructType([*kept, T.StructField(into, result_type)]))


def text_buffer(texts: pa.Array, pad: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, one after the other, and the rows' offsets.

    Null counts as empty. ``pad`` is put before every row.
    """
    texts = pc.fill_null(texts, "")
    if pad:
        texts = pc.binary_join_element_wise(pa.scalar(pad, texts.type), texts,
                                            pa.scalar("", texts.type))
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def windows(offsets: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of at most ``size`` that together cover all rows, long rows in several."""
    for start in range(int(offsets[0]), int(offsets[-1]), size):
        yield start, min(start + size, int(offsets[-1]))


def row_groups(offsets: np.ndarray, size: int = WINDOW_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, each of whole rows and at least one."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, min(end, last)
        row = min(end, last)


def packed_grams(data: np.ndarray, start: int, end: int, length: int) -> np.ndarray:
    """For each byte of [start, end), the ``length`` bytes that end there as one integer.

    The first byte is the most significant. ``start`` must be ``length - 1`` or more.
    """
    kind = np.uint32 if length <= 4 else np.uint64
    grams = data[start - length + 1:end - length + 1].astype(kind)
    for i in range(length - 2, -1, -1):
        grams <<= kind(8)
        grams |= data[start - i:end - i]
    return grams


class GramTable:
    """Finds the positions of many integers in a sorted set of distinct integers.

    A direct table indexed by a multiplicative hash answers most look-ups with one
    read; the others fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(8, int(len(keys)).bit_length() + 3)
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)
        self.filled = np.zeros(1 << self.bits, bool)
        self.filled[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        if keys.dtype == np.uint32:
            return (keys * np.uint32(2654435769)) >> np.uint32(32 - min(self.bits, 32))
        return (keys * np.uint64(11400714819323198485)) >> np.uint64(64 - self.bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each integer in ``keys``, -1 where it isn't there."""
        if not len(self.keys):
            return np.full(len(wanted), -1, np.int32)
        slot = self._slot(wanted)
        found = self.slots[slot]
        other = np.flatnonzero(self.keys[found] != wanted)
        if len(other):
            found[other] = -1
            other = other[self.filled[slot[other]]]
            at = np.minimum(np.searchsorted(self.keys, wanted[other]), len(self.keys) - 1)
            found[other] = np.where(self.keys[at] == wanted[other], at, -1)
        return found

    def matches(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the integers are in ``keys``, and their positions there. Faster than
        ``find`` where few are."""
        at = np.flatnonzero(self.filled[self._slot(wanted)])
        found = self.find(wanted[at])
        return at[found >= 0], found[found >= 0]


def sum_by_row(values: np.ndarray, start: int, offsets: np.ndarray, totals: np.ndarray) -> None:
    """Add the values of the bytes from ``start`` on to the totals of the rows they lie in."""
    if not len(values):
        return
    first = int(np.searchsorted(offsets, start, "right")) - 1
    last = int(np.searchsorted(offsets, start + len(values), "left"))
    rows = np.arange(first, last)
    rows = rows[offsets[rows + 1] > offsets[rows]]
    cuts = np.maximum(offsets[rows] - start, 0)
    totals[rows] += np.add.reduceat(values, cuts, axis=0)
