"""Random order over a whole table, cut into shards of equal row counts.

A two-pass external shuffle: seeded hashes scatter the rows into buckets that fit in
memory, then each bucket is shuffled on its own. Buckets laid end to end are one random
order of all rows, and shards are equal runs of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import free_name, prepare_workers

# Text that a bucket holds on average. Rows are scattered evenly, so buckets differ little.
BUCKET_BYTES = 8 << 20


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random order of 0 to n - 1: each place swaps with one drawn from those not yet passed."""
    order = list(range(n))
    draws = np.random.default_rng(seed).random(n)
    for i in range(n - 1, 0, -1):
        j = int(draws[i] * (i + 1))
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def text_bytes(text: str) -> F.Column:
    """UTF-8 bytes of a text plus one; null has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_and_slot(position: F.Column, rows: int, shards: int) -> tuple[F.Column, F.Column]:
    """Where the row at a position (a long from 0 to rows - 1) goes, in whole numbers throughout."""
    def div(a: F.Column, b: int) -> F.Column:
        return F.call_function("div", a, F.lit(b).cast("long"))

    # Shard s holds the positions from ceil(s * rows / shards) on.
    shard = div(position * shards, max(1, rows))
    return shard.cast("int"), position - div(shard * rows + (shards - 1), shards)


def shuffle_into_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                        seed: int = 4, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... in each shard).

    Row counts of shards differ by one at most. The order depends on the seed and the
    rows alone, not on partitions or retries. Rows that are equal in ``key`` and
    ``text`` share a bucket; columns named shard or slot are replaced. An empty table
    stays empty.
    """
    prepare_workers(df.sparkSession)
    df = df.drop("shard", "slot")
    rows, size = df.agg(F.count("*"), F.sum(text_bytes(text))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket, place = free_name(df, "bucket"), free_name(df, "place")
    scattered = df.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), key, text), F.lit(buckets)))

    def shuffle(group: pa.Table) -> pa.Table:
        # Rows arrive in any order after the scatter, so a fixed order comes first.
        ordered = group.take(pc.sort_indices(group, [(key, "ascending"), (text, "ascending")]))
        order = fisher_yates(len(ordered), seed + ordered.column(bucket)[0].as_py())
        return ordered.take(pa.array(order)).append_column(place, pa.array(np.arange(len(order))))

    shuffled = scattered.groupBy(bucket).applyInArrow(
        shuffle, T.StructType([*scattered.schema.fields, T.StructField(place, T.LongType())]))
    # One row for each bucket, not for each document.
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    first = free_name(df, "first")
    starts = scattered.groupBy(bucket).count().select(
        bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    position = F.col(place) + F.col(first)
    shard, slot = shard_and_slot(position, rows, shards)
    return (shuffled.join(starts, bucket).withColumns({"shard": shard, "slot": slot})
            .drop(bucket, place, first))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard. Its files, taken by name, hold the rows in slot order;
    several tasks write a shard."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard and the slot of every document, with the size and checksum of its text."""
    docs = shuffle_into_shards(read_text_table(spark, root, "documents").select("doc_id", "text"), shards)
    return docs.select(
        "doc_id", text_bytes("text").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
