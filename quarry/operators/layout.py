"""Narrow copies laid out by a lookup key, the Spark counterpart of a
covering index.

The copy carries only the key and the columns a lookup returns, bucketed and
sorted by the key. A lookup on one key value reads one bucket (bucket
pruning) and, inside its files, only the row groups whose statistics admit
the value.

Writing: rows are range-partitioned on (bucket id, key, tiebreak) before the
bucketed write. An ordinary key's rows lie in one or two files, and only a hot
key is spread over many tasks.
The bucket id expression is the one Spark's bucketed writer uses:
pmod(murmur3 hash of the key, buckets).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def bucket_id(key: str, buckets: int):
    return F.pmod(F.hash(F.col(key)), F.lit(buckets))


def bucket_count(log_bytes: int, bucket_bytes: int = 1024 ** 3, at_least: int = 16) -> int:
    """Buckets for a copy of ``log_bytes`` of files, about ``bucket_bytes`` each."""
    return max(at_least, -(-log_bytes // bucket_bytes))


def write_covering_copy(df: DataFrame, table: str, key: str, include: Sequence[str],
                        buckets: int = 16, tiebreak: str | None = None,
                        write_tasks: int | None = None) -> DataFrame:
    """Write ``key`` plus ``include`` of ``df`` to a table bucketed and sorted by ``key``.

    Returns the copy read back.
    """
    spark = df.sparkSession
    cols = [key, *include]
    narrow = df.select(*cols)
    tasks = write_tasks or max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = [bucket_id(key, buckets), F.col(key)] + ([F.col(tiebreak)] if tiebreak else [])
    (narrow.repartitionByRange(tasks, *spread)
           .write.format("parquet")
           .bucketBy(buckets, key).sortBy(key)
           .saveAsTable(table))
    return spark.table(table)


def lookup(spark: SparkSession, table: str, key: str, value, columns: Sequence[str]) -> DataFrame:
    """Rows of a covering copy with ``key = value``; a NULL value matches nothing."""
    copy = spark.table(table)
    if value is None:
        return copy.where(F.lit(False)).select(*columns)
    return copy.where(F.col(key) == F.lit(value)).select(*columns)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same rows with the same multiplicities.

    One job: rows of ``a`` count +1 and rows of ``b`` count -1, summed per
    distinct row by hash aggregation (combined map-side); the inputs are
    equal exactly when no row has a non-zero sum. Each side is computed once
    and only one boolean reaches the driver.
    """
    cols = a.columns
    signed = (a.select(*cols, F.lit(1).alias("_side"))
              .unionByName(b.select(*cols, F.lit(-1).alias("_side"))))
    net = signed.groupBy(*cols).agg(F.sum("_side").alias("_net"))
    return net.where(F.col("_net") != 0).isEmpty()


def write_with_filter(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` in its own order, with a Bloom filter on ``key`` in each row group.

    A lookup of one key value skips the row groups whose filter rules it out, also where
    every group holds a wide range of values and too many for a dictionary. This suits
    values that few groups hold and needs no second copy in another order. Returns the
    written rows read back.
    """
    values = df.select(F.approx_count_distinct(key)).first()[0]
    (df.write.option(f"parquet.bloom.filter.enabled#{key}", "true")
       .option(f"parquet.bloom.filter.expected.ndv#{key}", str(max(1, values))).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)
