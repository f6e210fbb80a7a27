"""Results that a stream publishes as one folder for each epoch.

A folder counts once its write has committed, so readers always find a whole result.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from quarry.session import path_exists


def committed_epochs(spark: SparkSession, folder: str) -> list[int]:
    """Epochs with a committed ``epoch=<n>`` folder under ``folder``."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(root)
                  if s.getPath().getName().startswith("epoch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))


def first_epoch(spark: SparkSession, checkpoint: str, *folders: str) -> int:
    """The number that a stream's epoch 0 gets in ``folders``.

    Epochs start at 0 again with every new checkpoint. A stream with a new one continues
    after the epochs already there and keeps the number in its checkpoint folder, so it
    never overwrites what an earlier stream published.
    """
    kept = f"{checkpoint}/first_epoch"
    if path_exists(spark, f"{kept}/_SUCCESS"):
        return spark.read.parquet(kept).first()[0]
    known = [e for folder in folders for e in committed_epochs(spark, folder)]
    first = 0 if path_exists(spark, f"{checkpoint}/offsets") else max(known, default=-1) + 1
    spark.range(1).select(F.lit(first).alias("first_epoch")).coalesce(1).write.mode("overwrite").parquet(kept)
    return first
