"""Keeping a narrow copy up to date without making it anew.

The copy lies in buckets of its lookup key. Each day's new and changed rows are added to
their buckets as further files; a row that moves to another bucket leaves a mark in the old
one. Readers take the newest row of each id, bucket by bucket. Now and then, buckets with
outdated rows are rewritten; all others keep their files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.layout import bucket_id
from quarry.session import RunSpace


def daily_changes(versions: DataFrame, copied: Sequence[str], key: str = "log_id", version: str = "modified_date",
                  created: str = "created_date") -> DataFrame:
    """One row per key and day on which versions of it came: its current values after the
    day (``now``) and before it (``before``, null if the key is new).

    A version comes on the day of its ``version`` column, else of ``created``. The current
    one has the greatest ``version``, null lowest, whatever the order in which they came.
    """
    values = F.struct(version, F.struct(*copied).alias("values"))
    days = (versions.groupBy(key, F.to_date(F.coalesce(version, created)).alias("day"))
            .agg(F.max(values).alias("newest")))
    by_day = Window.partitionBy(key).orderBy("day")
    upto = F.max("newest").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("current", upto).select(
        "day", key, F.col("current.values").alias("now"), F.lag("current.values").over(by_day).alias("before"))


def is_new() -> Column:
    return F.col("before").isNull()


def is_changed() -> Column:
    return ~is_new() & ~F.col("before").eqNullSafe(F.col("now"))


class NarrowCopy:
    """A copy of ``columns`` (``by`` among them) in buckets of ``by``, in a folder of its own."""

    def __init__(self, space: RunSpace, schema: T.StructType, by: str, key: str = "log_id", buckets: int = 16):
        self.spark, self.path = space.spark, space.path("narrow_copy")
        self.by, self.key, self.buckets, self.columns = by, key, buckets, schema.names
        self.stored = T.StructType([*schema.fields, T.StructField("day", T.DateType()),
                                    T.StructField("live", T.BooleanType()), T.StructField("bucket", T.IntegerType())])
        self.spark.createDataFrame([], self.stored).write.parquet(self.path)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(self.stored).parquet(self.path)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Each id's newest row in each bucket, without those that have left it."""
        newest = Window.partitionBy("bucket", self.key).orderBy(F.desc("day"))
        return rows.withColumn("place", F.row_number().over(newest)).where("place = 1 and live").drop("place")

    def _write(self, rows: DataFrame, mode: str) -> int:
        """Write rows to their buckets, large buckets in several tasks; returns their number."""
        written = Observation()
        (rows.select(*self.stored.names).hint("rebalance", "bucket").sortWithinPartitions("bucket", self.by)
             .observe(written, F.count(F.lit(1)).alias("n_rows"))
             .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))
        return written.get["n_rows"]

    def apply(self, changes: DataFrame) -> int:
        """Add one day's changes (see ``daily_changes``) and return the rows written.

        Adding a day twice, as after a failure, leaves the copy's content as it was.
        """
        touched = changes.where(is_new() | is_changed())
        now = touched.select("day", F.lit(True).alias("live"), "now.*", F.col("before").isNotNull().alias("known"),
                             F.col(f"before.{self.by}").alias("left"))
        now = now.withColumn("bucket", bucket_id(self.by, self.buckets))
        moved = (now.where("known").withColumn("old", bucket_id("left", self.buckets)).where("old != bucket")
                 .withColumns({"live": F.lit(False), "bucket": F.col("old"), self.by: F.col("left")}))
        return self._write(now.select(*self.stored.names).unionByName(moved.select(*self.stored.names)), "append")

    def tidy(self, most_outdated: float = 0.2) -> int:
        """Rewrite buckets in which more than this share of rows is outdated; returns the
        rows written."""
        files = self._files()
        outdated = (files.groupBy("bucket", self.key).count().groupBy("bucket")
                    .agg(F.sum("count").alias("stored"), F.count("*").alias("ids"))
                    .where((F.col("stored") - F.col("ids")) > most_outdated * F.col("stored")).select("bucket"))
        return self._write(self._newest(files.join(outdated, "bucket", "left_semi")), "overwrite")

    def read(self) -> DataFrame:
        return self._newest(self._files()).select(*self.columns)

    def lookup(self, value) -> DataFrame:
        """Rows with ``by = value``, from one bucket."""
        asked = F.lit(value).cast(self.stored[self.by].dataType)
        bucket = self.spark.range(1).select(F.pmod(F.hash(asked), F.lit(self.buckets))).first()[0]
        return self._newest(self._files().where(F.col("bucket") == bucket)).where(F.col(self.by) == asked).select(*self.columns)
