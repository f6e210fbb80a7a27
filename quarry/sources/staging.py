"""Session-private staging tables and uniquely named scratch tables.

A staging table holds rows, not a plan: it is backed by Parquet files in a
folder of this run and exposed through a session temp view, which no other
session can see. Appending writes more files and re-registers the view.
Dropping removes the view and the folder; the view also ends with the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import new_run_folder, remove_path


class StagingTable:
    """A writable table visible only to the session that made it."""

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.folder = new_run_folder(spark, f"stage_{name}")
        self._dropped = False
        self._written = False
        self._register()

    def _register(self) -> None:
        if self._written:
            rows = self.spark.read.schema(self.schema).parquet(self.folder)
        else:
            rows = self.spark.createDataFrame([], self.schema)
        rows.createOrReplaceTempView(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows matched by position to the staging schema."""
        shaped = df.toDF(*self.schema.names).select(
            [F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        shaped.write.mode("append").parquet(self.folder)
        self._written = True
        self._register()

    def append_values(self, rows: Sequence[Sequence]) -> None:
        self.append(self.spark.createDataFrame([tuple(r) for r in rows], self.schema))

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def drop(self) -> None:
        if not self._dropped:
            self.spark.catalog.dropTempView(self.name)
            if self._written:
                remove_path(self.spark, self.folder)
            self._dropped = True

    def __enter__(self) -> "StagingTable":
        return self

    def __exit__(self, *exc) -> None:
        self.drop()


class ScratchTable:
    """A permanent catalog table with a generated unique name, dropped on exit.

    The name is chosen at run time, so statements address it through
    ``IDENTIFIER(:t)`` with the name as a bound parameter.
    """

    def __init__(self, spark: SparkSession, database: str, schema: T.StructType,
                 prefix: str = "scratch"):
        self.spark = spark
        self.name = f"{database}.{prefix}_{uuid.uuid4().hex}"
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({cols}) USING parquet", args={"t": self.name})

    def insert_values(self, rows: Sequence[Sequence]) -> None:
        schema = self.spark.table(self.name).schema
        self.spark.createDataFrame([tuple(r) for r in rows], schema).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": self.name})

    def drop(self) -> None:
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": self.name})

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *exc) -> None:
        self.drop()
