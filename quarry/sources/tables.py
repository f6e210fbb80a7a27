"""Scans and streams of the input tables, always with a declared schema.

A table named ``name`` under a root folder is stored at ``<root>/<name>.parquet``,
either one Parquet file or a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry import schemas
from quarry.session import is_directory


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Every stored row of a table, read with its declared schema.

    Filters and column selections applied later reach the Parquet scan.
    """
    declared = schema or schemas.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(root, name))


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Adds ``arrival_file`` and ``arrival_row``: the file each row was read
    from and the row's position in that file, from the scan's metadata.

    The position is the row's place in the file, not in Spark's partitions,
    so it is the same under any split of the file. ``df`` must come straight
    from a Parquet read.
    """
    return df.select("*", F.col("_metadata.file_path").alias("arrival_file"),
                     F.col("_metadata.row_index").alias("arrival_row"))


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all rows of a named table with its stored schema (no filter, cap or sample)."""
    return read_table(spark, root, name)


def read_stream(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema.

    A folder of part files is streamed as it grows. A single file is streamed
    from its parent folder through a file-name filter.
    """
    declared = schema or schemas.TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
