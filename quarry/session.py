"""Session helpers: shared work folders, runtime settings and path removal.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the session's checkpoint directory (``spark.checkpoint.dir``).
Only a local-mode session without that setting gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are designed for. Adaptive execution re-plans
# joins from measured sizes (a small side becomes a broadcast only after its
# real size is known) and splits skewed join partitions, which the login log
# needs: one user can own a large share of all rows. The bucketed-scan setting
# keeps bucket pruning on for single-key lookups on bucketed copies.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}

# Streaming state (the trace's de-duplication keys) grows with the data, so
# it is kept in RocksDB on local disk rather than on the executor heap. Set
# only when the session names no provider of its own.
STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def tune(spark: SparkSession) -> SparkSession:
    """Apply RUNTIME_SETTINGS to the session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    default_provider = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(provider_key, default_provider) == default_provider:
        spark.conf.set(provider_key, STATE_STORE_PROVIDER)
    return spark


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files under ``paths`` (file-system metadata only)."""
    total = 0
    for path in paths:
        hpath, fs = _hadoop_path(spark, path)
        if fs.exists(hpath):
            total += int(fs.getContentSummary(hpath).getLength())
    return total


def size_shuffle_partitions(spark: SparkSession, paths, target_bytes: int = 256 * 1024 ** 2,
                            expansion: float = 3.0) -> int:
    """Set ``spark.sql.shuffle.partitions`` so that one shuffle partition holds
    about ``target_bytes`` of the inputs under ``paths``.

    Parquet expands in memory, so the file size is scaled by ``expansion``.
    The count never drops below the cluster's default parallelism; adaptive
    execution then merges partitions that turn out smaller than the target
    (``advisoryPartitionSizeInBytes`` is set to the same target). Returns the
    partition count.
    """
    size = input_bytes(spark, paths) * expansion
    floor = spark.sparkContext.defaultParallelism
    n = int(max(floor, -(-size // target_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return n


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory.

    Uses the directory already set on the SparkContext, else the
    ``spark.checkpoint.dir`` setting. A local-mode session, whose only
    executor is this machine, may fall back to a fresh temporary folder; on a
    cluster a missing setting raises, since work files must live in storage
    shared by every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder all executors can reach"
    )


def _slug(label: str) -> str:
    return re.sub(r"[^a-z0-9_]", "_", label.lower())


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/quarry/{_slug(label)}_{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder through the Hadoop file system of its URI.

    Callers pass only folders their own run created.
    """
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


class RunSpace:
    """A folder and a catalog database private to one run of a job.

    Tables a job writes go into this database, whose files live under the
    run's folder inside the checkpoint directory. ``close()`` drops the
    database and removes the folder; both were made by this run.
    """

    _open: list["RunSpace"] = []

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        RunSpace._open.append(self)
        self.database = f"{_slug(label)}_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{self.folder}/db'")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table_path(self, name: str) -> str:
        """The folder with the files of a table in this run's database."""
        return f"{self.folder}/db/{name.lower()}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def close(self) -> None:
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        remove_path(self.spark, self.folder)
        if self in RunSpace._open:
            RunSpace._open.remove(self)

    @classmethod
    def close_all(cls) -> None:
        """Close every run space that this process made and hasn't closed.

        Results that still read their tables can't be used afterwards.
        """
        for space in list(cls._open):
            space.close()

    def __enter__(self) -> "RunSpace":
        return self

    def __exit__(self, *exc) -> None:
        self.close()
