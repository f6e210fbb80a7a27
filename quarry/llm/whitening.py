"""Whitening of integer vectors by their weighted covariance.

Equal vectors are grouped first and count as one vector with a weight, so that the
covariance and the projections cost one step for each distinct vector. Vectors are
centred before they are multiplied: differences of large sums would lose the small
variances. Sums are exact integers, and each task adds up its own matrix.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import free_name, prepare_workers
from quarry.session import checkpoint_dir

COMPONENTS = 8

# Entries of embeddings are scaled and moved so that they become positive integers.
SCALE, SHIFT = 1024, 100_000

RESULT = ("struct<values: array<double>, explained: array<double>, n: long, deviation: decimal(38,0), "
          "identity_error: double>")

# Integers that numpy multiplies and adds without overflow.
SAFE = 1 << 62


def _matrix(column: pa.Array) -> np.ndarray:
    """The lists of a column, all equally long, as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` as machine integers, or as unbounded ones if results may reach ``largest``."""
    return values if largest < SAFE else values.astype(object)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and their exact sum in each dimension."""

    def run(batches):
        rows, total = 0, 0
        for batch in batches:
            x, n = _matrix(batch.column(0)), batch.column(1).to_numpy()
            rows += int(n.sum())
            total = total + (_exact(n, int(abs(x).max(initial=0)) * int(n.sum())) @ x).astype(object)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(-1, len(total)), pa.int32()),
                 pa.array([Decimal(int(v)) for v in (rows, *total)], pa.decimal128(38, 0))], ["place", "total"])

    found = (vectors.select("x", "weight").mapInArrow(run, "place int, total decimal(38,0)")
             .groupBy("place").agg(F.sum("total")).orderBy("place").collect())
    rows, *total = (int(r[1]) for r in found)
    return rows, total


def weighted_covariance(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """The covariance of ``x`` around ``mean``, each row counting ``weight`` times."""

    def run(batches):
        total, rows = np.zeros((len(mean), len(mean))), 0
        for batch in batches:
            x, n = _matrix(batch.column(0)) - mean, batch.column(1).to_numpy()
            total += (x * n[:, None]).T @ x
            rows += int(n.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(mean)), pa.int32()), pa.array(list(total)), pa.array([rows] * len(mean))],
            ["place", "total", "rows"])

    def add(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        return pa.table({"place": group.column(0)[:1], "total": [_matrix(group.column(1).chunk(0)).sum(axis=0)],
                         "rows": [sum(group.column(2).to_pylist())]})

    # One row of every task's matrix meets in a group.
    schema = "place int, total array<double>, rows long"
    found = vectors.select("x", "weight").mapInArrow(run, schema).groupBy("place").applyInArrow(add, schema)
    found = found.orderBy("place").collect()
    return np.array([r["total"] for r in found]) / found[0]["rows"]


def whiten(df: DataFrame, vector: str, components: int = COMPONENTS, into: str = "whitened") -> DataFrame:
    """``df`` with the struct ``into`` for vectors of integers (an array of longs).

    Its fields are ``values``, the vector's uncorrelated components with variance one, by
    falling share of the variance; ``explained``, these shares; ``n``, the number of
    vectors; ``deviation``, the exact sum of (n * x - sum of all x)^2 over the dimensions;
    and ``identity_error``, how far the covariance of ``values`` is from the identity.

    Rows with null or empty vectors, with a null entry or of another length than the most
    common one are left out. Components without variance are, too, so that equal vectors
    have none. Repeated rows each count. A column named ``into`` is replaced.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    prepare_workers(spark)
    df = df.drop(into)
    whole = df.where(F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
    distinct = whole.groupBy(F.col(vector).alias("x")).agg(F.count("*").alias("weight")).checkpoint()
    common = (distinct.groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n"))
              .orderBy(F.desc("n"), "size").first())
    if not common:
        return df.where("false").withColumn(into, F.lit(None).cast(RESULT))
    distinct = distinct.where(F.size("x") == common["size"])
    n, total = _sums(distinct)
    mean = np.array([t / n for t in total])
    covariance = weighted_covariance(distinct, mean)
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > variance.max() * len(mean) * np.finfo(float).eps]
    project = axes[:, order] / np.sqrt(variance[order])
    explained = (variance[order] / np.trace(covariance)).tolist()

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(0))
            far = int(abs(x).max(initial=0)) * n + max(map(abs, total))
            from_mean = _exact(x, far) * n - np.array(total, object if far >= SAFE else np.int64)
            largest = max((int(abs(v)) for v in (from_mean.min(initial=0), from_mean.max(initial=0))), default=0)
            deviation = (_exact(from_mean, largest ** 2 * x.shape[1]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array(list((from_mean / n).astype(float) @ project), pa.list_(pa.float64())),
                 pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0))], ["same", "weight", "x", "deviation"])

    kind = df.schema[vector].dataType.simpleString()
    done = distinct.select("x", "weight").mapInArrow(
        run, f"same {kind}, weight long, x array<double>, deviation decimal(38,0)").checkpoint()
    error = 0.0
    if len(order):
        error = float(abs(weighted_covariance(done, np.zeros(len(order))) - np.eye(len(order))).max())
    same, values, deviation = (free_name(df, c) for c in ("same", "x", "deviation"))
    result = F.struct(F.col(values).alias("values"), F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
                      F.lit(n).cast("long").alias("n"), F.col(deviation).alias("deviation"),
                      F.lit(error).alias("identity_error"))
    return (df.join(done.select("same", "x", "deviation").toDF(same, values, deviation), df[vector] == F.col(same))
            .select(*df.columns, result.alias(into)))


def scaled_entries(vector: Column) -> Column:
    """Entries as positive integers; null for a vector with a null, a non-finite or an
    entry that no 64-bit integer can hold."""
    largest = float(SAFE // SCALE)
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) >= largest))
    return F.when(usable, F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("long") + SHIFT))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading whitened components of every embedding, one row for each."""
    rows = read_text_table(spark, root, "embeddings").select("vec_id", scaled_entries(F.col("embedding")).alias("x"))
    done = whiten(rows, "x")
    return (done.select("vec_id", "whitened", F.posexplode("whitened.values").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "whitened.n",
                    # Null where the sum of squares exceeds a long.
                    F.col("whitened.deviation").try_cast("long").alias("deviation"),
                    F.col("value").alias("whitened"), F.element_at("whitened.explained", F.col("at") + 1).alias("explained"),
                    "whitened.identity_error"))
