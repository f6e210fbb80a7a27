"""Exact top-k search by inner product with a pivot table.

For every candidate the distances to some pivots are computed once. By the triangle
inequality they bound its distance to a query from below, and so its score from above.
Candidates are scored in the order of these bounds until no other can enter the top k.

Inner products become distances once every candidate has one more component that brings
all of them to the same length and is zero for queries.

Scores are whole numbers. Where they are too large for floating point, that only finds the
candidates, and their scores are computed again in exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import read_text_table, seeded_order
from quarry.llm.textbatch import prepare_workers
from quarry.session import checkpoint_dir

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 8192

# Candidates scored before the bounds stop others, and queries that score the rest together.
STRIDE, QUERY_STRIDE = 256, 64

# Whole numbers up to here are exact in floating point.
EXACT = 2.0 ** 53
LARGEST = 2 ** 63 - 1


def _matrix(blocks: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Keys and vectors of a block."""
    rows = blocks.values
    keys = rows.field(0).to_numpy()
    return keys, rows.field(1).flatten().to_numpy().reshape(len(keys), -1)


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as unbounded integers."""
    return vectors.astype(object) @ query.astype(object)


class Pivots:
    """Pivot vectors, taken from the candidates, in the space with one more component."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, longest: float):
        """``longest``: the largest squared length of any candidate."""
        self.keys, self.vectors, self.longest = keys, vectors, longest
        self.extra = np.sqrt(np.maximum(0, longest - (vectors ** 2).sum(axis=1)))

    def distances(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """One column for each vector, one row for each pivot."""
        vectors = vectors.astype(float)
        own = (vectors ** 2).sum(axis=1)
        extra = np.zeros(len(own)) if queries else np.sqrt(np.maximum(0, self.longest - own))
        size = own if queries else np.full(len(own), self.longest)
        square = size + self.longest - 2 * (self.vectors @ vectors.T + np.outer(self.extra, extra))
        return np.sqrt(np.maximum(0, square))

    def search(self, query_keys, queries, keys, vectors, table, k):
        """For each query with any: its number, positions and scores of its best candidates.

        ``table``: the candidates' distances to the pivots. Candidates below k pivots are
        left out, as they can't be among the best of the whole table.
        """
        whole, vectors, asked, queries = vectors, vectors.astype(float), queries, queries.astype(float)
        # The most that rounding adds to a score; none below 2^53.
        longest = max(np.abs(v).max(initial=0) for v in (vectors, self.vectors))
        largest = np.abs(queries).max(initial=0) * longest * queries.shape[1]
        error = 0.0 if largest < EXACT else largest * queries.shape[1] * 2.0 ** -50
        near = self.distances(queries, queries=True)
        known = queries @ self.vectors.T
        known[query_keys[:, None] == self.keys] = -np.inf
        least = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(queries), -np.inf)
        least -= 2 * error
        size = (queries ** 2).sum(axis=1) + self.longest
        gaps, near = np.empty_like(table), near.astype(table.dtype)
        slack = 1e-5 * np.sqrt(self.longest)  # more than rounding can add to a gap
        for start in range(0, len(queries), QUERY_STRIDE):
            own = range(start, min(start + QUERY_STRIDE, len(queries)))
            open_ = np.zeros((len(own), len(keys)), bool)
            for row, i in enumerate(own):
                np.subtract(table, near[:, i, None], out=gaps)
                gap = np.abs(gaps, out=gaps).max(axis=0)
                bound = (size[i] - np.maximum(0, gap - slack) ** 2) / 2 + 0.5 + size[i] * 1e-12
                bound[keys == query_keys[i]] = -np.inf
                # The highest bounds come first; their k-th score stops the rest.
                first = np.argpartition(-bound, STRIDE)[:STRIDE] if len(keys) > STRIDE else slice(None)
                score = (vectors[first] @ queries[i])[bound[first] > -np.inf]
                if len(score) >= k:
                    least[i] = max(least[i], np.partition(score, -k)[-k] - 2 * error)
                np.greater_equal(bound, max(least[i], -1e300), out=open_[row])
            some = np.flatnonzero(open_.any(axis=0))
            scores = queries[own.start:own.stop] @ vectors[some].T
            good = open_[:, some] & (scores >= least[own.start:own.stop, None])
            for row, i in enumerate(own):
                best = np.flatnonzero(good[row])
                if not len(best):
                    continue
                own_scores = scores[row, best] if not error else _exact_scores(asked[start + row], whole[some[best]])
                order = np.lexsort((keys[some[best]], -own_scores)) if not error else np.array(
                    sorted(range(len(best)), key=lambda j: (-own_scores[j], keys[some[best[j]]])))
                yield i, some[best[order[:k]]], own_scores[order[:k]]


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int, pivots: int = PIVOTS,
                seed: int = 1) -> DataFrame:
    """query_id, rank, vec_id, score: the k candidates with the highest inner products.

    Both tables have two columns: a 64-bit key and an array of integers. A score that exceeds
    a 64-bit integer is given as the largest or smallest one. A candidate
    with the query's own key is no answer. Ties go to the smaller key. Null keys and
    vectors, vectors with null components and those of another length than the
    candidates' most common one take no part; of rows with equal keys, one does.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    prepare_workers(spark)

    def clean(df: DataFrame) -> DataFrame:
        df = df.toDF("key", "vector").where("key is not null and vector is not null")
        return df.where(~F.exists("vector", lambda x: x.isNull())).groupBy("key").agg(
            F.max("vector").alias("vector")).checkpoint()

    candidates, queries = clean(candidates), clean(queries)
    common = (candidates.groupBy(F.size("vector").alias("size")).count()
              .orderBy(F.desc("count"), "size").first())
    result = "query_id long, rank int, vec_id long, score long"
    if not common or not common[0]:
        return spark.createDataFrame([], result)
    candidates, queries = (df.where(F.size("vector") == common[0]) for df in (candidates, queries))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = candidates.agg(F.max(square)).first()[0]
    chosen = candidates.orderBy(seeded_order(F.col("key"), seed)).limit(pivots).collect()
    shared = spark.sparkContext.broadcast(Pivots(
        np.array([r[0] for r in chosen]), np.array([r[1] for r in chosen], float), float(longest)))

    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        n = max(1, -(-df.count() // rows))
        own = df.groupBy(F.pmod(F.xxhash64("key"), F.lit(n)).alias("block"))
        return own.agg(F.collect_list(F.struct("key", "vector")).alias("rows")), n

    def add_table(batches):
        for batch in batches:
            for block, rows in zip(batch.column(0), batch.column(1)):
                table = shared.value.distances(_matrix(rows)[1], queries=False).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([rows.as_py()], rows.type),
                     pa.array([table.tobytes()])], ["block", "rows", "pivot_table"])

    (asked, n_asked), (held, n_held) = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    held = held.mapInArrow(add_table, T.StructType([
        *held.schema.fields, T.StructField("pivot_table", T.BinaryType())]))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    cells = (asked.select(F.col("block").alias("a"), F.col("rows").alias("asked"), every(n_held).alias("b"))
             .join(held.select(F.col("block").alias("b"), "rows", "pivot_table", every(n_asked).alias("a")),
                   ["a", "b"]))

    def search(batches):
        for batch in batches:
            for asked, rows, table in zip(*batch.columns):
                query_keys, wanted = _matrix(asked)
                keys, vectors = _matrix(rows)
                table = np.frombuffer(table.as_py(), np.float32).reshape(-1, len(keys))
                for i, best, scores in shared.value.search(query_keys, wanted, keys, vectors, table, k):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query_keys[i])), pa.array(keys[best]),
                         pa.array(np.clip(scores, -LARGEST - 1, LARGEST).astype(np.int64))
                         if scores.dtype == object else pa.array(scores.astype(np.int64))],
                        ["query_id", "vec_id", "score"])

    found = cells.select("asked", "rows", "pivot_table").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k best matches of every twentieth embedding among all others.

    Components are scaled by 64 and rounded down. Vectors with a null or non-finite
    component take no part.
    """
    rows = read_text_table(spark, root, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long")).alias("v"))
    return exact_top_k(rows, rows.where("vec_id % 20 = 0"), k)
