"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all their words and over short
byte strings ("marks") that toxic examples hold more often than others. One insult is
little beside the many other words of a text, so marks weigh more the stronger their
link is. The examples lie in an inverted index, similar ones side by side in blocks. A
block's largest weight for each common word bounds the cosine of all its examples, so
blocks are passed over where the bound is too low; the nearest examples are still exact.
Near examples vote with more weight, toxic and clean ones alike; the fewer and farther
they are, the closer the score stays to that of a text without marks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import held_out, read_text_table, seeded_order
from quarry.llm.textbatch import (GramTable, append_result, packed_grams, prepare_workers,
                                  row_groups, text_buffer, windows)
from quarry.session import checkpoint_dir

TERM_BYTES = 5
PAD = " " * TERM_BYTES

# Labelled rows that become examples, chosen by a seeded hash of the id.
MAX_EXAMPLES = 12_000

# Strings become terms if more toxic than other examples hold them and the log-likelihood
# ratio of this link is beyond chance for the many strings tried.
LEAST_RATIO = 20.0

# How much more than a word a string weighs whose link is just beyond chance.
MARK_WEIGHT = 3.0

# Words that a larger share of examples holds are compared as a dense matrix.
COMMON_SHARE = 0.02

# Texts compared with the examples at once, examples in a block, most promising blocks
# that a text is compared with first, and examples whose likeness decides which others
# share blocks.
ROWS_AT_ONCE = 250
BLOCK_ROWS = 64
FIRST_BLOCKS = 8
SEEDS = 16

# Bytes of a word that its hash depends on.
HASHED_BYTES = 64

NEIGHBOURS = 15
TOXIC_FROM = 0.3

RESULT = T.StructType([
    T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()),
    T.StructField("evidence", T.ArrayType(T.LongType()))])


def _rows_and_terms(texts: pa.Array, terms: GramTable | None):
    """Distinct (row, term) pairs of a batch and how often each occurs.

    Terms are the strings themselves, or their positions in ``terms`` if given.
    """
    data, offsets = text_buffer(pc.utf8_lower(pc.fill_null(texts, "")), PAD)
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, end in windows(offsets):
        start = max(start, TERM_BYTES + int(offsets[0]))
        if start >= end:
            continue
        grams = packed_grams(data, start, end, TERM_BYTES)
        at = np.arange(start, end)
        if terms is not None:
            hit, position = terms.matches(grams)
            grams, at = position.astype(np.uint64), at[hit]
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at - offsets[row] >= TERM_BYTES
        rows.append(row[inside])
        found.append(grams[inside])
    pairs = np.concatenate(rows).astype(np.uint64) << np.uint64(8 * TERM_BYTES) | np.concatenate(found)
    pairs, n = np.unique(pairs, return_counts=True)
    mask = np.uint64((1 << 8 * TERM_BYTES) - 1)
    return (pairs >> np.uint64(8 * TERM_BYTES)).astype(np.int64), pairs & mask, n


def linked_terms(examples: DataFrame, text: str, label: str, least_ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """The strings that mark toxic examples, sorted, and their strengths.

    Strength is the log-likelihood ratio of the counts of examples of either label
    with and without the string.
    """
    totals = {r[0]: r[1] for r in examples.groupBy(label).count().collect()}
    good, bad = totals.get(0, 0), totals.get(1, 0)
    if not good or not bad:
        return np.zeros(0, np.uint64), np.zeros(0)

    def run(batches):
        for batch in batches:
            rows, grams, _ = _rows_and_terms(batch.column(0), None)
            toxic = batch.column(1).to_numpy(zero_copy_only=False)[rows] == 1
            keys, at = np.unique(grams, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.astype(np.int64)),
                 pa.array(np.bincount(at, ~toxic, len(keys)).astype(np.int64)),
                 pa.array(np.bincount(at, toxic, len(keys)).astype(np.int64))],
                ["term", "good", "bad"])

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    a, b, n = F.col("good"), F.col("bad"), float(good + bad)
    ratio = 2 * (part(a, (a + b) * good / n) + part(b, (a + b) * bad / n)
                 + part(good - a, (n - a - b) * good / n) + part(bad - b, (n - a - b) * bad / n))
    prepare_workers(examples.sparkSession)
    top = (examples.select(text, label).mapInArrow(run, "term long, good long, bad long")
           .groupBy("term").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
           .where(b > a).select("term", ratio.alias("ratio"))
           .where(F.col("ratio") >= least_ratio))
    found = sorted(tuple(r) for r in top.collect())
    return np.array([r[0] for r in found], np.uint64), np.array([r[1] for r in found], float)


def _rows_and_words(texts: pa.Array):
    """Distinct (row, word) pairs of a batch and how often each occurs: rows, places in
    the array of distinct words, counts, and that array."""
    split = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM\pN]+")
    words = pc.list_flatten(split)
    real = pc.not_equal(words, "")
    rows = pc.list_parent_indices(split).filter(real).to_numpy().astype(np.int64)
    words = words.filter(real).dictionary_encode()
    size = max(1, len(words.dictionary))
    pairs, n = np.unique(rows * size + words.indices.to_numpy(), return_counts=True)
    return pairs // size, pairs % size, n, words.dictionary


def vocabulary(examples: DataFrame, text: str) -> pa.Array:
    """All words of the examples, sorted."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([_rows_and_words(batch.column(0))[3]], ["word"])

    words = examples.select(text).mapInArrow(run, "word string").distinct().toArrow().column(0)
    return words.combine_chunks().sort() if len(words) else pa.array([], pa.string())


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's length and first ``HASHED_BYTES`` bytes."""
    data, offsets = text_buffer(words, " ")  # with the space, none is empty
    keys = np.diff(offsets).astype(np.uint64)
    powers = np.cumprod(np.full(HASHED_BYTES, 11400714819323198485, np.uint64))
    for start, end in row_groups(offsets):
        size = np.minimum(np.diff(offsets[start:end + 1]), HASHED_BYTES)
        first = np.cumsum(size) - size
        inside = np.arange(size.sum()) - np.repeat(first, size)
        digits = data[np.repeat(offsets[start:end], size) + inside]
        keys[start:end] += np.add.reduceat(digits * powers[inside], first)
    return keys


class WordTable:
    """Finds the positions of words in a set of distinct words, by their hashes."""

    def __init__(self, words: pa.Array):
        keys = word_keys(words)
        self.words, self.order = words, np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

    def find(self, wanted: pa.Array) -> np.ndarray:
        """The position of each word, -1 where it isn't there."""
        found = np.full(len(wanted), -1)
        if not len(self.keys) or not len(wanted):
            return found
        keys = word_keys(wanted)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = np.flatnonzero(self.keys[at] == keys)
        found[hit] = self.order[at[hit]]
        same = pc.equal(self.words.take(pa.array(found[hit])), wanted.take(pa.array(hit)))
        other = hit[~same.to_numpy(zero_copy_only=False)]
        if len(other):  # different words with equal hashes
            found[other] = pc.fill_null(pc.index_in(wanted.take(pa.array(other)), self.words), -1).to_numpy()
        return found


class ExampleIndex:
    """The unit vectors of all examples. Features are the words, then the marks."""

    def __init__(self, words: pa.Array, marks: np.ndarray, strength: np.ndarray):
        self.words, self.marks = WordTable(words), GramTable(marks)
        # The last entry stands for words that no example holds.
        self.weight_of = np.concatenate([np.ones(len(words)), strength, [1.0]])
        self.fill(*(np.zeros(0, np.int64),) * 4, np.zeros(0), 0.0)

    def features(self, texts: pa.Array):
        """Rows, features and counts of a batch."""
        rows, at, n, words = _rows_and_words(texts)
        known = self.words.find(words)
        known[known < 0] = len(self.weight_of) - 1
        marked, marks, times = _rows_and_terms(texts, self.marks)
        return (np.concatenate([rows, marked]),
                np.concatenate([known[at], marks.astype(np.int64) + len(self.words.keys)]),
                np.concatenate([n, times]))

    def weigh(self, total: int, frequency: np.ndarray) -> None:
        """Rare features weigh more: ``frequency`` of ``total`` documents hold each."""
        self.weight_of = self.weight_of * (np.log((1 + total) / (1 + frequency)) + 1)

    def vectors(self, texts: pa.Array):
        """Rows, features and weights; those of a row have length 1 with its unknown words."""
        rows, found, n = self.features(texts)
        weights = (1 + np.log(n)) * self.weight_of[found]
        length = np.sqrt(np.bincount(rows, weights ** 2, len(texts)))
        known = found < len(self.weight_of) - 1
        return rows[known], found[known], (weights / length[rows])[known]

    def fill(self, ids: np.ndarray, toxic: np.ndarray, row: np.ndarray, feature: np.ndarray,
             weight: np.ndarray, rate: float) -> None:
        """``row``, ``feature`` and ``weight`` are the examples' vectors."""
        near = self._similar_first(len(ids), row, feature, weight)
        ids, toxic, row = ids[near], toxic[near], np.argsort(near)[row] if len(near) else row
        order = np.argsort(feature, kind="stable")
        self.ids, self.toxic, self.rate = ids, toxic.astype(float), rate
        self.row, self.weight = row[order].astype(np.int32), weight[order].astype(np.float32)
        self.first = np.searchsorted(feature[order], np.arange(len(self.weight_of) + 1))
        held = np.diff(self.first)
        self.common = np.full(len(held), -1)
        often = np.flatnonzero(held > COMMON_SHARE * len(ids))
        self.common[often] = np.arange(len(often))
        self.dense = None

    def _similar_first(self, n: int, row: np.ndarray, feature: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """An order of the examples in which those most like the same seed lie together."""
        likeness = np.zeros((min(n, SEEDS), n))
        for i, seed in enumerate(np.linspace(0, n - 1, len(likeness)).astype(int)):
            own = np.zeros(len(self.weight_of))
            own[feature[row == seed]] = weight[row == seed]
            likeness[i] = np.bincount(row, weight * own[feature], n)
        return np.argsort(likeness.argmax(axis=0), kind="stable") if n else np.zeros(0, np.int64)

    def _dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of common features, by example and the largest of each block, made where
        they are needed."""
        if self.dense is None:
            at = np.repeat(self.common, np.diff(self.first))
            weights = np.zeros((len(self.ids), self.common.max() + 1), np.float32)
            weights[self.row[at >= 0], at[at >= 0]] = self.weight[at >= 0]
            self.dense = weights, np.maximum.reduceat(weights, np.arange(0, len(weights), BLOCK_ROWS))
        return self.dense

    def _rare_products(self, rows: np.ndarray, features: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """What features outside the dense matrix add to the cosines of ``n`` texts with all
        examples. One text at a time, so that its intermediate arrays stay in the cache."""
        order = np.argsort(rows, kind="stable")
        features, weights = features[order], weights[order]
        size = self.first[features + 1] - self.first[features]
        ends = np.concatenate([[0], np.cumsum(size)])
        shift = self.first[features] - ends[:-1]
        cuts = np.searchsorted(rows[order], np.arange(n + 1))
        products = np.zeros((n, len(self.ids)), np.float32)
        for text, (start, end) in enumerate(zip(cuts, cuts[1:])):
            times = size[start:end]
            place = np.arange(ends[start], ends[end]) + np.repeat(shift[start:end], times)
            products[text] = np.bincount(self.row[place], np.repeat(weights[start:end], times) * self.weight[place],
                                         len(self.ids))
        return products

    def cosines(self, rows: np.ndarray, features: np.ndarray, weights: np.ndarray, n: int, k: int):
        """The cosine of each of ``n`` texts with all examples that can be among its ``k``
        nearest, and -1 for the others; and for each text a cosine that ``k`` examples reach."""
        (dense, most), at = self._dense(), self.common[features]
        often = at >= 0
        own = np.zeros((n, dense.shape[1]), np.float32)
        own[rows[often], at[often]] = weights[often]
        rare = self._rare_products(rows[~often], features[~often], weights[~often], n)
        bound = own @ most.T + np.maximum.reduceat(rare, np.arange(0, len(dense), BLOCK_ROWS), axis=1)
        found = np.full((n, len(most), BLOCK_ROWS), -1, np.float32)

        def compare(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                texts = np.flatnonzero(wanted[:, block])
                part = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
                cosine = own[texts] @ dense[part].T + rare[texts, part]
                found[texts, block, :cosine.shape[1]] = cosine

        # The k-th cosine in a text's most promising blocks rules out others.
        tried = np.argsort(-bound, axis=1)[:, :FIRST_BLOCKS]
        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, tried, True, axis=1)
        compare(first)
        seen = np.take_along_axis(found, tried[:, :, None], axis=1).reshape(n, -1)
        least = np.partition(seen, -k, axis=1)[:, -k] if seen.shape[1] > k else np.full(n, -1)
        compare(~first & (bound >= least[:, None] - 1e-5))
        return found.reshape(n, -1)[:, :len(self.ids)], least

    def nearest(self, texts: pa.Array, k: int):
        """For each row with a known word: row, positions and cosines of the k nearest
        examples that share a feature, nearest first."""
        rows, features, weights = self.vectors(texts)
        for start in range(0, len(texts), ROWS_AT_ONCE):
            n = min(ROWS_AT_ONCE, len(texts) - start)
            own = (rows >= start) & (rows < start + n)
            found = self.cosines(rows[own] - start, features[own], weights[own], n, k)
            for i, (cosine, reached) in enumerate(zip(*found)):
                near = np.flatnonzero(cosine >= max(reached - 1e-6, 1e-9))
                if len(near) > k:
                    near = near[cosine[near] >= np.partition(cosine[near], -k)[-k] - 1e-6]
                similar = np.round(cosine[near], 6)  # so that copies are equally near
                order = np.lexsort((self.ids[near], -similar))[:k]
                if len(order):
                    yield start + i, near[order], similar[order]

    def score(self, near: np.ndarray, similar: np.ndarray) -> float:
        """Weighted share of toxic examples among the near ones, with the share among
        examples without marks as one more vote of weight 1/2. An equal example weighs 10,
        one at cosine 1/2 less than 1."""
        votes = similar / (1.1 - np.minimum(similar, 1))
        return float((votes @ self.toxic[near] + 0.5 * self.rate) / (votes.sum() + 0.5))


def document_frequencies(docs: DataFrame, text: str, index: ExampleIndex) -> tuple[int, np.ndarray]:
    """The number of documents, and of those that hold each feature, over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        seen, rows = np.zeros(len(shared.value.weight_of), np.int64), 0
        for batch in batches:
            seen += np.bincount(shared.value.features(batch.column(0))[1], minlength=len(seen))
            rows += batch.num_rows
        seen[-1] = rows
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    prepare_workers(docs.sparkSession)
    found = (docs.select(text).mapInArrow(run, "at long, n long")
             .groupBy("at").agg(F.sum("n").alias("n")).toArrow())
    frequency = np.zeros(len(index.weight_of), np.int64)
    frequency[found.column("at").to_numpy()] = found.column("n").to_numpy()
    total, frequency[-1] = int(frequency[-1]), 1
    return total, frequency


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
          label: str = "toxic", max_examples: int = MAX_EXAMPLES, least_ratio: float = LEAST_RATIO,
          mark_weight: float = MARK_WEIGHT, seed: int = 3) -> ExampleIndex:
    """Build the index from labelled documents.

    At most ``max_examples`` labelled rows become examples, so the index has a fixed
    bound; the features' document frequencies are counted over all documents. Labels
    other than 0 and 1 and null ids are left out. Copies of one text are one example, or
    all their words would seem linked to their label; it has the smallest of their ids.
    """
    checkpoint_dir(docs.sparkSession)
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
              .groupBy(key).agg(F.max(label).alias(label))
              .orderBy(seeded_order(F.col(key), seed), key).limit(max_examples))
    examples = (docs.select(key, text).join(F.broadcast(chosen), key)
                .groupBy(text).agg(F.min(key).alias(key), F.max(label).alias(label))
                .select(key, text, label).checkpoint())
    marks, ratio = linked_terms(examples, text, label, least_ratio)
    index = ExampleIndex(vocabulary(examples, text), marks, mark_weight * np.sqrt(ratio / least_ratio))
    index.weigh(*document_frequencies(docs, text, index))
    blank = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        for batch in batches:
            rows, found, weights = blank.value.vectors(batch.column(1))
            order = np.argsort(rows, kind="stable")
            cuts = pa.array(np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(2).cast(pa.int32()),
                 pa.ListArray.from_arrays(cuts, pa.array(found[order].astype(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(weights[order].astype(np.float32)))],
                ["id", "toxic", "features", "weights"])

    vectors = examples.mapInArrow(
        run, "id long, toxic int, features array<int>, weights array<float>").toArrow().combine_chunks()
    ids, toxic = (vectors.column(i).to_numpy() for i in (0, 1))
    row = np.repeat(np.arange(len(ids)), pc.list_value_length(vectors.column(2)).to_numpy())
    feature, weight = (pc.list_flatten(vectors.column(i)).to_numpy() for i in (2, 3))
    unmarked = np.ones(len(ids), bool)
    unmarked[row[feature >= len(index.words.keys)]] = False
    index.fill(ids, toxic, row, feature, weight, float(toxic[unmarked].sum() / max(1, unmarked.sum())))
    return index


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text",
                   into: str = "toxicity", neighbours: int = NEIGHBOURS,
                   toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with the struct ``into``: score (0 to 1), predicted (0 or 1), evidence.

    ``evidence`` lists the ids of the examples that voted, nearest first. A text that
    is null, empty or shares no word with any example scores the share of toxic
    examples among those without marks. Ties between examples go to the smaller id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def prepare():
        index = shared.value

        def compute(batch: pa.RecordBatch) -> pa.Array:
            scores = np.full(batch.num_rows, index.rate)
            evidence: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for row, near, similar in index.nearest(batch.column(text), neighbours) if len(index.ids) else ():
                scores[row] = index.score(near, similar)
                evidence[row] = index.ids[near].tolist()
            return pa.StructArray.from_arrays(
                [pa.array(scores), pa.array((scores >= toxic_from).astype(np.int32)),
                 pa.array(evidence, pa.list_(pa.int64()))], ["score", "predicted", "evidence"])

        return compute

    return append_result(docs, into, RESULT, prepare)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, judged by examples that hold no held-out row."""
    docs = read_text_table(spark, root, "documents")
    labels = read_text_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return (score_toxicity(docs.select("doc_id", "text"), train(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                    "toxicity.score", "toxicity.predicted", "toxicity.evidence"))
