"""Language identification by prediction by partial matching.

Every language gets a tree of byte contexts: how often each byte followed each
context of up to three bytes in training text. A byte that never followed a
context costs an escape and is looked up after the next shorter one. The bits
this takes for a whole text, with the counts frozen after training, are the
text's code length; the language with the shortest code wins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import held_out, read_text_table, seeded_order
from quarry.llm.textbatch import (GramTable, append_result, free_name, packed_grams,
                                  prepare_workers, sum_by_row, text_buffer, windows)

CONTEXT_BYTES = 3
PAD = " " * CONTEXT_BYTES
UNDETERMINED = "und"

# About so many documents of each language train its tree, chosen by a seeded
# hash of the id; a language with fewer gives all it has.
TRAINING_DOCS = 3000

# A text counts as at most so many bytes of evidence when its score is formed:
# neighbouring bytes aren't independent, and full code lengths would make every
# score 1.
EVIDENCE_BYTES = 24

RESULT = T.StructType([T.StructField("lang_pred", T.StringType()),
                       T.StructField("score", T.DoubleType())])


class CodeLengths:
    """Bits that each language's frozen tree needs for a byte after its context.

    ``levels[m]`` covers byte strings of length m + 1: the last byte is coded after
    the m bytes before it. Strings seen in any language have their bits stored, for
    all languages; for the others the escapes of the context are added to the bits
    of the string without its first byte.
    """

    def __init__(self, counts: pd.DataFrame):
        """``counts``: lang, gram (context and byte as one integer), n; all above zero."""
        self.langs = sorted(counts["lang"].unique())
        lang = np.searchsorted(self.langs, counts["lang"].to_numpy(str)) if self.langs else []
        full = counts["gram"].to_numpy(np.uint32)
        self.levels = []
        for order in range(CONTEXT_BYTES + 1):
            grams = full & np.uint32((1 << 8 * (order + 1)) - 1)
            keys, at = np.unique(grams, return_inverse=True)
            seen = np.zeros((len(keys), len(self.langs)))
            np.add.at(seen, (at, lang), counts["n"].to_numpy())
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True) if order \
                else (np.zeros(1, np.uint32), np.zeros(len(keys), int))
            # The last byte varies over the keys of a context, which is what precedes it.
            total, kinds = (np.zeros((len(contexts), len(self.langs))) for _ in range(2))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                own = -np.log2(seen / (total + kinds)[of])
            shorter = self.bits(keys & np.uint32((1 << 8 * order) - 1), order - 1)
            bits = np.where(seen > 0, own, escape[of] + shorter).astype(np.float32)
            self.levels.append((GramTable(keys), bits, GramTable(contexts),
                                escape.astype(np.float32)))

    def bits(self, grams: np.ndarray, order: int = CONTEXT_BYTES) -> np.ndarray:
        """One row for each string, one column for each language."""
        if order < 0:
            return np.full((len(grams), len(self.langs)), 8, np.float32)
        table, known, contexts, escape = self.levels[order]
        at = table.find(grams)
        bits = known[at]
        new = np.flatnonzero(at < 0)
        if len(new):
            rest = grams[new]
            before = contexts.find(rest >> np.uint32(8)) if order else np.zeros(len(new), int)
            short = rest & np.uint32((1 << 8 * order) - 1)
            bits[new] = np.where(before[:, None] < 0, 0, escape[before]) + self.bits(short, order - 1)
        return bits


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def count_contexts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """lang, gram, n: how often each byte followed each context of CONTEXT_BYTES bytes."""
    prepare_workers(docs.sparkSession)

    def run(batches):
        for batch in batches:
            data, offsets = text_buffer(_lower(batch.column(0)), PAD)
            codes = batch.column(1).dictionary_encode()
            of = codes.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
            starts = offsets[:-1]
            for start, end in windows(offsets):
                start = max(start, CONTEXT_BYTES + int(offsets[0]))
                if start >= end:
                    continue
                row = np.searchsorted(offsets, np.arange(start, end), "right") - 1
                inside = np.arange(start, end) - starts[row] >= CONTEXT_BYTES
                grams = packed_grams(data, start, end, CONTEXT_BYTES + 1)[inside]
                keys, n = np.unique(of[row[inside]] << np.uint64(32) | grams, return_counts=True)
                langs = codes.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [langs, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                     pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    return (docs.select(text, lang).mapInArrow(run, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = TRAINING_DOCS, seed: int = 9) -> CodeLengths:
    """Learn the trees from documents with a language and a text.

    The sample is bounded by ``docs_per_language``, so the model's size doesn't grow
    with the table. Without any such document the model knows no language.
    """
    docs = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    sizes = {r[0]: r[1] for r in docs.groupBy(lang).count().collect()}
    if not sizes:
        return CodeLengths(pd.DataFrame({"lang": [], "gram": [], "n": []}))
    share = F.create_map(*(F.lit(x) for name, n in sizes.items()
                           for x in (name, min(1.0, docs_per_language / n))))
    place = F.pmod(seeded_order(F.col(key), seed), F.lit(1 << 30)) / float(1 << 30)
    sample = docs.where(place < share[F.col(lang)])
    return CodeLengths(count_contexts(sample, text, lang).toPandas())


def identify_language(docs: DataFrame, model: CodeLengths, text: str = "text",
                      into: str = "language") -> DataFrame:
    """``docs`` with the struct ``into``: lang_pred and score (0 to 1).

    A text that is null or has no letter gets ``und`` with score 0, and so does every
    text if the model knows no language. Equal code lengths go to the language that
    sorts first. Repeated rows get equal results.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)
    letters = free_name(docs, "has_letters")

    def prepare():
        lengths = model.value
        names = np.array([*lengths.langs, UNDETERMINED], object)

        def compute(batch: pa.RecordBatch) -> pa.Array:
            data, offsets = text_buffer(_lower(batch.column(text)), PAD)
            known = batch.column(letters).to_numpy(zero_copy_only=False).astype(bool)
            if not lengths.langs:
                known[:] = False
            total = np.zeros((len(known), max(1, len(lengths.langs))))
            for start, end in windows(offsets) if known.any() else ():
                start = max(start, CONTEXT_BYTES + int(offsets[0]))
                if start >= end:
                    continue
                bits = lengths.bits(packed_grams(data, start, end, CONTEXT_BYTES + 1))
                for i in range(CONTEXT_BYTES):  # the padding isn't part of the text
                    pads = offsets[:-1] + i - start
                    bits[pads[(pads >= 0) & (pads < len(bits))]] = 0
                sum_by_row(bits, start, offsets, total)
            n = np.maximum(1, np.diff(offsets) - CONTEXT_BYTES)
            best = total.argmin(axis=1)
            behind = (total - total.min(axis=1, keepdims=True)) / n[:, None]
            score = 1 / np.exp2(-behind * np.minimum(n, EVIDENCE_BYTES)[:, None]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], ["lang_pred", "score"])

        return compute

    marked = docs.withColumn(letters, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    return append_result(marked, into, RESULT, prepare).drop(letters)


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, from trees that never saw a held-out row."""
    docs = read_text_table(spark, root, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*"))
