"""Packing tokenized documents into training sequences of fixed length.

How many pieces of each length there are decides the packing, so it is planned on
the histogram of lengths, which has no more entries than a sequence has tokens. The
linear program over configurations (sets of lengths that fit one sequence) is solved
by multiplicative weights: lengths that lag behind gain price, those ahead lose some,
and a knapsack finds the dearest configurations. Rounding keeps those that fill a sequence
to the last token; what is left goes best-fit into further ones. The plan then tells each
piece its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import append_result, prepare_workers
from quarry.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = "byte_bpe_50k.json"

# How words are cut out of a text before byte pairs are merged, for this vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern looks back over white space one character at a time, which fails for runs of
# about a million. Long runs are cut out here, as the pattern would: all but the last
# character is one word, unless the text ends there.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(f"(?<!{SPACE}){SPACE}{{1000,}}")

# Rounds of price changes in the linear program, and how sharply prices change.
ROUNDS = 100
PRICE_SLOPE = 5

PIECE = ("piece int, start long, length long, ids_crc32 long")


def read_vocabulary(folder: str, name: str = VOCABULARY) -> dict[bytes, int]:
    with open(os.path.join(folder, name), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_added_tokens(folder: str, name: str = ADDED_TOKENS) -> dict[str, int]:
    """Marks that are one token wherever a text holds them, such as <|endoftext|>."""
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Tokenizer:
    """Token ids of whole texts, however long and whatever they hold."""

    def __init__(self, vocabulary: dict[bytes, int], added: dict[str, int]):
        self.added = added
        self.marks = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True))) or '(?!)'})")
        self.words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=vocabulary, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Texts are cut at added tokens first; what lies between is tokenized on its own."""
        ids = []
        for i, part in enumerate(self.marks.split(text)):
            ids += [self.added[part]] if i % 2 else self._encode_plain(part)
        return ids

    def _encode_plain(self, text: str) -> list[int]:
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self.words.encode_ordinary(text[done:run.start()])
            ids += self.spaces.encode_ordinary(text[run.start():end])
            done = end
        return ids + self.words.encode_ordinary(text[done:])


def token_pieces(docs: DataFrame, tokenizers: str, key: str = "doc_id",
                 text: str = "text", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """key, piece, start, length, ids_crc32 for every piece of every document.

    A document is its text's token ids and an end mark. One longer than ``tokens`` is
    cut into pieces of that length, of which the first may be shorter. Null counts as
    empty. ``tokenizers`` is the folder that holds the vocabulary and its added tokens.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(tokenizers), read_added_tokens(tokenizers)))

    def run(batches):
        tokenizer = Tokenizer(*shared.value)
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*tokenizer.encode(value or ""), END_OF_DOCUMENT], "<u4")
                cuts = [0, *range(len(ids) % tokens or tokens, len(ids) + 1, tokens)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    found.append((piece, start, end - start, zlib.crc32(ids[start:end])))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {PIECE}")


def count_tokens(docs: DataFrame, tokenizers: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """``docs`` with the number of token ids of each text, its end mark included."""
    shared = docs.sparkSession.sparkContext.broadcast((read_vocabulary(tokenizers), read_added_tokens(tokenizers)))

    def prepare():
        tokenizer = Tokenizer(*shared.value)
        return lambda batch: pa.array(
            [len(tokenizer.encode(t.as_py() or "")) + 1 for t in batch.column(text)], pa.int64())

    return append_result(docs, into, T.LongType(), prepare)


def _fill(lengths: np.ndarray, price: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: for every room up to ``tokens``, the length to place first for the
    highest total price (-1: leave one token free), and what room is left then."""
    best = np.zeros(tokens + 1)
    pick = np.full(tokens + 1, -1)
    rest = np.arange(-1, tokens)
    for room in range(int(lengths[0]), tokens + 1):
        n = np.searchsorted(lengths, room, "right")
        value = best[room - lengths[:n]] + price[:n]
        at = int(value.argmax())
        best[room] = max(value[at], best[room - 1])
        if value[at] > best[room - 1]:
            pick[room], rest[room] = at, room - lengths[at]
    return pick, rest


def _configurations(lengths: np.ndarray, total: np.ndarray, tokens: int, rounds: int):
    """(configuration, times) for a fractional solution rounded as it is found.

    In every round each length that lags behind gets the dearest configuration that
    holds it, as often as it takes to catch up. Fractions are carried to the next round.
    """
    covered, carried = np.zeros(len(lengths)), np.zeros(len(lengths))
    for goal in np.arange(1, rounds + 1) / rounds:
        price = lengths / tokens * np.exp(PRICE_SLOPE * (goal - covered))
        pick, rest = (x.tolist() for x in _fill(lengths, price, tokens))
        for i in range(len(lengths) - 1, -1, -1):
            if covered[i] >= goal:
                continue
            own, room = Counter([i]), tokens - int(lengths[i])
            while room > 0:
                if pick[room] >= 0:
                    own[pick[room]] += 1
                room = rest[room]
            carried[i] += (goal - covered[i]) * total[i] / own[i]
            for j, times in own.items():
                covered[j] += (goal - covered[i]) * total[i] / own[i] * times / total[j] if j != i else 0
            covered[i] = goal
            n = int(carried[i] + 1e-9)
            if n:
                carried[i] -= n
                yield own, n


def _best_fit(lengths: np.ndarray, left: np.ndarray, groups: dict[int, list], tokens: int) -> None:
    """Put what is left, longest first, where the least room remains, else into new sequences."""
    for i in np.flatnonzero(left)[::-1]:
        length, n = int(lengths[i]), int(left[i])
        for room in sorted(r for r in groups if r >= length):
            while n and groups[room]:
                own, bins = groups[room].pop()
                fit = min(room // length, n)
                use = min(bins, n // fit)
                if bins > use:
                    groups[room].append((own, bins - use))
                groups[room - fit * length].append(({**own, length: own.get(length, 0) + fit}, use))
                n -= fit * use
        fit = tokens // length
        for times, use in ((fit, n // fit), (n % fit, 1)):
            if times and use:
                groups[tokens - times * length].append(({length: times}, use))


def plan_sequences(histogram: dict[int, int], tokens: int = SEQUENCE_TOKENS,
                   rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Configurations (length: times) and how many sequences use each.

    All pieces of the histogram get a place, each once.
    """
    lengths = np.array(sorted(n for n in histogram if histogram[n] > 0), np.int64)
    left = np.array([histogram[int(n)] for n in lengths], np.int64)
    groups: dict[int, list] = defaultdict(list)  # room left: (configuration, sequences)
    for own, n in _configurations(lengths, left.copy(), tokens, rounds) if len(lengths) else ():
        use = min(n, *(int(left[i]) // times for i, times in own.items()))
        if use and sum(int(lengths[i]) * times for i, times in own.items()) == tokens:
            for i, times in own.items():
                left[i] -= use * times
            groups[0].append(({int(lengths[i]): times for i, times in own.items()}, use))
    _best_fit(lengths, left, groups, tokens)
    return [(own, n) for same in groups.values() for own, n in same]


def _places(plan: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """One row for each length of each configuration: which ranks go there, and where."""
    rows, rank, sequence = [], Counter(), 0
    for own, n in plan:
        offset = 0
        for length, times in own.items():
            rows.append((length, rank[length], rank[length] + n * times, times, sequence, offset))
            rank[length] += n * times
            offset += length * times
        sequence += n
    return pd.DataFrame(rows, columns=["length", "from_rank", "to_rank", "times", "sequence", "place"])


def pack_pieces(pieces: DataFrame, order: list[str], tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset. ``length`` must be 1 to ``tokens``.

    ``order`` names columns that tell pieces apart; pieces equal in them are taken in
    any order. An empty table stays empty.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(histogram, tokens))
    if places.empty:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                             F.lit(0).cast("long").alias("offset"))
    # Ranks within a length: pieces are dealt into about as many groups as a group has
    # pieces, so that no length, however common, is ranked in one task.
    parts = F.broadcast(spark.createDataFrame(
        [(n, int(np.ceil(np.sqrt(count)))) for n, count in histogram.items()], "length long, parts long"))
    dealt = pieces.join(parts, "length").withColumn(
        "part", F.pmod(F.xxhash64(*order), "parts")).drop("parts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    own = Window.partitionBy("length", "part").orderBy(*order)
    ranked = (dealt.withColumn("rank", F.row_number().over(own) - 1).join(first, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("first")))
    # The plan has at most some thousand rows, whatever the number of pieces.
    table = spark.createDataFrame(places).groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("from_rank", "to_rank", "times", "sequence", "place"))).alias("ranges"))
    return _locate(ranked.join(F.broadcast(table), "length"), pieces.columns)


def _locate(ranked: DataFrame, columns: list[str]) -> DataFrame:
    place = F.element_at(F.filter("ranges", lambda r: (r["from_rank"] <= F.col("rank"))
                                  & (F.col("rank") < r["to_rank"])), 1)
    nth = F.col("rank") - F.col("at.from_rank")
    return ranked.withColumn("at", place).select(
        *columns, (F.col("at.sequence") + F.floor(nth / F.col("at.times"))).cast("long").alias("sequence_id"),
        (F.col("at.place") + nth % F.col("at.times") * F.col("length")).cast("long").alias("offset"))


def pack(docs: DataFrame, tokenizers: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document lies: key, piece, start, length, ids_crc32,
    sequence_id, offset. ``tokenizers`` is the folder that holds the vocabulary."""
    return pack_pieces(token_pieces(docs, tokenizers, key, text),
                       [key, "piece", "ids_crc32"])


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; TOKENIZER_DIR holds the vocabulary."""
    return pack(read_text_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
