"""Quality rules as a short-circuit cascade.

Every rule looks at one feature of a text. On a sample of the table, each feature is
timed and each rule's share of rejected texts counted; the rule with the most
rejections per second comes first, and a text that fails a rule isn't shown to the
later ones. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.inputs import read_text_table, seeded_order
from quarry.llm.textbatch import append_result, prepare_workers, row_groups, text_buffer

WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Rows on which costs and rejections are estimated.
SAMPLE_ROWS = 2000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER = _UPPER | np.roll(_UPPER, 32)
_LETTER[0x80:] = True  # parts of letters outside ASCII
_SHOUT = np.zeros(256, bool)
_SHOUT[ord("!")] = True

# A random number for every byte value, and an odd multiplier with its inverse
# modulo 2^64: the hash of a byte string is the sum of its bytes' numbers, each times a
# power of the multiplier.
_NUMBER = np.random.default_rng(6).integers(0, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, np.uint64(base), np.uint64)
    if n:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class Texts:
    """The words and lines of some texts, found once and shared by all features.

    Words are runs of bytes other than ASCII white space.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets - offsets[0], len(offsets) - 1
        breaks = _SPACE[data]
        row_start = np.zeros(len(data) + 1, bool)
        row_start[self.offsets] = True
        before = np.concatenate([[True], breaks])[:len(data)] | row_start[:-1]
        after = np.concatenate([breaks, [True]])[1:len(data) + 1] | row_start[1:]
        self.starts = np.flatnonzero(~breaks & before)
        self.ends = np.flatnonzero(~breaks & after) + 1
        self.word_row = np.searchsorted(self.offsets, self.starts, "right") - 1
        self.n_words = np.bincount(self.word_row, minlength=self.n)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each text."""
        total = np.concatenate([[0], np.cumsum(flags)])
        return np.diff(total[self.offsets])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal ranges have equal hashes."""
        if not hasattr(self, "_sums"):
            n = len(self.data)
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                _NUMBER[self.data] * _powers(_STEP, n), dtype=np.uint64)])
            self._back = _powers(_BACK, n + 1)
        return _mix((self._sums[ends] - self._sums[starts]) * self._back[starts]
                    + (ends - starts).astype(np.uint64))

    def word_hashes(self) -> np.ndarray:
        if not hasattr(self, "_words"):
            self._words = self.hashes(self.starts, self.ends)
        return self._words


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its row holds an equal one, and whether an earlier one."""
    keys = _mix(hashes + rows.astype(np.uint64) * np.uint64(_STEP))
    _, first, at, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return n[at] > 1, first[at] != np.arange(len(keys))


def word_chars(t: Texts) -> np.ndarray:
    """Code points in words."""
    return t.count(~_SPACE[t.data] & ((t.data & 0xC0) != 0x80))


def n_symbols(t: Texts) -> np.ndarray:
    return t.count(_SYMBOL[t.data])


def n_dup_lines(t: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    cut = np.flatnonzero(t.data == 0x0A)
    starts = np.union1d(t.offsets[:-1], cut + 1)
    rows = np.searchsorted(t.offsets, starts, "right") - 1
    keep = (starts < len(t.data)) & (rows < t.n)
    starts, rows = starts[keep], rows[keep]
    ends = np.minimum(np.concatenate([cut, [len(t.data)]])[np.searchsorted(cut, starts)],
                      t.offsets[rows + 1])
    worded = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends, rows = starts[worded], ends[worded], rows[worded]
    _, again = _repeated(rows, t.hashes(starts, ends))
    return np.bincount(rows[again], minlength=t.n)


def n_repeat_words(t: Texts, window: int = WINDOW_WORDS) -> np.ndarray:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    n = len(t.starts) - window + 1
    if n < 1:
        return np.zeros(t.n, np.int64)
    words = t.word_hashes()
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(_STEP) + words[i:i + n]
    at = np.flatnonzero(t.word_row[:n] == t.word_row[window - 1:])
    twice, _ = _repeated(t.word_row[at], runs[at])
    edge = np.zeros(len(t.starts) + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + window, -1)
    return np.bincount(t.word_row[np.cumsum(edge[:-1]) > 0], minlength=t.n)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(1, whole)


def _same_word_share(t: Texts) -> np.ndarray:
    """Share of words that equal the word before them."""
    words = t.word_hashes()
    same = (words[1:] == words[:-1]) & (t.word_row[1:] == t.word_row[:-1])
    return _share(np.bincount(t.word_row[1:][same], minlength=t.n), t.n_words)


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose feature lies outside [least, most]."""

    name: str
    feature: Callable[[Texts], np.ndarray]
    least: float = -np.inf
    most: float = np.inf

    def rejects(self, texts: Texts) -> np.ndarray:
        value = self.feature(texts)
        return (value < self.least) | (value > self.most)


RULES = (
    Rule("word_length", lambda t: _share(word_chars(t), t.n_words), 2, 14),
    Rule("symbols", lambda t: _share(n_symbols(t), t.n_words), most=0.25),
    Rule("exclamations", lambda t: _share(t.count(_SHOUT[t.data]), t.n_words), most=0.5),
    Rule("capitals", lambda t: _share(t.count(_UPPER[t.data]), t.count(_LETTER[t.data])), most=0.5),
    Rule("letters", lambda t: _share(t.count(_LETTER[t.data]), word_chars(t)), 0.5),
    Rule("same_word", _same_word_share, most=0.3),
    Rule("repeated_lines", lambda t: _share(n_dup_lines(t), 1 + t.count(t.data == 0x0A)), most=0.5),
)


def _texts(column: pa.Array):
    """The batch's texts in groups, with the rows each group covers."""
    data, offsets = text_buffer(column)
    for start, end in row_groups(offsets):
        yield start, end, Texts(data[offsets[start]:offsets[end]], offsets[start:end + 1])


def plan_cascade(docs: DataFrame, text: str = "text", key: str = "doc_id",
                 rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
                 seed: int = 6) -> tuple[Rule, ...]:
    """``rules`` in the order of rejected texts per second, measured on a sample.

    The sample has about ``sample_rows`` rows, chosen by a seeded hash of the key. Rules
    that reject nothing there come last, the cheapest first.
    """
    prepare_workers(docs.sparkSession)
    share = int(min(1.0, sample_rows / max(1, docs.count())) * (1 << 30))
    sample = docs.where(F.pmod(F.coalesce(seeded_order(F.col(key), seed), F.lit(0)),
                               F.lit(1 << 30)) < share)

    def measure(batches):
        for batch in batches:
            for _, _, texts in _texts(batch.column(0)):
                texts.word_hashes()  # shared work isn't charged to the rule that comes first
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = int(rule.rejects(texts).sum())
                    yield pa.RecordBatch.from_pylist(
                        [{"rule": i, "rejected": rejected, "seconds": time.perf_counter() - began}])

    measured = (sample.select(text).mapInArrow(measure, "rule long, rejected long, seconds double")
                .groupBy("rule").agg(F.sum("rejected"), F.sum("seconds")).collect())
    found = {i: (rejected / max(seconds, 1e-9), -seconds) for i, rejected, seconds in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: found.get(i, (0, 0)),
                                          reverse=True))


def _kept_rows(texts: Texts, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> Texts:
    """The chosen texts alone."""
    size = np.diff(offsets)[rows]
    at = np.repeat(offsets[rows] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    return Texts(data[at], np.concatenate([[0], np.cumsum(size)]))


RESULT = T.StructType([
    *(T.StructField(n, T.LongType()) for n in
      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
    T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text",
                into: str = "quality", least_words: int = 10,
                most_repeated: float = 0.2) -> DataFrame:
    """``docs`` with the struct ``into``: counts, base_failed and kept.

    A text with fewer than ``least_words`` words, or more than ``most_repeated`` of its
    words in repeated runs, fails before the cascade (``base_failed``);
    null and empty texts do too. The others pass the rules in the order given and stop
    at the first that rejects them. Repeated rows get equal results.
    """
    per_mille = round(1000 * most_repeated)

    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            counts, base_failed, kept = [], np.zeros(batch.num_rows, bool), np.zeros(batch.num_rows, bool)
            for start, end, texts in _texts(batch.column(text)):
                repeated = n_repeat_words(texts)
                counts.append(np.stack([texts.n_words, word_chars(texts), n_symbols(texts),
                                        n_dup_lines(texts), repeated]))
                base_failed[start:end] = ((texts.n_words < least_words)
                                          | (1000 * repeated > per_mille * texts.n_words))
                alive = np.flatnonzero(~base_failed[start:end])
                left = texts
                for rule in rules:
                    if len(alive) < left.n:
                        left = _kept_rows(texts, texts.data, texts.offsets, alive)
                    if not len(alive):
                        break
                    alive = alive[~rule.rejects(left)]
                kept[start + alive] = True
            counts = np.concatenate(counts, axis=1) if counts else np.zeros((5, 0), np.int64)
            return pa.StructArray.from_arrays(
                [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(base_failed), pa.array(kept)], RESULT.names)

        return compute

    return append_result(docs, into, RESULT, prepare)


def filter_documents(spark: SparkSession, root: str) -> DataFrame:
    """The counts and the verdict of the quality rules for every document."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    return apply_rules(docs, plan_cascade(docs)).select("doc_id", "quality.*")
