"""Removal of lines that an earlier document already holds.

Lines are known by a 128-bit hash of their key. The hashes of all lines seen so far lie in
sorted runs, bucketed alike, so that a new batch of documents is merged against them
without moving them. What no run holds is new: it becomes a run of its own, with the
document that keeps the line. Once a level has enough runs they are merged into one run
of the next level, so their number grows with the logarithm of the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import free_name
from quarry.session import RunSpace, checkpoint_dir

# Shorter lines, such as headings and numbers, repeat by chance and always stay.
LEAST_CHARACTERS = 10

# Runs of one level that make a run of the next.
FAN_OUT = 3

# Stored documents are taken in so many batches, in the order of their ids.
BATCHES = 6

WHITE_SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

HASH = ["high", "low"]


def line_key(line: Column) -> Column:
    """What lines are compared by: white space at both ends goes, A to Z become small."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    plain = F.octet_length(line) == F.length(line)
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, CAPITALS, CAPITALS.lower()))


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The hashes of all lines seen so far, in levels of sorted runs.

    Runs are tables of a ``RunSpace``. ``buckets`` defaults to the session's number of
    shuffle partitions.
    """

    def __init__(self, space: RunSpace, fan_out: int = FAN_OUT, buckets: int | None = None):
        self.space, self.fan_out = space, fan_out
        self.buckets = buckets or int(space.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.written = 0

    def tables(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _write(self, rows: DataFrame, level: int) -> str:
        table = self.space.table(f"run_{self.written}")
        self.written += 1
        (rows.repartition(self.buckets, *HASH).write.format("parquet")
             .bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(table))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(table)
        return table

    def compact(self) -> None:
        """Merge every level that is full into one run of the next."""
        spark = self.space.spark
        for level in range(len(self.levels)):
            runs = self.levels[level]
            if len(runs) >= self.fan_out:
                self._write(reduce(DataFrame.unionByName, map(spark.table, runs)), level + 1)
                self.levels[level] = []
                for run in runs:
                    spark.sql(f"DROP TABLE {run}")

    def add(self, held: DataFrame) -> DataFrame:
        """Store the hashes that no run holds yet and return them, each with its ``owner``,
        the smallest ``holder``. ``held`` has the columns high, low and holder."""
        self.compact()
        new = held.groupBy(*HASH).agg(F.min("holder").alias("owner"))
        for run in self.tables():
            new = new.join(self.space.spark.table(run).select(*HASH), HASH, "left_anti")
        return self.space.spark.table(self._write(new, 0))


def drop_known_lines(docs: DataFrame, runs: LineRuns, key: str = "doc_id", text: str = "text",
                     least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` without the lines that an earlier batch or a smaller key already holds.

    The document with the smallest key keeps all its copies of a line. Lines whose key
    has fewer than ``least`` characters always stay. Adds ``n_lines`` (before dropping)
    and ``n_dropped``; columns of these names are replaced. Null and empty texts are one
    empty line. Rows with equal keys count as one document, and so do all rows without a
    key, which come last. The lines of this batch are added to ``runs``.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    line = F.explode(F.transform(_text_lines(F.col(text)), lambda x, i: F.struct(line_key(x).alias("key"), i.alias("at"))))
    # Rows with equal keys may hold different texts, so places go by both.
    lines = (docs.select(F.col(key).alias("holder"), F.xxhash64(text).alias("text_hash"), line.alias("line"))
             .where(F.length("line.key") >= least)
             .select("holder", "text_hash", F.col("line.at").alias("at"), F.xxhash64("line.key").alias("high"),
                     F.xxhash64(F.lit(1), "line.key").alias("low")).checkpoint())
    new = runs.add(lines)
    kept = reduce(Column.__and__, (lines[h] == new[h] for h in HASH)) & lines["holder"].eqNullSafe(new["owner"])
    # Written, since runs may have been merged by the time the texts are read.
    dropped = (lines.join(new, kept, "left_anti").groupBy("holder", "text_hash")
               .agg(F.array_sort(F.collect_set("at")).alias("dropped")).checkpoint())
    return _without_lines(docs, dropped, key, text)


def _without_lines(docs: DataFrame, dropped: DataFrame, key: str, text: str) -> DataFrame:
    """Texts without the lines at the places (from 0, ascending) in ``dropped``."""
    lines, same, places = (free_name(docs, n) for n in ("lines", "text_hash", "dropped"))
    holder = free_name(docs, "holder")
    cut = docs.select(*(F.col(c) for c in docs.columns if c != text), F.xxhash64(text).alias(same),
                      _text_lines(F.col(text)).alias(lines))
    both = cut.join(dropped.toDF(holder, f"{same}_", places),
                    cut[key].eqNullSafe(F.col(holder)) & (cut[same] == F.col(f"{same}_")), "left")
    at = F.coalesce(places, F.array().cast("array<int>"))
    borders = F.concat(F.array(F.lit(-1)), at, F.array(F.size(lines)))
    # Between two dropped lines lies a stretch that stays.
    stretches = F.zip_with(F.slice(borders, F.lit(1), F.size(borders) - 1), F.slice(borders, 2, F.size(borders) - 1),
                           lambda a, b: F.slice(F.col(lines), a + 2, b - a - 1))
    return both.select(*(F.array_join(F.flatten(stretches), "\n").alias(text) if c == text else F.col(c)
                         for c in docs.columns),
                       F.size(lines).cast("long").alias("n_lines"), F.size(at).cast("long").alias("n_dropped"))


def drop_repeated_lines(spark: SparkSession, root: str, batches: int = BATCHES) -> DataFrame:
    """Every document without the lines that a document with a smaller id holds: the number
    of its lines, of those dropped and the SHA-256 of the text that is left."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    runs = LineRuns(RunSpace(spark, "line_runs"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    borders = [None, *sorted(set(cuts)), None]
    found = []
    for after, upto in zip(borders, borders[1:]):
        inside = F.lit(True) if after is None else F.col("doc_id") > after
        # Without an id a document comes last.
        inside = inside & (F.col("doc_id") <= upto) if upto is not None else inside | F.col("doc_id").isNull()
        found.append(drop_known_lines(docs.where(inside), runs))
    return reduce(DataFrame.unionByName, found).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
