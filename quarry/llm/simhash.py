"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of the hashes of its word
shingles have it. Fingerprints that differ in a few bits link their documents.

All links are found by comparing tiles of distinct fingerprints, bit by bit. Two
fingerprints can't be closer than the sum of the differences between the bit counts
of their halves, or of their quarters. So fingerprints are tiled by the bit counts of
their halves and, inside a tile, by those of their quarters, and only tiles near
enough are compared.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.llm.inputs import read_text_table
from quarry.llm.textbatch import append_result, free_name, prepare_workers
from quarry.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# About so many fingerprints make a tile; more with equal bit counts make several.
TILE_ROWS = 4096

# Tiles with equal bit counts are dealt into lanes of so many, each compared on its own,
# so that the most common bit counts don't end up in one task.
LANE_TILES = 16

# The bit counts of both halves make the tile number; this many bits part them.
DIGIT = 8

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Only A-Z are lower-cased, and only ASCII white space parts words. Repeated
    shingles count each time. A text with fewer words than a shingle is one shingle.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) \
        if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return sum(1 << int(i) for i in np.flatnonzero(2 * bits > len(hashes)))


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the fingerprint of each text as a signed 64-bit integer."""

    def prepare():
        def compute(batch: pa.RecordBatch) -> pa.Array:
            values = [fingerprint(t.as_py(), words) for t in batch.column(text)]
            return pa.array(np.array(values, np.uint64).view(np.int64))

        return compute

    return append_result(docs, into, T.LongType(), prepare)


def _spanning_links(a: np.ndarray, b: np.ndarray, distance: int):
    """Pairs (i, j) with a[i] and b[j] at most ``distance`` bits apart.

    Of pairs that other pairs already connect, some are left out, so there are fewer
    pairs than fingerprints.
    """
    group = np.arange(len(a) + len(b))
    for start in range(0, len(a), 256):
        near = np.bitwise_count(a[start:start + 256, None] ^ b[None, :]) <= distance
        for i in np.flatnonzero(near.any(axis=1)):
            js = np.flatnonzero(near[i])
            i = i + start
            groups, first = np.unique(group[len(a) + js], return_index=True)
            new = groups != group[i]
            if new.any():
                group[np.isin(group, groups[new])] = group[i]
                yield from ((i, int(j)) for j in js[first[new]])


def _near_tiles(a: np.ndarray, b: np.ndarray, distance: int):
    """Parts of ``b`` with equal bit counts in all quarters, each with the part of ``a``
    whose counts are near enough."""
    counts = [np.bitwise_count(x.view(np.uint16)).reshape(-1, 4).astype(np.int8) for x in (a, b)]
    kinds, of = np.unique(counts[1].view(np.uint32).ravel(), return_inverse=True)
    order, cuts = np.argsort(of, kind="stable"), np.cumsum(np.bincount(of))[:-1]
    for kind, rows in zip(kinds.view(np.int8).reshape(-1, 4), np.split(order, cuts)):
        near = np.abs(counts[0] - kind).sum(axis=1) <= distance
        if near.any():
            yield a[near], b[rows]


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``prints`` has one column of distinct 64-bit integers. Every pair within the
    distance is connected, directly or by way of others.
    """
    prepare_workers(prints.sparkSession)
    value = F.col(prints.columns[0])
    tile = (F.bit_count(value.bitwiseAND(0xFFFFFFFF))
            + F.shiftleft(F.bit_count(F.shiftrightunsigned(value, 32)), DIGIT)).cast("long")
    placed = prints.select(value.alias("value"), tile.alias("tile"))
    # At most 33 * 33 tile numbers exist, however many fingerprints there are.
    parts = placed.groupBy("tile").agg(F.ceil(F.count("*") / tile_rows).alias("parts"))
    tiles = (placed.join(F.broadcast(parts), "tile")
             .groupBy("tile", F.pmod(F.xxhash64("value"), "parts").alias("part"))
             .agg(F.collect_list("value").alias("values"))
             .withColumn("lane", F.floor(F.col("part") / LANE_TILES)))
    lanes = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("parts") - 1) / LANE_TILES)))
    steps = [low + (high << DIGIT) for low, high in product(range(-distance, distance + 1), repeat=2)
             if abs(low) + abs(high) <= distance]
    near = F.explode(F.array(*(F.lit(s).cast("long") for s in sorted(steps) if s >= 0)))
    left = (tiles.select("*", near.alias("step"))
            .select((F.col("tile") + F.col("step")).alias("tile"), "step",
                    F.col("part").alias("left_part"), F.col("values").alias("left_values"))
            .join(F.broadcast(parts), "tile").withColumn("lane", lanes))
    pairs = left.join(tiles, ["tile", "lane"]).where("step > 0 or left_part <= part")

    def run(batches):
        for batch in batches:
            # Rows of one right tile come together, so that each is compared once with
            # all its neighbours in the batch.
            batch = batch.take(pc.sort_indices(batch, [("tile", "ascending"), ("part", "ascending")]))
            place = np.stack([batch.column(n).to_numpy() for n in ("tile", "part")])
            cuts = np.flatnonzero((np.diff(place, prepend=-1) != 0).any(axis=0))
            left, right = batch.column("left_values"), batch.column("values")
            for start, end in zip(cuts, [*cuts[1:], batch.num_rows]):
                a = left.slice(start, end - start).flatten().to_numpy().view(np.uint64)
                b = right.slice(start, 1).flatten().to_numpy().view(np.uint64)
                for a, b in _near_tiles(a, b, distance):
                    found = np.array([*_spanning_links(a, b, distance)], np.int64).reshape(-1, 2)
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(a[found[:, 0]].view(np.int64)),
                             pa.array(b[found[:, 1]].view(np.int64))], ["a", "b"])

    return (pairs.select("tile", "part", "left_values", "values")
            .mapInArrow(run, "a long, b long").where("a != b"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """key, fingerprint, component_id: the smallest key that a chain of links reaches.

    If ``key`` has one of these names itself, the other column gets an underscore. One row for each row of ``docs``. Texts without words have fingerprint 0 and are
    linked like any other. Null keys belong to a group but never name it, unless all
    its keys are null.
    """
    checkpoint_dir(docs.sparkSession)
    names = [key, *(free_name(docs.select(key), name) for name in ("fingerprint", "component_id"))]
    prints = with_fingerprint(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "fingerprint", words)
    prints = prints.select("key", "fingerprint").checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    groups = connected_components(link_fingerprints(firsts.select("fingerprint"), distance))
    firsts = (firsts.join(groups, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(firsts.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("key", "fingerprint", "component_id").toDF(*names))


def first_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: the document whose key names the group stays.

    Of rows with equal keys one stays. Rows without a key can't be told apart and stay.
    """
    groups = near_duplicate_groups(docs, key, text).toDF(key, "fingerprint_", "component_")
    first = groups.where(F.col(key) == F.col("component_")).select(key).distinct()
    return (docs.join(first, key, "left_semi").dropDuplicates([key])
            .unionByName(docs.where(F.col(key).isNull())))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_text_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
