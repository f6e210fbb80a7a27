"""The prefix trie of conversations: which first turns they share, and what that saves.

A conversation becomes a string of fixed-size turn codes. Sorted, conversations with the
same first turns lie side by side, so equal runs of the sorted table are prefix shards,
however many conversations begin alike. Each shard packs its trie into two arrays, adds up
its nodes and their subtrees, and only the nodes on the path between two shards occur in
both. One aggregation over all nodes merges them.

Sorting puts longer conversations first. A node is new in a shard unless the conversation
before it passes through it too, so what must count once is counted where a node is new.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.textbatch import prepare_workers
from quarry.session import checkpoint_dir

# Bytes of a turn's code: the MD5 of role and text, then the text's length.
HASH_BYTES, CODE_BYTES = 16, 20

# Turns of a double array. Several make up a shard.
BLOCK_TURNS = 50_000

# Free places looked at before a node's children go to the end of the arrays.
TRIES, REACH = 32, 4096

# Ids of one node's conversations that are joined to one piece of text.
IDS_AT_ONCE = 10_000

NODES = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_bytes long")


def conversation_paths(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                       text: str = "text") -> DataFrame:
    """conv_id and path, the codes of all turns one after the other."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    code = F.concat(F.md5(whole.cast("binary")), F.lower(F.lpad(F.hex(F.octet_length(text)), 8, "0")))
    codes = F.transform(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), code.alias("code")))),
                        lambda t: t["code"])
    return turns.groupBy(F.col(key).alias("conv_id")).agg(F.unhex(F.array_join(codes, "")).alias("path"))


class DoubleArray:
    """A trie in two arrays: the child of node ``i`` by turn ``t`` lies at ``base[i] + t``,
    and ``check`` there is ``i``. The root is 0."""

    FREE = -1

    def __init__(self, turns: np.ndarray, offsets: np.ndarray):
        """Sequence ``i`` is ``turns[offsets[i]:offsets[i + 1]]``; sequences are sorted."""
        self.base = np.zeros(2 * len(turns) + 2, np.int64)
        self.check = np.full(len(self.base), self.FREE)
        self.check[0], self.next, self.end = 0, 1, 1
        self.turns, self.offsets = turns, offsets
        for level, (rows, nodes) in enumerate(self.levels()):
            rows = rows[np.diff(offsets)[rows] > level]
            of, turn = nodes[rows], turns[offsets[rows] + level]
            new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(turn, prepend=-1) != 0))
            cuts = np.flatnonzero(np.diff(of[new], prepend=-1) != 0)
            for start, stop in zip(cuts, [*cuts[1:], len(new)]):
                self._place(int(of[new[start]]), turn[new[start:stop]])

    def _place(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` its children, in the first free places that fit all of them."""
        while self.next < len(self.check) and self.check[self.next] != self.FREE:
            self.next += 1
        least = int(turns.min())
        free = self.next + np.flatnonzero(self.check[self.next:self.next + REACH] == self.FREE)[:TRIES]
        for start in [*free.tolist(), max(self.end, self.next)]:
            places = turns - least + start
            most = int(places.max())
            if most >= len(self.check):
                grown = 2 * most
                self.base = np.concatenate([self.base, np.zeros(grown - len(self.base), np.int64)])
                self.check = np.concatenate([self.check, np.full(grown - len(self.check), self.FREE)])
            if (self.check[places] == self.FREE).all():
                self.base[node], self.check[places] = start - least, node
                self.end = max(self.end, most + 1)
                return

    def levels(self):
        """For each depth from 0: the sequences that reach it, and every sequence's node there."""
        length = np.diff(self.offsets)
        nodes = np.zeros(len(length), np.int64)
        rows, depth = np.arange(len(length)), 0
        while len(rows):
            yield rows, nodes
            rows = rows[length[rows] > depth]
            nodes[rows] = self.base[nodes[rows]] + self.turns[self.offsets[rows] + depth]
            depth += 1


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b)) // CODE_BYTES
    same = (np.frombuffer(a, np.uint8, n * CODE_BYTES) == np.frombuffer(b, np.uint8, n * CODE_BYTES))
    differ = np.flatnonzero(~same.reshape(n, CODE_BYTES).all(axis=1))
    return int(differ[0]) if len(differ) else n


def block_nodes(paths: list[bytes], first: np.ndarray, times: np.ndarray, before: bytes | None) -> pa.RecordBatch:
    """The nodes of a block of distinct paths in descending order, each with its own share
    of all sums. ``before`` is the path in front of the block, if any."""
    offsets = np.cumsum([0, *(len(p) // CODE_BYTES for p in paths)])
    codes, turns = np.unique(np.frombuffer(b"".join(paths), f"V{CODE_BYTES}"), return_inverse=True)
    trie = DoubleArray(turns.astype(np.int64), offsets)
    size = len(trie.check)
    n, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    new, levels = np.ones(size, np.int64), []
    shared = -1 if before is None else _shared_turns(before, paths[0])
    for depth, (rows, nodes) in enumerate(trie.levels()):
        np.add.at(n, nodes[rows], times[rows])
        np.minimum.at(least, nodes[rows], first[rows])
        levels.append(np.unique(nodes[rows]))
        if depth <= shared:
            new[nodes[0]] = 0  # the path before the block passes here, too
    parent = trie.check
    every = np.concatenate(levels)
    below = every[1:]
    turn = codes[below - trie.base[parent[below]]]
    text_bytes = np.zeros(size, np.int64)
    text_bytes[below] = turn.view(np.uint8).reshape(-1, CODE_BYTES)[:, HASH_BYTES:].copy().view(">u4").ravel()
    children, any_child = np.zeros(size, np.int64), np.zeros(size, bool)
    np.add.at(children, parent[below], new[below])
    any_child[parent[below]] = True
    leaves, saved = new * ~any_child, (n - new) * text_bytes
    for nodes in levels[:0:-1]:
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])
    # A node is known by the MD5 of its path.
    digest = {0: hashlib.md5(usedforsecurity=False)}
    for node, code in zip(below.tolist(), turn.tolist()):
        digest[node] = digest[int(parent[node])].copy()
        digest[node].update(code)
    names = {node: own.digest() for node, own in digest.items()}
    depths = np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    return pa.RecordBatch.from_arrays(
        [pa.array([names[i] for i in every.tolist()], pa.binary()),
         pa.array([None, *(names[i] for i in parent[below].tolist())], pa.binary()), pa.array(depths),
         *(pa.array(x[every]) for x in (least, n, children, leaves, saved))],
        ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"])


def _trie_nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """One row for each node of the trie of all paths."""
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("times"))
    shards = (distinct.repartitionByRange(F.desc("path")).sortWithinPartitions(F.desc("path"))
              .withColumn("shard", F.spark_partition_id()).checkpoint())
    # One path for each shard: the last one, which the next shard continues.
    before, last = {}, None
    for row in shards.groupBy("shard").agg(F.min("path").alias("path")).orderBy("shard").collect():
        before[row["shard"]], last = last, bytes(row["path"])

    def run(batches):
        last, block, held = None, [], 0
        for batch in batches:
            for path, conv_id, times, shard in zip(*(c.to_pylist() for c in batch.columns)):
                if block and held >= block_turns:
                    yield build(block, last)
                    last, block, held = block[-1][0], [], 0
                elif not block:
                    last = before[shard]
                block.append((path, conv_id, times))
                held += len(path) // CODE_BYTES + 1
        if block:
            yield build(block, last)

    def build(block, last):
        paths, first, times = zip(*block)
        return block_nodes(list(paths), np.array(first), np.array(times), last)

    total = lambda name: F.sum(name).alias(name)
    return (shards.select("path", "conv_id", "times", "shard").mapInArrow(run, NODES).groupBy("node")
            .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                 *map(total, ("n_convs", "n_children", "n_leaves", "saved_bytes"))))


def ids_digest(members: DataFrame) -> DataFrame:
    """node, ends_sha256: the SHA-256 of every node's ids, ascending and joined by commas.

    ``members`` has the columns node and conv_id. Ids are sorted and written out in many
    tasks; one task only hashes the finished pieces of a node, one after the other.
    """
    def pieces(batches):
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns))
            found: list = []
            for node, conv_id in rows:
                if not found or found[-1][0] != node or len(found[-1][1]) >= IDS_AT_ONCE:
                    found.append((node, []))
                found[-1][1].append(conv_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.binary()), pa.array([ids[0] for _, ids in found], pa.int64()),
                 pa.array([",".join(map(str, ids)) for _, ids in found])], ["node", "first", "ids"])

    def digests(batches):
        node, own = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    own.update(b"," + ids.encode())
                    continue
                if own:
                    done.append((node, own.hexdigest()))
                node, own = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                ["node", "ends_sha256"])
        if own:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([own.hexdigest()])],
                                             ["node", "ends_sha256"])

    written = (members.select("node", "conv_id").repartitionByRange("node", "conv_id")
               .sortWithinPartitions("node", "conv_id").mapInArrow(pieces, "node binary, first long, ids string"))
    return (written.repartition("node").sortWithinPartitions("node", "first").select("node", "ids")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                order: str = "turn", role: str = "role", text: str = "text",
                block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (depth 0) on.

    conv_id, depth: the smallest conversation that begins with it, and its turns
    parent_conv_id: the parent's conv_id, null for the root
    n_convs, n_children, n_leaves: conversations that begin with it, its children, and the
        childless nodes in its subtree
    saved_bytes: text bytes that need not be stored or computed again if every node of the
        subtree is shared by its conversations
    ends_sha256: SHA-256 of the ids of the conversations that end here

    Turns are equal if role and text are. Null in either counts as empty; a null ``order``
    comes first, and turns with equal ``order`` are taken in a fixed order. ``conversations``
    names all ids, so that those without turns count at the root. Rows without an id are
    left out. No conversation gives no node. The codes of one conversation, 20 bytes a
    turn, must fit into a row.
    """
    spark = turns.sparkSession
    checkpoint_dir(spark)
    prepare_workers(spark)
    paths = conversation_paths(turns.where(F.col(key).isNotNull()), key, order, role, text)
    if conversations is not None:
        ids = conversations.select(F.col(key).alias("conv_id")).where("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))
    paths = paths.checkpoint()
    nodes = _trie_nodes(paths, block_turns).checkpoint()
    ends = ids_digest(paths.select(F.unhex(F.md5("path")).alias("node"), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
