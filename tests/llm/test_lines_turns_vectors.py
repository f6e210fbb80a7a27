"""Line removal, the conversation trie and whitening against plain Python versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import line_dedup, turn_trie, whitening
from quarry.session import RunSpace

DOCS = "doc_id long, text string"
SMALL = str.maketrans(line_dedup.CAPITALS, line_dedup.CAPITALS.lower())


def last_if_none(value) -> tuple:
    return value is None, value or 0


def without_known_lines(batches: list[list[tuple]]) -> list[tuple]:
    """doc_id, kept text, lines and dropped lines of every document."""
    key = lambda line: line.strip(line_dedup.WHITE_SPACE).translate(SMALL)
    owner, found = {}, []
    for number, docs in enumerate(batches):
        for doc_id, text in sorted(docs, key=lambda d: last_if_none(d[0])):
            for line in (text or "").split("\n"):
                owner.setdefault(key(line), (number, doc_id))
        for doc_id, text in docs:
            lines = (text or "").split("\n")
            kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == (number, doc_id)]
            found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=repr)


def test_lines_of_successive_batches(spark):
    rng = np.random.default_rng(1)
    pool = ["", "short", "The same long line", " the SAME long line\t", "Ärger über Straßen", "ärger über Straßen",
            "İstanbul'da uzun satır", *(f"line number {i} of many" for i in range(30))]
    text = lambda: "\n".join(rng.choice(pool, int(rng.integers(0, 12))))
    batches = [[(10 * b + i, text()) for i in range(10)] for b in range(5)]
    batches[1] += [(None, text()), (None, "The same long line\nlonely line without an id"), (3, None), (15, text()), (15, "")]
    batches[2] += [(500, "\n".join([pool[2]] * 5 + ["a new repeated line"] * 5)), batches[2][0]]
    with RunSpace(spark, "lines") as space:
        runs = line_dedup.LineRuns(space, fan_out=2, buckets=3)
        found = [line_dedup.drop_known_lines(
            spark.createDataFrame(b, DOCS).withColumn("dropped", F.lit(7)).withColumn("n_lines", F.lit("x")), runs)
            for b in batches]
        got = [tuple(r) for df in found for r in df.select("doc_id", "text", "n_lines", "n_dropped").collect()]
        assert sorted(got, key=repr) == without_known_lines(batches)
        assert found[0].columns == ["doc_id", "text", "dropped", "n_lines", "n_dropped"]
        assert len(runs.tables()) < len(batches)
        assert line_dedup.drop_known_lines(spark.createDataFrame([], DOCS), runs).isEmpty()


def test_stored_documents_lose_repeated_lines(spark, tmp_path):
    # Invented texts.
    docs = [(3, "Shared line of text\nown line of three"), (1, "shared LINE of text \nx"), (2, None),
            (4, "Shared line of text\nShared line of text"), (5, "own line of five")]
    spark.createDataFrame(docs, DOCS).selectExpr("*", "'' AS lang", "'' AS source", "0L AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in line_dedup.drop_repeated_lines(spark, str(tmp_path)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {(1, 2, 0, sha("shared LINE of text \nx")), (2, 1, 0, sha("")), (3, 2, 1, sha("own line of three")),
                   (4, 2, 2, sha("")), (5, 1, 0, sha("own line of five"))}


def trie_rows(conversations: dict[int, list]) -> list[tuple]:
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv_id)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    sha = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted(((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
                    leaves[n], saved[n], sha(ends[n])) for n in members), key=repr)


@pytest.mark.parametrize("block_turns", [1, 7, 50_000])
def test_trie_of_turns(spark, block_turns):
    rng = np.random.default_rng(block_turns)
    # Invented turns.
    some = [("user", "hi"), ("user", "größer"), ("assistant", "hi"), ("", ""), ("userh", "i"), ("user", "x" * 3000)]
    conversations = {int(c): [some[i] for i in rng.integers(0, 6, int(rng.integers(0, 5)))] for c in range(-5, 120)}
    conversations |= {c: [some[0]] * 40 for c in range(1000, 1030)}  # copies
    conversations |= {2000: [some[0]] * 300, 2001: [some[0]] * 39 + [some[1]]}
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = turn_trie.prefix_trie(turns.repartition(5), ids.union(ids), block_turns=block_turns)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == trie_rows(conversations)


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_trie.prefix_trie(turns).isEmpty()
    got = turn_trie.prefix_trie(turns, spark.createDataFrame([(7,), (5,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == trie_rows({5: [], 7: []})


def test_double_array_finds_only_its_sequences():
    rng = np.random.default_rng(3)
    found = sorted({tuple(rng.integers(0, 9, int(rng.integers(1, 6)))) for _ in range(400)}, reverse=True)
    trie = turn_trie.DoubleArray(np.concatenate(found).astype(np.int64), np.cumsum([0, *map(len, found)]))
    prefixes = {s[:d] for s in found for d in range(len(s) + 1)}
    assert (trie.check != trie.FREE).sum() == len(prefixes)
    for sequence in prefixes | {tuple(rng.integers(0, 9, 4)) for _ in range(300)}:
        node, held = 0, True
        for turn in sequence:
            child = int(trie.base[node] + turn)
            held = held and 0 < child < len(trie.check) and trie.check[child] == node
            node = child if held else 0
        assert held == (sequence in prefixes)


def whitened_by_numpy(x: np.ndarray, components: int):
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:components]
    return (centred @ axes[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum(),
            ((n * x - total) ** 2).sum(axis=1))


def test_whitening_counts_copies(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(60, 6)) * [900, 400, 200, 90, 50, 20]).astype(int) + 100_000
    x = np.concatenate([x, np.repeat(x[:1], 200, axis=0)])  # copies of one vector
    odd = [(None, None), (1, []), (2, [None] * 6), (3, [5, 6])]
    df = spark.createDataFrame([*odd, *((100 + i, v.tolist()) for i, v in enumerate(x))], "x_ long, vec array<long>")
    got = whitening.whiten(df.withColumnRenamed("x_", "x"), "vec", 4).orderBy("x").collect()
    values, explained, deviation = whitened_by_numpy(x, 4)
    assert [r["x"] for r in got] == [100 + i for i in range(len(x))]
    own = np.array([r["whitened"]["values"] for r in got])
    assert np.allclose(own * np.sign(own[0] * values[0]), values, atol=1e-9)
    assert np.allclose(got[0]["whitened"]["explained"], explained)
    assert [int(r["whitened"]["deviation"]) for r in got] == deviation.tolist()
    assert got[0]["whitened"]["n"] == 260 and got[0]["whitened"]["identity_error"] < 1e-9


def test_whitening_of_large_and_equal_vectors(spark):
    large = [[2 ** 61, 0], [-2 ** 61, 1], [5, 2], [7, 9]]
    df = spark.createDataFrame(list(enumerate(large)), "id long, v array<long>")
    total = [sum(v[i] for v in large) for i in (0, 1)]
    exact = [sum((4 * a - t) ** 2 for a, t in zip(v, total)) for v in large]
    assert [int(r[0]) for r in whitening.whiten(df, "v").orderBy("id").select("whitened.deviation").collect()] == exact
    same = spark.createDataFrame([(1, [3, 3]), (2, [3, 3])], "id long, v array<long>")
    assert [r[0] for r in whitening.whiten(same, "v").select("whitened.values").collect()] == [[], []]
    assert whitening.whiten(df.where("false"), "v").isEmpty()


def test_stored_embeddings_become_positive_integers(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(50, 3)))]
    odd = [(90, None, 0), (91, [1.0, None, 2.0], 0), (92, [1.0, float("nan"), 2.0], 0), (93, [float("inf")] * 3, 0),
           (94, [1e30, 0.0, 0.0], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    got = whitening.whiten_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 100_000
    values, explained, deviation = whitened_by_numpy(x, 8)
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, c) for i in range(50) for c in (1, 2, 3)]
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(values).ravel(), atol=1e-9)
    assert [r["deviation"] for r in got[::3]] == deviation.tolist() and {r["n"] for r in got} == {50}
    assert np.allclose([r["explained"] for r in got[:3]], explained)
