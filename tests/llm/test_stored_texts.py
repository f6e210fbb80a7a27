"""The jobs over stored text tables, row by row, and the stages of the corpus pipeline.

Texts, labels and vectors are made up for the tests.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import (html_text, language_id, mixing, packing, quality, sharding, simhash,
                        topk_search, toxicity)
from quarry.llm.inputs import SCHEMAS

WORDS = {"en": "the river stone and over cloud with from every small".split(),
         "de": "der Fluss und über Straße mit jeder kleine Stein Wolke".split()}
INSULT = "you filthy clown"


def sample_documents() -> list[tuple]:
    rng = np.random.default_rng(11)
    docs = []
    for i in range(120):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(WORDS[lang], int(rng.integers(12, 60))))
        docs.append([i, text + (f" {INSULT}" if i % 6 == 0 else ""), lang, f"s{i % 3}", len(text)])
    docs[40][1], docs[41][1], docs[43][1] = None, "", "... 123 ..."
    docs[50][1] = docs[90][1] = docs[52][1]
    return [tuple(d) for d in docs]


DOCS = sample_documents()
TEXTS = {d[0]: d[1] for d in DOCS}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("texts"))
    rng = np.random.default_rng(12)
    vectors = [(i, [float(x) for x in rng.normal(size=5)], 0) for i in range(70)]
    vectors += [(100, None, 0), (101, [1.0, None, 0.0, 0.0, 0.0], 0), (120, [float("nan")] * 5, 0), (140, [1e8, 0.0, 0.0, 0.0, 0.0], 0)]
    tables = {"documents": DOCS, "labels": [(d[0], 1, int(INSULT in (d[1] or ""))) for d in DOCS], "embeddings": vectors,
              "pages": [(1, "u", f"<nav>x</nav><article><p>{WORDS['en'][0] * 40}</article>"), (2, None, None)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_nearest_embeddings(spark, root):
    rows = [r for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()
            if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    whole = {r["vec_id"]: [int(np.floor(64 * float(x))) for x in r["embedding"]] for r in rows}
    expected = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:20]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = topk_search.nearest_embeddings(spark, root).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected) and {r[0] for r in got} == {0, 20, 40, 60, 140}


def test_sharded_documents(spark, root):
    got = sharding.shard_documents(spark, root).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in got} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t in TEXTS.items()}
    assert {(r["shard"], r["slot"]) for r in got} == {(s, i) for s in range(8) for i in range(15)}


def test_packed_documents(spark, root):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    got = packing.pack_documents(spark, root).collect()
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in TEXTS.items()}
    assert {r["doc_id"]: (r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got} == {
        i: (0, 0, len(own), zlib.crc32(own)) for i, own in ids.items()}
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 2048


def test_models_say_which_documents_were_held_out(spark, root):
    languages = {r["doc_id"]: r for r in language_id.identify_documents(spark, root).collect()}
    scores = {r["doc_id"]: r for r in toxicity.score_documents(spark, root).collect()}
    for doc_id, text, lang, *_ in DOCS:
        assert languages[doc_id]["held_out"] == scores[doc_id]["held_out"] == held_out(doc_id)
        assert languages[doc_id]["lang_pred"] == ("und" if doc_id in (40, 41, 43) else lang)
        assert scores[doc_id]["predicted"] == int(scores[doc_id]["score"] >= 0.3) == int(INSULT in (text or ""))
        assert not any(map(held_out, scores[doc_id]["evidence"]))


def test_groups_quality_and_pages(spark, root):
    groups = {r["doc_id"]: r for r in simhash.group_documents(spark, root).collect()}
    assert {r["component_id"] for i, r in groups.items() if i in (50, 52, 90)} == {groups[50]["component_id"]}
    assert all(r["fingerprint"] == f"{simhash.fingerprint(TEXTS[i]):016x}" for i, r in groups.items())
    rules = quality.filter_documents(spark, root)
    assert rules.columns[:7] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert {r["doc_id"]: r["n_words"] for r in rules.collect()} == {i: len((t or "").split()) for i, t in TEXTS.items()}
    assert rules.where("base_failed and kept").isEmpty()
    pages = {r["page_id"]: tuple(r)[1:] for r in html_text.extract_pages(spark, root).collect()}
    assert pages == {1: ("u", WORDS["en"][0] * 40, 120), 2: (None, "", 0)}


def test_mixed_documents_come_twice_at_most(spark, root):
    mixed = mixing.mix_documents(spark, root)
    times = {(r["doc_id"], r["epoch"]) for r in mixed.collect()}
    assert len(times) == mixed.count() and {epoch for _, epoch in times} <= {0, 1}


def test_pipeline_stages_on_odd_rows(spark, root):
    """Toxic, letterless and repeated documents go; equal rows stay or go together."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = docs.unionByName(docs.where("doc_id in (1, 6)")).withColumn("toxicity", F.lit("kept"))
    clean = corpus_pipeline.drop_toxic(spark, odd, root)
    assert clean.columns == odd.columns
    ids = sorted(r[0] for r in clean.select("doc_id").collect())
    assert ids == sorted([*(i for i in TEXTS if INSULT not in (TEXTS[i] or "")), 1])
    named = corpus_pipeline.drop_without_language(spark, clean, root)
    assert sorted(r[0] for r in named.select("doc_id").collect()) == [i for i in ids if i not in (40, 41, 43)]
    single = corpus_pipeline.drop_near_duplicates(spark, named, root)
    left = {r[0] for r in single.select("doc_id").collect()}
    assert single.count() == len(left) and len(left & {50, 52, 90}) == 1 and 1 in left
    mixed = corpus_pipeline.mix_sources(spark, single, root)
    assert mixed.columns == odd.columns and mixed.count() == mixed.select("doc_id").distinct().count() > 0.5 * len(left)
    packed = corpus_pipeline.pack_sequences(spark, mixed, root)
    assert packed.count() == mixed.count()


def test_pipeline_of_no_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).isEmpty()
