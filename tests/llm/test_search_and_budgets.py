"""Search, packing, mixing and URL filters against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import mixing, packing, topk_search, url_filters

VECTORS = "vec_id long, v array<int>"


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 400)
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (1500, 6))  # few values, so many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1] * 6), (5000, None), (5001, [1, None, 1, 1, 1, 1]), (5002, [1]), rows[3]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    found = topk_search.exact_top_k(table, table.where("vec_id % 50 = 0"), 10)
    answers = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        answers[r["query_id"]].append((r["vec_id"], r["score"]))
    assert len(answers) == 30
    for q, got in answers.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        assert got == [(i, scores[i]) for i in best]


def test_top_k_of_large_numbers(spark):
    rng = np.random.default_rng(3)
    vectors = [[int(x) for x in rng.integers(-40, 40, 4)] for _ in range(400)]
    vectors[7] = [10 ** 8 * 64, 3, 0, 1]
    vectors[20:24] = [[2 ** 30 + i, 2 ** 30 - i, 5, i] for i in range(4)]  # scores beyond 2^53, a few apart
    rows = list(enumerate(vectors))
    table = spark.createDataFrame(rows, "vec_id long, v array<long>")
    found = topk_search.exact_top_k(table, table.where("vec_id in (7, 20, 21, 40)"), 9).orderBy("query_id", "rank").collect()
    for q in (7, 20, 21, 40):
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in rows if i != q)[:9]
        assert [(r["vec_id"], r["score"]) for r in found if r["query_id"] == q] == [(i, -s) for s, i in scores]


def test_top_k_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], VECTORS)
    assert [tuple(r) for r in topk_search.exact_top_k(few, few.where("vec_id = 1"), 20).collect()] == [(1, 1, 2, 11)]
    assert topk_search.exact_top_k(few.limit(0), few, 20).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(1, 200), st.integers(1, 50), min_size=1, max_size=30))
def test_packing_plan_places_every_piece_once(histogram):
    plan = packing.plan_sequences(histogram, tokens=200, rounds=10)
    placed = Counter()
    for own, n in plan:
        assert sum(length * times for length, times in own.items()) <= 200
        for length, times in own.items():
            placed[length] += times * n
    assert placed == histogram
    assert sum(n for _, n in plan) <= 2 * sum(k * n for k, n in histogram.items()) / 200 + 1


def test_linear_program_fills_most_sequences(monkeypatch):
    # Lengths as of real documents: most are short, long ones come as full pieces and a rest.
    rng = np.random.default_rng(2)
    lengths = (np.exp(rng.normal(6.5, 1.2, 30_000)).astype(int) + 2)
    histogram = Counter({2048: int((lengths // 2048).sum())})
    histogram.update(int(n) % 2048 for n in lengths if n % 2048)
    planned, rest = [], packing._best_fit

    def best_fit(lengths, left, groups, tokens):
        planned.append(sum(n for _, n in groups[0]))
        rest(lengths, left, groups, tokens)

    monkeypatch.setattr(packing, "_best_fit", best_fit)
    sequences = sum(n for _, n in packing.plan_sequences(histogram))
    least = -(-sum(k * n for k, n in histogram.items()) // 2048)
    assert sequences <= 1.01 * least and planned[0] > sequences / 2


def test_linear_program_finds_what_best_fit_misses():
    # 3 x 60 + 20 fills a sequence; best-fit starts with 90 + 90 and strands the 20s.
    histogram = {90: 1000, 60: 3000, 50: 1000, 20: 1000}
    both, alone = (sum(n for _, n in packing.plan_sequences(histogram, 200, rounds)) for rounds in (50, 0))
    assert both < alone


def test_packed_documents_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "short", "word " * 5000, "Ünï <|endoftext|> code", " " * 3000 + "x", *["again and again"] * 200]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    packed = packing.pack(docs, folder).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    total = Counter()
    for r in packed:
        total[r["doc_id"]] += r["length"]
    for i, text in enumerate(texts):
        assert total[i] == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(docs.limit(0), folder).count() == 0


def test_long_white_space_is_tokenized_like_any_other():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    own = packing.Tokenizer(packing.read_vocabulary(folder), packing.read_added_tokens(folder))
    for text in ("a" + " " * 1000 + "b", " " * 2000, "x" + "\n\u3000" * 900 + " y " + "\t" * 1500 + "é", " \n" * 999 + "<|endoftext|>",
                 "a<|endoftext|>b", "a  <|endoftext|><|endoftext|>  b", "<|endoftext|", " " * 1200 + "<|endoftext|> "):
        assert own.encode(text) == plain.encode(text, add_special_tokens=False).ids
    # Far beyond the run that the word pattern alone can take.
    assert len(own.encode(" " * 3_000_000 + "b")) == len(own.encode(" " * 2_999_999)) + 1


def test_shortages_go_to_siblings_first():
    capacity = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 100}
    assert mixing.split_budget(capacity, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    # The whole family of "a" is too small: the rest goes to "b".
    capacity = {("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 100}
    assert mixing.split_budget(capacity, {}, 100) == {("a", "x"): 10, ("a", "y"): 10, ("b", "z"): 80}
    assert sum(mixing.split_budget(capacity, {("b",): 0.0}, 500).values()) == 120


def test_mixture_meets_its_budgets(spark):
    rows = [(i, "a" if i % 10 else "b", 5) for i in range(3000)] + [(None, None, 5), (7, "a", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, whole_epochs int")
    found = mixing.mix(docs, ["lang"], {("a",): 1, ("b",): 1, (None,): 1}, F.lit(10).cast("long"), 0.5, 2).collect()
    tokens = Counter()
    for r in found:
        tokens[r["lang"]] += 10
    assert tokens[None] == 20 and tokens["b"] == 6000
    assert 15010 - 6020 - 20 <= tokens["a"] <= 15010 - 6020 + 20
    assert max(Counter((r["doc_id"], r["epoch"]) for r in found).values()) <= 2
    assert mixing.mix(docs.limit(0), ["lang"], {}, F.lit(1).cast("long"), 1.0).count() == 0


def test_what_one_source_lacks_goes_to_the_next(spark):
    # Every source has a few long documents; together they still come near to the budget.
    rng = np.random.default_rng(4)
    rows = [(i, f"s{i % 12}", int(rng.choice([10, 30, 4000], p=[0.5, 0.45, 0.05]))) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, n string, size long")
    total = sum(r[2] for r in rows)
    found = mixing.mix(docs, ["n"], {}, F.col("size"), 0.5)
    assert abs(found.agg(F.sum("size")).first()[0] - total / 2) <= 2000
    # One long document exceeds the first source's share: the second makes up for it.
    assert mixing._whole_documents([("a", 0, 50.0), ("b", 0, 50.0)], {("a",): (7, 20, 90), ("b",): (9, 45, 30)}, 1) == {
        ("a",): 7, ("b",): 10}


def test_mixture_counts_real_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "Straßenbahnhaltestelle, größer", "пример текста", "a<|endoftext|>b", "word " * 900]
    docs = spark.createDataFrame([(i, t, "de", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    found = mixing.mix_forms(mixing.measure(docs, folder), 1.0, 1).collect()
    assert {r["doc_id"]: (r["tokens"], r["form"]) for r in found} == {
        i: (len(plain.encode(t or "", add_special_tokens=False).ids) + 1, "long" if i == 5 else "short")
        for i, t in enumerate(texts)}


def test_captures_meet_the_lists_of_their_time(spark):
    day = lambda n: datetime(2026, 1, n)
    changes = spark.createDataFrame([
        ("bad", "www.Example.com", True, True, day(5)), ("bad", "example.com", True, False, day(10)),
        ("bad", "shop.test/cheap/", True, True, day(1)), ("good", "shop.test/cheap/books", False, True, day(3)),
        ("bad", None, True, True, day(1)), ("bad", "example.com", True, True, day(20))],
        "list_name string, pattern string, blocks boolean, added boolean, changed_at timestamp")
    captures = [
        ("http://a.example.com/x?y", 4, True), ("http://a.example.com/x?y", 5, False), ("https://EXAMPLE.com", 10, True),
        ("https://example.com:80/", 25, False), ("http://notexample.com/", 6, True), ("http://shop.test/cheap", 2, False),
        ("http://shop.test/cheaper", 2, True), ("http://u@shop.test/cheap/books/1", 2, False),
        ("http://shop.test/cheap/books/1", 4, True), (None, 4, True), ("", 4, True), ("http://a.example.com/x?y", 5, False)]
    rows = [(url, day(n), i) for i, (url, n, _) in enumerate(captures)]
    table = spark.createDataFrame([*rows, ("http://example.com", None, 99)], "url string, fetched_at timestamp, pattern int")
    found = {r["pattern"]: r["url_verdict"]["allowed"] for r in url_filters.filter_captures(table, changes).collect()}
    assert found == {**{i: allowed for i, (_, _, allowed) in enumerate(captures)}, 99: True}
    clashing = table.withColumns({"of": F.lit(1), "at": F.lit(2), "hit": F.lit(3)})
    again = url_filters.filter_captures(clashing, changes)
    assert again.columns == [*clashing.columns, "url_verdict"]
    assert {r["pattern"]: r["url_verdict"]["allowed"] for r in again.where("of = 1 and at = 2 and hit = 3").collect()} == found


@pytest.mark.parametrize("url, patterns", [
    ("http://www.a.b.com:8/x/y?q#f", {"www.a.b.com", "a.b.com", "b.com"}), ("not a url", set()), ("//host/", {"host"})])
def test_url_patterns(spark, url, patterns):
    found = set(spark.range(1).select(url_patterns_of(url)).first()[0])
    assert {p for p in found if "/" not in p} == patterns


def url_patterns_of(url):
    return url_filters.url_patterns(F.lit(url))
