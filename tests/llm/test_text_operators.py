"""Operators on whole texts against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import html_text, quality, sharding, simhash
from quarry.llm.components import connected_components

DOCS = "doc_id long, text string"
ODD = [None, "", " \t\n", "one", "a b", "ÄÖ é x  y\x0bz", "same line\nsame line\n\nsame line", "# * $ %|", "x" * 50_000]


def sample_texts(seed: int, n: int) -> list:
    rng = np.random.default_rng(seed)
    words = np.array("stone river cloud Lamp door über été # || \n a".split(" "))
    return ODD + [" ".join(rng.choice(words, int(rng.integers(1, 80)))) for _ in range(n)]


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_cascade_order(spark):
    rows = [*enumerate(sample_texts(1, 200)), (None, "x"), (3, "one")]
    docs = spark.createDataFrame(rows, DOCS)
    planned = quality.plan_cascade(docs)
    assert sorted(r.name for r in planned) == sorted(r.name for r in quality.RULES)
    found = {order: quality.apply_rules(docs, rules).collect()
             for order, rules in (("planned", planned), ("given", quality.RULES))}
    for r in found["planned"]:
        q = r["quality"]
        assert tuple(q)[:5] == counts(r["text"])
        assert q["base_failed"] == (q["n_words"] < 10 or 100 * q["n_repeat_words"] > 20 * q["n_words"])
    kept = [Counter((r["doc_id"], r["quality"]["kept"]) for r in rows) for rows in found.values()]
    assert kept[0] == kept[1]
    assert quality.apply_rules(docs.limit(0), quality.plan_cascade(docs.limit(0))).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = sample_texts(2, 150)
    texts += [t + " x" for t in texts[-40:]] + texts[-10:]
    found = simhash.near_duplicate_groups(spark.createDataFrame([*enumerate(texts)], DOCS)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r[0]: r[1] % 2 ** 64 for r in found} == prints
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    assert {r[0]: r[2] for r in found} == group
    renamed = spark.createDataFrame([*enumerate(texts)], "component_id long, fingerprint string")
    again = simhash.near_duplicate_groups(renamed, "component_id", "fingerprint")
    assert again.columns == ["component_id", "fingerprint", "component_id_"]
    assert {r[0]: r[2] for r in again.collect()} == group


def test_links_of_close_fingerprints_in_full_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LANE_TILES", 2)
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 40)
    near = {int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (12, 2))}
    prints = spark.createDataFrame([(v,) for v in near | set(map(int, base))], "value long")
    groups = connected_components(simhash.link_fingerprints(prints, tile_rows=5))
    assert groups.count() == prints.count()
    assert groups.select("root").distinct().count() == len(base)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (2, text), (2, text), (9, "another short text"), (None, text), (None, None)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert Counter(r[0] for r in kept) == {2: 1, 9: 1, None: 2}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_shards_hold_every_row_once_in_random_order(spark, tmp_path):
    rows = [*enumerate(sample_texts(4, 500)), (None, None), (None, None), (1, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", bucket int")
    found = sharding.shuffle_into_shards(docs, 8, bucket_bytes=5000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.shuffle_into_shards(docs.repartition(5), 8, bucket_bytes=5000).collect()
    place = lambda rows: sorted((r["shard"], r["slot"], r["doc_id"] or -1) for r in rows)
    assert place(again) == place(found)
    sharding.write_shards(sharding.shuffle_into_shards(docs, 8, bucket_bytes=5000), str(tmp_path / "shards"))
    for shard in range(8):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored = [r for f in files for r in pq.read_table(f, columns=["slot", "doc_id"]).to_pylist()]
        assert [(r["slot"], r["doc_id"]) for r in stored] == sorted(
            ((r["slot"], r["doc_id"]) for r in found if r["shard"] == shard), key=lambda r: r[0])
    assert sharding.shuffle_into_shards(docs.limit(0), 8).count() == 0


@pytest.mark.parametrize("rows, shards", [(6_000_001, 8), (50_000_003, 8), (3_000_000_019, 7), (5, 8)])
def test_shard_borders_of_large_tables(spark, rows, shards):
    starts = [-(-s * rows // shards) for s in range(shards + 1)]
    near = sorted({p for s in starts for p in (s - 1, s, s + 1) if 0 <= p < rows})
    shard, slot = sharding.shard_and_slot(F.col("p"), rows, shards)
    found = spark.createDataFrame([(p,) for p in near], "p long").select("p", shard, slot).collect()
    for p, s, i in found:
        assert s == p * shards // rows and i == p - starts[s]


def test_fisher_yates_gives_every_order_alike():
    orders = Counter(tuple(sharding.fisher_yates(3, seed)) for seed in range(6000))
    assert len(orders) == 6 and all(abs(n - 1000) < 200 for n in orders.values())


ARTICLE = "A first paragraph that is long enough to be the text of an article, &amp; more of it.  "
PAGES = [
    # With an article element, unclosed tags and a comment section.
    ("<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><article><h1>Head\n line</h1>"
     f"<p><b>{ARTICLE}</b><br><p>Short.<div class='comments'><p>{ARTICLE}</div></article>"
     "<footer>Imprint</footer><script>var a='</p>'</script></body>",
     "Head line\nA first paragraph that is long enough to be the text of an article, & more of it.\nShort."),
    # Without one: the densest element wins.
    (f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div><p>{ARTICLE}<p>{ARTICLE}<p>End.</div>"
     "<div><a href=3>x</a><a href=4>y</a></div>",
     "\n".join([ARTICLE.replace("&amp;", "&").strip()] * 2 + ["End."])),
    # All parts of an article stay, whatever their ratio.
    (f"<article><div><p>Lead.</div><section><p>{'a' * 300}<p>{'b' * 300}</section><section>"
     f"{('<p>' + 'c' * 600) * 6}</section><div>End.</div></article>",
     "\n".join(["Lead.", "a" * 300, "b" * 300, *["c" * 600] * 6, "End."])),
    # Class names never hide an article, nor does what holds it; parts of names mean nothing.
    ("<div class='sidebar'><p>Aside.<article class='post comments-open widget'><p>Text.</article></div>", "Text."),
    ("<main class='content no-sidebar'><p>Text.<div class='comments'><article><p>Reply.</article></div></main>", "Text."),
    ("<main><article class='social'><p class='no-ads'>Text.<article class='comment'>Reply.</article></article></main>",
     "Text."),
    ("<aside><article><p>Teaser.</article></aside><p>Text.", "Text."),
    ("", ""), (None, ""), ("<p", ""), ("just text", "just text"), ("<![weird[ x ]]><p>ok</p>", "ok"),
]


@pytest.mark.parametrize("html, expected", PAGES)
def test_main_text(html, expected):
    assert html_text.main_text(html) == expected


@pytest.mark.parametrize("name", [
    "comment-list", "comments-area", "cookie-notice", "ad-slot", "share-buttons", "post related-posts", "x" * 99 + " ads"])
def test_parts_of_class_names_mark_what_is_no_article(name):
    page = f"<body><article><h2 id='related-work'>Head</h2><p>{ARTICLE}<div class='{name}'><p>{ARTICLE}</div><p>End.</article>"
    expected = "Head\n" + ARTICLE.replace("&amp;", "&").strip() + "\nEnd."
    assert html_text.main_text(page) == html_text.main_text(re.sub("<(/?)article", r"<\1div", page)) == expected


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(i, h) for i, (h, _) in enumerate(PAGES)], "page_id long, html string")
    found = html_text.extract_main_text(pages).collect()
    assert [r["main_text"] for r in sorted(found)] == [t for _, t in PAGES]
