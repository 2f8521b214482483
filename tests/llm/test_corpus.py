"""Corpus operators against brute force, exact round trips and hand-built cases."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from obsmart.llm import (
    checksums, fingerprints, html_text, mixing, near_duplicates, nearest, packing, quality, queries, records, sharding, trees, url_filter,
)
from obsmart.llm.tokens import WordEncoder

# Made-up texts: odd white space, several scripts, an empty and a missing text, a repeated row.
TEXTS = [
    (5, "Plain words, don't they?\nYES they're plain."), (3, "I'll x\u0301 \u0130stanbul \u0391\u03a3 \u00bd 12,3 a\x1cb a\x85b <|endoftext|>"),
    (9, ""), (7, None), (1, " \n\t "), (1, " \n\t "), (None, "a text without an id"), (2, "\u65e5\u672c\u8a9e \u00e9t\u00e9 " * 400),
]


@pytest.fixture(scope="module")
def docs(spark):
    schema = "doc_id long, text string, source string, lang string, part int, key string, score double"
    rows = [(i, t, random.Random(n).choice(["a", "b", None]), "en", 1, "x", 0.5) for n, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, schema)


def _ids(text):
    return Tokenizer.from_file(queries.tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_tokenizer():
    with open(queries.tokenizer_path(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), words_kept=5)
    for _ in range(2):
        ids, counts = encoder.encode([t for _, t in TEXTS])
        assert counts.tolist() == [len(_ids(t)) for _, t in TEXTS]
        assert ids.tolist() == [i for _, t in TEXTS for i in _ids(t)]


def test_packed_sequences_hold_every_id_once(docs):
    pieces = packing.pack(packing.encode_documents(docs, queries.tokenizer_path(), 1), 64)
    whole = packing.assemble(pieces, 64, 0).orderBy("sequence_id").collect()
    stream = np.concatenate([np.frombuffer(r.token_ids, "<u4") for r in whole]).tolist()
    assert len(stream) == 64 * len(whole)
    expected = sorted(_ids(t) + [1] for _, t in TEXTS)
    used = sum(map(len, expected))
    assert not any(stream[used:]) and len(stream) - used < 64
    ends = [i for i, t in enumerate(stream[:used]) if t == 1]
    assert sorted(stream[a:b] for a, b in zip([0, *(e + 1 for e in ends)], [e + 1 for e in ends])) == expected


def test_records_round_trip_in_order(docs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest = records.write_records(docs, queries.tokenizer_path(), 2, folder)
    got = sorted(records.read_records(manifest, folder).collect(), key=lambda r: r.start)
    order = sorted(TEXTS, key=lambda d: (d[0] is not None, d[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in order]
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in got] == [_ids(t) + [2] for _, t in order]
    data = manifest.first().data_file
    with open(data, "r+b") as f:
        f.seek(14)
        f.write(b"\xff\xff")
    with pytest.raises(Exception, match="checksum"):
        records.read_records(manifest, folder).collect()


def test_checksum_of_known_value():
    words = np.frombuffer(bytes(32), "<u4")
    # The published check value for 32 zero bytes.
    assert checksums.crc32c(words, np.array([8])).tolist() == [0x8A9136AA]


@pytest.mark.parametrize("total", [1000, 10**7])
def test_near_fingerprints_are_all_linked(spark, total, monkeypatch):
    rng = np.random.default_rng(3)
    bit = lambda: np.uint64(1) << rng.integers(0, 64, 20, dtype=np.uint64)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    fps = np.unique(np.concatenate([base, *(base ^ bit() ^ bit() for _ in range(30))]))
    plan = near_duplicates.plan
    monkeypatch.setattr(near_duplicates, "plan", lambda sample, _, most: plan(sample, total, most))
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", 50)
    found = near_duplicates.links(spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp long"), 3).collect()

    def groups(pairs):
        root = {int(f): int(f) for f in fps.view(np.int64)}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {f: find(f) for f in root}

    signed = fps.view(np.int64).tolist()
    near = [(signed[i], signed[j]) for i in range(len(fps)) for j in np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 3)]
    assert groups((r.src, r.dst) for r in found) == groups(near)


def test_simhash_by_hand_and_one_copy_stays(spark, docs):
    text = "One two THREE  four"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    assert near_duplicates.simhash([text.encode(), None, b" "], 3).tolist() == [expected, 0, 0]
    kept = near_duplicates.without_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns
    # The texts without words are linked; the row without an id stays.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5]
    assert near_duplicates.near_duplicates(docs.limit(0), 3, 3).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    got = nearest.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), "vec_id % 20 = 0", 20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 1500, 20):
        near = x.astype(float) @ x[q].astype(float)
        best = [int(i) for i in np.lexsort((np.arange(1500), -near.round(9))) if i != q][:20]
        assert len(found[q]) == 20
        hits.append(len(set(best) & set(found[q])) / 20)
    assert set(found) == set(range(0, 1500, 20)) and np.mean(hits) >= 0.9
    assert found[100] == [i for i in range(101, 121)]


def test_fingerprints_recover_exactly_what_differs(spark):
    rng = np.random.default_rng(6)
    some = rng.integers(0, 2**63, 5000, dtype=np.uint64)
    # Equal, disjoint, empty, nearly equal and very different sides, and many that differ a little.
    sides = [(some[:90], some[:90]), (some[:400], some[300:900]), (some[:0], some[:0]), (some[:5], some[:7]), (some, some[:0]), (some[:1], some[1:2])]
    sides += [(some[i : i + 20], some[i + 3 : i + 24]) for i in range(300)]
    sides = [tuple(s.astype(np.int64).tolist() for s in pair) for pair in sides]
    pairs = spark.createDataFrame([(p, *pair) for p, pair in enumerate(sides)], "pair int, old array<long>, new array<long>")
    got = pairs.select("pair", fingerprints.differences(F.col("old"), F.col("new")).alias("d")).collect()
    found = [(r.pair, d, n) for r in got for n, only in ((1, r.d.old), (-1, r.d.new)) for d in only]
    expected = {(p, d, n) for p, (a, b) in enumerate(sides) for n, only in ((1, set(a) - set(b)), (-1, set(b) - set(a))) for d in only}
    assert set(found) == expected and len(found) == len(expected)


def test_versions_are_compared_without_python_workers(spark):
    texts = spark.createDataFrame([(1, "One text.", "Another text.")], "id long, text string, a string")
    plan = fingerprints.compare_versions(texts, "text", ["a"])._jdf.queryExecution().executedPlan().toString()
    assert not any(kind in plan for kind in ("Python", "Pandas", "Arrow"))


def test_no_texts_and_clashing_names(spark):
    none = spark.createDataFrame([], "id long, text string, a string")
    assert fingerprints.compare_versions(none, "text", ["a"]).collect() == []
    one = spark.createDataFrame([("x", 1, None, "")], "row string, near_a int, text string, a string")
    got = fingerprints.compare_versions(one, "text", ["a"]).first()
    assert (got.row.row, got.row.near_a, got.near_a) == ("x", 1, 1.0)


def test_versions_are_likened(spark):
    text = "\n".join(f"Paragraph number {i} has its own few words." for i in range(60))
    rows = [(1, text, text, "Nothing of it."), (2, None, "", text), (3, text, text.replace("number 7 ", "no. 7 "), text[:1200])]
    got = {r.row.id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "id long, text string, a string, b string"), "text", ["a", "b"]).collect()}
    assert got[1].near_a == got[2].near_a == 1.0 and got[1].near_b == 0.0 and got[1].text_fingerprint == got[1].a_fingerprint
    assert 0.9 < got[3].near_a < 1 and 0.2 < got[3].near_b < 0.6


def test_cuts_fall_into_step_after_an_edit(spark):
    # Made-up words in a single line.
    words = [f"{random.Random(i).choice('bdfgklmn')}{i * 7919 % 1000}" for i in range(600)]
    line, short = " ".join(words), words[:25]
    rows = [(1, line, " ".join([*words[:3], "inserted", *words[3:]]), " ".join(reversed(words)))]
    rows += [(2 + i, " ".join(short), " ".join([*short[:i], "changed", *short[i + 1 :]]), "Nothing of it.") for i in range(25)]
    got = {r.row.id: r for r in fingerprints.compare_versions(spark.createDataFrame(rows, "id long, text string, a string, b string"), "text", ["a", "b"]).collect()}
    assert got[1].near_a > 0.9 and got[1].near_b < 0.1
    assert all(got[2 + i].near_a > 0 and got[2 + i].near_b == 0 for i in range(25))


def test_hilbert_curve_steps_to_neighbours(spark):
    points = spark.range(512).selectExpr("cast(id div 64 as int) x", "cast(id div 8 % 8 as int) y", "cast(id % 8 as int) z")
    rows = sorted(points.withColumn("h", sharding.hilbert_index([F.col(c) for c in "xyz"], 3)).collect(), key=lambda r: r.h)
    assert [r.h for r in rows] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(a[:3], b[:3])) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_whole(docs):
    ordered = sharding.curve_order(docs, [F.col("source"), F.length("text")], "doc_id")
    got = sharding.cut_runs(ordered, 3).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(3)]
    assert sorted(map(len, slots)) == [2, 3, 3] and all(s == list(range(len(s))) for s in slots)
    assert sorted(str(r.row.doc_id) for r in got) == sorted(str(i) for i, _ in TEXTS)


def test_every_row_counts_for_the_steps_of_strings(spark):
    # Distinct strings, so that 16 steps hold 2,000 rows each.
    rows = spark.range(32_000).selectExpr("id as doc_id", "lpad(id, 5, '0') as source")
    ordered = sharding.curve_order(rows, [F.col("source")], "doc_id")
    assert ordered.where("position div 2000 != row.doc_id div 2000").count() == 0


def test_strings_with_a_common_beginning_are_told_apart(spark):
    rows = [(i, f"https://example.com/{i % 4}") for i in range(80)] + [(80, None)]
    ordered = sharding.curve_order(spark.createDataFrame(rows, "doc_id long, source string"), [F.col("source")], "doc_id").orderBy("position").collect()
    sources = [r.row.source for r in ordered if r.row.source]
    # Each source is a single run.
    assert len(sources) == 80 and sum(a != b for a, b in zip(sources, sources[1:])) == 3
    assert sharding.curve_order(spark.createDataFrame([], "doc_id long, source string"), [F.col("source")], "doc_id").count() == 0


def test_raking_meets_its_targets(spark):
    cells = [(s, l, "t", 1000 * (9 if s == "a" else 1) + 10 * i) for i, (s, l) in enumerate((s, l) for s in "abc" for l in ("x", None))]
    temper = {"source": 0.8, "lang": 0.5, "topic": 1.0}
    got = mixing.raked(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), temper, 0.4).collect()
    total = sum(r.tokens for r in got)
    assert sum(r.wanted for r in got) == pytest.approx(0.4 * total, rel=0.01)
    pull = {s: sum(r.tokens for r in got if r.source == s) ** 0.8 for s in "abc"}
    for s in "abc":
        assert sum(r.wanted for r in got if r.source == s) == pytest.approx(0.4 * total * pull[s] / sum(pull.values()), rel=0.01)


def test_trees_learn_held_out_labels(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.3)).astype(float)
    scores = trees.fit(x[:2000], y[:2000]).scores(x[2000:])
    assert ((scores > 0.5) == y[2000:]).mean() > 0.95
    assert trees.fit(np.zeros((0, 3)), np.zeros(0)).scores(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_quality_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    model = queries.quality_model(spark, docs, sf_mid)
    unseen = quality.score(docs, model).select("row.doc_id", "score").join(labels, "doc_id").where(queries.held_out(F.col("doc_id"))).collect()
    assert np.mean([(r.score >= quality.GOOD) == bool(r.quality) for r in unseen]) > 0.9


def test_main_text_of_a_page():
    # A made-up page with the usual boilerplate around an article.
    page = """<html><body><header class="site"><p>Welcome to the site. It has many sentences. Do look around.</p></header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice"><p>We use cookies. Please accept them, dear reader.</p></div>
    <article><h1>A title</h1><p>First &amp; foremost, <b>bold</b>
    text.<br>It goes on. </p><p>Short.</p><form><p>Sign up now. It is free.</p></form></article><script>var x = "<p>no</p>";</script>
    <section class="comments"><article><p>Great article! I liked it. Thank you very much.</p></article></section><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "A title\nFirst & foremost, bold text. It goes on.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == ""


# Made-up pages.
STORY = (
    "The council met on Tuesday to talk about the new bridge. It will cost four million and open in May.",
    "Not everyone agrees. Some would rather have the old ferry back, which ran for ninety years.",
    "A vote is due next week, and the mayor expects it to be close, as the last three were.",
)


@pytest.mark.parametrize("wrapper", [
    '<div class="elementor-widget elementor-widget-theme-post-content">@</div>', '<article class="post tag-social">@</article>',
    '<div class="content has-sidebar">@</div>', '<form id="aspnetForm" action="/"><div>@</div></form>', '<div class="footer-fixed"><main>@</main></div>',
])
def test_article_in_a_wrapper_that_looks_like_boilerplate(wrapper):
    around = '<nav><a href="/">Home</a></nav>', '<div class="comment"><p>I like it. I will cross it every day. It is a good bridge.</p></div><footer>All rights reserved.</footer>'
    article = "".join(f"<p>{p}</p>" for p in STORY)
    assert html_text.main_text(wrapper.replace("@", article).join(around)) == "\n".join(STORY)
    assert html_text.main_text(wrapper.replace("@", article.join(around))) == "\n".join(STORY)


def test_sidebar_and_comments_beside_an_article_go():
    article = "<article>" + "".join(f"<p>{p}</p>" for p in STORY) + "</article>"
    others = '<div class="sidebar"><p>About us. We have written about this town for years. Do write to us.</p></div>' + (
        '<section class="comments">' + "<p>I like it. I will cross it every day. It is a very good bridge.</p>" * 20 + "</section>"
    )
    assert html_text.main_text(article + others) == "\n".join(STORY)


@pytest.mark.parametrize("element", [
    "<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<template-x></template-x>", "<select-box></select-box>", '<svg class="i" />', "<svg/>",
    "<svg viewBox='0 0 1 1'><title>Not text.</title><path d=''/></svg>", "<select\n><option>Not text.</select>",
])
def test_only_whole_names_of_elements_are_skipped(element):
    page = f"<article><p>{STORY[0]}</p>{element}<p>{STORY[1]}</p></article>"
    assert html_text.main_text(page) == "\n".join(STORY[:2])


@pytest.mark.parametrize("tag", ["article", "main"])
def test_linked_items_in_an_article_stay_and_menus_go(tag):
    items = ["Report on the old iron bridge", "Ferry", "Minutes of the last council", "The mayor's letter to the town"]
    linked = "".join(f'<li><a href="/{i}">{item}</a></li>' for i, item in enumerate(items))
    page = f"<{tag}><p>{STORY[0]}</p><ul>{linked}</ul><p>{STORY[1]}</p><nav><ul>{linked}</ul></nav></{tag}><ul>{linked}</ul>"
    assert html_text.main_text(page) == "\n".join([STORY[0], *items, STORY[1]])
    assert html_text.main_text(f"<form>{page}</form>") == "\n".join([STORY[0], *items, STORY[1]])


def test_minimum_cut_is_cheapest():
    rng = random.Random(4)
    for _ in range(30):
        n = 7
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda side: sum(-s if k and s < 0 else s if not k and s > 0 else 0 for s, k in zip(scores, side)) + sum(
            c for a, b, c in edges if side[a] != side[b]
        )
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(html_text.minimum_cut(scores, edges)) == pytest.approx(best)


def test_longest_url_rule_wins(spark):
    cases = {
        "http://WWW.Example.com/en/x?q": ("www.example.com/en/", "allow"), "https://a.example.com/en/": ("example.com/en/", "block"),
        "https://example.com/english": ("com/", "allow"), "https://example.com?x=/en/": (None, "allow"), "x://a.net/fr/#t": ("net/fr/", "block"),
        "no scheme": (None, "allow"), None: (None, "allow"), "http://notexample.com/en/": ("com/", "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert list(got[i] for i in range(len(cases))) == list(cases.values())
