"""Corpus operators against plain, exhaustive versions on small random inputs."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmart.llm import html_text, mixing, near_duplicates, sharding, url_filter


def test_minimum_cut_with_one_way_edges():
    rng, n = random.Random(5), 7
    for _ in range(40):
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        pairs = [(a, b) for a in range(n) for b in range(n) if a != b and rng.random() < 0.3]
        edges = [(a, b, rng.uniform(0, 1)) for a, b in pairs if a < b]
        one_way = [(a, b, rng.uniform(0, 1)) for a, b in pairs if a > b]

        def cost(side):
            own = sum(abs(s) for s, kept in zip(scores, side) if kept != (s > 0))
            return own + sum(c for a, b, c in edges if side[a] != side[b]) + sum(c for a, b, c in one_way if side[a] and not side[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(html_text.minimum_cut(scores, edges, one_way)) == pytest.approx(best)


def test_page_of_very_many_blocks():
    # A made-up table page, whose cells hold sentences and links in turn.
    rows = "".join(f"<tr><td>Entry {i} tells of the river and its old ferry.</td><td><a href=x>more {i}</a></td></tr>" for i in range(50_000))
    start = time.monotonic()
    text = html_text.main_text(f"<article><table>{rows}</table></article>")
    assert "Entry 49999 tells" in text and time.monotonic() - start < 60


def test_url_rules_against_a_scan(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choices(["a", "b", "cc"], k=k)) for k in (1, 1, 2, 2, 3, 3, 4) for _ in range(4)]
    path = lambda: "/" + "".join(rng.choices(["x", "y/", "xy", "/"], k=rng.randrange(4)))
    rules = [url_filter.Rule(rng.choice(["allow", "block"]), rng.choice(hosts), path()) for _ in range(40)]
    urls = [f"http://{rng.choice(hosts)}{path()}" for _ in range(400)]

    def scan(url):
        host, at = url_filter.split_url(url)
        fits = [r for r in rules if f".{host}".endswith(f".{r.host}") and at.startswith(r.path)]
        # The first of equal rules counts, as max() keeps it.
        best = max(fits, key=lambda r: (len(r.host), len(r.path)), default=None)
        return (best.name, best.verdict) if best else (None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: scan(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_components_of_near_fingerprints(spark):
    # Made-up texts: families of near copies that differ in a word, exact copies, and rows without text or id.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=150)
        for _ in range(5):
            texts.append(" ".join([*base[:140], rng.choice(words), *base[141:]]))
    texts += [texts[3], texts[3], None, "", "alone"]
    rows = [(None if i == 20 else 1000 - i, t) for i, t in enumerate(texts)]
    fps = near_duplicates.simhash([t and t.encode() for _, t in rows], 3)
    label = list(range(len(rows)))
    for _ in rows:
        label = [min(label[j] for j in np.flatnonzero(np.bitwise_count(fps ^ fp) <= 3)) for fp in fps]
    expected = [(i or 0, min(j for (j, _), other in zip(rows, label) if other == own and j is not None)) for (i, _), own in zip(rows, label)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3)
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == sorted(expected)


def test_mixing_keeps_by_the_row_alone(spark):
    # Made-up rows with nulls in every column, repeats, and columns named like the operator's own.
    rng = random.Random(9)
    rows = [(rng.choice([None, *range(500)]), rng.choice([None, "", "word " * rng.randrange(1, 400)]), rng.choice("aaaab"), rng.choice(["en", None]), 1, "x") for _ in range(3000)]
    docs = spark.createDataFrame(rows + rows[:200], "doc_id long, text string, source string, lang string, tokens int, topic string")
    mix = lambda d: mixing.mix(d, F.lit("any"), {"source": 0.5, "lang": 1.0, "topic": 1.0}, 0.5)
    kept = mix(docs).collect()
    total = sum(max(1, -(-len(r.text or "") // 4)) for r in docs.collect())
    assert sum(r.tokens for r in kept) == pytest.approx(0.5 * total, rel=0.15)
    count = lambda rs: {k: rs.count(k) for k in set(rs)}
    whole, some = count([tuple(r) for r in docs.collect()]), count([tuple(r.row) for r in kept])
    assert all(whole[row] == n for row, n in some.items())
    assert mix(docs.limit(0)).count() == 0


def test_tasks_share_bytes_evenly(spark):
    # Made-up rows: one cube holds two thirds of them, and long texts lie together.
    rows = [(c, lot, i, 5000 if c == 9 else 100) for i, (c, lot) in enumerate((c, lot) for c in [3] * 40 + list(range(20)) for lot in range(64))]
    keyed = spark.createDataFrame(rows, "curve long, lot long, tie long, weight long")
    placed = sharding.even_parts(keyed, 10).collect()
    sums = {p: sum(r.weight for r in placed if r.part == p) for p in range(10)}
    assert max(sums.values()) < 1.3 * min(sums.values())
    order = sorted(placed, key=lambda r: (r.curve, r.lot))
    assert [r.part for r in order] == sorted(r.part for r in placed)
