"""Ranked lexical search against scores computed word by word."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from obsmart.llm import lexical

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return WORD.findall((text or "").translate(LOWER).encode())


def brute_force(docs, items, most):
    counted = [(i, Counter(words_of(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in counted:
            score = 0
            for w in words_of(text):
                if w in c:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1)))
                    score += weight * (10**9 * c[w] // (1000 * c[w] + 8 * (25 + 75 * c.total() * documents // total)))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        found += [(item, n + 1, None if none else i, -s) for n, (s, none, i) in enumerate(sorted(scores)[:most])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def docs():
    # Made-up texts with frequent and rare words, many equal ones, and odd rows.
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    text = lambda: " ".join(rng.choice(letters) * rng.choice([1, 1, 1, 2, 3]) for _ in range(rng.randint(1, 60)))
    rows = [(n, text()) for n in range(400)] + [(n, "Copied text, a b C") for n in range(400, 430)]
    return rows + [(None, "aa bb cc"), (None, "aa bb cc"), (7, "aa bb"), (431, None), (432, " ,;"), (433, "ÀÉ aé_É a\x00b"), (434, "zz " * 5000)]


ITEMS = [(1, "aa bb cc dd ee"), (2, "copied TEXT a"), (2, "copied TEXT a"), (3, None), (4, "unknown"), (5, "é aé É zz zz zz"), (None, "a b c d e f g h i j k l m")]


@pytest.mark.parametrize("first", [20_000, 50])
def test_equals_brute_force(spark, docs, monkeypatch, first):
    monkeypatch.setattr(lexical, "FIRST_ROWS", first)
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id int, text string"), 10)
    assert sorted(((r.item.item_id, r.rank, r.doc_id, r.score) for r in found.collect()), key=str) == brute_force(docs, ITEMS, 10)


def test_blocks_of_queries(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 40)
    # Names that the operator uses itself stay the rows' own.
    items = spark.createDataFrame([(i, t, "x", 9) for i, t in ITEMS], "item_id int, text string, rank string, number int")
    found = lexical.search(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"), items, 3)
    assert sorted(((r.item.item_id, r.rank, r.doc_id, r.score) for r in found.collect()), key=str) == brute_force(docs, ITEMS, 3)


def test_small_buckets_prune_without_loss():
    rng = np.random.default_rng(5)
    dense = rng.integers(0, 50, (300, 40)) * (rng.random((300, 40)) < 0.2)
    rows, terms = np.nonzero(dense)
    bucket = lexical._Bucket(rows, terms, dense[rows, terms], 300, 40, float(np.sqrt((dense**2).sum(1)).max()))
    for floor in (0, 20, 60, 120, 10**6):
        query = rng.choice(40, 6, replace=False), rng.integers(1, 4, 6)
        scores = dense[:, query[0]] @ query[1]
        found, exact = bucket.search(*query, floor)
        expected = np.flatnonzero(scores >= max(floor, 1))
        assert found.tolist() == expected.tolist() and exact.tolist() == scores[expected].tolist()


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical.search(docs, items, 5).count() == lexical.search(one, items, 5).count() == lexical.search(docs, one, 5).count() == 0


def test_words_of_a_long_text(monkeypatch):
    monkeypatch.setattr(lexical, "CHARS_AT_ONCE", 3)
    text = "A long-ish Text, with É and 12 words.  " * 9
    assert [w for part in lexical.words(text) for w in part] == words_of(text)
