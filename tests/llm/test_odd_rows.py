"""Rows that share ids or lack them, texts side by side, broken markup and small clusters of vectors."""

from __future__ import annotations

import time

import numpy as np

from obsmart.llm import html_text, near_duplicates, nearest, quality


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts: groups of near copies, with repeated and missing ids.
    base = [" ".join(f"w{g}x{i * 7 % 90}" for i in range(90)) for g in range(6)]
    near = lambda g: base[g] + " end"
    rows = [(1, base[0]), (1, base[1]), (2, near(0)), (None, base[2]), (None, near(2)), (None, base[3]), (4, near(3)), (5, base[4]), (5, base[4]), (None, None), (6, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    groups = near_duplicates.near_duplicates(docs, 3, 3)
    assert groups.select("fp").distinct().count() >= 6
    kept = near_duplicates.without_near_duplicates(docs, 3, 3)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)

    # Brute force: link all fingerprints within three bits and take the first of each group.
    prints = near_duplicates.simhash([(t or "").encode() for _, t in rows], 3)
    group = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(len(rows)):
                if (int(prints[a]) ^ int(prints[b])).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {g: min((rows[i][0] is None, rows[i][0] or 0) for i in range(len(rows)) if group[i] == g) for g in set(group)}
    assert len(got) == len(lowest)
    assert sorted((i is None, i or 0) for i, _ in got) == sorted(lowest.values())
    index = {(i, t): n for n, (i, t) in enumerate(rows)}
    assert {group[index[r]] for r in got} == set(group)


def test_a_score_does_not_depend_on_the_text_before():
    texts = ["ends with a sign!", "?! begins with signs", None, "", "...", "!!"]
    together = quality.statistics(texts)
    assert np.array_equal(together, np.concatenate([quality.statistics([t]) for t in texts]))


def test_broken_markup_is_read_in_no_time():
    start = time.perf_counter()
    page = "<article><p>The text of an article that goes on for a while. It has two sentences.</p></article>"
    assert "two sentences" in html_text.main_text(page + '<a title="' + "x'\"" * 10_000)
    assert "two sentences" in html_text.main_text('<p class="a > b" title=it\'s>' + page)
    assert time.perf_counter() - start < 5


def test_small_clusters_get_all_neighbours(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 12)) * 10
    sizes = [5] + [70] * 29
    x = np.concatenate([c + 0.1 * rng.standard_normal((n, 12)) for c, n in zip(centres, sizes)]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, x[0].tolist()), (9000, None)]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 50 = 0", 20).collect()
    queries = range(0, len(x), 50)
    assert {q: sum(r.query_id == q for r in found) for q in queries} == dict.fromkeys(queries, 20)
    exact = x.astype(float) @ x[0].astype(float)
    exact[0] = -np.inf
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == np.argsort(-exact, kind="stable")[:20].tolist()


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest.search(spark.createDataFrame([], schema), "vec_id % 2 = 0", 3).collect() == []
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema)
    assert [(r.query_id, r.vec_id) for r in nearest.search(two, "vec_id % 2 = 0", 3).collect()] == [(0, 1)]
