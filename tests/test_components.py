"""Connected components: right on a long path with shuffled ids, and in few rounds."""

from __future__ import annotations

import random

from obsmart.operators import components


def test_long_shuffled_chain_takes_few_rounds(spark, monkeypatch):
    ids = random.Random(1).sample(range(10**6), 4096)
    edges = spark.createDataFrame([*zip(ids, ids[1:]), (-5, -7), (3 * 10**6, 3 * 10**6)], "src long, dst long")
    rounds, step = [], components._small_star
    monkeypatch.setattr(components, "_small_star", lambda links: rounds.append(1) or step(links))
    got = {r.id: r.label for r in components.connected_components(edges).collect()}
    assert got == dict.fromkeys(ids, min(ids)) | {-5: -7, -7: -7}
    assert len(rounds) <= 20
