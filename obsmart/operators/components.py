"""Connected components of a graph given by its edges, in few rounds.

Two steps alternate. The first hangs each node's larger neighbours onto the
smallest node it knows of; the second does the same with its smaller
neighbours. Chains halve from round to round, so even a long path with ids in
random order needs only a handful of rounds, and what remains is one star
around the smallest id of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``label`` (the smallest id of its component) for every node with an edge.

    ``edges`` has ``src`` and ``dst``, in any direction, repeated or not.
    Each round is checkpointed; the loop ends when a round changes nothing.
    Neighbourhoods are reduced to their smallest member before they are joined
    back, so a node with very many edges is never gathered in one group.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # Every edge points from the larger id to the smaller one.
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to"))
        .distinct().checkpoint(eager=True)
    )
    state = None
    while (now := _summary(links)) != state:
        state = now
        links = _small_star(_large_star(links)).checkpoint(eager=True)
    nodes = links.select(F.col("node").alias("id"), F.col("to").alias("label"))
    roots = links.select(F.col("to").alias("id"), F.col("to").alias("label")).distinct()
    return nodes.unionByName(roots)


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    lowest = both.groupBy("node").agg(F.min("to").alias("low"))
    low = F.least("node", "low")
    return both.where(F.col("to") > F.col("node")).join(lowest, "node").select(F.col("to").alias("node"), low.alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("node").agg(F.min("to").alias("low"))
    moved = links.join(lowest, "node").where(F.col("to") != F.col("low")).select(F.col("to").alias("node"), F.col("low").alias("to"))
    return lowest.select("node", F.col("low").alias("to")).unionByName(moved).distinct()
