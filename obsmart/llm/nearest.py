"""Approximate nearest neighbours by inner product, with learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into parts of equal size that keep neighbours together. A small
network then learns to tell a vector's part. It places every vector, and it
sends a query to the parts that are most probable for it; there the exact
inner products decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.llm.storage import stored

# Vectors that the partitions are learned from, at most (give or take a few per cent).
SAMPLE_ROWS = 8192
# Vectors in one part of the sample.
PART_ROWS = 128
NEIGHBOURS = 10
# Share of the sample's true neighbours that must lie in the parts a query visits.
WANTED_RECALL = 0.97
# Vectors and queries that one task compares at once.
BLOCK_ROWS, BLOCK_QUERIES = 32_768, 4096


@dataclass
class Router:
    """A network with one hidden layer that scores the parts for a vector, and how many parts to visit."""

    weights: list[np.ndarray]
    visits: int

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each vector, the best first."""
        return np.argsort(-_forward(self.weights, vectors)[1], axis=1, kind="stable")[:, :most]


def _forward(w: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ w[0] + w[1], 0)
    return hidden, hidden @ w[2] + w[3]


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` rows with the largest inner product for each row, without itself."""
    out = np.empty((len(x), k), np.int64)
    for a in range(0, len(x), 1024):
        near = x[a : a + 1024] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(graph: np.ndarray, parts: int, sweeps: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of near equal size with few edges between them.

    Parts grow one by one from a seed, always taking in the node with most
    links to the part; then nodes move to where most neighbours are, as long as
    no part gets more than a tenth too large.
    """
    n = len(graph)
    around: list[list[int]] = [list(g) for g in graph]
    for i, g in enumerate(graph):
        for j in g:
            around[j].append(i)
    part, left = np.full(n, -1), dict.fromkeys(range(n))
    for p in range(parts):
        links: dict[int, int] = {}
        for _ in range(n * (p + 1) // parts - n * p // parts):
            node = max(links, key=links.get) if links else next(iter(left))
            part[node] = p
            del left[node]
            links.pop(node, None)
            for j in around[node]:
                if part[j] < 0:
                    links[j] = links.get(j, 0) + 1
    size, most = np.bincount(part, minlength=parts), int(n / parts * 1.1) + 1
    for _ in range(sweeps):
        moved = 0
        for i in range(n):
            votes = np.bincount(part[around[i]], minlength=parts)
            best = int(votes.argmax())
            if votes[best] > votes[part[i]] and size[best] < most:
                size[part[i]] -= 1
                size[best] += 1
                part[i] = best
                moved += 1
        if not moved:
            break
    return part


def learn(x: np.ndarray, seed: int = 5, epochs: int = 40, hidden: int = 128) -> Router:
    """Partition a sample and train the network that finds a vector's part."""
    k = min(NEIGHBOURS, len(x) - 1)
    parts = max(1, len(x) // PART_ROWS)
    if k < 1 or parts == 1:
        zeros = [np.zeros((x.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)]
        return Router(zeros, 1)
    graph = neighbour_graph(x, k)
    part = balanced_parts(graph, parts)
    rng = np.random.default_rng(seed)
    scale = max(float(np.sqrt((x**2).mean())), 1e-12)
    w = [rng.normal(0, 1 / (scale * np.sqrt(x.shape[1])), (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, (hidden, parts)), np.zeros(parts)]
    first, second, step = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w], 0
    # Neighbours' parts are right answers too, which softens the borders.
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.arange(len(x)), part), 0.5)
    np.add.at(target, (np.repeat(np.arange(len(x)), k), part[graph].ravel()), 0.5 / k)
    for epoch in range(epochs):
        rate = 0.004 * (1 - epoch / epochs) + 1e-4
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            h, out = _forward(w, x[rows])
            p = np.exp(out - out.max(axis=1, keepdims=True))
            d = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (d @ w[2].T) * (h > 0)
            step += 1
            for i, g in enumerate((x[rows].T @ back * scale**2, back.sum(axis=0), h.T @ d, d.sum(axis=0))):
                first[i] += 0.1 * (g - first[i])
                second[i] += 0.001 * (g**2 - second[i])
                w[i] -= rate * (1 / scale if i == 0 else 1) * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-9)
    router = Router(w, parts)
    ranks = np.argsort(np.argsort(-_forward(w, x)[1], axis=1, kind="stable"), axis=1)
    placed = ranks.argmin(axis=1)
    needed = np.sort(np.take_along_axis(ranks, placed[graph], axis=1).ravel())
    router.visits = int(needed[min(len(needed) - 1, int(WANTED_RECALL * len(needed)))]) + 1
    return router


def _valid(vectors: DataFrame) -> DataFrame:
    """Vectors of the usual length with finite components that are not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    sizes = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("embedding") == (sizes[0].n if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` nearest rows but itself: query id, row id and inner product."""
    near = queries @ rows.T
    near[query_ids[:, None] == ids] = -np.inf
    floor = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -np.inf)
    # Matrix products of equal vectors may differ in the last bit: keep near ties, and compute what is kept row by row.
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
    q, r = np.nonzero((near >= (floor - slack)[:, None]) & (near > -np.inf))
    exact = np.concatenate([(queries[q[a : a + 65536]] * rows[r[a : a + 65536]]).sum(axis=1) for a in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    kept = place < k
    return query_ids[q[kept]], ids[r[kept]], exact[kept]


def search(vectors: DataFrame, is_query: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query, without the query itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is the condition
    that makes a row a query. Every row is indexed. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    ``vec_id``. Vectors that are null, zero, of unusual length or not finite
    take no part, and neither do rows without a ``vec_id``. A query whose most
    probable parts hold fewer than ``k`` rows looks through all parts.
    """
    vectors = vectors.where("vec_id is not null")
    valid = _valid(vectors.select(F.col("vec_id").cast("long"), "embedding", F.expr(is_query).alias("asks")))
    total = valid.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000)).orderBy("vec_id").select("embedding").toArrow()
    router = learn(_matrix(sample.column("embedding").combine_chunks()) if sample.num_rows else np.zeros((0, 1)))
    router = vectors.sparkSession.sparkContext.broadcast(router)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.value.ranked(_matrix(batch.column("embedding")), router.value.visits)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts.astype(np.int32)))], names=[*batch.schema.names, "parts"])

    schema = T.StructType([*valid.schema.fields, T.StructField("parts", T.ArrayType(T.IntegerType()))])
    placed = stored(valid.mapInArrow(place, schema), "placed-vectors")
    rows = placed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    queries = placed.where("asks").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), "parts")
    found = stored(_nearest(rows, queries.withColumn("part", F.explode("parts")).drop("parts"), k), "nearest")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select("query_id")
    short = queries.drop("parts").join(enough, "query_id", "left_anti")
    if short.isEmpty():
        return found
    # One row for each part.
    parts = F.array(*(F.lit(p) for p in sorted(r.part for r in rows.select("part").distinct().collect())))
    return found.join(enough, "query_id", "left_semi").unionByName(_nearest(rows, short.withColumn("part", F.explode(parts)), k))


def _nearest(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest rows in the parts that it asks."""
    # Large parts are dealt into blocks, so that equal vectors, however many, don't meet in one task.
    blocks = lambda df, most, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))
    grid = blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(asked, BLOCK_QUERIES, "query_blocks"), "part")
    # One row a part; there are at most SAMPLE_ROWS / PART_ROWS parts.
    grid = F.broadcast(grid)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    rows = rows.join(grid, "part").select("part", own("vec_id", "row_blocks").alias("a"), every("query_blocks").alias("b"), "vec_id", "embedding")
    asked = asked.join(grid, "part").select("part", every("row_blocks").alias("a"), own("query_id", "query_blocks").alias("b"), "query_id", "query")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if left.num_rows and right.num_rows:
            ids, x = left.column("vec_id").to_numpy(), _matrix(left.column("embedding").combine_chunks())
            asks, q = right.column("query_id").to_numpy(), _matrix(right.column("query").combine_chunks())
            runs = [_best(q[a : a + 256], asks[a : a + 256], x, ids, k) for a in range(0, len(q), 256)]
            found = tuple(np.concatenate(c) for c in zip(*runs))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ("part", "a", "b")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
