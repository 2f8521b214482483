"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Finding all pairs within ``max_bits`` uses the general pigeonhole principle.
The 64 bits are dealt into m groups, correlated bits together, and group i gets
a threshold t_i, with the thresholds adding up to max_bits - m + 1. Two
fingerprints within ``max_bits`` then agree up to t_i bits in at least one
group (a threshold of -1 leaves a group out). So it is enough to look up, for
each group, the values within t_i bits of a fingerprint's own, and to verify
what is found. Dynamic programming picks the thresholds with the least
estimated work; the estimate changes only the speed, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm.storage import stored
from obsmart.llm.tokens import chunks
from obsmart.operators.components import connected_components

BITS = 64
SEED = 42
# Fingerprints looked at to estimate the work of each plan.
PLAN_SAMPLE = 2000
# Fingerprints under one key that a task compares among themselves; more are split into blocks.
KEY_ROWS = 16_384
# Pairs compared at once.
PAIRS_AT_ONCE = 2_000_000


def simhash(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """64-bit fingerprints of UTF-8 texts; a text without words has fingerprint zero."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = (text or b"").lower().split()
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(words)] if words else []
        before = len(hashes)
        hashes += [digest(s, SEED) for s in shingles]
        counts.append(len(hashes) - before)
    n = np.array(counts, np.int64)
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        some = n > 0
        ones = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(ones * 2 > n[some, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int, keep_hash: bool = False) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a long) of every whole text, stored; on request with its ``text_hash``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (r for batch in batches for r in chunks(batch)):
            fps = simhash(rows.column("text").to_pylist(), shingle_words).view(np.int64)
            own = rows.select(kept)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(fps)], names=[*kept, "fp"])

    text = F.col("text").cast("string")
    kept = ["doc_id", "text_hash"] if keep_hash else ["doc_id"]
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text")).select(*kept, "text")
    return stored(texts.mapInArrow(hashed, ", ".join(f"{c} long" for c in [*kept, "fp"])), "fingerprints")


def plan(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, for ``total`` fingerprints like those of the sample."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    ones = bits.mean(axis=0)
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-9))
    alike = np.abs((bits - ones).T @ (bits - ones) / len(sample) / np.outer(spread, spread))
    # Copies in the sample say nothing about the chance matches of unrelated texts.
    apart = np.bitwise_count(sample[:, None] ^ sample)[np.triu_indices(len(sample), 1)] > BITS // 4
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for m in range(1, max_bits + 2):
        groups = _grouped(alike, m)
        # states: thresholds' sum so far -> (cost, thresholds)
        states: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in groups:
            near = _chance(bits[:, own], ones[own], apart, max_bits)
            step: dict[int, tuple[float, list[int]]] = {}
            for so_far, (cost, chosen) in states.items():
                for t in range(-1, max_bits + 1):
                    probes = sum(comb(len(own), k) for k in range(t + 1))
                    more = cost + (20.0 * total * (1 + probes) + float(total) ** 2 * near[t] if t >= 0 else 0.0)
                    if so_far + t not in step or more < step[so_far + t][0]:
                        step[so_far + t] = (more, [*chosen, t])
            states = step
        cost, chosen = states[max_bits - m + 1]
        if best is None or cost < best[0]:
            best = (cost, [(own, t) for own, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _grouped(alike: np.ndarray, m: int) -> list[list[int]]:
    """Deal the bits into m groups of near equal size, each bit to those it goes along with most."""
    left, groups = set(range(BITS)), []
    for i in range(m):
        own = [min(left)]
        left -= {own[0]}
        while len(own) < BITS * (i + 1) // m - BITS * i // m:
            nearest = max(left, key=lambda b: (alike[b, own].sum(), -b))
            own.append(nearest)
            left -= {nearest}
        groups.append(sorted(own))
    return groups


def _chance(bits: np.ndarray, ones: np.ndarray, apart: np.ndarray, most: int) -> np.ndarray:
    """Chance that two unrelated fingerprints differ in at most 0, 1, ... ``most`` of a group's bits."""
    values = bits.astype(np.float32)
    differ = values @ (1 - values).T
    differ += differ.T
    upper = differ[np.triu_indices(len(values), 1)][apart]
    seen = np.array([(upper <= t).mean() if len(upper) else 0.0 for t in range(most + 1)])
    # The sample can't show rare chances; independent bits give a floor for them.
    exact = np.zeros(most + 1)
    exact[0] = 1
    for p in 2 * ones * (1 - ones):
        exact = exact * (1 - p) + np.concatenate(([0], exact[:-1])) * p
    return np.maximum(seen, np.cumsum(exact))


def _keys(fps: np.ndarray, groups: list[tuple[list[int], int]]) -> Iterator[tuple[np.ndarray, bool]]:
    """For each group and each change within its threshold: every fingerprint's key; True for its own value."""
    for g, (own, threshold) in enumerate(groups):
        value = np.zeros(len(fps), np.uint64)
        for place, bit in enumerate(own):
            value |= ((fps >> np.uint64(bit)) & np.uint64(1)) << np.uint64(place)
        # Groups are told apart by hashing, as a value may fill all 64 bits; verification sorts out the rest.
        turned = np.uint64((0x9E3779B97F4A7C15 * (g + 1)) % 2**64)
        for k in range(threshold + 1):
            for places in combinations(range(len(own)), k):
                flipped = value ^ np.uint64(sum(1 << p for p in places))
                yield (flipped + np.uint64(g)) * (turned | np.uint64(1)), k == 0


def _linked(fps: np.ndarray, own: np.ndarray, sizes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is near within each run of equal keys: a tree, not all pairs."""
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(fps))
    kept = np.flatnonzero(own)
    first = np.searchsorted(kept, np.repeat(starts, sizes))
    partners = np.searchsorted(kept, np.repeat(starts + sizes, sizes)) - first
    label = place.copy()
    ends = np.cumsum(partners)
    a = 0
    while a < len(fps):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + PAIRS_AT_ONCE)))
        n = partners[a:b]
        left = np.repeat(place[a:b], n)
        right = kept[np.arange(int(n.sum())) + np.repeat(first[a:b] - (np.cumsum(n) - n), n)]
        near = np.bitwise_count(fps[left] ^ fps[right]) <= max_bits
        _join(label, left[near], right[near])
        a = b
    moved = np.flatnonzero(label != place)
    return fps[moved], fps[label[moved]]


def _join(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked places the smallest label among them, in place."""
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(label, jumped := label[label]):
            label[:] = jumped


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (``src``, ``dst``) that connect all fingerprints reachable in steps of ``max_bits``.

    ``fps`` has distinct ``fp``. Each link joins fingerprints of one
    component, and they suffice to connect every pair within ``max_bits``.
    """
    total = fps.count()
    share = min(1.0, 2 * PLAN_SAMPLE / max(total, 1))
    sample = np.array([r.fp for r in fps.sample(share, seed=SEED).limit(PLAN_SAMPLE).collect()], np.int64).view(np.uint64)
    groups = plan(sample if len(sample) else np.zeros(1, np.uint64), total, max_bits)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_fps = batch.column("fp")
            for keys, own in _keys(own_fps.to_numpy().view(np.uint64), groups):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), own_fps, pa.array(np.full(len(keys), own))], names=["key", "fp", "own"]
                )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fp, own, sizes in _runs(batches):
            src, dst = _linked(fp.view(np.uint64), own, sizes, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), pa.array(dst.view(np.int64))], names=["src", "dst"])

    keyed = fps.mapInArrow(signed, "key long, fp long, own boolean")
    dealt = _split_large_keys(keyed).repartition("key", "block").sortWithinPartitions("key", "block")
    return dealt.mapInArrow(linked, "src long, dst long")


def _split_large_keys(keyed: DataFrame) -> DataFrame:
    """Deal the rows of very frequent keys over pairs of blocks, so that each pair of rows still meets."""
    large = keyed.groupBy("key").count().where(F.col("count") > KEY_ROWS)
    large = large.select("key", F.ceil(F.col("count") / KEY_ROWS).cast("long").alias("blocks"))
    # At most one such key for every KEY_ROWS rows.
    rows = keyed.join(F.broadcast(large), "key", "left")
    mine, blocks = F.pmod(F.xxhash64("fp"), F.col("blocks")), F.col("blocks")
    others = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda b: F.least(b, mine) * blocks + F.greatest(b, mine))
    return rows.withColumn("block", F.explode(F.when(blocks.isNull(), F.array(F.lit(0).cast("long"))).otherwise(others))).drop("blocks")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Whole runs of rows with equal (key, block) from sorted batches; runs of one row are left out."""
    rest: list[np.ndarray] | None = None
    for batch in _with_end(batches):
        if batch is not None:
            cols = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "block", "fp", "own")]
            rest = cols if rest is None else [np.concatenate(x) for x in zip(rest, cols)]
        if rest is None:
            return
        key, block, fp, own = rest
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (block[1:] != block[:-1])) + 1
        # The last run may go on in the next batch.
        until = len(key) if batch is None else (cuts[-1] if len(cuts) else 0)
        sizes = np.diff(np.concatenate(([0], cuts[cuts < until], [until]))) if until else np.zeros(0, np.int64)
        rest = [x[until:] for x in rest]
        many = np.repeat(sizes > 1, sizes)
        if many.any():
            yield fp[:until][many], own[:until][many], sizes[sizes > 1]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``: the smallest ``doc_id`` reachable by near fingerprints.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows without a ``doc_id`` get the component of their fingerprint.
    """
    prints = fingerprints(docs, shingle_words)
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    labels = connected_components(links(firsts.select("fp"), max_bits)).withColumnRenamed("id", "fp")
    in_groups = firsts.join(labels, "fp")
    lowest = in_groups.groupBy("label").agg(F.min("first_id").alias("lowest"))
    moved = in_groups.join(lowest, "label").select("fp", "lowest")
    components = firsts.join(moved, "fp", "left").select("fp", F.coalesce("lowest", "first_id").alias("component_id"))
    return prints.join(components, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    It is the one with the smallest ``doc_id``; documents without an id come
    last, and among equal ids a hash of the text decides. Different texts that
    share an id are documents of their own.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    prints = fingerprints(docs, shingle_words, keep_hash=True)
    firsts = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "distinct-fingerprints")
    labels = connected_components(links(firsts.select("fp"), max_bits)).withColumnRenamed("id", "fp")
    groups = firsts.join(labels, "fp", "left").groupBy(F.coalesce("label", "fp")).agg(F.min("first").alias("first"))
    kept = groups.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    rows = docs.select(own, F.col("doc_id").cast("long").alias("kept_id"), F.xxhash64(F.col("text").cast("string")).alias("kept_hash"))
    same = rows.alias("d").join(kept.alias("k"), F.col("d.kept_id").eqNullSafe(F.col("k.kept_id")) & (F.col("d.kept_hash") == F.col("k.kept_hash")), "left_semi")
    # Whole copies of a row share both.
    return same.dropDuplicates(["kept_id", "kept_hash"]).select("row.*")
