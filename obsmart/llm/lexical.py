"""Ranked lexical search: the documents that score highest for each query text.

Words score by how rare they are and how often a document has them, weighed
against its length, all in integers. A document is then a vector with one impact
for each word that any query has, and a score is its inner product with the
query's word counts.

Each task orders its vectors by length and cuts them into buckets. By the
Cauchy-Schwarz inequality, a bucket's longest vector bounds all scores in it, so
whole buckets fall away once a query has its best documents. Inside a bucket,
the largest impact of each word bounds what it can add: only documents with one
of the words that matter are looked at, and only those that can still reach the
query's best are scored in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmart.llm.storage import stored
from obsmart.llm.tokens import CHARS_AT_ONCE, chunks

# Percentage by which a document's length counts against it, and how soon repeats of a word stop counting.
LENGTH_PERCENT, SATURATION = 75, 8
# Bytes of query text that are searched for together.
BLOCK_BYTES = 4_000_000
# Vectors in one bucket, and impacts that a task orders at once.
BUCKET_ROWS, GROUP_IMPACTS = 2048, 4_000_000
# Documents that show, before the search, what a query's best must reach at least.
FIRST_ROWS = 20_000

# ASCII letters and digits and all bytes beyond ASCII make words; only A-Z are lower-cased.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a whole text, a bounded part of it at a time."""
    data, at = (text or "").encode().translate(_WORD_BYTES), 0
    while at < len(data):
        end = data.find(b" ", at + CHARS_AT_ONCE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def count_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document ``doc_id``, ``n_words`` (all its words), ``terms`` (those in ``numbers``) and their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for rows in (r for batch in batches for r in chunks(batch)):
            sizes, terms, counts = [], [], []
            for text in rows.column("text").to_pylist():
                parts = [np.fromiter(map(number, part, repeat(-1)), np.int32, len(part)) for part in words(text)]
                found = np.concatenate(parts) if parts else np.zeros(0, np.int32)
                known, times = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(found))
                terms.append(known)
                counts.append(times)
            ends = pa.array(np.cumsum([0, *map(len, terms)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c).astype(t))) for c, t in ((terms, np.int32), (counts, np.int64))]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n_words", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(counted, "doc_id long, n_words long, terms array<int>, counts array<long>")


@dataclass
class Searched:
    """Queries as word numbers with counts, and what scoring needs to know of the whole corpus."""

    queries: list[tuple[np.ndarray, np.ndarray]]
    weights: np.ndarray
    documents: int
    all_words: int
    # What a document must score at least, for each query.
    floors: np.ndarray


class _Best:
    """The best documents found so far for one query, the highest score first."""

    def __init__(self, floor: int, most: int):
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.unnamed = np.zeros(0, bool)
        self.floor, self.most = floor, most

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        scores, ids, unnamed = (np.concatenate(p) for p in ((self.scores, scores), (self.ids, ids), (self.unnamed, unnamed)))
        first = np.lexsort((ids, unnamed, -scores))[: self.most]
        self.scores, self.ids, self.unnamed = scores[first], ids[first], unnamed[first]
        if len(first) == self.most:
            self.floor = max(self.floor, int(self.scores[-1]))


class _Bucket:
    """Impact vectors of similar length, listed by word."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_rows: int, n_terms: int, longest: float):
        order = np.lexsort((rows, terms))
        self.rows, self.impacts, self.n_rows, self.longest = rows[order], impacts[order], n_rows, longest
        self.ends = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=n_terms))))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, impacts)

    def search(self, terms: np.ndarray, times: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``floor``, and above 0, with their scores."""
        none = np.zeros(0, np.int64)
        # The smallest excess covers rounding.
        if math.sqrt(float(times @ times)) * self.longest * (1 + 1e-9) < floor:
            return none, none
        most = times * self.highest[terms]
        order = np.argsort(-most, kind="stable")
        terms, times, most = terms[order], times[order], most[order]
        # What the words from each place on can add at most; those that can't reach the floor alone are left for later.
        rest = np.append(np.cumsum(most[::-1])[::-1], 0)
        leading = int(np.count_nonzero(rest >= max(floor, 1)))
        scores = np.zeros(self.n_rows, np.int64)
        for term, n in zip(terms[:leading], times[:leading]):
            own = slice(self.ends[term], self.ends[term + 1])
            scores[self.rows[own]] += n * self.impacts[own]
        rows = np.flatnonzero((scores > 0) & (scores + rest[leading] >= floor))
        scores = scores[rows]
        for term, n in zip(terms[leading:], times[leading:]):
            own = slice(self.ends[term], self.ends[term + 1])
            if own.stop > own.start and len(rows):
                at = np.minimum(np.searchsorted(self.rows[own], rows), own.stop - own.start - 1)
                scores += np.where(self.rows[own][at] == rows, n * self.impacts[own][at], 0)
        good = scores >= max(floor, 1)
        return rows[good], scores[good]


def _search_group(batches: list[pa.RecordBatch], search: Searched, best: list[_Best]) -> None:
    """Add a group of documents to the queries' best, the longest vectors first."""
    table = pa.Table.from_batches(batches).combine_chunks()
    sizes = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    terms = table["terms"].combine_chunks().flatten().to_numpy()
    counts = table["counts"].combine_chunks().flatten().to_numpy()
    ids, unnamed = table["doc_id"].fill_null(0).to_numpy(), table["doc_id"].is_null().to_numpy()
    share = [100 - LENGTH_PERCENT + LENGTH_PERCENT * n * search.documents // search.all_words for n in table["n_words"].to_pylist()]
    length_part = SATURATION * np.repeat(np.array(share, np.int64), sizes)
    impacts = search.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + length_part))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    lengths = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(sizes)))
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    by_place = np.argsort(place[owner], kind="stable")
    ends = np.concatenate(([0], np.cumsum(sizes[order])))
    for a in range(0, len(order), BUCKET_ROWS):
        b = min(a + BUCKET_ROWS, len(order))
        own = by_place[ends[a] : ends[b]]
        bucket = _Bucket(place[owner[own]] - a, terms[own], impacts[own], b - a, len(search.weights), lengths[order[a]])
        for found, (words_of, times) in zip(best, search.queries):
            rows, scores = bucket.search(words_of, times, found.floor)
            if len(rows):
                found.add(scores, ids[order[a + rows]], unnamed[order[a + rows]])


def _best_of_tasks(vectors: DataFrame, search: Searched, most: int) -> DataFrame:
    """Each task's best documents for each query: ``query``, ``doc_id``, ``score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(search)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = shared.value
        best = [_Best(int(floor), most) for floor in search.floors]
        group, held = [], 0
        for batch in batches:
            group.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= GROUP_IMPACTS:
                _search_group(group, search, best)
                group, held = [], 0
        if group:
            _search_group(group, search, best)
        for query, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), query, np.int32)), pa.array(found.ids, mask=found.unnamed), pa.array(found.scores)],
                    names=["query", "doc_id", "score"],
                )

    return vectors.mapInArrow(searched, "query int, doc_id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def _search_block(docs: DataFrame, texts: list[str | None], most: int) -> DataFrame:
    numbers: dict[bytes, int] = {}
    queries = []
    for text in texts:
        times = Counter(numbers.setdefault(w, len(numbers)) for part in words(text) for w in part)
        queries.append((np.fromiter(times.keys(), np.int64, len(times)), np.fromiter(times.values(), np.int64, len(times))))
    vectors = stored(count_words(docs, numbers), "word_counts")
    documents, all_words = vectors.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row for each of the queries' words.
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    search = Searched(queries, weights, documents, all_words, np.zeros(len(queries), np.int64))
    vectors = vectors.where(F.size("terms") > 0)
    if documents > FIRST_ROWS:
        some = vectors.where(F.pmod(F.xxhash64("doc_id", "n_words"), F.lit(documents // FIRST_ROWS + 1)) == 0)
        for query, score in _ranked(_best_of_tasks(some, search, most), most).where(F.col("rank") == most).select("query", "score").collect():
            search.floors[query] = score
    return _ranked(_best_of_tasks(vectors, search, most), most)


def search(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The ``most`` highest-scoring documents for the ``text`` of each row of ``items``.

    Returns ``item`` (that row's own columns), ``rank`` (from 1), ``doc_id`` and
    ``score`` (above 0); equal scores by ascending ``doc_id``, documents without
    one last. Every row counts as a document or query of its own, also repeated
    ones. Missing and empty texts find nothing and are never found; no rows on
    either side give no rows. Queries are handled in blocks of bounded size.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in items.columns)).alias("item")
    numbered = stored(items.select(own, F.col("text").cast("string"), F.monotonically_increasing_id().alias("number")), "queries")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = numbered.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block)
        texts = rows.select("number", "text").orderBy("number").collect()
        numbers = F.array(*(F.lit(r.number) for r in texts)) if texts else F.array().cast("array<long>")
        part = _search_block(docs, [r.text for r in texts], most).withColumn("number", F.get(numbers, F.col("query")))
        found = part if found is None else found.unionByName(part)
    return found.join(numbered, "number").select("item", "rank", "doc_id", "score")
