"""A quality classifier: boosted trees over statistics of a text.

The statistics describe the form of a text, whatever its language: how long
and how varied its words and lines are, how often they repeat, and what kinds
of characters it has. Only the text is looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmart.llm.tokens import chunks
from obsmart.llm.trees import Trees, fit

# Labelled rows that the classifier is fitted on, at most (give or take a few per cent).
TRAINING_ROWS = 40_000
# A text is good if its score reaches this.
GOOD = 0.3

# Kinds of UTF-8 bytes: the first byte of a character beyond ASCII counts as a letter, the rest not at all.
_LOWER, _UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _SIGN, _REST = range(8)
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = _LOWER
_KIND[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = _UPPER
_KIND[np.frombuffer(b"0123456789", np.uint8)] = _DIGIT
_KIND[np.frombuffer(b" \t\r", np.uint8)] = _SPACE
_KIND[ord("\n")] = _BREAK
_KIND[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = _STOP
_KIND[128:192] = _REST
_KIND[192:] = _LOWER


def statistics(texts: list[str | None]) -> np.ndarray:
    """One row of features for each text; an empty or missing text has only zeros."""
    data = [(t or "").encode() for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    owner = np.repeat(np.arange(len(data)), sizes)
    kind = _KIND[np.frombuffer(b"".join(data), np.uint8)]
    counts = np.bincount(owner * 8 + kind, minlength=8 * len(data)).reshape(-1, 8).astype(float)
    marks = (kind == _SIGN) | (kind == _STOP)
    # Both signs of a pair must be in the same text.
    runs = np.bincount(owner[1:][marks[1:] & marks[:-1] & (owner[1:] == owner[:-1])], minlength=len(data))
    signs = np.maximum(sizes - counts[:, _REST], 1)
    by_kind = counts[:, :_REST] / signs[:, None]
    return np.column_stack([by_kind, runs / signs, np.array([_of_words(t or "") for t in texts]).reshape(len(texts), -1)])


def _of_words(text: str) -> tuple[float, ...]:
    words, lines = text.split(), text.split("\n")
    if not words:
        return (0.0,) * 11
    n, often = len(words), Counter(words)
    top = often.most_common(3)
    return (
        np.log1p(n),
        sum(map(len, words)) / n,
        max(map(len, words)),
        len(often) / n,
        # Long texts repeat more words anyway; this measure hardly depends on length.
        np.log(len(often)) / np.log(n) if n > 1 else 1.0,
        top[0][1] / n,
        sum(c for _, c in top) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
    )


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Trees:
    """Fit on ``labels`` (``doc_id``, ``quality`` 0 or 1), using about ``most`` of them if there are more."""
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, most / max(known.count(), 1))
    # The bound makes this side small enough to send to every executor.
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (r for batch in batches for r in chunks(batch)):
            found = statistics(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([rows.column("quality"), pa.array(list(found))], names=["quality", "found"])

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("text", F.col("quality").cast("int"))
    rows = texts.mapInArrow(measured, "quality int, found array<double>").toArrow()
    found = np.array(rows.column("found").to_pylist()).reshape(rows.num_rows, -1)
    quality = rows.column("quality").to_numpy().astype(float)
    # The order of rows depends on the tasks' timing; the model must not.
    order = np.lexsort([*found.T, quality]) if len(found) else slice(None)
    return fit(found[order] if len(found) else np.zeros((0, 1)), quality[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """Add ``score`` (0 to 1) to whole rows: returns ``row`` (the document's own columns) and ``score``."""
    model = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (r for batch in batches for r in chunks(batch)):
            found = model.value.scores(statistics(rows.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(found)], names=["row", "score"])

    whole = docs.select(F.col("text").cast("string"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    schema = whole.drop("text").schema.add("score", "double")
    return whole.mapInArrow(scored, schema)
