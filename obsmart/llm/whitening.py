"""Whitening: turn vectors into uncorrelated coordinates with a variance of one.

The principal components come from Golub-Kahan-Lanczos bidiagonalisation. It
alternates between products of the centred rows X with a short vector and of
their transpose with the outcome, and keeps both sides orthogonal to everything
before. A long vector, with one entry for each row, is always a combination
``X a``, so only the short ``a`` is kept: one pass over the rows gives both
products, and nothing as long as the table is stored or collected. The singular
values of the small bidiagonal matrix are the deviations along the components.

Vectors are given as whole numbers (see ``fixed_point``), so that their sums and
distances from the mean are exact however the rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsmart.llm.storage import stored

# What a component may lack, against the largest, before the search for it ends; below the second, it has no variance.
PRECISION, NOTHING = 1e-15, 1e-11
LONG = 2**63


def fixed_point(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Each entry c as the whole number floor(``scale`` c) + ``offset``; null if any entry is missing or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


@dataclass
class Whitener:
    """Mean and components of ``n`` vectors; ``components`` has one column for each, the largest variance first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def from_mean(self, block: np.ndarray) -> np.ndarray:
        """``n`` times each row's distance from the mean, exactly."""
        return block * self.n - self.sums

    def whitened(self, block: np.ndarray) -> np.ndarray:
        return self.from_mean(block) / self.n @ (self.components / np.sqrt(self.variances))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column("x").flatten().to_numpy().reshape(-1, width)


def _sums(rows: DataFrame, column: str, size: int) -> np.ndarray:
    """The arrays in ``column``, added up place by place."""
    return np.array(rows.selectExpr(f"array({','.join(f'sum({column}[{i}])' for i in range(size))}) as total").first().total)


def _products(vectors: DataFrame, n: int, sums: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """For centred rows X and the columns B of ``by``: XᵀXB, (XB)ᵀXB and the sum of all squares in X."""
    width, columns = by.shape
    shared = vectors.sparkSession.sparkContext.broadcast((sums, by))

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, by = shared.value
        total = np.zeros(width * columns + columns * columns + 1)
        for _, block in _blocks(batches, width):
            rows = (block * n - sums) / n
            long = rows @ by
            total += np.concatenate(((rows.T @ long).ravel(), (long.T @ long).ravel(), [np.vdot(rows, rows)]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["total"])

    cut = width * columns
    total = _sums(vectors.mapInArrow(multiplied, "total array<double>"), "total", cut + columns * columns + 1)
    shared.destroy()
    return total[:cut].reshape(width, columns), total[cut:-1].reshape(columns, columns), float(total[-1])


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The part of ``vector`` at right angles to ``others``; twice, since once leaves rounding errors."""
    if others:
        basis = np.column_stack(others)
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
    return vector


def fit(vectors: DataFrame, most: int, seed: int = 1) -> Whitener | None:
    """Mean and up to ``most`` components of the stored vectors ``x``, all of one length; None without any rows.

    Directions without variance are no components, so there may be fewer.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    width, n = first[0], vectors.count()
    sums = _sums(vectors, "x", width)
    rng = np.random.default_rng(seed)
    short: list[np.ndarray] = []
    # Long vectors u = X a, as the combinations a, and their products Xᵀu.
    combinations: list[np.ndarray] = []
    back: list[np.ndarray] = []
    diagonal: list[float] = []
    beside: list[float] = []

    def fresh() -> tuple[np.ndarray | None, float]:
        """A direction with variance that no short vector has part in, and the sum of squares."""
        guess = _apart(rng.standard_normal(width), short)
        product, _, squares = _products(vectors, n, sums, guess[:, None])
        found = _apart(product[:, 0], short)
        size = np.linalg.norm(found)
        return (found / size if size > NOTHING * squares * np.linalg.norm(guess) else None), squares

    vector, squares = fresh()
    left, values, right = np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0))
    link = 0.0
    while vector is not None:
        short.append(vector)
        combined = vector - link * combinations[-1] if combinations else vector
        for _ in range(2):
            for a, z in zip(combinations, back):
                combined = combined - (z @ combined) * a
        product, square, _ = _products(vectors, n, sums, combined[:, None])
        size = float(np.sqrt(square[0, 0]))
        if size <= NOTHING * np.sqrt(squares):
            short.pop()
            break
        diagonal.append(size)
        combinations.append(combined / size)
        back.append(product[:, 0] / size)
        small = np.diag(diagonal) + np.diag(beside, 1)
        left, values, right = np.linalg.svd(small)
        if len(short) == width:
            break
        following = _apart(back[-1] - size * vector, short)
        link = float(np.linalg.norm(following))
        if link <= NOTHING * values[0]:
            # All that the start leads to is found; equal variances may hide others.
            link = 0.0
            vector, _ = fresh()
        elif len(short) > most and np.all(link * np.abs(left[-1, :most]) <= PRECISION * values[0]):
            break
        else:
            vector = following / link
        beside.append(link)
    kept = min(most, int(np.count_nonzero(values > NOTHING * np.sqrt(squares))))
    components = np.column_stack(short) @ right.T[:, :kept] if kept else np.zeros((width, 0))
    return Whitener(n, sums, components, values[:kept] ** 2 / n, squares / n)


def prepare(rows: DataFrame, vector: Column) -> DataFrame:
    """Store the rows that take part: ``row`` (their own columns) and ``x``, the whole-number ``vector``.

    Rows whose vector is null or has another length than most take no part.
    """
    own = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row")
    usable = stored(rows.select(own, vector.cast("array<long>").alias("x")).where(F.col("x").isNotNull()), "vectors")
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return usable.where(F.size("x") == common.width) if common else usable


def whiten(vectors: DataFrame, model: Whitener) -> DataFrame:
    """Whitened coordinates of prepared vectors, also of ones that the model was not fitted on.

    Returns ``row``, ``whitened`` (one entry for each component) and
    ``deviation``: the sum of squares of ``n`` times the distance from the mean,
    exactly. Repeated rows stay apart.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    width = len(model.sums)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, block in _blocks(batches, width):
            apart = model.from_mean(block)
            if width * float(np.abs(apart).max()) ** 2 < LONG / 2:
                deviation = pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
            else:
                deviation = pa.array([Decimal(int(d)) for d in (apart.astype(object) ** 2).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), deviation, pa.array(list(model.whitened(block)), pa.list_(pa.float64()))], names=["row", "deviation", "whitened"]
            )

    schema = vectors.select("row").schema.add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    return vectors.mapInArrow(turned, schema)


def identity_error(vectors: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    _, squares, _ = _products(vectors, model.n, model.sums, model.components / np.sqrt(model.variances))
    return float(np.abs(squares / model.n - np.eye(len(squares))).max(initial=0.0))
