"""Whitening against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmart.llm import whitening


def prepared(spark, rows, schema="vec_id long, embedding array<float>, row string, x int"):
    frame = spark.createDataFrame([(n, v, "own", 5)[: schema.count(",") + 1] for n, v in enumerate(rows)], schema)
    return whitening.prepare(frame, whitening.fixed_point(F.col("embedding")))


def check(vectors, model, usable, most):
    """Compare components, coordinates and distances with numpy's, up to the components' signs."""
    x = np.floor(1024 * np.array(usable, np.float32).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1][:most], components[:, ::-1][:, :most]
    assert np.allclose(model.variances, values, rtol=1e-10)
    expected = centred @ components / np.sqrt(values)
    got = sorted(whitening.whiten(vectors, model).collect(), key=lambda r: r.row.vec_id)
    white = np.array([r.whitened for r in got])
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-8)
    assert [int(r.deviation) for r in got] == ((n * x - sums) ** 2).sum(1).tolist()
    assert whitening.identity_error(vectors, model) < 1e-9
    assert abs(model.total_variance - np.trace(centred.T @ centred) / n) < 1e-6 * model.total_variance


def test_equals_eigenvectors_and_leaves_out_odd_vectors(spark):
    rng = np.random.default_rng(2)
    usable = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12)).tolist()
    usable[7] = usable[8]
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [float("nan")] + [1.0] * 11, [float("inf")] + [0.0] * 11]
    vectors = prepared(spark, usable + odd)
    model = whitening.fit(vectors, 4)
    assert model.n == 300 and model.components.shape == (12, 4)
    check(vectors, model, usable, 4)
    assert whitening.whiten(vectors, model).first().row.x == 5


def test_directions_without_variance_are_no_components(spark):
    rng = np.random.default_rng(3)
    two = rng.standard_normal((80, 2)) @ np.array([[1.0, 0, 2, 0, 0], [0, 3.0, 0, 0, 0]])
    two = np.round(two * 8) / 8
    two[:, 2] = 2 * two[:, 0]
    vectors = prepared(spark, two.tolist())
    model = whitening.fit(vectors, 4)
    assert model.components.shape == (5, 2)
    check(vectors, model, two.tolist(), 2)


def test_equal_variances_are_all_found(spark):
    corners = [[s if i == j else 0.0 for i in range(4)] for j in range(4) for s in (1.0, -1.0)]
    vectors = prepared(spark, corners)
    model = whitening.fit(vectors, 3)
    assert np.allclose(model.variances, 1024**2 / 4) and whitening.identity_error(vectors, model) < 1e-9


@pytest.mark.parametrize("rows", [[[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_without_any_variance(spark, rows):
    vectors = prepared(spark, rows)
    model = whitening.fit(vectors, 3)
    assert model.components.shape == (2, 0)
    assert [(list(r.whitened), r.deviation) for r in whitening.whiten(vectors, model).collect()] == [([], 0)] * len(rows)


def test_no_rows(spark):
    assert whitening.fit(prepared(spark, []), 3) is None


def test_distances_beyond_a_long_stay_exact(spark):
    vectors = prepared(spark, [[1.0, 2.0]])
    model = whitening.Whitener(10**9, np.array([0, 0]), np.zeros((2, 0)), np.zeros(0), 0.0)
    assert int(whitening.whiten(vectors, model).first().deviation) == 10**18 * (101_024**2 + 102_048**2)
