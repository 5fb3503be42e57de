"""Whitening against NumPy's eigenvectors and exact integer sums, on vectors made here."""

import math

import numpy as np
import pytest

from mercato.llm import whitening

VECTORS = "vec_id long, embedding array<double>, component int"


@pytest.mark.parametrize("values", [
    [9.0, 7, 5, 3, 1, 0.5, 0.1], [1.0] * 40, [*range(100, 0, -1)], [5.0] * 12 + [1.0] * 30, [1e9, 1, 1e-9, 0, 0, 0], [3.0, 3 - 1e-9, 3 - 2e-9] + [1.0] * 20,
    [2.0 ** -k for k in range(60)], [1.0], [0.0, 0.0]])
def test_leading_components(values):
    size = len(values)
    turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 8)
    count, norm = min(8, size), max(values)
    assert np.allclose(found, sorted(values, reverse=True)[:count], rtol=0, atol=1e-13 * norm)
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-12 * norm


def test_inertia_counts_eigenvalues():
    draw = np.random.default_rng(2)
    for size in (1, 2, 5, 30):
        x = draw.normal(size=(size, size))
        x = x + x.T
        for value in (*draw.normal(size=5), 0.0):
            assert whitening.count_above(x, value) == (np.linalg.eigvalsh(x) > value).sum()
    assert whitening.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    draw = np.random.default_rng(4)
    spread = np.linspace(2, 0.1, 12)
    good = [(k, (draw.normal(size=12) * spread + 0.3).tolist(), 1) for k in range(500)]
    odd = [(900, None, 1), (901, [], 1), (902, [math.nan] * 12, 1), (903, [None] + [1.0] * 11, 1), (904, [math.inf] * 12, 1), (905, [1.0, 2.0], 1)]
    found = whitening.whiten(spark.createDataFrame([*good, good[0], *odd], VECTORS)).collect()
    rows = [*good, good[0]]
    x = np.floor(1024 * np.array([v for _, v, _ in rows])).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total)) for (i, _, _), row in zip(rows, x)}
    centred = x - total / n
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((n, 8))
    assert len(found) == 8 * n
    places = {(i, 0): k for k, (i, _, _) in enumerate(rows[:-1])}
    for row in found:
        assert (row["n"], row["deviation"]) == (n, deviation[row["vec_id"]])
        assert row["explained"] == pytest.approx(values[::-1][row["component"] - 1] / np.trace(covariance), rel=1e-12) and row["identity_error"] < 1e-12
        got[places[row["vec_id"], 0], row["component"] - 1] = row["whitened"]
    got[-1] = got[0]
    assert np.allclose(np.abs((got * want).mean(axis=0)), 1, atol=1e-11)
    assert np.allclose(got, want * np.sign((got * want).mean(axis=0)), atol=1e-9)


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(k, [1.0, 2.0], 1) for k in range(3)], VECTORS)).count() == 0
    large = whitening.whiten(spark.createDataFrame([(1, [1e300, 0.0], 1), (2, [-1e9, 0.0], 1), (None, [0.0, 1.0], 1)], VECTORS)).collect()
    assert len(large) == 3 and all(row["deviation"] is None for row in large if row["vec_id"] == 1)
