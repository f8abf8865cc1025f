import math
from fractions import Fraction

import numpy as np
import pytest

from tessera.llm.whitening import Whitening, refined_eigenvectors, whiten_embeddings


def symmetric(values, seed=0):
    """A matrix with the given eigenvalues, and its eigenvectors, to extended precision."""
    size = len(values)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (3 * np.eye(size, dtype=np.longdouble) - q.T @ q) / 2
    return q @ np.diag(np.array(values, np.longdouble)) @ q.T, q


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1, 0.5],
    [9, 7 + 1e-9, 7, 3, 2 + 1e-8, 2, 1e-6],  # pairs that single precision cannot tell apart
    [1e9, 1e3, 1, 1e-3],
])
def test_eigenvectors_have_double_precision(values):
    matrix, expected = symmetric(values)
    found, vectors = refined_eigenvectors(matrix)
    assert np.allclose(found.astype(float), values, rtol=1e-9 if values[0] > 1e6 else 1e-14, atol=1e-15)
    signs = np.sign((vectors * expected).sum(0))
    gaps = min(abs(a - b) for a, b in zip(values, values[1:])) / values[0]
    assert np.abs(vectors - expected * signs).max() < max(1e-15, 1e-18 / gaps)


def test_equal_eigenvalues_give_orthogonal_vectors():
    matrix, _ = symmetric([4, 4, 4, 1, 1, 0, 0])
    values, vectors = refined_eigenvectors(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(7)).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-17
    assert not refined_eigenvectors(np.zeros((3, 3)))[0].any()


def test_whitened_rows_match_exact_fractions(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(v) for v in row] for row in rng.normal(size=(60, 5)) * [3, 2, 1, 1, 0.5]]
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [1.0, math.nan, 1.0, 1.0, 1.0], [1.0, math.inf, 0.0, 0.0, 0.0], [1.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:7] + vectors[:1] * 5 + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = whiten_embeddings(table, components=4).collect()
    grid = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    fit = [list(x) for x in sorted({tuple(x) for x in grid})]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    exact = [[sum((Fraction(n * x[i] - sums[i]) * (n * x[j] - sums[j]) for x in fit), Fraction()) / n ** 3 for j in range(5)]
             for i in range(5)]
    values, axes = np.linalg.eigh(np.array(exact, float))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * (len(vectors) + 12) and {r.component for r in found} == {1, 2, 3, 4}
    by_key = {(r.vec_id, r.component): r for r in found}
    for i, x in enumerate(grid):
        centred = np.array([float(Fraction(n * v - s, n)) for v, s in zip(x, sums)])
        for k in range(4):
            row = by_key[i, k + 1]
            expected = centred @ axes[:, k] / math.sqrt(values[k])
            sign = np.sign(by_key[0, k + 1].whitened * (np.array([float(Fraction(n * v - s, n)) for v, s in
                                                                  zip(grid[0], sums)]) @ axes[:, k]))
            assert row.whitened == pytest.approx(sign * expected, abs=1e-11)
            assert (row.n, row.deviation) == (n, sum((n * v - s) ** 2 for v, s in zip(x, sums)))
            assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-12)
            assert row.identity_error < 1e-12


def test_tables_without_variation_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    found = whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in found) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviations_beyond_a_long_are_null():
    model = Whitening(10 ** 9, (0, 5), np.eye(2), np.ones(2), 2.0)
    assert model.deviations(np.array([[1, 0], [9, 0], [3, 1]])) == [10 ** 18 + 25, None, None]
