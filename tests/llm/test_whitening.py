"""Whitening against numpy's eigenvalues, on spread, narrow and degenerate vectors."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.llm.whitening import OFFSET, SCALE, orthogonal_columns, pivoted_cholesky, squared_deviation, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, component int"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, 7) for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("rank", [1, 3, 7])
def test_factor_and_rotation_give_the_eigenvalues(rank):
    rng = np.random.default_rng(rank)
    half = rng.normal(size=(7, rank)) * 10.0 ** rng.integers(-2, 3, size=rank)
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape == (7, rank)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-9, atol=1e-9 * matrix.max())
    rotated = orthogonal_columns(factor)
    values = np.sort((rotated**2).sum(0))[::-1]
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-7)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    bad = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = whitened(_table(spark, [*vectors.tolist(), *bad]), 4).collect()
    x = np.floor(SCALE * vectors.astype(float))
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ basis[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.full((300, 4), np.nan)
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    # One sign per component, the same for all rows.
    assert np.allclose(np.abs((found * expected).sum(0)), (expected**2).sum(0))
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[c] for c in (1, 2, 3, 4)], values[::-1][:4] / values.sum(), rtol=1e-9)
    whole = x.astype(int) + OFFSET
    deviation = ((300 * whole - whole.sum(0)) ** 2).sum(1)
    assert {r.vec_id: int(r.deviation) for r in rows} == dict(enumerate(deviation.tolist()))
    assert {r.n for r in rows} == {300} and {r.identity_error < 1e-9 for r in rows} == {True}


def test_vectors_in_a_plane_have_two_components(spark):
    rows = whitened(_table(spark, [[float(i), float(j), float(i + j), 0.0] for i in range(5) for j in range(6)])).collect()
    assert {r.component for r in rows} == {1, 2} and len(rows) == 60
    assert rows[0].identity_error < 1e-9


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 5, [[]]):
        assert whitened(_table(spark, vectors)).collect() == []


def test_shorter_vectors_end_in_zeros(spark):
    short = whitened(_table(spark, [[1.0], [1.0, 2.0], [3.0, 5.0]])).collect()
    full = whitened(_table(spark, [[1.0, 0.0], [1.0, 2.0], [3.0, 5.0]])).collect()
    assert sorted(short) == sorted(full) != []


def test_deviation_beyond_64_bits_stays_exact():
    x = np.array([[OFFSET + 2**20, OFFSET], [OFFSET - 2**20, OFFSET]])
    n = 10**9
    sums = np.array([n * OFFSET, n * OFFSET])
    assert squared_deviation(x, n, sums).tolist() == [(n * 2**20) ** 2] * 2
