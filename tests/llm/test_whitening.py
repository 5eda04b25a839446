"""Whitening: components against a direct decomposition, exact deviations, odd vectors."""

import math

import numpy as np
import pytest

from precinctflow.llm import whitening

SCHEMA = "vec_id bigint, vector array<float>"


@pytest.mark.parametrize("spread", [1, 9, 1000])
def test_components_equal_a_direct_decomposition(spread):
    noise = np.random.default_rng(3).standard_normal((40_000, 24)) * np.linspace(spread, 1, 24)
    matrix = np.cov(noise.T)
    found = whitening.principal_components(matrix, 20)
    values, vectors = np.linalg.eigh(matrix)
    np.testing.assert_allclose(found.values, values[::-1][:20], rtol=1e-12)
    np.testing.assert_allclose(np.abs(np.sum(found.vectors * vectors[:, ::-1][:, :20], axis=0)), 1, atol=1e-12)


def test_two_strong_directions_above_a_dense_spectrum():
    values = np.append([106.0, 104.0], np.linspace(68, 62, 62))
    turn = np.linalg.qr(np.random.default_rng(8).standard_normal((64, 64)))[0]
    found = whitening.principal_components((turn * values) @ turn.T)
    np.testing.assert_allclose(found.values, values[:32], rtol=1e-12)


def test_equal_eigenvalues_and_missing_spread():
    found = whitening.principal_components(np.diag([5.0, 5, 5, 3, 2, 2, 0, 0]), 2)
    np.testing.assert_allclose(found.values, [5, 5])
    np.testing.assert_allclose(found.vectors.T @ found.vectors, np.eye(2), atol=1e-14)
    assert len(whitening.principal_components(np.diag([5.0, 5, 0, 0])).values) == 2
    assert len(whitening.principal_components(np.zeros((3, 3))).values) == 0


def test_inertia_counts_eigenvalues_above_a_shift():
    matrix = np.cov(np.random.default_rng(5).standard_normal((50, 9)).T)
    values = np.linalg.eigvalsh(matrix)
    inertia = whitening.Inertia(matrix)
    for shift in (-1.0, values[3] * 1.001, values.mean(), values[-1] * 1.001):
        assert inertia.above(shift) == (values > shift).sum()


def test_whitened_rows_have_identity_covariance_and_exact_deviations(spark):
    points = np.random.default_rng(1).standard_normal((60, 5)).astype(np.float32)
    rows = [(i, [float(c) for c in p]) for i, p in enumerate(points)]
    rows += [(7, rows[7][1]), (None, rows[8][1])]
    odd = [(100, None), (101, []), (102, [1.0, None, 0.0, 0.0, 0.0]), (103, [math.nan] * 5), (104, [math.inf] * 5), (105, [1.0, 2.0]), (106, [1e30] * 5)]
    result, error = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA))
    got = result.collect()
    assert len(got) == 62 * 5 and error < 1e-9 and {r.n for r in got} == {62}
    x = np.floor(64 * np.array([v for _, v in rows], float)).astype(int)
    exact = ((62 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted((r.vec_id or 0, int(r.deviation)) for r in got if r.component == 1) == sorted(
        (i or 0, int(d)) for (i, _), d in zip(rows, exact, strict=True)
    )
    white = np.array([r.whitened for r in sorted(got, key=lambda r: r.component)]).reshape(5, 62)
    np.testing.assert_allclose(white @ white.T / 62, np.eye(5), atol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, rows):
    result, error = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert result.collect() == [] and error == 0
