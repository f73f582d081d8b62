"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n string"


def test_leading_pairs_match_numpy():
    rng = np.random.default_rng(4)
    for size in (1, 2, 3, 7, 40):
        for values in (rng.random(size), np.ones(size), np.r_[np.full(size // 2, 2.0), np.full(size - size // 2, 1.0)]):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            matrix = turn @ np.diag(values) @ turn.T
            found, vectors = eigen.leading_pairs((matrix + matrix.T) / 2, min(4, size))
            assert found == pytest.approx(np.sort(values)[::-1][:4], abs=1e-13)
            assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
            assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.isfinite(eigen.leading_pairs(np.zeros((5, 5)), 4)[1]).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(v) for v in np.float32(rng.normal(size=5) * [5, 3, 2, 1, 0.5])]) for k in range(200)]
    rows += [(1000 + k, rows[0][1]) for k in range(500)] + [(None, rows[1][1]), (3, rows[3][1]), (2000, [1.0, 2.0])]
    odd = [(3000, None), (3001, [1.0, None, 0.0, 0.0, 0.0]), (3002, [float("nan")] * 5), (3003, [float("-inf")] * 5)]
    df = spark.createDataFrame([(*row, 1, "z") for row in rows + odd], SCHEMA)
    found = whitening.whiten(df).collect()

    whole = {k: np.r_[np.floor(np.array(v) * 256), np.zeros(5 - len(v))].astype(int) for k, v in rows}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    covariance = (fit - sums / n).T @ (fit - sums / n) / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(rows)
    signs: dict[int, float] = {}
    for row in found:
        x, value, vector = whole[row.vec_id], values[-row.component], vectors[:, -row.component]
        expected = (x - sums / n) @ vector / np.sqrt(value)
        sign = signs.setdefault(row.component, np.sign(expected * row.whitened))
        assert row.whitened == pytest.approx(sign * expected, abs=1e-10)
        assert (row.n, row.deviation) == (n, ((n * x - sums) ** 2).sum())
        assert row.explained == pytest.approx(value / np.trace(covariance))
        assert row.identity_error < 1e-10


def test_few_directions_and_no_vectors(spark):
    line = spark.createDataFrame([(k, [float(k), 2.0 * k, 0.0], 1, "z") for k in range(9)], SCHEMA)
    assert {row.component for row in whitening.whiten(line).collect()} == {1}
    for rows in ([(1, [1.0, 2.0], 1, "z")] * 3, [(1, None, 1, "z")], [(1, [], 1, "z")], []):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_deviation_that_fits_no_long_is_null(spark):
    far = spark.createDataFrame([(1, [1e12], 1, "z"), (2, [-1e12], 1, "z"), (3, [0.0], 1, "z")], SCHEMA)
    assert {row.vec_id: row.deviation is None for row in whitening.whiten(far).collect()} == {1: True, 2: True, 3: False}
