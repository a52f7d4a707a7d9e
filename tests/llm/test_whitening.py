"""Whitening against a plain eigen solver, and on odd vectors."""

from __future__ import annotations

import math

import numpy as np

from sitelens.llm import whitening
from sitelens.llm.store import stored


def test_components_equal_those_of_a_plain_solver():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 10, 65):
        turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
        for spectrum in (rng.random(size), np.ones(size), np.r_[1e6, np.ones(size - 1)], 10.0 ** -np.arange(size), np.r_[np.zeros(size - 1), 1]):
            a = turn * spectrum @ turn.T
            a = (a + a.T) / 2
            values, vectors = whitening.components(a, min(16, size))
            assert np.allclose(values, np.sort(np.linalg.eigvalsh(a))[::-1][:16], atol=1e-13 * spectrum.max())
            assert np.allclose(a @ vectors, vectors * values, atol=1e-13 * spectrum.max())
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "a", 0.5) for i, v in vectors], "vec_id long, embedding array<float>, x string, whitened double")


def test_whitened_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    good = [(i, [float(c) for c in v]) for i, v in enumerate(rng.standard_normal((200, 5)) * [3, 2, 1, 0.5, 0.25])]
    good += [(300 + i, good[0][1]) for i in range(500)] + [(0, good[0][1])]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, []), (905, [1.0]), (906, [3e38] * 5)]
    rows = whitening.on_grid(_table(spark, good + odd))
    distinct = stored(rows.select("x").distinct())
    model = whitening.fit(distinct)
    assert model.centre.count == 200 and whitening.identity_error(distinct, model) < 1e-9
    found = whitening.whiten(rows, model).collect()
    assert sorted(r.vec_id for r in found) == sorted(i for i, _ in good)
    grid = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in good}
    points = np.array([grid[i] for i in range(200)])
    total = points.sum(axis=0)
    white = np.array([r.whitened for r in sorted(found)[1:201]])
    assert {r.vec_id: r.deviation for r in found} == {i: int(((200 * x - total) ** 2).sum()) for i, x in grid.items()}
    assert np.allclose(np.abs(np.corrcoef(white[:, 0], points[:, 0])[0, 1]), 1, atol=0.05)


def test_nothing_to_whiten(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        rows = whitening.on_grid(_table(spark, vectors))
        assert whitening.fit(rows.select("x").distinct()) is None


def test_deviations_beyond_64_bits_are_null():
    centre = whitening.Centre(10**9, np.array([0]), np.array([0]))
    assert whitening._deviations(np.array([[3], [10]]), centre) == [9 * 10**18, None]
