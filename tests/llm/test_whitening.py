"""Whitened vectors against an eigensolver, with repeated, odd and flat data."""

import numpy as np
import pytest

from gasgrid.llm.whitening import principal_axes, scaled, whiten

SCHEMA = "vec_id long, embedding array<float>, whole string, component string, n string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in rows], SCHEMA)


def test_equals_an_eigensolver(spark):
    dice = np.random.default_rng(3)
    values = (dice.normal(size=(400, 6)) * [5, 3, 2, 1, .5, .1] + 40).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6),
           (903, [float("-inf")] * 6), (None, values[0].tolist()), (5, values[7].tolist())]
    found = whiten(scaled(frame(spark, rows + odd)), 4).collect()
    assert len(found) == 4 * 402                         # repeats and the row without an id stay

    x = np.floor(values.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    e, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    e, axes = e[::-1], axes[:, ::-1]
    for r in found:
        if r.vec_id in (None, 5):
            continue
        k, far = r.component - 1, n * x[r.vec_id] - sums
        assert (r.n, r.deviation) == (n, (far ** 2).sum())
        expected = (x[r.vec_id] - sums / n) @ axes[:, k] / np.sqrt(e[k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert r.explained == pytest.approx(e[k] / e.sum(), rel=1e-10) and r.identity_error < 1e-9
    white = np.array([[r.whitened for r in found if r.vec_id == i] for i in (0, 1)])
    assert white.shape == (2, 4)


def test_nearly_flat_directions_keep_their_digits():
    turn, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))
    lengths = np.array([1e6, 1e3, 1.0, 1e-4, 0.0])
    values, axes = principal_axes(turn * lengths @ turn.T)
    assert values[:4] == pytest.approx(lengths[:4], rel=1e-4)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-8


def test_no_variance_and_no_rows(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        assert whiten(scaled(frame(spark, rows)), 4).collect() == []
    # One direction only; the shorter vector counts as filled up with a zero.
    found = whiten(scaled(frame(spark, [(1, [1.0, 0.0]), (2, [3.0])])), 4).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened)) for r in found) == [(1, 1, 1.0), (2, 1, 1.0)]


def test_deviations_are_exact_or_null(spark):
    for top, expected in ((2 ** 21, (2 * 2 ** 29) ** 2 + 1536 ** 2), (2 ** 24, None)):
        rows = [(i, [float(i % 2) * top, float(i)]) for i in range(4)]
        found = {r.vec_id: r.deviation for r in whiten(scaled(frame(spark, rows)), 1).collect()}
        assert found[0] == expected
