"""Model fits against brute-force NumPy versions on the same rows, and small worked cases."""

import datetime as dt
import decimal
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from gasgrid.operators import prices
from gasgrid.plans import models as pm
from gasgrid.plans import release as pr
from gasgrid.plans.inputs import DEFAULT_AS_OF
from tests.oracle import assert_same


def _numpy_ridge(x, y, alpha):
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd = np.where(sd > 1e-12 * np.maximum(1.0, np.abs(mu)), sd, 1.0)
    z = (x - mu) / sd
    beta = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return mu, sd, beta, y.mean()


def test_price_fit_matches_numpy(spark, sf01):
    feats = prices.price_features(pr.ReleaseInputs(spark, sf01).price_history(DEFAULT_AS_OF))
    fit = prices.price_sensitivity_fit(feats)
    pdf = feats.filter(F.col("target").isNotNull() & F.col("_has_surprise")).toPandas()
    if len(pdf) < 15:
        assert fit is None
        return
    x = np.column_stack([np.ones(len(pdf))] + [pdf[t].to_numpy(float) for t in prices.PRICE_TERMS])
    y = pdf["target"].to_numpy(float)
    b_inv = np.linalg.pinv(x.T @ x)
    beta = b_inv @ x.T @ y
    e = y - x @ beta
    h = np.einsum("ij,jk,ik->i", x, b_inv, x)
    meat = (x * (e ** 2 / (1 - h) ** 2)[:, None]).T @ x
    se = np.sqrt(np.diag(b_inv @ meat @ b_inv))
    pvals = [math.erfc(abs(b / s) / math.sqrt(2)) for b, s in zip(beta, se)]
    r2 = 1 - float(e @ e) / float(((y - y.mean()) ** 2).sum())
    mu, sd, rb, ybar = _numpy_ridge(x[:, 1:], y, 0.5)
    ridge = np.concatenate([[ybar - float((rb / sd) @ mu)], rb / sd])
    assert fit["n"] == len(pdf)
    assert np.allclose(fit["coef"], beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(fit["p"], pvals, rtol=1e-5, atol=1e-8)
    assert np.allclose(fit["ridge"], ridge, rtol=1e-6, atol=1e-8)
    assert math.isclose(fit["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)


def test_artifacts_reload_to_identical_scores(spark, sf001):
    out = pm.model_artifact_roundtrip(spark, sf001, rounds=10).collect()
    assert len(out) > 0
    assert all(r.identical for r in out)


def test_weather_model_estimates_blend_the_members(spark, sf001):
    out = pm.weather_model_estimates(spark, sf001, rounds=5).collect()
    assert len(out) == 1
    r = out[0]
    vals = [None if v is None else float(v) for v in (r.euro_estimate_bcf, r.aifs_estimate_bcf, r.gefs_estimate_bcf)]
    present = [v for v in vals if v is not None]
    assert r.members == len(present) > 0
    e, a, g = vals
    if len(present) == 3:
        w = (0.4, 0.4, 0.2) if abs(g - (e + a) / 2) > 2 * abs(e - a) else (0.35, 0.35, 0.3)
        want = w[0] * e + w[1] * a + w[2] * g
    else:
        want = sum(present) / len(present)
    assert abs(r.blend_bcf - round(want, 2)) <= 0.011
    assert abs(r.spread_bcf - round(float(np.std(present)), 2)) <= 0.011


def test_blend_accuracy_matches_sql(spark, sf01):
    assert assert_same(pm.weather_blend_accuracy(spark, sf01), pm.WEATHER_BLEND_ACCURACY_SQL, sf01) > 0
