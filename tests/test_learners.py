"""Learner properties: closed forms, hand-worked stumps, optimality conditions, importances.

Inputs are random numbers or tiny hand-made tables made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.models import small_learners as sl
from pitlane.models.hist_boosting import fit_hist_boost
from pitlane.models.ridge import fit_ridge, prediction


def test_ridge_closed_form_small():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(25, 3))
    y = X @ [1.0, -2.0, 0.5] + 4 + rng.normal(size=25)
    b, w = sl.ridge_fit(X, y, 2.0)
    Xa = np.c_[np.ones(25), X]
    P = np.diag([0.0, 2.0, 2.0, 2.0])
    want = np.linalg.solve(Xa.T @ Xa + P, Xa.T @ y)
    assert np.allclose(np.r_[b, w], want)


def test_mllib_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(60, 2)) * [3.0, 1.0] + [80.0, 0.0]
    X[:, 1] = (X[:, 1] > 0.8).astype(float)
    y = 0.9 * X[:, 0] + 3 * X[:, 1] + rng.normal(size=60)
    df = spark.createDataFrame([(float(a), float(c), float(v)) for (a, c), v in zip(X, y)], "q double, d double, y double")
    model = fit_ridge(df, ["q", "d"], "y", alpha=1.0)
    b, w = sl.ridge_fit(X, y, 1.0)
    assert model.intercept == pytest.approx(b, rel=1e-7) and np.allclose(model.coefficients.toArray(), w, rtol=1e-7)
    got = np.array([r[0] for r in df.select(prediction(model, ["q", "d"])).collect()])
    assert np.allclose(got, b + X @ w, rtol=1e-9)


def test_regularized_stump_golden():
    X = np.array([[0.0], [0.0], [1.0], [1.0]])
    y = np.array([0.0, 0.0, 6.0, 6.0])
    m = sl.boost_fit(X, y, trees=1, rate=1.0, depth=1, l2=1.0)
    assert np.allclose(m.predict(X), [1, 1, 5, 5])


def test_spark_histogram_stump_golden(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0), (1.0, 6.0), (1.0, 6.0)], "x double, y double")
    m = fit_hist_boost(df, ["x"], "y", trees=1, rate=1.0, depth=1, l2=1.0)
    assert [r[0] for r in df.select(m.prediction()).collect()] == pytest.approx([1, 1, 5, 5])


def test_boosting_training_loss_never_rises_and_constant_feature_unused():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(40, 3))
    X[:, 2] = 7.0
    y = 2 * X[:, 0] + np.sin(X[:, 1]) + rng.normal(size=40) * 0.1
    losses = []
    for trees in (1, 5, 20, 60):
        m = sl.boost_fit(X, y, trees=trees, rate=0.1, depth=3, l2=1.0)
        losses.append(np.mean((m.predict(X) - y) ** 2))
    assert all(a >= b - 1e-12 for a, b in zip(losses, losses[1:]))
    assert m.importance[2] == 0.0 and m.importance.sum() == pytest.approx(1.0)


def test_svr_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    X = rng.normal(size=(18, 2))
    y = 3 * np.sin(X[:, 0]) + X[:, 1]
    C, eps = 10.0, 0.1
    m = sl.svr_fit(X, y, C=C, gamma=0.5, eps=eps)
    r = y - m.predict(X)
    assert abs(m.beta.sum()) < 1e-9 and np.all(np.abs(m.beta) <= C + 1e-9)
    for b, e in zip(m.beta, r):
        if abs(b) < 1e-9:
            assert abs(e) <= eps + 1e-5
        elif abs(b) < C - 1e-9:
            assert abs(abs(e) - eps) <= 1e-5 and np.sign(e) == np.sign(b)
        else:
            assert abs(e) >= eps - 1e-5
