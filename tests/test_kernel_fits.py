"""Kernel regressors of several groups against a plain dual solver on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pitlane.models import kernel_fits


def best_dual_value(x: np.ndarray, y: np.ndarray) -> float:
    """Minimum of the training loss, found from below by moving two dual values at a time."""
    x = (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1)
    k = np.exp(-0.1 * ((x[:, None] - x[None]) ** 2).sum(2))
    a = np.zeros(len(y))

    def value(a):
        return y @ a - 0.1 * np.abs(a).sum() - a @ k @ a / 2

    for _ in range(400):
        for i in range(len(y)):
            for j in range(i):
                curve = k[i, i] + k[j, j] - 2 * k[i, j]
                slope = y[i] - y[j] - (k[i] - k[j]) @ a
                low, high = max(-100 - a[i], a[j] - 100), min(100 - a[i], a[j] + 100)
                # the best move lies at a kink, a limit or where one of the pieces is flat
                moves = [0.0, low, high, -a[i], a[j]] + [(slope + s) / curve for s in (-0.2, 0, 0.2) if curve > 1e-12]
                best = max((min(max(m, low), high) for m in moves),
                           key=lambda m: slope * m - curve * m * m / 2 - 0.1 * (abs(a[i] + m) + abs(a[j] - m)))
                a[i], a[j] = a[i] + best, a[j] - best
    return value(a)


@pytest.mark.parametrize("block_rows", [4, 4096])
def test_fits_reach_the_optimum_of_a_plain_solver(spark, monkeypatch, block_rows):
    monkeypatch.setattr(kernel_fits, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(14, 2)).round(3)
    groups = {"wide": (x, 90 + 9 * rng.normal(size=14)), "Wide": (x[:6], x[:6, 0] * 3), "flat": (x[:5], np.full(5, 80.0)),
              "one": (x[:1], np.array([70.0])), "same": (np.ones((4, 2)), np.array([1.0, 1.0, 2.0, 9.0]))}
    rows = [(g, *map(float, a), float(b)) for g, (xs, ys) in groups.items() for a, b in zip(xs, ys)]
    table = spark.createDataFrame([*rows, ("wide", None, 1.0, 2.0), (None, 1.0, 1.0, 2.0)], "g string, a double, b double, y double")
    found = {r.g: r for r in kernel_fits.fit_groups(table, "g", ["a", "b"], "y").collect()}
    assert {g: r.training_rows for g, r in found.items()} == {g: len(ys) for g, (_, ys) in groups.items()}
    for g, (xs, ys) in groups.items():
        best, r = best_dual_value(xs, ys), found[g]
        assert r.lower_bound <= best * (1 + 1e-5) + 1e-6 and best <= r.loss * (1 + 1e-6) + 1e-6
        assert r.loss <= 1.01 * r.lower_bound or r.loss < 0.001
        assert 100 * r.training_rows * (r.mae - 0.1) <= r.loss + 1e-6


def test_no_rows_and_too_few_passes(spark):
    table = spark.createDataFrame([("g", float(i), float(i % 3)) for i in range(9)], "g string, a double, y double")
    assert kernel_fits.fit_groups(table.limit(0), "g", ["a"], "y").count() == 0
    with pytest.raises(kernel_fits.NotConverged, match="1 fits"):
        kernel_fits.fit_groups(table, "g", ["a"], "y", passes=2)


def test_small_groups_need_no_passes_over_the_table(spark, monkeypatch):
    stored, store = [], kernel_fits.materialize
    monkeypatch.setattr(kernel_fits, "materialize", lambda rows, name: stored.append(name) or store(rows, name))
    table = spark.createDataFrame([(g, float(i), float(i % 3)) for g in "ab" for i in range(9)], "g string, a double, y double")
    assert kernel_fits.fit_groups(table, "g", ["a"], "y").count() == 2
    assert stored.count("kernel-fits") == 1
