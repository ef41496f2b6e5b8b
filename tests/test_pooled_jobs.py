"""Pace with races taken out, and shuffled features, against plain NumPy over small rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitlane.operators.adjusted_pace import race_adjusted_pace
from pitlane.operators.shuffled import permutation_importance, shifts, shuffled_copies, with_place
from pitlane.plans import pooled_jobs
from tests.conftest import data_dir

LAPS = "race_id long, driver string, lap_time_ms long"
RACES = "race_id long, series string, season int, round int"


def test_two_drivers_linked_by_one_race(spark):
    laps = spark.createDataFrame([(1, "A", 80000), (2, "A", 90000), (2, "B", 91000), (2, None, 1), (9, "A", 1), (3, "C", 70000)], LAPS)
    races = spark.createDataFrame([(1, "S", 2024, 1), (2, "S", 2024, 2), (3, "S", 2024, 3)], RACES)
    rows = {r.driver: r for r in race_adjusted_pace(laps, races).collect()}
    assert {d: (r.linked_group, r.races, r.laps) for d, r in rows.items()} == {"A": ("A", 2, 2), "B": ("A", 1, 1), "C": ("C", 1, 1)}
    assert [rows[d].gap_s for d in "ABC"] == pytest.approx([-0.5, 0.5, 0.0])


def test_adjusted_pace_equals_least_squares_over_laps(spark):
    r = random.Random(8)
    races = [(i, "S", 2020 + i // 8, i) for i in range(16)]
    # drivers 0-4 and 5-9 never meet in the first season
    laps = [(i, f"D{d}", r.randint(70_000, 99_000)) for i in range(16) for d in range(10) for _ in range(r.randint(0, 4))
            if i >= 8 or (d < 5) == (i % 2 == 0)]
    rows = race_adjusted_pace(spark.createDataFrame(laps, LAPS), spark.createDataFrame(races, RACES)).collect()
    for season in (2020, 2021):
        own = [x for x in laps if 2020 + x[0] // 8 == season]
        marks = np.array([[x[0] == i for i in range(16)] + [x[1] == f"D{d}" for d in range(10)] for x in own], float)
        value = np.linalg.lstsq(marks, np.array([x[2] for x in own]) / 1000, rcond=None)[0][16:]
        groups = [range(5), range(5, 10)] if season == 2020 else [range(10)]
        expected = {f"D{d}": (f"D{g[0]}", value[d] - value[list(g)].mean()) for g in groups for d in g}
        found = {x.driver: (x.linked_group, x.gap_s) for x in rows if x.season == season}
        assert {d: g for d, (g, _) in found.items()} == {d: g for d, (g, _) in expected.items()}
        assert [found[d][1] for d in expected] == pytest.approx([v for _, v in expected.values()])


def test_importance_equals_plain_shuffles(spark):
    r = random.Random(3)
    table = [(i, 3 * a - b, a, b, 1.0) for i in range(400) for a, b in [(r.gauss(0, 1), r.gauss(0, 1))]]
    rows = spark.createDataFrame(table, "entry_id long, y double, a double, b double, c double").repartition(3)
    score = lambda df: df.withColumn("line", 2.5 * F.col("a") - F.col("b") + F.col("c"))
    found = permutation_importance(rows, ["a", "b", "c"], "y", score, ["line"])
    assert "Python" not in found._jdf.queryExecution().toString()
    found = {x.feature: x for x in found.collect()}
    placed = np.array([x[1:] for x in with_place(rows, "entry_id", 34).orderBy("place").select("place", "y", "a", "b", "c").collect()])
    y, x = placed[:, 0], placed[:, 1:]
    r2 = lambda x: 1 - ((y - x @ [2.5, -1, 1]) ** 2).mean() / y.var()
    for i, name in enumerate("abc"):
        worse = []
        for by in shifts(400, 10, 34):
            other = x.copy()
            other[:, i] = np.roll(x[:, i], -by)
            worse.append(r2(other))
        assert (found[name].r2, found[name].importance) == pytest.approx((r2(x), r2(x) - np.mean(worse)))


def test_every_shuffle_keeps_all_values(spark):
    rows = spark.createDataFrame([(i % 3, float(i), 0.0) for i in range(50)], "entry_id long, a double, b double")
    placed = with_place(rows, "entry_id", 1)
    assert sorted(x.place for x in placed.collect()) == list(range(50))
    copies = shuffled_copies(placed, ["a", "b"], [7], 50).where("feature = 'a'").collect()
    assert sorted(x.a for x in copies) == [float(i) for i in range(50)]


def test_importance_without_rows_or_spread(spark):
    rows = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, 2.0)], "entry_id long, y double, a double")
    score = lambda df: df.withColumn("m", F.col("a"))
    assert permutation_importance(rows.limit(0), ["a"], "y", score, ["m"]).count() == 0
    assert [(x.r2, x.importance) for x in permutation_importance(rows, ["a"], "y", score, ["m"]).collect()] == [(None, None)]


def test_learners_beat_the_mean_on_held_out_entrants(spark):
    rows = pooled_jobs.pooled_model_holdout(spark, data_dir("sf0.001")).collect()
    assert len({(x.series, x.season, x.test_rows, round(x.baseline_mae, 9)) for x in rows}) == len(rows) / 4
    for learner in ("gbt", "ridge", "regularized_gbt"):
        own = [x for x in rows if x.learner == learner]
        assert sum(x.mae * x.test_rows for x in own) < sum(x.baseline_mae * x.test_rows for x in own)
        assert all(x.mae <= x.rmse + 1e-12 for x in own)
