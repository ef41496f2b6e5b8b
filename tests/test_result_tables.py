"""Result tables from a predictions frame, against brute-force pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pitlane.plans import result_jobs

# made up for the test: two races, a DNF, a tie on predicted time, a missing label
PRED = pd.DataFrame([
    (1, 10, "BBB", False, 90.0, 91.0, 90.5),
    (2, 10, "AAA", False, 90.2, 90.8, 90.5),
    (3, 10, "CCC", True, 95.0, None, 95.0),
    (4, 10, "DDD", False, 89.0, 92.0, 90.0),
    (5, 10, "EEE", False, 91.0, 91.5, 91.25),
    (6, 11, "AAA", False, 80.0, 81.0, 80.5),
    (7, 11, "BBB", False, 79.0, 80.0, 79.5),
], columns=["entry_id", "race_id", "driver", "is_dnf", "q", "y", "pred_s"])


@pytest.fixture(scope="module")
def pred(spark):
    return spark.createDataFrame(PRED.astype(object).where(PRED.notna(), None))


def test_finishing_order_ranks_dnfs_and_breaks_ties_by_driver(pred):
    got = {r.entry_id: r.position for r in result_jobs.finishing_order_table(pred).collect()}
    want = {}
    for _, race in PRED.groupby("race_id"):
        ordered = race.sort_values(["pred_s", "driver", "entry_id"])
        want.update({int(e): i + 1 for i, e in enumerate(ordered["entry_id"])})
    assert got == want


def test_podium_skips_dnfs(pred):
    rows = result_jobs.podium_table(pred).orderBy("race_id", "place").collect()
    assert [(r.race_id, r.place, r.driver) for r in rows] == [
        (10, 1, "DDD"), (10, 2, "AAA"), (10, 3, "BBB"), (11, 1, "BBB"), (11, 2, "AAA")]


def test_metrics_matrix_matches_numpy(pred):
    long = pred.selectExpr("*", "'m1' AS model", "pred_s AS pred").unionByName(
        pred.selectExpr("*", "'m2' AS model", "q AS pred"))
    got = {(r.race_id, r.model): r for r in result_jobs.metrics_matrix(long).collect()}
    lab = PRED[PRED["y"].notna()]
    for (race, model), col in [((10, "m1"), "pred_s"), ((11, "m2"), "q")]:
        part = lab[lab["race_id"] == race]
        e = part["y"].to_numpy(float) - part[col].to_numpy(float)
        r = got[(race, model)]
        assert r.mae == pytest.approx(np.mean(np.abs(e)))
        assert r.rmse == pytest.approx(np.sqrt(np.mean(e * e)))
        assert r.r2 == pytest.approx(1 - np.mean(e * e) / np.var(part["y"]))
        assert r.medae == pytest.approx(np.median(np.abs(e)))
    wide = {r.entry_id: (r.m1, r.m2) for r in result_jobs.predictions_wide(long, ["m1", "m2"]).collect()}
    assert wide[4] == (90.0, 89.0) and len(wide) == len(PRED)


def test_chart_tables(spark, pred):
    schedule = spark.createDataFrame([(10, "A", 2024), (11, "A", 2024)], "race_id long, series string, season int")
    pace = spark.createDataFrame([("A", 2023, "AAA", 88.0), ("A", 2023, "DDD", 87.5)],
                                 "series string, season int, driver string, clean_air_pace_s double")
    rows = result_jobs.pace_vs_prediction(pred, pace, schedule).where("race_id = 10").orderBy("pace_order").collect()
    assert [r.driver for r in rows] == ["DDD", "AAA", "BBB", "CCC", "EEE"]
    roster = spark.createDataFrame([("A", 2024, "AAA", 1)], "series string, season int, driver string, entry_order int")
    two = result_jobs.qualifying_vs_prediction(pred, schedule, roster)
    assert two.count() == 2 * len(PRED)
    assert {r.series_name for r in two.collect()} == {"qualifying", "predicted"}
