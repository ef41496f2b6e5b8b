"""Jobs that predict race by race: one race like all races, places, importances, and pace through a season."""

from __future__ import annotations

from pitlane.models.per_race import mean_gain_table
from pitlane.operators import ranking
from pitlane.operators.features import PRESETS
from pitlane.plans import race_jobs
from pitlane.plans.history import newest_laps
from pitlane.plans.prediction_jobs import features_for
from pitlane.sources.tables import Tables

from tests.conftest import data_dir


def test_chosen_race_is_predicted_as_among_all_races(spark):
    root = data_dir("sf0.001")
    alone = {r.entry_id: r for r in race_jobs.predict_chosen_race(spark, root).collect()}
    together = race_jobs.predicted_races(features_for(Tables(spark, root), PRESETS["web"]))
    race = next(iter(alone.values())).race_id
    assert alone == {r.entry_id: r for r in together.collect() if r.race_id == race}


def test_dnfs_come_last_and_nobody_is_placed_without_a_prediction(spark):
    rows = [(1, 1, "BBB", False, 90.0), (2, 1, "AAA", False, 90.0), (3, 1, "CCC", True, 80.0), (4, 2, "DDD", False, None)]
    df = spark.createDataFrame(rows, "entry_id long, race_id long, driver string, is_dnf boolean, pred_s double")
    assert {r.entry_id: r.position for r in ranking.predicted_order(df).collect()} == {2: 1, 1: 2, 3: 3, 4: None}


def test_mean_gain_divides_by_splits(spark):
    fits = spark.createDataFrame([(1, "m", [6.0, 6.0, 0.0], [3, 1, 0]), (2, "m", [0.0, 0.0, 0.0], [0, 0, 0]),
                                  (3, "m", None, None)],
                                 "race_id long, model string, gains array<double>, splits array<long>")
    got = {(r.race_id, r.feature): r.importance for r in mean_gain_table(fits, ["a", "b", "c"]).collect()}
    assert got == {(1, "a"): 0.25, (1, "b"): 0.75, (1, "c"): 0.0, (2, "a"): 0.0, (2, "b"): 0.0, (2, "c"): 0.0}


def test_newest_laps_are_stored_once(spark):
    t = Tables(spark, data_dir("sf0.001"))
    assert newest_laps(t).inputFiles() == newest_laps(t).inputFiles()
