"""Season-wide jobs on small tables made up for the tests, and features of one race worked out by hand."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from pitlane.models import hist_boosting
from pitlane.models.hist_boosting import BoostedTrees
from pitlane.plans import error_jobs, prediction_jobs, race_jobs
from pitlane.sources import lap_store, tables
from tests.conftest import data_dir

T0 = datetime(2024, 5, 1)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """A dry race in 2023, and its successor in 2024 for which rain is likely and no driver has a wet factor."""
    root = str(tmp_path_factory.mktemp("feed"))

    def lap(i, session, driver, number, sectors):
        return (i, 1, session, driver, number, i, sum(sectors), *sectors, None, None, True, "SOFT", T0)

    forecast = {"list": [{"dt_txt": "2024-05-04 06:00:00", "pop": 0.9, "main": {"temp": 15.0}}]}
    rows = {
        "laps": [lap(1, "Q", "AAA", "1", (30000, 30000, 30000)), lap(2, "Q", "BBB", "2", (31000, 31000, 31000)),
                 lap(3, "R", "AAA", "1", (33000, 33000, 34000))],
        "results": [(1, "1", "AAA", "T", "Finished", 1), (1, "2", "BBB", None, "Finished", 2)],
        "entries": [(1, 2, "AAA", "80.0", None, T0), (2, 2, "BBB", "84.0", None, T0), (3, 2, "CCC", "dnf", None, T0)],
        "schedule": [(1, "S", 2023, 1, 1, "First", "May 5", "06:00", 0.0, 0.0), (2, "S", 2024, 1, 1, "Second", "May 4", "06:00", 0.0, 0.0)],
        "roster": [(1, "S", 2024, "AAA", 1, "T"), (2, "S", 2024, "BBB", 2, None), (3, "S", 2024, "CCC", 3, "U")],
        "team_points": [("S", 2024, "T", 100), ("S", 2024, "U", 50)],
        "forecast_payloads": [(1, 2, 0.0, 0.0, T0, json.dumps(forecast))],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, tables.SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize(("preset", "times"), [("web", [80.0, 84.0, 89.0]), ("terminal", [0.0] * 3), ("comparison", [0.0] * 3)])
def test_features_of_a_race_by_hand(spark, feed, preset, times):
    rows = prediction_jobs.race_features_table(spark, feed, preset).orderBy("entry_id").collect()
    assert [r.qualifying_s for r in rows] == times
    assert {(r.rain_probability, r.temperature_c, r.clean_air_pace_s) for r in rows} == {(0.9, 15.0, 100.0)}
    assert [r.team_score for r in rows] == [1.0, 0.75, 0.5]
    assert [(r.total_sector_s, r.label_s) for r in rows] == [(90.0, 90.0), (93.0, 93.0), (None, None)]


@pytest.mark.parametrize("at_hand", [0, 10**6])
def test_trees_learn_the_side_of_missing_values(spark, monkeypatch, at_hand):
    monkeypatch.setattr(hist_boosting, "CELLS_AT_HAND", at_hand)
    # a missing value goes with high ones in x, with low ones in z
    rows = [(x, None, 9.0 if x is None or x > 2 else 1.0) for x in (1.0, 2.0, 3.0, 4.0, None)] * 4
    for table in (spark.createDataFrame(rows, "x double, z double, y double"),
                  spark.createDataFrame([(None, -x if x else x, 10 - y) for x, _, y in rows], "x double, z double, y double")):
        model = BoostedTrees(featureCols=["x", "z"], labelCol="y", trees=1, rate=1.0, depth=1, l2=0.0).fit(table)
        assert model.transform(table).where("abs(prediction - y) > 1e-9").count() == 0


def test_labels_that_depend_on_presence_alone(spark):
    table = spark.createDataFrame([(5.0, 1.0), (5.0, 1.0), (None, 3.0), (float("nan"), 3.0)], "x double, y double")
    model = BoostedTrees(featureCols=["x"], labelCol="y", trees=2, rate=0.5, depth=3, l2=0.0).fit(table)
    assert [r.prediction for r in model.transform(table).collect()] == pytest.approx([1.25, 1.25, 2.75, 2.75])
    assert BoostedTrees(featureCols=["x"], labelCol="y").fit(table.limit(0)).transform(table).where("prediction IS NOT NULL").count() == 0


def test_saved_model_predicts_the_same_in_a_new_session(spark, tmp_path):
    table = spark.range(300).select((F.col("id") % 17).cast("double").alias("x"), F.when(F.col("id") % 3 > 0, F.rand(1)).alias("z"),
                                    (F.col("id") % 17 * 2.5 + F.rand(2)).alias("y"))
    fitted = Pipeline(stages=[BoostedTrees(featureCols=["x", "z"], labelCol="y", trees=12)]).fit(table)
    fitted.write().overwrite().save(f"{tmp_path}/model")
    expected = [r.prediction for r in fitted.transform(table).collect()]
    other = spark.newSession()
    other.createDataFrame(table.toPandas()).createOrReplaceTempView("rows")
    assert [r.prediction for r in PipelineModel.load(f"{tmp_path}/model").transform(other.table("rows")).collect()] == expected


def test_one_session_reads_its_own_partition(spark, tmp_path):
    root, store = data_dir("sf0.001"), f"{tmp_path}/laps"
    t = tables.Tables(spark, root)
    lap_store.merge_laps(t.laps, t.results, t.schedule, store)
    race = t.schedule.join(lap_store.read_clean_laps(spark, store), "race_id", "left_semi").first()
    pick = {"series": race.series, "season": race.season, "round": race["round"], "session_type": "R"}
    found = race_jobs.history_session_laps(spark, root, store, **pick)
    whole = lap_store.read_clean_laps(spark, store).where((F.col("race_id") == race.race_id) & (F.col("session_type") == "R"))
    assert found.count() == whole.count() > 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # filters are shown whole
    scan = lap_store.read_session(spark, store, *pick.values())._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = scan.split("PartitionFilters: ")[1].split("]")[0]
    # series and round pick the bucket, and their rows in it
    assert all(f"({name}#" in filters for name in ("season", "bucket", "session_type"))
    pushed = scan.split("PushedFilters: ")[1].split("]")[0]
    assert all(f"EqualTo({name}," in pushed for name in ("series", "round"))
    assert race_jobs.history_session_laps(spark, root, store, series="none").count() == 0


def test_merged_medians_stay_within_their_error(spark, tmp_path):
    schedule = spark.createDataFrame([(i, "S", 2024, i % 2) for i in range(4)], "race_id long, series string, season int, venue_id long")
    errors = spark.range(40_000).select((F.col("id") % 4).alias("race_id"), F.rand(3).alias("error_s"))
    error_jobs.store_error_summaries(errors, f"{tmp_path}/errors")
    rows = error_jobs.merged_medians(spark.read.parquet(f"{tmp_path}/errors"), schedule).collect()
    assert sorted((r.level, r.n) for r in rows) == [("archive", 40_000), *[("race", 10_000)] * 4, ("season", 40_000), *[("venue", 20_000)] * 2]
    placed = errors.join(schedule, "race_id").toPandas()
    for r in rows:
        own = {"archive": placed, "season": placed, "race": placed[placed.race_id.astype(str) == r.group_name],
               "venue": placed[placed.venue_id.astype(str) == r.group_name]}[r.level].error_s
        assert abs((own <= r.median_error_s).sum() - len(own) / 2) <= 0.01 * len(own) and (own == r.median_error_s).any()
