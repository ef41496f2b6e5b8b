"""Boundary cases of the operators on small hand-built tables.

All rows here are made up for the tests; timestamps and codes are arbitrary.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitlane.operators import laps as lap_ops
from pitlane.operators import metrics, pace, qualifying, ranking, splits, weather
from pitlane.operators.features import impute_median
from pitlane.plans.entry_jobs import rain_adjust
from pitlane.sources.tables import ENTRIES, LAPS, RESULTS

T0 = datetime(2024, 5, 4, 13, 0)


def lap(lap_id, race_id=1, ms=None, session="R", driver="AAA", number="1", compound="SOFT",
        pit_in=None, pit_out=None, accurate=True, at=T0, lap_number=1, sectors=(1, 1, 1)):
    return (lap_id, race_id, session, driver, number, lap_number, ms, *sectors, pit_in, pit_out, accurate,
            compound, at)


def laps_df(spark, rows):
    return spark.createDataFrame(rows, LAPS)


def test_quick_lap_threshold_is_exact_and_strict(spark):
    df = laps_df(spark, [lap(1, ms=100000), lap(2, ms=106999), lap(3, ms=107000), lap(4, ms=None)])
    got = sorted(r.lap_id for r in lap_ops.quick_clean_race_laps(df).collect())
    assert got == [1, 2]


def test_fastest_lap_counts_inaccurate_laps(spark):
    df = laps_df(spark, [lap(1, ms=90000, accurate=False), lap(2, ms=100000)])
    assert lap_ops.quick_clean_race_laps(df).count() == 0


def test_latest_version_wins(spark):
    df = laps_df(spark, [lap(1, ms=90000, at=T0), lap(1, ms=95000, at=datetime(2024, 5, 5)), lap(1, ms=90000, at=T0),
                         lap(2, ms=93000)])
    got = {r.lap_id: r.lap_s for r in lap_ops.quick_clean_race_laps(df).collect()}
    assert got == {1: 95.0, 2: 93.0}


def test_wet_flags(spark):
    df = laps_df(spark, [lap(1, ms=None, compound="WET"), lap(2, ms=110000), lap(3, ms=110001),
                         lap(4, ms=90000, compound=None), lap(5, ms=109000, compound="INTERMEDIATE")])
    flagged = lap_ops.flag_wet_laps(df).select("lap_id", "is_wet", "reason").collect()
    got = {r.lap_id: (r.is_wet, r.reason) for r in flagged}
    assert got == {1: (True, "compound"), 2: (False, "dry"), 3: (True, "slow"), 4: (False, "dry"),
                   5: (True, "compound")}


def test_wet_retirement_and_empty_participant(spark):
    rows = [lap(i, ms=100000 + i, compound="WET", number="1") for i in range(3)]
    rows += [lap(10 + i, ms=100000 + i, compound="WET", number="3") for i in range(3)]
    rows += [lap(20, ms=100500, number="2")]
    results = spark.createDataFrame([(1, "1", "AAA", "T", "+1 Lap", None), (1, "2", "BBB", "T", "Retired", None),
                                     (1, "3", "CCC", "T", "Finished", 1), (1, "4", "DDD", "T", None, None)], RESULTS)
    got = {r.driver_number: r for r in pace.race_wet_stats(laps_df(spark, rows), results).collect()}
    assert (got["1"].dnf, got["2"].dnf, got["3"].dnf, got["4"].dnf) == (1, 0, 0, 0)
    assert (got["4"].n_wet, got["4"].n_dry, got["4"].mean_wet_s, got["4"].mean_dry_s) == (0, 0, None, None)
    assert got["2"].n_dry == 1 and got["2"].mean_wet_s is None


def test_season_pace_is_pooled_not_mean_of_means(spark):
    rows = [lap(i, race_id=1, ms=80000) for i in range(3)] + [lap(9, race_id=2, ms=100000)]
    sched = spark.createDataFrame([(1, "S", 2024, 1), (2, "S", 2024, 2)], "race_id long, series string, season int, round int")
    got = pace.clean_air_pace(laps_df(spark, rows), sched).collect()
    assert len(got) == 1 and got[0].clean_air_pace_s == pytest.approx(85.0) and got[0].laps == 4


def test_golden_wet_factors(spark):
    # inputs and expected factors of four saved drivers; OCO has the largest raw score
    rows = [("S", 2024, "ALB", 20, 110.5266, 89.2701551724138, 0),
            ("S", 2024, "OCO", 85, 93.9876, 89.5300101010101, 1),
            ("S", 2024, "RUS", 53, 83.62545283018869, 87.83646410515672, 0),
            ("S", 2024, "SAI", 25, 93.18971999999998, 88.15651106639841, 1),
            ("S", 2024, "NEW", 0, None, 88.0, 0)]
    totals = spark.createDataFrame(rows, "series string, season int, driver string, n_wet long, mean_wet double, "
                                         "mean_dry double, dnf_count long")
    got = {r.driver: r for r in pace.wet_scores(totals).collect()}
    expected = {"ALB": 0.9147229519070319, "OCO": 0.9996818544695274, "RUS": 0.8276233764085413,
                "SAI": 0.8284226284248292}
    for d, v in expected.items():
        assert got[d].wet_factor_adjusted == pytest.approx(v, abs=1e-12)
    assert got["NEW"].exp_score == 1.0 and got["NEW"].perf_score is None and got["NEW"].wet_factor_adjusted is None


def test_entry_parsing(spark):
    rows = [(1, 1, "A", "74.7", None, T0), (2, 1, "B", " dnf ", None, T0), (3, 1, "C", "1:14.7", None, T0),
            (4, 1, "D", "nan", None, T0), (5, 1, "E", "74.7", "DNF", T0), (6, 1, "F", "\t75 ", "dnf", T0),
            (7, 1, "G", None, None, T0), (8, 1, "H", "74,704", None, T0), (9, 1, "I", "inf", "", T0)]
    got = {r.entry_id: (r.qualifying_s, r.is_dnf, r.is_valid)
           for r in qualifying.parse_entries(spark.createDataFrame(rows, ENTRIES)).collect()}
    assert got == {1: (74.7, False, True), 2: (None, True, True), 3: (None, False, False), 4: (None, False, False),
                   5: (None, True, True), 6: (75.0, False, True), 7: (None, False, False), 8: (None, False, False),
                   9: (None, False, False)}


def test_dnf_penalty(spark):
    rows = [(1, 1, "A", "74", None, T0), (2, 1, "B", "76", None, T0), (3, 1, "C", "dnf", None, T0),
            (4, 1, "D", "x", "DNF", T0), (5, 2, "E", "dnf", None, T0)]
    pen = qualifying.dnf_penalty(qualifying.parse_entries(spark.createDataFrame(rows, ENTRIES)))
    assert {r.entry_id: r.qualifying_s for r in pen.collect()} == {1: 74.0, 2: 76.0, 3: 81.0, 4: 81.0, 5: None}


def test_race_start_and_nearest_forecast_tie(spark):
    sched = spark.createDataFrame([(1, "S", 2024, 1, "May 4", "13:30 "), (2, "S", 2024, 2, None, "12:00")],
                                  "race_id long, series string, season int, round int, date_text string, time_text string")
    steps = spark.createDataFrame([(1, 0, datetime(2024, 5, 4, 15), 0.9, 10.0),
                                   (1, 1, datetime(2024, 5, 4, 12), 0.1, 30.0),
                                   (2, 0, datetime(2024, 5, 4, 12), 0.5, 15.0)],
                                  "race_id long, pos int, forecast_ts timestamp_ntz, pop double, temp_c double")
    got = {r.race_id: r for r in weather.nearest_forecast(weather.race_start_times(sched), steps).collect()}
    assert got[1].forecast_ts == datetime(2024, 5, 4, 15) and got[1].gap_s == 5400.0
    assert (got[2].race_start, got[2].rain_probability, got[2].temperature_c) == (None, 0.0, 20.0)


def test_rain_adjustment_threshold_and_missing_factor(spark):
    entries = spark.createDataFrame([(1, 1, "A", 80.0), (2, 2, "A", 80.0), (3, 3, "B", 80.0)],
                                    "entry_id long, race_id long, driver string, qualifying_s double")
    rain = spark.createDataFrame([(1, 0.74), (2, 0.75), (3, 0.9)], "race_id long, rain_probability double")
    wet = spark.createDataFrame([("S", 2023, "A", 0.9)], "series string, season int, driver string, wet_factor_adjusted double")
    sched = spark.createDataFrame([(1, "S", 2024), (2, "S", 2024), (3, "S", 2024)], "race_id long, series string, season int")
    web = {r.entry_id: r.adjusted_s for r in rain_adjust(entries, rain, wet, sched).collect()}
    terminal = {r.entry_id: r.adjusted_s for r in rain_adjust(entries, rain, wet, sched, missing_factor=None).collect()}
    assert web == {1: 80.0, 2: 72.0, 3: 80.0}
    assert terminal[3] is None and terminal[2] == 72.0


def test_minmax_scaling(spark):
    m = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (1, "c", 3.0), (2, "a", 2.0), (2, "b", 2.0)],
                              "race_id long, model string, mae double")
    for c in ["mse", "rmse", "r2", "medae", "mape"]:
        m = m.withColumn(c, F.lit(None).cast("double"))
    got = {(r.race_id, r.model): r.scaled for r in metrics.metrics_minmax(m, ["race_id"], "model").collect()
           if r.metric == "mae"}
    assert got == {(1, "a"): 0.0, (1, "b"): 0.5, (1, "c"): 1.0, (2, "a"): None, (2, "b"): None}


def test_error_metrics_golden(spark):
    df = spark.createDataFrame([(1, 80.0, 82.0), (1, 100.0, 96.0)], "race_id long, y double, pred_s double")
    r = metrics.error_metrics(df, ["race_id"]).first()
    assert (r.n, r.mae, r.mse, r.medae) == (2, 3.0, 10.0, 3.0)
    assert r.r2 == pytest.approx(0.9) and r.mape == pytest.approx(3.25) and r.accuracy == pytest.approx(96.6667, abs=1e-3)


def test_podium_and_dnf_ordering(spark):
    pred = spark.createDataFrame([(1, 1, "A", True, 70.0), (2, 1, "B", False, 75.0), (3, 1, "C", False, 74.0),
                                  (4, 1, "D", False, 76.0), (5, 1, "E", False, 77.0)],
                                 "entry_id long, race_id long, driver string, is_dnf boolean, pred_s double")
    web = [r.driver for r in ranking.podium(pred, 3, True).orderBy("place").collect()]
    terminal = [r.driver for r in ranking.podium(pred, 3, False).orderBy("place").collect()]
    last = {r.driver: r.position for r in ranking.dnf_last_order(pred).collect()}
    assert web == ["C", "B", "D"] and terminal == ["A", "C", "B"] and last["A"] == 5


def test_median_imputation(spark):
    df = spark.createDataFrame([(1, 1.0, None), (1, 2.0, None), (1, 3.0, None), (1, 10.0, None), (1, None, None)],
                               "race_id long, x double, z double")
    got = sorted(r.x for r in impute_median(df, ["x", "z"]).collect())
    assert got == [1.0, 2.0, 2.5, 3.0, 10.0]
    assert {r.z for r in impute_median(df, ["x", "z"]).collect()} == {0.0}


@pytest.mark.parametrize("n,test_rows", [(13, 3), (14, 3), (15, 3), (16, 4)])
def test_split_sizes(spark, n, test_rows):
    df = spark.createDataFrame([(1, i) for i in range(n)], "race_id long, entry_id long")
    out = splits.split_train_test(df)
    assert out.where("is_test").count() == test_rows
    again = {r.entry_id for r in splits.split_train_test(df.repartition(3)).where("is_test").collect()}
    assert again == {r.entry_id for r in out.where("is_test").collect()}
