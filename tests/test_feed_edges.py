"""Edges of the lap feed: tables stored as folders, emptied seasons, moved laps, races without a prediction."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from pitlane.operators import quality, ranking, weather
from pitlane.plans import ingest_jobs, stream_jobs
from pitlane.sources.tables import LAPS, SCHEDULE
from tests.conftest import data_dir

T0 = datetime(2024, 5, 4, 14, 0)
RACE = (10, "F1", 2024, 5, 1, "Test GP", "May 4", "20:00", 0.0, 0.0)


def _lap(lap_id, session, ms, minute, race=10):
    return (lap_id, race, session, "AAA", "1", 1, ms, 30000, 30000, 30000, None, None, True, "SOFT", T0.replace(minute=minute))


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streams_read_a_folder_of_files_like_a_single_file(spark):
    root, split = data_dir("sf0.001"), tempfile.mkdtemp(prefix="split-laps-")
    spark.read.parquet(f"{root}/laps.parquet").repartition(5).write.parquet(f"{split}/laps.parquet")
    for table in ("results", "schedule"):
        os.symlink(f"{root}/{table}.parquet", f"{split}/{table}.parquet")
    for job in (stream_jobs.stream_lap_ingest, stream_jobs.live_driver_pace, stream_jobs.live_session_fastest,
                stream_jobs.live_wet_race_monitor):
        whole = _rows(job(spark, root))
        assert whole and whole == _rows(job(spark, split))


def test_no_place_without_a_prediction(spark):
    pred = spark.createDataFrame([(1, 1, "AAA", False, None), (1, 2, "BBB", False, 80.0), (2, 3, "CCC", False, None)],
                                 "race_id int, entry_id int, driver string, is_dnf boolean, pred_s double")
    assert [(r.entry_id, r.place) for r in ranking.podium(pred).collect()] == [(2, 1)]


def test_quality_counts_are_never_null(spark):
    # made up for the test: a correction moves the session's only lap to the race
    laps = spark.createDataFrame([_lap(1, "Q", 90000, 1), _lap(1, "R", 91000, 2)], LAPS)
    for row in quality.lap_quality_report(laps).collect():
        assert None not in row


def test_quality_report_keeps_no_table_of_laps_in_memory(spark):
    # made-up laps: one delivered twice and then corrected, one delivered once
    laps = spark.createDataFrame([_lap(1, "R", 90000, 1), _lap(1, "R", 90000, 1), _lap(1, "R", None, 2), _lap(2, "R", 91000, 3)], LAPS)
    report = quality.lap_quality_report(laps)
    assert "Aggregate(keys=[lap_id" not in report._jdf.queryExecution().executedPlan().toString()
    row = report.first()
    assert (row["rows"], row["laps"], row["exact_repeats"], row["corrected_laps"], row["null_lap_time"]) == (4, 2, 1, 1, 1)


def test_failing_key_check_fails_for_count_too(spark):
    keys = quality.duplicate_keys(spark.createDataFrame([(1,), (1,)], "k int"), "t", "k", ["k"])
    with pytest.raises(Exception, match="duplicate dimension key"):
        quality.assert_unique_keys(keys).count()


def test_pace_from_a_stored_lap_table_matches_a_fresh_one(spark):
    root, store = data_dir("sf0.001"), tempfile.mkdtemp(prefix="lap-table-")
    ingest_jobs.ingest_laps(spark, root, store)
    assert _rows(ingest_jobs.pace_from_lap_table(spark, root, store)) == _rows(ingest_jobs.pace_from_lap_table(spark, root))


def test_local_start_follows_the_venue_clock(spark):
    schedule = spark.createDataFrame([RACE, (11, "F1", 2024, 6, 2, "Other GP", "May 5", "20:00", 0.0, 0.0)], SCHEDULE)
    zones = spark.createDataFrame([(1, "America/New_York "), (2, "Nowhere/Land")], "venue_id long, time_zone string")
    rows = {r.race_id: r for r in weather.race_start_times_local(schedule, zones).collect()}
    assert (rows[10].start_local, rows[10].utc_offset_min) == (datetime(2024, 5, 4, 16, 0), -240)
    assert (rows[11].time_zone, rows[11].start_local, rows[11].utc_offset_min) == (None, None, None)
    assert rows[11].start_utc == datetime(2024, 5, 5, 20, 0)
