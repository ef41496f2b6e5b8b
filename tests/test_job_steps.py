"""Declared job steps: failing key checks, CSV read-back, incremental refresh reruns.

Rows written here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from pitlane.operators import quality
from pitlane.sources.tables import Tables
from tests.conftest import data_dir


def test_dimension_check_fails_on_repeated_keys(spark):
    venues = spark.createDataFrame([(1, "A", 0.0, 0.0, 5.0), (1, "B", 1.0, 1.0, 4.0)],
                                   "venue_id long, venue_name string, lat double, lon double, length_km double")
    t = Tables(spark, data_dir("odd"))
    report = quality.dimension_key_check(t.schedule, t.roster, t.team_points, venues)
    assert [(r.table_name, r.key_value, r.rows) for r in report.collect()] == [("venues", "1", 2)]
    with pytest.raises(Exception, match="duplicate dimension key"):
        quality.assert_unique_keys(report).collect()


def test_select_races_and_restrict_facts(spark):
    from pitlane.sources.tables import for_races, select_races
    t = Tables(spark, data_dir("sf0.001"))
    sched = t.schedule.collect()
    first = sched[0]
    by_name = select_races(t.schedule, names=[first.event_name], series=first.series, season=first.season)
    assert [r.race_id for r in by_name.collect()] == [first.race_id]
    by_round = select_races(t.schedule, rounds=[first.round], series=first.series, season=first.season)
    assert [r.race_id for r in by_round.collect()] == [first.race_id]
    assert select_races(t.schedule).count() == len(sched)
    laps = for_races(t.laps, by_name)
    want = t.laps.where(f"race_id = {first.race_id}").count()
    assert laps.count() == want and want > 0


def test_unreadable_lap_file_is_skipped_when_asked(spark, tmp_path):
    import shutil
    from pitlane.operators.quality import round_coverage
    from pitlane.sources.tables import read_table
    src = data_dir("sf0.001")
    root = tmp_path / "feed"
    (root / "laps.parquet").mkdir(parents=True)
    good = read_table(spark, src, "laps")
    good.write.mode("overwrite").parquet(str(tmp_path / "good"))
    for i, f in enumerate(sorted((tmp_path / "good").glob("*.parquet"))):
        shutil.copy(f, root / "laps.parquet" / f"part-{i}.parquet")
    # made up for the test: a truncated delivery that is not valid Parquet
    (root / "laps.parquet" / "part-broken.parquet").write_bytes(b"PAR1 truncated")
    shutil.copy(f"{src}/schedule.parquet", root / "schedule.parquet")
    laps = read_table(spark, str(root), "laps", skip_unreadable=True)
    assert laps.count() == good.count()
    sched = read_table(spark, str(root), "schedule")
    assert round_coverage(sched, laps).count() == sched.count()
    with pytest.raises(Exception):
        read_table(spark, str(root), "laps").count()
