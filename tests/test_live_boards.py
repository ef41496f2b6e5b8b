"""Live boards: corrections across micro-batches, a group emptied by a correction, restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from pitlane.plans import stream_jobs
from pitlane.sources.tables import LAPS
from pitlane.streaming import live
from pitlane.streaming.ingest import lap_stream

T0 = datetime(2024, 5, 4, 14, 0)


def _lap(lap_id, race, session, car, n, ms, compound, minutes):
    return (lap_id, race, session, "AAA", car, n, ms, None, None, None, None, None, True, compound,
            T0 + timedelta(minutes=minutes))


# first deliveries: two races, one with a lone qualifying car
FIRST = [
    _lap(1, 10, "R", "1", 1, 100000, "SOFT", 1),
    _lap(2, 10, "R", "1", 2, 101000, "SOFT", 2),
    _lap(3, 10, "R", "2", 1, 99000, "WET", 3),
    _lap(4, 10, "Q", "7", 1, 90000, "SOFT", 4),
    _lap(5, 11, "R", "3", 1, None, None, 5),
    _lap(5, 11, "R", "3", 1, None, None, 5),  # exact repeat
]
# later deliveries: lap 3 corrected slower and dry, lap 4 moved from Q to R, a late old version of lap 1
SECOND = [
    _lap(3, 10, "R", "2", 1, 120000, "SOFT", 9),
    _lap(4, 10, "R", "7", 1, 95000, "SOFT", 9),
    _lap(1, 10, "R", "1", 1, 50000, "SOFT", 0),
]


def _expected(spark, rows):
    df = spark.createDataFrame(rows, LAPS)
    newest = df.groupBy("lap_id").agg(F.max(F.struct("recorded_at", *live.LAP_FIELDS)).alias("v")) \
        .select("lap_id", "v.*").withColumn("_newest", F.lit(True))
    return newest


def _board_rows(df, keys):
    return sorted(tuple(r) for r in df.orderBy(*keys).collect())


def test_boards_follow_corrections_and_restarts(spark):
    src = tempfile.mkdtemp(prefix="live-deliveries-")
    folder = tempfile.mkdtemp(prefix="live-board-")
    spark.createDataFrame(FIRST, LAPS).coalesce(1).write.mode("append").parquet(src)
    boards = {"cars": (live.DRIVER_PACE_KEYS, live.summarize_cars, "laps > 0"),
              "sessions": (live.SESSION_KEYS, live.summarize_sessions, "fastest_s IS NOT NULL"),
              "wet": (live.RACE_KEYS, live.summarize_wet_races, "laps > 0")}
    for name, (_, summarize, _) in boards.items():
        live.board_stream(lap_stream(spark, src, max_files_per_trigger=1), f"{folder}/{name}",
                          summarize).awaitTermination()
    # more deliveries arrive while the boards are stopped; each resumes from its checkpoint
    spark.createDataFrame(SECOND, LAPS).coalesce(1).write.mode("append").parquet(src)
    for name, (_, summarize, _) in boards.items():
        live.board_stream(lap_stream(spark, src, max_files_per_trigger=1), f"{folder}/{name}",
                          summarize).awaitTermination()
    want_laps = _expected(spark, FIRST + SECOND)
    for name, (keys, summarize, shown) in boards.items():
        got = live.latest_board(spark.read.parquet(f"{folder}/{name}/updates"), keys).where(shown)
        want = summarize(want_laps).where(shown)
        assert _board_rows(got, keys) == _board_rows(want.select(*got.columns), keys), name

    cars = live.latest_board(spark.read.parquet(f"{folder}/cars/updates"), live.DRIVER_PACE_KEYS)
    # car 7's qualifying lap moved to the race: its qualifying group is left with no laps
    q7 = cars.where("session_type = 'Q' AND driver_number = '7'").first()
    assert q7["laps"] == 0
    car1 = cars.where("race_id = 10 AND session_type = 'R' AND driver_number = '1'").first()
    assert car1["laps"] == 2 and car1["best_lap_s"] == 100.0  # the late older version does not count
    sessions = live.latest_board(spark.read.parquet(f"{folder}/sessions/updates"), live.SESSION_KEYS)
    r10 = sessions.where("race_id = 10 AND session_type = 'R'").first()
    assert (r10["fastest_s"], r10["holder"], r10["quick_laps"]) == (95.0, "7", 3)
    r11 = sessions.where("race_id = 11").first()
    assert r11["fastest_s"] is None and r11["quick_laps"] == 0
    wet = live.latest_board(spark.read.parquet(f"{folder}/wet/updates"), live.RACE_KEYS)
    w10 = wet.where("race_id = 10").first()
    # lap 3 is no longer on wet tyres but at 120 s it is slower than the 110 s wet-lap rule
    assert (w10["laps"], w10["wet_laps"], w10["first_wet_lap"]) == (4, 1, 1)


def test_newest_lap_table_has_few_folders_and_keeps_other_races(spark, tmp_path):
    # made-up laps of 300 races, then a correction in one of them
    rows = [_lap(i, i, "R", "1", 1, 90000, "SOFT", 1) for i in range(300)]
    cols = ["lap_id", "recorded_at", *live.LAP_FIELDS]
    live.merge_newest(spark.createDataFrame(rows, LAPS).select(*cols), f"{tmp_path}/laps", f"{tmp_path}/stage")
    assert len({f.parent for f in (tmp_path / "laps").rglob("*.parquet")}) <= live.BUCKETS
    later = spark.createDataFrame([_lap(7, 7, "R", "1", 1, 80000, "SOFT", 9)], LAPS).select(*cols)
    touched = live.merge_newest(later, f"{tmp_path}/laps", f"{tmp_path}/stage")
    assert {r.race_id for r in touched.collect()} == {7}
    stored = spark.read.parquet(f"{tmp_path}/laps")
    assert stored.count() == 300 and stored.where("lap_time_ms = 80000").count() == 1


def test_first_merge_stores_laps_without_a_second_copy(spark, tmp_path):
    # made-up laps
    rows = [_lap(i, i, "R", "1", 1, 90000, "SOFT", 1) for i in range(10)]
    cols = ["lap_id", "recorded_at", *live.LAP_FIELDS]
    versions = live.merge_newest(spark.createDataFrame(rows, LAPS).select(*cols), f"{tmp_path}/laps", f"{tmp_path}/stage")
    assert not (tmp_path / "stage").exists()
    assert versions.where("_newest").count() == 10 and spark.read.parquet(f"{tmp_path}/laps").count() == 10


def test_large_backlog_comes_in_larger_batches():
    assert [stream_jobs.files_per_batch(n) for n in (1, 256, 1200)] == [64, 256, 1200]


def test_board_stores_its_first_laps_once(spark, tmp_path):
    # made-up laps
    spark.createDataFrame(FIRST, LAPS).coalesce(1).write.parquet(f"{tmp_path}/deliveries")
    live.board_stream(lap_stream(spark, f"{tmp_path}/deliveries"), f"{tmp_path}/board", live.summarize_sessions).awaitTermination()
    assert not (tmp_path / "board" / "_stage").exists()
    assert live.latest_board(spark.read.parquet(f"{tmp_path}/board/updates"), live.SESSION_KEYS).count() == 3
