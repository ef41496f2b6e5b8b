"""Lap stores survive replays: merging the same deliveries again leaves the same table."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from pitlane.plans import ingest_jobs
from pitlane.sources import lap_store, lap_versions
from pitlane.sources.tables import LAPS, RESULTS, Tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_replay_and_split_batches_give_same_table(spark):
    t = Tables(spark, data_dir("odd"))
    whole = tempfile.mkdtemp(prefix="ingest-whole-")
    lap_store.merge_laps(t.laps, t.results, t.schedule, whole)
    expected = _rows(lap_store.read_clean_laps(spark, whole))
    # replay of the same input
    lap_store.merge_laps(t.laps, t.results, t.schedule, whole)
    assert _rows(lap_store.read_clean_laps(spark, whole)) == expected
    # the same deliveries in three batches, newest first, then replaying the middle one
    parts = tempfile.mkdtemp(prefix="ingest-parts-")
    bucket = F.pmod(F.col("lap_id") + F.hour("recorded_at"), F.lit(3))
    for b in (2, 0, 1, 0):
        lap_store.merge_laps(t.laps.where(bucket == b), t.results, t.schedule, parts)
    assert _rows(lap_store.read_clean_laps(spark, parts)) == expected
    quarantine = lap_store.read_quarantine(spark, parts)
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0


def test_upsert_rerun_leaves_table_unchanged_and_cut_does_not_matter(spark):
    root = data_dir("odd")
    first = _rows(ingest_jobs.upsert_late_laps(spark, root, cut=datetime(2025, 1, 1)))
    other_cut = _rows(ingest_jobs.upsert_late_laps(spark, root, cut=datetime(2021, 6, 1)))
    assert first == other_cut
    store = tempfile.mkdtemp(prefix="upsert-")
    laps = Tables(spark, root).laps
    late = laps.where(F.col("recorded_at") >= F.lit(datetime(2022, 1, 1)))
    lap_versions.merge_deliveries(laps.where(F.col("recorded_at") < F.lit(datetime(2022, 1, 1))), store, "a")
    lap_versions.merge_deliveries(late, store, "b")
    once = _rows(lap_versions.read_lap_versions(spark, store))
    lap_versions.merge_deliveries(late, store, "b")
    assert _rows(lap_versions.read_lap_versions(spark, store)) == once == first


def test_lap_moved_to_other_session_keeps_one_row(spark):
    from pitlane.sources.tables import LAPS, RESULTS, SCHEDULE
    t0 = datetime(2024, 5, 4, 14, 0)

    def lap(lap_id, session, ms, minute):
        return (lap_id, 10, session, "AAA", "1", 1, ms, 30000, 30000, 30000, None, None, True, "SOFT",
                t0.replace(minute=minute))

    # made up for the test: lap 1 is the only qualifying lap, then a correction files it under the race
    first = spark.createDataFrame([lap(1, "Q", 90000, 1), lap(2, "R", 95000, 2)], LAPS)
    later = spark.createDataFrame([lap(1, "R", 91000, 9)], LAPS)
    schedule = spark.createDataFrame([(10, "F1", 2024, 5, 1, "Test GP", "May 4", "14:00", 0.0, 0.0)], SCHEDULE)
    results = spark.createDataFrame([], RESULTS)
    store = tempfile.mkdtemp(prefix="ingest-moved-")
    lap_store.merge_laps(first, results, schedule, store)
    lap_store.merge_laps(later, results, schedule, store)
    clean = lap_store.read_clean_laps(spark, store).collect()
    assert sorted((r.lap_id, r.session_type, r.lap_s) for r in clean) == [(1, "R", 91.0), (2, "R", 95.0)]
    assert lap_store.read_quarantine(spark, store).count() == 0
    # replaying the correction changes nothing
    lap_store.merge_laps(later, results, schedule, store)
    assert sorted((r.lap_id, r.session_type) for r in lap_store.read_clean_laps(spark, store).collect()) == \
        [(1, "R"), (2, "R")]


def _many_races(spark, races):
    """Made-up feed: two laps in each session of many races."""
    rows = spark.range(races * 4).select(
        F.col("id").alias("lap_id"), F.expr("id div 4").alias("race_id"),
        F.expr("if(id % 2 = 0, 'Q', 'R')").alias("session_type"), F.lit("AAA").alias("driver"),
        F.lit("1").alias("driver_number"), F.expr("CAST(1 + id % 4 AS INT)").alias("lap_number"),
        F.lit(90000).cast("long").alias("lap_time_ms"), F.lit(True).alias("is_accurate"),
        F.lit(datetime(2024, 5, 4)).cast("timestamp_ntz").alias("recorded_at"))
    laps = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in LAPS])
    schedule = spark.range(races).select(
        F.col("id").alias("race_id"), F.concat(F.lit("S"), F.expr("id div 20")).alias("series"),
        F.lit(2024).alias("season"), F.expr("CAST(id % 20 AS INT)").alias("round"))
    return laps, schedule


def _folders(path):
    return {f.parent for f in Path(path).rglob("*.parquet")}


def test_store_folders_stay_few_for_many_races(spark, tmp_path):
    laps, schedule = _many_races(spark, 400)
    store = f"{tmp_path}/laps"
    lap_store.merge_laps(laps, spark.createDataFrame([], RESULTS), schedule, store)
    assert len(_folders(store)) <= 2 * lap_store.BUCKETS
    assert lap_store.read_clean_laps(spark, store).count() == 1600
    found = lap_store.read_session(spark, store, "S3", 2024, 7, "Q").collect()
    assert sorted(r.lap_id for r in found) == [268, 270]


def test_merge_keeps_other_races_of_its_partitions(spark, tmp_path):
    laps, schedule = _many_races(spark, 100)
    results, store = spark.createDataFrame([], RESULTS), f"{tmp_path}/laps"
    lap_store.merge_laps(laps, results, schedule, store)
    later = (laps.where("race_id = 5").withColumn("lap_time_ms", F.lit(80000).cast("long"))
             .withColumn("recorded_at", F.lit(datetime(2024, 5, 5)).cast("timestamp_ntz")))
    lap_store.merge_laps(later, results, schedule, store)
    clean = lap_store.read_clean_laps(spark, store)
    assert clean.count() == clean.select("lap_id").distinct().count() == 400
    assert {r.race_id for r in clean.where("lap_s = 80").collect()} == {5} and clean.where("lap_s = 80").count() == 4


def test_upsert_shuffles_its_laps_once(spark):
    laps, _ = _many_races(spark, 10)
    stored = spark.createDataFrame([(1, datetime(2024, 5, 6), 0, "1", 1, 95000, [("a", 2), ("b", 3)], 0)], lap_versions.STORE)
    stored = stored.withColumn("bucket", lap_versions._bucket())
    merged = lap_versions._merged(laps, stored, "b")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    rows = {r.lap_id: r for r in merged.collect()}
    assert len(rows) == 40 and rows[1].lap_time_ms == 95000 and rows[2].lap_time_ms == 90000
    assert [tuple(b) for b in rows[1].batches] == [("a", 2), ("b", 1)]
