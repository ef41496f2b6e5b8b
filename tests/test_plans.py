"""Plan shape and partition-independence of the main jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pitlane.operators import pace
from pitlane.operators.features import PRESETS, race_features
from pitlane.sources import lap_store
from pitlane.sources.tables import Tables, read_table
from pitlane.streaming.ingest import lap_stream, start_lap_ingest
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_or_cartesian(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plans = [pace.clean_air_pace(t.laps, t.schedule),
             pace.wet_pace_factors(t.laps, t.results, t.schedule),
             race_features(pace.newest_history_laps(t.laps), t.results, t.entries, t.schedule, t.roster, t.team_points,
                           t.forecast_payloads, PRESETS["web"])]
    for df in plans:
        text = _plan(df)
        for bad in FORBIDDEN:
            assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark):
    t = Tables(spark, data_dir("sf0.001"))
    text = _plan(pace.clean_air_pace(t.laps, t.schedule))
    laps_scan = [line for line in text.splitlines() if "laps.parquet" in line]
    assert laps_scan and all("sector1_ms" not in line and "compound" not in line for line in laps_scan)


def test_laps_are_sorted_only_after_their_shuffle(spark):
    plan = _plan(pace.newest_history_laps(Tables(spark, data_dir("sf0.001")).laps))
    assert plan.count("Exchange ") == 1 and "Sort " not in plan.split("Exchange ")[1]


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, data_dir("odd"))
    a = sorted(pace.wet_pace_factors(t.laps, t.results, t.schedule).collect())
    shuffled = t.laps.repartition(7, "driver").sortWithinPartitions(F.rand(3))
    b = sorted(pace.wet_pace_factors(shuffled, t.results.repartition(3), t.schedule).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x)))


def test_adding_a_race_leaves_other_races_unchanged(spark):
    t = Tables(spark, data_dir("odd"))
    full = {(r.race_id, r.driver_number): r for r in pace.race_wet_stats(t.laps, t.results).collect()}
    keep = t.laps.where(F.col("race_id") != 1)
    part = {(r.race_id, r.driver_number): r for r in pace.race_wet_stats(keep, t.results).collect()}
    for k, r in part.items():
        if k[0] != 1:
            assert r == full[k]


def test_stream_ingest_survives_restart(spark):
    odd = data_dir("odd")
    laps = read_table(spark, odd, "laps")
    results, schedule = read_table(spark, odd, "results"), read_table(spark, odd, "schedule")
    src = tempfile.mkdtemp(prefix="lap-deliveries-")
    out = tempfile.mkdtemp(prefix="lap-ingest-")
    part = F.pmod(F.col("lap_id"), F.lit(3))
    laps.where(part == 0).write.mode("append").parquet(src)
    laps.where(part == 1).write.mode("append").parquet(src)
    q = start_lap_ingest(lap_stream(spark, src, max_files_per_trigger=1), results, schedule,
                         f"{out}/laps", f"{out}/_checkpoint")
    q.awaitTermination()
    # more deliveries arrive while the job is stopped; it resumes from its checkpoint
    laps.where(part == 2).write.mode("append").parquet(src)
    laps.where(part == 0).limit(50).write.mode("append").parquet(src)
    q = start_lap_ingest(lap_stream(spark, src, max_files_per_trigger=2), results, schedule,
                         f"{out}/laps", f"{out}/_checkpoint")
    q.awaitTermination()
    batch = tempfile.mkdtemp(prefix="lap-batch-")
    lap_store.merge_laps(laps, results, schedule, batch)
    got = sorted(tuple(r) for r in lap_store.read_clean_laps(spark, f"{out}/laps").collect())
    want = sorted(tuple(r) for r in lap_store.read_clean_laps(spark, batch).collect())
    assert got == want
