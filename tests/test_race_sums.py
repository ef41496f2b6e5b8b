"""Lap sums stored per race: the same after any number of runs, and equal to full season runs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pitlane.plans import sums_jobs
from pitlane.sources.tables import LAPS, RESULTS, SCHEDULE, Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_late_laps_redo_their_races_alone_and_each_step_reads_the_laps_once(spark, tmp_path):
    at = lambda minute: datetime(2024, 5, 4, 14, minute)
    lap = lambda key, race, driver, ms, minute: (key, race, "R", driver, driver, 1, ms, None, None, None, None, None, True, "SOFT", at(minute))
    rows = [lap(1, 10, "AAA", 90000, 1), lap(1, 20, "AAA", 90000, 2),  # moved before the first run
            lap(2, 10, "BBB", 91000, 1), lap(3, 30, "AAA", 80000, 3), lap(3, 30, "AAA", 80000, 3), lap(5, 30, "BBB", 81000, 1),
            lap(4, 10, "BBB", 92000, 6), lap(5, 40, "BBB", 89000, 7), lap(6, 99, "AAA", 70000, 8), lap(None, 20, "CCC", 90000, 1)]
    read = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda _: read.add(1) or True, "boolean").asNondeterministic()
    t, store = Tables(spark, "unused"), str(tmp_path)
    t.laps = spark.createDataFrame(rows, LAPS).where(seen("race_id"))
    t.results = spark.createDataFrame([], RESULTS)
    t.schedule = spark.createDataFrame([(race, "F1", 2024, race, 1, "Test GP", "May 4", "20:00", 0.0, 0.0) for race in (10, 20, 30, 40)], SCHEDULE)
    found = lambda: _rows(sums_jobs.read_sums(spark, store).select("race_id", "driver", "clean_laps", "clean_ms"))
    sums_jobs.refresh_sums(t, store, at(5))
    assert read.value == len(rows)
    assert found() == [(10, "BBB", 1, 91000), (20, "AAA", 1, 90000), (30, "AAA", 1, 80000), (30, "BBB", 1, 81000)]
    sums_jobs.refresh_sums(t, store, None)
    assert read.value == 4 * len(rows)  # laps that moved, races with new laps, and the laps of those races
    assert found() == [(10, "BBB", 2, 183000), (20, "AAA", 1, 90000), (30, "AAA", 1, 80000), (40, "BBB", 1, 89000)]
    again = spark.read.parquet(f"{store}/races").where("run = 1").select("race_id").distinct()
    assert _rows(again) == [(10,), (30,), (40,)]
    assert spark.read.parquet(f"{store}/runs").agg(F.max("until")).first()[0] == at(8)
