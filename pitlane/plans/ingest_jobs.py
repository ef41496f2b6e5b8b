"""Lap-table maintenance jobs: batch ingest, late-delivery upserts, incremental pace refresh."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import pace as pace_ops
from pitlane.operators.laps import latest_laps, session_laps
from pitlane.plans.pace_jobs import PACE_COLUMNS, read_season_table, write_season_partitions
from pitlane.runtime import materialize, run_folder
from pitlane.sources import lap_store, lap_versions, pace_files
from pitlane.sources.tables import Tables

# lap columns that clean-air pace reads
PACE_LAPS = ["race_id", "session_type", "driver", "lap_time_ms", "pit_in_ms", "pit_out_ms", "is_accurate"]


def ingest_laps(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the delivered lap files into the clean lap table and return it.

    The store is partitioned by series, season, round and session; rerunning replaces
    the touched partitions with the same rows. Rejected laps are kept in the store's
    quarantine with a reason.
    """
    t = Tables(spark, root)
    store = store or f"{run_folder(spark, 'ingest_laps')}/laps"
    lap_store.merge_laps(t.laps, t.results, t.schedule, store)
    return lap_store.read_clean_laps(spark, store)


def upsert_late_laps(spark: SparkSession, root: str, cut: datetime = datetime(2025, 1, 1),
                     store: str | None = None) -> DataFrame:
    """Load deliveries before ``cut``, then merge the later ones in by ``lap_id``."""
    t = Tables(spark, root)
    store = store or f"{run_folder(spark, 'upsert_late_laps')}/laps"
    laps = t.laps
    lap_versions.merge_deliveries(laps.where(F.col("recorded_at") < F.lit(cut)), store, "initial")
    lap_versions.merge_deliveries(laps.where(F.col("recorded_at") >= F.lit(cut)), store, f"from-{cut.isoformat()}")
    return lap_versions.read_lap_versions(spark, store)


def refresh_pace(laps: DataFrame, schedule: DataFrame, store: str, upto: datetime | None) -> list:
    """One refresh run: recompute the seasons that gained deliveries since the last run.

    Progress (the delivery time covered so far) is committed after the season partitions
    are written, so a run stopped in between simply recomputes the same seasons again.
    Returns the refreshed (series, season) pairs.
    """
    spark = laps.sparkSession
    progress_path = f"{store}/_progress"
    try:
        done = spark.read.parquet(progress_path).agg(F.max("upto")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        done = None
    delivered = laps if upto is None else laps.where(F.col("recorded_at") <= F.lit(upto))
    new = delivered if done is None else delivered.where(F.col("recorded_at") > F.lit(done))
    races = schedule.select("race_id", "series", "season")
    # stored, as every step below starts from it: one row per race, in place of another scan of the laps
    changed = materialize(new.groupBy("race_id").agg(F.max("recorded_at").alias("newest")), "changed-races")
    touched = changed.join(races, "race_id").select("series", "season").distinct()
    touched_rows = touched.collect()  # one row per changed series season
    if touched_rows:
        season_races = races.join(touched, ["series", "season"], "left_semi").select("race_id")
        scope = delivered.join(season_races, "race_id", "left_semi")
        # stored, as fastest laps and pace both read it
        newest = materialize(session_laps(latest_laps(scope, PACE_LAPS), "R"), "season-laps")
        # a season left without clean laps gets a row without a driver, which replaces its old rows
        fresh = touched.join(pace_ops.clean_air_pace(newest, schedule, deduplicated=True), ["series", "season"], "left")
        write_season_partitions(fresh.select(*PACE_COLUMNS), f"{store}/pace")
    mark = changed.agg(F.max("newest").alias("upto")) if upto is None else \
        spark.createDataFrame([(upto,)], "upto timestamp_ntz")
    mark.write.mode("append").parquet(progress_path)
    return touched_rows


def incremental_pace_refresh(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Keep a stored pace table current over ``runs`` successive delivery cut-offs.

    The cut-offs are delivery-time quantiles of the feed, the last run covers every
    delivery, and the returned rows are the final stored table.
    """
    t = Tables(spark, root)
    store = run_folder(spark, "incremental_pace_refresh")
    probs = [i / runs for i in range(1, runs)]
    micros = F.unix_micros(F.col("recorded_at").cast("timestamp"))
    cuts = t.laps.agg(F.percentile_approx(micros, probs, 1000).alias("q")).first()["q"] if probs else []
    epoch = datetime(1970, 1, 1)
    cutoffs = [epoch + timedelta(microseconds=int(c)) for c in sorted(set(cuts))] + [None]
    for upto in cutoffs:
        refresh_pace(t.laps, t.schedule, store, upto)
    return read_season_table(spark, f"{store}/pace", pace_files.PACE).where(F.col("driver").isNotNull())


def pace_from_lap_table(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Season clean-air pace from the ingested lap table: drivers recovered, rejected laps left out.

    With ``store``, the table of an earlier :func:`ingest_laps` is read as it is, and no lap is
    deduplicated again.
    """
    t = Tables(spark, root)
    if store is None:
        store = f"{run_folder(spark, 'pace_from_lap_table')}/laps"
        lap_store.merge_laps(t.laps, t.results, t.schedule, store)
    laps = spark.read.schema(lap_store.STORE).parquet(store).where(F.col("reject_reason").isNull())
    return pace_ops.clean_air_pace(laps, t.schedule, deduplicated=True)
