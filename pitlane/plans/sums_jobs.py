"""Season pace and wet factors kept current from lap sums stored per race.

A run recomputes the sums of those races alone that laps have reached or left since the last
one; season figures are added up from the sums. Rows are only ever added, under the number of
their run, and a run is marked as finished last, so one that was stopped is simply done again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import pace as pace_ops
from pitlane.operators.laps import clean_laps, quick_laps, session_laps
from pitlane.plans.pace_jobs import store_seasons
from pitlane.runtime import materialize, run_folder
from pitlane.sources import pace_files
from pitlane.sources.tables import Tables, for_races

SUMS = ["clean_laps", "clean_ms", "wet_laps", "wet_ms", "dry_laps", "dry_ms", "wet_dnfs"]
STORED = "race_id long, driver string, entered boolean, " + ", ".join(f"{c} long" for c in SUMS) + ", run int"

# lap columns that the sums are made from
LAP_COLUMNS = ["lap_id", "race_id", "session_type", "driver", "driver_number", "lap_time_ms", "pit_in_ms", "pit_out_ms",
               "is_accurate", "compound"]


def race_sums(newest: DataFrame, results: DataFrame) -> DataFrame:
    """Per race and driver: clean, wet and dry quick laps with their times, and wet retirements; 0 where there are none.

    ``newest`` holds one row per lap. ``entered`` tells whether the driver is in the race's results.
    """
    clean = clean_laps(quick_laps(session_laps(newest, "R"))).where("driver IS NOT NULL").groupBy("race_id", "driver").agg(
        F.count("*").alias("clean_laps"), F.sum("lap_time_ms").alias("clean_ms"))
    wet = pace_ops.race_wet_stats(newest, results, deduplicated=True).groupBy("race_id", "driver").agg(
        F.lit(True).alias("entered"), F.sum("n_wet").alias("wet_laps"), F.sum("wet_ms").alias("wet_ms"),
        F.sum("n_dry").alias("dry_laps"), F.sum("dry_ms").alias("dry_ms"), F.sum("dnf").alias("wet_dnfs"))
    return clean.join(wet, ["race_id", "driver"], "full").fillna(0, SUMS).fillna(False, ["entered"])


def read_sums(spark: SparkSession, store: str) -> DataFrame:
    """The newest stored sums of every race."""
    rows = spark.read.schema(STORED).parquet(f"{store}/races")
    newest = rows.groupBy("race_id").agg(F.max("run").alias("run"))
    return rows.join(newest, ["race_id", "run"], "left_semi").where("driver IS NOT NULL").drop("run")


def season_pace(sums: DataFrame, schedule: DataFrame) -> DataFrame:
    """Clean-air pace of each driver and season, from the sums of their races."""
    laps = pace_ops.with_season(sums.where("clean_laps > 0"), schedule).groupBy(*pace_ops.SEASON_DRIVER).agg(
        F.sum("clean_ms").alias("sum_ms"), F.sum("clean_laps").alias("laps"))
    return pace_ops.mean_pace(laps, pace_ops.SEASON)


def season_wet_factors(sums: DataFrame, schedule: DataFrame) -> DataFrame:
    """Wet factor of each driver and season, from the sums of their races."""
    named = sums.where("entered").withColumnsRenamed({"wet_laps": "n_wet", "dry_laps": "n_dry", "wet_dnfs": "dnf"})
    return pace_ops.wet_factors(pace_ops.with_season(named, schedule), pace_ops.SEASON)


def moved_laps(laps: DataFrame) -> DataFrame:
    """Laps whose versions are not all in one race, with the time of their newest delivery."""
    versions = laps.groupBy("lap_id").agg(
        F.min("race_id").alias("first"), F.max("race_id").alias("last"), F.bool_or(F.col("race_id").isNull()).alias("lost"),
        F.max("recorded_at").alias("newest"))
    return versions.where("first < last OR lost").select("lap_id", "newest")


def refresh_sums(t: Tables, store: str, until: datetime | None) -> None:
    """Bring the sums, and the tables of their seasons, up to the laps delivered by ``until`` (all without it)."""
    spark = t.spark
    spark.createDataFrame([], "run int, until timestamp_ntz").write.mode("ignore").parquet(f"{store}/runs")
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(f"{store}/races")
    since = spark.read.schema("run int, until timestamp_ntz").parquet(f"{store}/runs").agg(F.max("until")).first()[0]
    last = spark.read.schema(STORED).parquet(f"{store}/races").agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    laps = (t.laps if until is None else t.laps.where(F.col("recorded_at") <= F.lit(until))).where("lap_id IS NOT NULL")
    races, touched, delivered = t.schedule, laps, laps
    if since is not None:
        moved = materialize(moved_laps(laps), "moved-laps")
        # a new version of a lap also touches the race that an older one was in
        new = laps.join(moved, "lap_id", "left").where(F.coalesce("newest", "recorded_at") > F.lit(since))
        delivered = materialize(new.groupBy("race_id").agg(F.max("recorded_at").alias("recorded_at")), "delivered-races")
        races = for_races(t.schedule, delivered)
    races = materialize(races.select("race_id", *pace_ops.SEASON), "changed-races")
    if since is not None:
        # the newest version of a lap that has moved may be in a race that has not changed
        touched = laps.where(F.col("race_id").isin(races.select("race_id")) | F.col("lap_id").isin(moved.select("lap_id")))
    newest = for_races(pace_ops.newest_history_laps(touched), races).select(*LAP_COLUMNS)
    sums = race_sums(materialize(newest, "changed-laps"), for_races(t.results, races))
    # a race without rows gets one without a driver, which replaces its older ones
    races.select("race_id").join(sums, "race_id", "left").withColumn("run", F.lit(run)).select(
        *[part.split()[0] for part in STORED.split(", ")]).write.mode("append").parquet(f"{store}/races")
    seasons = t.schedule.join(races.select(*pace_ops.SEASON).distinct(), pace_ops.SEASON, "left_semi")
    current = for_races(read_sums(spark, store), seasons)
    store_seasons(season_pace(current, seasons), seasons, f"{store}/pace", pace_files.PACE)
    store_seasons(season_wet_factors(current, seasons), seasons, f"{store}/wet_pace", pace_files.WET)
    done = until or delivered.agg(F.max("recorded_at")).first()[0] or since
    spark.createDataFrame([(run, done)], "run int, until timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{store}/runs")


def driver_race_sums(spark: SparkSession, root: str, store: str | None = None, runs: int = 3) -> DataFrame:
    """Lap sums per race and driver after ``runs`` runs over laps as they were delivered.

    ``store`` (a new folder unless given) keeps the sums, and the season tables ``pace`` and
    ``wet_pace`` that are made from them.
    """
    t = Tables(spark, root)
    store = store or run_folder(spark, "driver_race_sums")
    micros, shares = F.unix_micros(F.col("recorded_at").cast("timestamp")), [i / runs for i in range(1, runs)]
    cuts = t.laps.agg(F.percentile_approx(micros, shares, 1000)).first()[0] if shares else None
    for cut in [datetime(1970, 1, 1) + timedelta(microseconds=c) for c in sorted(set(cuts or []))] + [None]:
        refresh_sums(t, store, cut)
    return read_sums(spark, store).select("race_id", "driver", *SUMS)
