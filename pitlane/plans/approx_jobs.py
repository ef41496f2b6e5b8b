"""Approximate pace envelopes, driver counts and medians for very large archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import approx, teams
from pitlane.operators.laps import quick_clean_race_laps
from pitlane.plans.entry_jobs import penalized_entries
from pitlane.plans.history import newest_laps
from pitlane.sources.tables import Tables


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of clean race laps per venue."""
    t = Tables(spark, root)
    laps = quick_clean_race_laps(newest_laps(t), deduplicated=True).join(t.schedule.select("race_id", "venue_id"), "race_id", "inner")
    return approx.quantiles_by(laps, ["venue_id"], "lap_s", [0.05, 0.5, 0.95], ["p05", "p50", "p95"])


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct drivers per series season and over the whole archive."""
    t = Tables(spark, root)
    return approx.distinct_drivers(t.laps, t.schedule)


def approx_driver_median_lap(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median clean-air lap per driver and series season."""
    t = Tables(spark, root)
    laps = (quick_clean_race_laps(newest_laps(t), deduplicated=True).where(F.col("driver").isNotNull())
            .join(t.schedule.select("race_id", "series", "season"), "race_id", "inner"))
    return approx.quantiles_by(laps, ["series", "season", "driver"], "lap_s", [0.5], ["median_s"])


def approx_feature_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-race medians of penalized qualifying time and team score."""
    t = Tables(spark, root)
    scores = teams.team_scores(t.roster, t.team_points).select("series", "season", "driver", "team_score")
    rows = (penalized_entries(t).join(t.schedule.select("race_id", "series", "season"), "race_id", "left")
            .join(scores, ["series", "season", "driver"], "left"))
    return (rows.groupBy("race_id")
            .agg(*approx.median_with_count("qualifying_s", "n_q", "med_q"),
                 *approx.median_with_count("team_score", "n_team", "med_team")))
