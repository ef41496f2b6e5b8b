"""Qualifying-entry jobs: parsing, penalties, labels, team scores, weather per entrant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import pace as pace_ops
from pitlane.operators import qualifying as q_ops
from pitlane.operators import splits, teams, weather
from pitlane.plans.history import newest_laps
from pitlane.sources.tables import Tables


def penalized_entries(t: Tables) -> DataFrame:
    return q_ops.dnf_penalty(q_ops.parse_entries(t.entries))


def qualifying_summary(t: Tables) -> DataFrame:
    return q_ops.sector_summary(newest_laps(t), "Q", deduplicated=True)


def entrant_rows(t: Tables) -> DataFrame:
    """Valid entries with penalized qualifying time ``q`` and label ``y`` (mean complete qualifying lap)."""
    return q_ops.entrant_rows(penalized_entries(t), qualifying_summary(t))


def parse_qualifying_entries(spark: SparkSession, root: str) -> DataFrame:
    """Typed qualifying entries as seconds, a DNF mark or an invalid mark."""
    return q_ops.parse_entries(Tables(spark, root).entries)


def qualifying_dnf_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Valid entries with each DNF given the race's slowest valid time plus 5 s."""
    return penalized_entries(Tables(spark, root))


def qualifying_sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per race and driver: mean sectors, total sector time and mean lap of complete qualifying laps."""
    return qualifying_summary(Tables(spark, root))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label per valid entrant from their qualifying laps at the same round a season earlier."""
    t = Tables(spark, root)
    return q_ops.training_labels(q_ops.parse_entries(t.entries), t.schedule, qualifying_summary(t))


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Seeded per-race split with exactly ceil(20%) test rows."""
    rows = penalized_entries(Tables(spark, root))
    return splits.split_train_test(rows).select("entry_id", "race_id", "is_test", "race_rows", "race_test_rows")


def team_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per roster driver, team points over the best team's points in the series season."""
    t = Tables(spark, root)
    return teams.team_scores(t.roster, t.team_points)


def unmatched_entrants(spark: SparkSession, root: str) -> DataFrame:
    """Entrants not on the roster, or whose team finds no points row."""
    t = Tables(spark, root)
    return teams.unmatched_entrants(t.entries, t.schedule, t.roster, t.team_points)


def entrant_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each race's chosen rain probability and temperature on every valid entrant."""
    t = Tables(spark, root)
    w = weather.race_weather_nearest(t.schedule, t.forecast_payloads)
    return (penalized_entries(t).select("entry_id", "race_id", "driver")
            .join(w.select("race_id", "rain_probability", "temperature_c"), "race_id", "left")
            .select("entry_id", "race_id", "driver", "rain_probability", "temperature_c"))


def rain_adjust(entries: DataFrame, rain: DataFrame, wet: DataFrame, schedule: DataFrame,
                threshold: float = 0.75, season_offset: int = 1, missing_factor: float | None = 1.0) -> DataFrame:
    """Scale qualifying time by last season's wet factor when rain at the start is likely.

    ``missing_factor=None`` leaves a driver without a factor with a null time when rain
    is likely (to be imputed later); 1.0 keeps the time unchanged.
    """
    factors = wet.select("series", (F.col("season") + season_offset).alias("season"), "driver",
                         F.col("wet_factor_adjusted").alias("wet_factor"))
    e = (entries.join(schedule.select("race_id", "series", "season"), "race_id", "left")
         .join(rain.select("race_id", "rain_probability"), "race_id", "left")
         .join(factors, ["series", "season", "driver"], "left"))
    factor = F.coalesce(F.col("wet_factor"), F.lit(missing_factor)) if missing_factor is not None \
        else F.col("wet_factor")
    adjusted = F.when(F.col("rain_probability") >= threshold, F.col("qualifying_s") * factor) \
        .otherwise(F.col("qualifying_s"))
    return e.withColumn("adjusted_s", adjusted)


def rain_adjusted_qualifying(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying time scaled by last season's wet factor when rain is likely."""
    t = Tables(spark, root)
    rain = weather.race_weather_nearest(t.schedule, t.forecast_payloads)
    wet = pace_ops.wet_pace_factors(newest_laps(t), t.results, t.schedule, deduplicated=True)
    return (rain_adjust(penalized_entries(t), rain, wet, t.schedule)
            .select("entry_id", "race_id", "driver", "rain_probability", "wet_factor", "adjusted_s"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Per race z-scores of qualifying time and label proxy from training rows only."""
    t = Tables(spark, root)
    split = splits.split_train_test(penalized_entries(t)).select("entry_id", "is_test")
    rows = (entrant_rows(t).join(split, "entry_id", "inner")
            .withColumn("c", F.coalesce(F.col("y"), F.col("q"))))
    z = splits.standardize(rows, {"q": "z_qualifying", "c": "z_label_proxy"})
    return z.select("entry_id", "race_id", "is_test", "z_qualifying", "z_label_proxy")
