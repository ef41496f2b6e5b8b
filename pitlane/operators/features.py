"""Per-entrant feature and label table for every race at once.

Inputs are joined by keys only (race, series season, driver), never by position:
last season's clean-air pace and wet factor, the entrant's qualifying history at the
same round a season earlier (label and total sector time), the penalized and
rain-adjusted qualifying time, race weather and team score. Missing feature values
are filled with the race median (over all of the race's entrants, before any split);
a feature missing for a whole race becomes 0. Every join partner is one row per key
(checked by ``dimension_key_check``), so no join multiplies entrants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators import pace as pace_ops
from pitlane.operators import qualifying as q_ops
from pitlane.operators import teams, weather

FEATURES = ["qualifying_s", "rain_probability", "temperature_c", "team_score", "clean_air_pace_s"]


@dataclass(frozen=True)
class Preset:
    """How one predictor variant builds features, trains and ranks."""

    name: str
    forecast: str  # "nearest" or "exact"
    missing_wet_factor: float | None  # None: leave the time null and impute it
    learner: str  # "regularized_gbt", "gbt" or "all"
    dnf_last: bool
    error_scope: str  # "all" or "test"


PRESETS = {
    "web": Preset("web", "nearest", 1.0, "regularized_gbt", True, "all"),
    "terminal": Preset("terminal", "nearest", None, "gbt", False, "test"),
    "comparison": Preset("comparison", "exact", None, "all", False, "test"),
}


def impute_median(df: DataFrame, cols: list[str], by: str = "race_id", approximate: bool = False,
                  unless_empty: dict[str, str] | None = None) -> DataFrame:
    """Fill nulls with the group's median (exact, or a sketch for very large groups).

    A group without any value gets 0. A column in ``unless_empty`` stays null instead where the
    group has no value in the column named there either.
    """
    med = (lambda c: F.percentile_approx(c, 0.5, 10000)) if approximate else F.median
    source = unless_empty or {}
    stats = df.groupBy(by).agg(*[med(c).alias(f"_med_{c}") for c in cols], *[F.count(source[c]).alias(f"_set_{c}") for c in source])
    out = df.join(stats, by, "left")
    for c in cols:
        empty = F.when(F.col(f"_set_{c}") > 0, 0.0) if c in source else F.lit(0.0)
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"_med_{c}"), empty))
    return out.drop(*[f"_med_{c}" for c in cols], *[f"_set_{c}" for c in source])


def race_features(history: DataFrame, results: DataFrame, entries: DataFrame, schedule: DataFrame,
                  roster: DataFrame, team_points: DataFrame, payloads: DataFrame, preset: Preset,
                  season_offset: int = 1, rain_threshold: float = 0.75) -> DataFrame:
    """Feature and label table: one row per valid entry of every race.

    ``history`` holds the newest row of every lap. In a race that timed nobody in
    qualifying, ``qualifying_s`` stays null, so that no model takes it for a time. A race that
    did set times keeps numbers: 0 for all where likely rain meets no known wet factor.
    """
    sched = schedule.select("race_id", "series", "season", "round", "event_name")
    penalized = q_ops.dnf_penalty(q_ops.parse_entries(entries))
    if preset.forecast == "exact":
        wx = weather.race_weather_exact(schedule, payloads)
    else:
        wx = weather.race_weather_nearest(schedule, payloads)
    hist_races = q_ops.history_races(schedule, season_offset)
    summary = q_ops.sector_summary(history, "Q", deduplicated=True).select(
        F.col("race_id").alias("history_race_id"), "driver", "total_sector_s", F.col("mean_lap_s").alias("label_s"))
    prev = F.col("season") + season_offset
    pace = pace_ops.clean_air_pace(history, schedule, deduplicated=True).select("series", prev.alias("season"), "driver",
                                                          "clean_air_pace_s")
    wet = pace_ops.wet_pace_factors(history, results, schedule, deduplicated=True).select(
        "series", prev.alias("season"), "driver", F.col("wet_factor_adjusted").alias("wet_factor"))
    scores = teams.team_scores(roster, team_points).select("series", "season", "driver", "team", "team_score")
    order = roster.select("series", "season", "driver", "entry_order")
    keys = ["series", "season", "driver"]
    rows = (penalized.join(sched, "race_id", "inner")
            .join(hist_races, "race_id", "left")
            .join(summary, ["history_race_id", "driver"], "left")
            .join(wx.select("race_id", "rain_probability", "temperature_c"), "race_id", "left")
            .join(pace, keys, "left").join(wet, keys, "left")
            .join(scores, keys, "left").join(order, keys, "left"))
    factor = F.col("wet_factor") if preset.missing_wet_factor is None else \
        F.coalesce(F.col("wet_factor"), F.lit(preset.missing_wet_factor))
    adjusted = F.when(F.col("rain_probability") >= rain_threshold, F.col("qualifying_s") * factor).otherwise(F.col("qualifying_s"))
    rows = rows.withColumns({"_timed_s": F.col("qualifying_s"), "qualifying_s": adjusted})
    return impute_median(rows, FEATURES, unless_empty={"qualifying_s": "_timed_s"}).select(
        "race_id", "series", "season", "round", "event_name", "entry_id", "driver", "team", "entry_order",
        "is_dnf", *FEATURES, "total_sector_s", "label_s")
