"""Season pace tables: clean-air pace and wet-weather factors per driver.

All season figures are pooled over laps (sums and counts carried through the
aggregation, divided once at the end), never means of per-race means. Every
aggregation is a hash aggregate with a map-side partial step, so a driver who
holds a large share of the laps costs no more than one partial row per task.
Season-wide maxima are aggregated per season and joined back instead of a
window, so no task ever holds a whole season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import is_wet_lap
from pitlane.operators.laps import clean_laps, latest_laps, quick_laps, session_laps

# Lap columns the season tables and qualifying summaries read.
HISTORY_COLUMNS = ["race_id", "session_type", "driver", "driver_number", "lap_number", "lap_time_ms", "sector1_ms",
                   "sector2_ms", "sector3_ms", "pit_in_ms", "pit_out_ms", "is_accurate", "compound"]

SEASON = ["series", "season"]
SEASON_DRIVER = ["series", "season", "driver"]


def with_season(df: DataFrame, schedule: DataFrame) -> DataFrame:
    """Attach ``series, season`` (and ``round``) from the schedule by ``race_id``."""
    return df.join(schedule.select("race_id", "series", "season", "round"), "race_id", "inner")


def rank_by_pace(pace: DataFrame, value: str = "clean_air_pace_s", by: list[str] | None = None,
                 name: str = "pace_rank") -> DataFrame:
    """1.. by ascending pace within each season, ties broken by driver code."""
    by = SEASON if by is None else by
    w = Window.partitionBy(*by).orderBy(F.col(value).asc_nulls_last(), F.col("driver").asc())
    return pace.withColumn(name, F.row_number().over(w))


def season_clean_pace(clean: DataFrame, schedule: DataFrame) -> DataFrame:
    """Pooled mean clean lap per (series, season, driver) with lap counts and pace rank.

    ``clean`` holds clean laps with ``race_id, driver, lap_time_ms``; null drivers are left out.
    """
    pooled = (with_season(clean.where(F.col("driver").isNotNull())
                          .select("race_id", "driver", "lap_time_ms"), schedule)
              .groupBy(*SEASON_DRIVER)
              .agg(F.sum("lap_time_ms").alias("sum_ms"), F.count("lap_time_ms").alias("laps")))
    return mean_pace(pooled, SEASON)


def mean_pace(totals: DataFrame, by: list[str]) -> DataFrame:
    """Mean lap and pace rank per driver within each ``by`` group, from ``sum_ms`` over ``laps``."""
    pace = totals.select(*by, "driver", (F.col("sum_ms") / F.col("laps") / 1000.0).alias("clean_air_pace_s"), "laps")
    return rank_by_pace(pace, by=by).withColumn("pace_rank", F.col("pace_rank").cast("int"))


def clean_air_pace(laps: DataFrame, schedule: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Season leaderboard of clean-air race pace from the lap feed.

    ``deduplicated=True`` means ``laps`` already holds one newest row per lap.
    """
    cols = ["race_id", "session_type", "driver", "lap_time_ms", "pit_in_ms", "pit_out_ms", "is_accurate"]
    latest = laps.select("lap_id", *cols) if deduplicated else latest_laps(laps, cols)
    return season_clean_pace(clean_laps(quick_laps(session_laps(latest, "R"))), schedule)


def race_wet_stats(laps: DataFrame, results: DataFrame, slow_s: float | None = 110.0,
                   finished: tuple[str, ...] = ("Finished",), deduplicated: bool = False) -> DataFrame:
    """Per results row: wet/dry quick-lap counts and mean seconds, and the wet-retirement mark.

    A participant with no quick laps gets zero counts and null means. ``dnf`` is 1 when
    the status is not one of ``finished`` (null counts as not finished) and the car ran
    a wet lap.
    """
    cols = ["race_id", "session_type", "driver_number", "lap_time_ms", "compound"]
    latest = laps.select("lap_id", *cols) if deduplicated else latest_laps(laps, cols)
    quick = quick_laps(session_laps(latest, "R"))
    wet = is_wet_lap("compound", "lap_time_ms", slow_s)
    per_car = (quick.groupBy("race_id", "driver_number")
               .agg(F.count_if(wet).alias("n_wet"), F.count_if(~wet).alias("n_dry"),
                    F.sum(F.when(wet, F.col("lap_time_ms"))).alias("wet_ms"),
                    F.sum(F.when(~wet, F.col("lap_time_ms"))).alias("dry_ms")))
    joined = results.select("race_id", "driver_number", "driver", "status").join(
        per_car, ["race_id", "driver_number"], "left")
    n_wet = F.coalesce(F.col("n_wet"), F.lit(0))
    n_dry = F.coalesce(F.col("n_dry"), F.lit(0))
    not_finished = ~F.coalesce(F.col("status").isin(*finished), F.lit(False))
    return joined.select(
        "race_id", "driver_number", "driver", "status",
        n_wet.alias("n_wet"), n_dry.alias("n_dry"),
        F.try_divide(F.col("wet_ms"), n_wet * 1000.0).alias("mean_wet_s"),
        F.try_divide(F.col("dry_ms"), n_dry * 1000.0).alias("mean_dry_s"),
        F.when(not_finished & (n_wet > 0), 1).otherwise(0).cast("int").alias("dnf"),
        F.col("wet_ms"), F.col("dry_ms"))


def wet_scores(totals: DataFrame, dnf_rate: float = 0.02, eps: float = 0.001,
               by: list[str] | None = None) -> DataFrame:
    """Experience, performance and normalized wet factor from season totals.

    ``exp_score = 1 + log10(1 + n_wet)``, ``perf_score = mean_wet / mean_dry``,
    ``raw = exp_score * perf_score * (1 + dnf_rate * dnf_count)``; the factor is
    ``raw / (M + eps)`` with ``M`` the season's largest raw score when ``M > 0``,
    else ``raw``. Null propagates. ``by`` names the columns of a season.
    """
    by = SEASON if by is None else by
    scored = totals.withColumns({
        "exp_score": 1 + F.log10(1 + F.col("n_wet")),
        "perf_score": F.try_divide(F.col("mean_wet"), F.col("mean_dry")),
    }).withColumn("_raw", F.col("exp_score") * F.col("perf_score") * (1 + dnf_rate * F.col("dnf_count")))
    season_max = scored.groupBy(*by).agg(F.max("_raw").alias("_max_raw"))
    return (scored.join(season_max, by, "left")
            .withColumn("wet_factor_adjusted",
                        F.when(F.col("_max_raw") > 0, F.col("_raw") / (F.col("_max_raw") + eps))
                        .otherwise(F.col("_raw")))
            .drop("_raw", "_max_raw"))


def wet_pace_factors(laps: DataFrame, results: DataFrame, schedule: DataFrame,
                     slow_s: float | None = 110.0, dnf_rate: float = 0.02, eps: float = 0.001,
                     deduplicated: bool = False) -> DataFrame:
    """Wet-weather factor per (series, season, driver) from the raw feeds.

    Participants are results rows; their driver code is the results driver. Means are
    pooled over laps (count-weighted), null when a side has no laps.
    """
    stats = race_wet_stats(laps, results, slow_s, deduplicated=deduplicated)
    return wet_factors(with_season(stats, schedule), SEASON, dnf_rate, eps)


WET_SUMS = ["n_wet", "n_dry", "wet_ms", "dry_ms", "dnf"]


def wet_factors(stats: DataFrame, by: list[str], dnf_rate: float = 0.02, eps: float = 0.001) -> DataFrame:
    """Wet factor per driver within each ``by`` group, from rows that hold the ``WET_SUMS``."""
    totals = (stats.groupBy(*by, "driver").agg(*[F.sum(c).alias(c) for c in WET_SUMS])
              .select(*by, "driver", F.col("n_wet").cast("bigint").alias("n_wet"),
                      F.try_divide(F.col("wet_ms"), F.col("n_wet") * 1000.0).alias("mean_wet"),
                      F.try_divide(F.col("dry_ms"), F.col("n_dry") * 1000.0).alias("mean_dry"),
                      F.col("dnf").cast("bigint").alias("dnf_count")))
    return wet_scores(totals, dnf_rate, eps, by).select(
        *by, "driver", "n_wet", "mean_wet", "mean_dry", "dnf_count", "exp_score", "perf_score", "wet_factor_adjusted")


def wet_pace_preview(wet_pace: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` drivers by code per season with wet laps and the three scores."""
    w = Window.partitionBy(*SEASON).orderBy(F.col("driver").asc())
    return (wet_pace.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .select(*SEASON_DRIVER, "n_wet", "exp_score", "perf_score", "wet_factor_adjusted"))


def driver_pace_lookup(pace: DataFrame, wet: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per season (or other ``by`` group) and driver in either table: pace, rank, wet laps, wet factor."""
    keys = SEASON_DRIVER if by is None else [*by, "driver"]
    return (pace.select(*keys, "clean_air_pace_s", "pace_rank")
            .join(wet.select(*keys, "n_wet", F.col("wet_factor_adjusted").alias("wet_factor")), keys, "full"))


def pace_through_round(history: DataFrame, results: DataFrame, schedule: DataFrame) -> DataFrame:
    """The pace lookup as it stood after every scheduled round, from newest laps (``history``).

    Laps are summed per round first, so that only a driver's few rows per round, not
    laps, are carried on to the season's later rounds.
    """
    by = [*SEASON, "through_round"]
    rounds = schedule.select(*SEASON, F.col("round").alias("through_round")).distinct()

    def so_far(per_round: DataFrame) -> DataFrame:
        return per_round.join(rounds, SEASON).where(F.col("round") <= F.col("through_round"))

    clean = clean_laps(quick_laps(session_laps(history, "R"))).where(F.col("driver").isNotNull())
    laps = (with_season(clean.select("race_id", "driver", "lap_time_ms"), schedule).groupBy(*SEASON_DRIVER, "round")
            .agg(F.sum("lap_time_ms").alias("sum_ms"), F.count("lap_time_ms").alias("laps")))
    pace = mean_pace(so_far(laps).groupBy(*by, "driver").agg(F.sum("sum_ms").alias("sum_ms"),
                                                             F.sum("laps").alias("laps")), by)
    wet = (with_season(race_wet_stats(history, results, deduplicated=True), schedule)
           .groupBy(*SEASON_DRIVER, "round").agg(*[F.sum(c).alias(c) for c in WET_SUMS]))
    return driver_pace_lookup(pace, wet_factors(so_far(wet), by), by)


def newest_history_laps(laps: DataFrame) -> DataFrame:
    """Newest version of every lap with the columns pace, wet and qualifying summaries need.

    Only qualifying summaries read sector times, so those of other sessions are left null.
    Jobs store this once (see :func:`pitlane.plans.history.newest_laps`) and pass
    ``deduplicated=True`` downstream.
    """
    qualifying = F.col("session_type") == "Q"
    sectors = {c: F.when(qualifying, F.col(c)) for c in ("sector1_ms", "sector2_ms", "sector3_ms")}
    return latest_laps(laps.withColumns(sectors), HISTORY_COLUMNS)
