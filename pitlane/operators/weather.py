"""Race weather: start times, the latest stored forecast, and the step chosen per race."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import race_day_at, race_start_ts
from pitlane.sources.forecasts import parse_forecasts

DEFAULT_RAIN = 0.0
DEFAULT_TEMP_C = 20.0


def race_start_times(schedule: DataFrame, default_time: str = "06:00") -> DataFrame:
    """Start timestamp per race from season, date text and padded time text."""
    return schedule.select("race_id", "series", "season", "round",
                           race_start_ts("season", "date_text", "time_text", default_time).alias("race_start"))


def race_start_times_local(schedule: DataFrame, venue_zones: DataFrame) -> DataFrame:
    """Start of every race in UTC and on the clock of its venue, with that clock's offset in minutes.

    The calendar's times are UTC. A zone counts if Java knows its name; without one, or without
    a date, the local time is null.
    """
    known = list(schedule.sparkSession._jvm.java.time.ZoneId.getAvailableZoneIds())
    name = F.regexp_replace("time_zone", r"^\s+|\s+$", "")
    zones = venue_zones.select("venue_id", F.when(name.isin(known), name).alias("time_zone"))
    starts = schedule.join(zones, "venue_id", "left").select(
        "race_id", "time_zone", race_start_ts("season", "date_text", "time_text", "06:00").alias("start_utc"))
    return starts.withColumn("start_local", F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("start_utc"))).withColumn(
        "utc_offset_min", F.expr("CAST(CAST(start_local - start_utc AS INTERVAL MINUTE) AS INT)"))


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The reply with the latest ``fetched_at`` per race (ties: highest ``payload_id``)."""
    best = (payloads.groupBy("race_id")
            .agg(F.max(F.struct("fetched_at", "payload_id")).alias("_best"))
            .select("race_id", F.col("_best.payload_id").alias("payload_id")))
    return payloads.join(best, ["race_id", "payload_id"], "left_semi")


def weather_defaults(df: DataFrame, rain: float = DEFAULT_RAIN, temp_c: float = DEFAULT_TEMP_C) -> DataFrame:
    """Missing rain probability becomes ``rain`` and missing temperature ``temp_c``."""
    return df.withColumns({
        "rain_probability": F.coalesce(F.col("rain_probability"), F.lit(rain)),
        "temperature_c": F.coalesce(F.col("temperature_c"), F.lit(temp_c)),
    })


def nearest_forecast(starts: DataFrame, steps: DataFrame, tolerance_s: float | None = None) -> DataFrame:
    """Per race, the step nearest ``race_start`` in either direction (ties: smaller ``pos``).

    An equi-join on ``race_id`` then a grouped ``min_by``: no cross join, and each race
    only meets its own reply's steps. ``tolerance_s`` optionally drops steps further away.
    """
    gap = F.abs(F.timestamp_diff("MICROSECOND", F.col("race_start"), F.col("forecast_ts"))) / 1e6
    cand = (starts.select("race_id", "race_start").where(F.col("race_start").isNotNull())
            .join(steps.where(F.col("forecast_ts").isNotNull())
                  .select("race_id", "pos", "forecast_ts", "pop", "temp_c"), "race_id", "inner")
            .withColumn("gap_s", gap))
    if tolerance_s is not None:
        cand = cand.where(F.col("gap_s") <= tolerance_s)
    best = (cand.groupBy("race_id")
            .agg(F.min_by(F.struct("forecast_ts", "gap_s", "pop", "temp_c"),
                          F.struct("gap_s", "pos")).alias("_s")))
    out = (starts.select("race_id", "race_start").join(best, "race_id", "left")
           .select("race_id", "race_start", F.col("_s.forecast_ts").alias("forecast_ts"),
                   F.col("_s.gap_s").alias("gap_s"), F.col("_s.pop").alias("rain_probability"),
                   F.col("_s.temp_c").alias("temperature_c")))
    return weather_defaults(out)


def race_weather_nearest(schedule: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rain probability and temperature per race from the step nearest its start."""
    steps = parse_forecasts(latest_payloads(payloads))
    return nearest_forecast(race_start_times(schedule), steps)


def race_weather_exact(schedule: DataFrame, payloads: DataFrame, time_of_day: str = "06:00") -> DataFrame:
    """Rain probability and temperature per race from the step exactly at ``time_of_day`` on race day."""
    targets = schedule.select("race_id", race_day_at("season", "date_text", time_of_day).alias("target_ts"))
    steps = parse_forecasts(latest_payloads(payloads))
    on_target = steps.join(targets.where(F.col("target_ts").isNotNull()),
                           (steps.race_id == targets.race_id) & (steps.forecast_ts == targets.target_ts),
                           "left_semi")
    hits = on_target.groupBy("race_id").agg(F.min_by(F.struct("pop", "temp_c"), F.col("pos")).alias("_s"))
    out = (targets.join(hits, "race_id", "left")
           .select("race_id", "target_ts", F.col("_s").isNotNull().alias("matched"),
                   F.col("_s.pop").alias("rain_probability"), F.col("_s.temp_c").alias("temperature_c")))
    return weather_defaults(out)
