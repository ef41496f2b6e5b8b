"""Declared schemas of the feed tables and a reader that applies them.

Reading with an explicit schema avoids a footer-inference pass over every file
and pins the types (timestamps are wall-clock values without a time zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAPS = T.StructType([
    T.StructField("lap_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("lap_time_ms", T.LongType()),
    T.StructField("sector1_ms", T.LongType()),
    T.StructField("sector2_ms", T.LongType()),
    T.StructField("sector3_ms", T.LongType()),
    T.StructField("pit_in_ms", T.LongType()),
    T.StructField("pit_out_ms", T.LongType()),
    T.StructField("is_accurate", T.BooleanType()),
    T.StructField("compound", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

RESULTS = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("driver", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("dnf_flag", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

SCHEDULE = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

ROSTER = T.StructType([
    T.StructField("roster_id", T.LongType()),
    T.StructField("series", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("driver", T.StringType()),
    T.StructField("entry_order", T.IntegerType()),
    T.StructField("team", T.StringType()),
])

TEAM_POINTS = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("points", T.LongType()),
])

FORECAST_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

VENUES = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("venue_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("length_km", T.DoubleType()),
])

VENUE_ZONES = T.StructType([
    T.StructField("venue_id", T.LongType()),
    T.StructField("time_zone", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "laps": LAPS,
    "results": RESULTS,
    "entries": ENTRIES,
    "schedule": SCHEDULE,
    "roster": ROSTER,
    "team_points": TEAM_POINTS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "venues": VENUES,
    "venue_zones": VENUE_ZONES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, skip_unreadable: bool = False) -> DataFrame:
    """Read one feed table with its declared schema.

    ``skip_unreadable`` skips files that cannot be read (a truncated delivery for one
    round) instead of failing the whole job; the round then shows as skipped in the
    round coverage report.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader.parquet(table_path(root, name))


def select_races(schedule: DataFrame, names: list[str] | None = None, rounds: list[int] | None = None,
                 series: str | None = None, season: int | None = None) -> DataFrame:
    """Schedule rows picked by event name or round number (either list may be given), optionally in one series season.

    Facts are restricted to the picked races with :func:`for_races`, a semi-join, so
    the lap scan is never multiplied and Parquet still pushes the other filters down.
    """
    picked = schedule
    if series is not None:
        picked = picked.where(F.col("series") == F.lit(series))
    if season is not None:
        picked = picked.where(F.col("season") == F.lit(season))
    conds = []
    if names:
        conds.append(F.col("event_name").isin(*names))
    if rounds:
        conds.append(F.col("round").isin(*rounds))
    if conds:
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        picked = picked.where(cond)
    return picked


def for_races(facts: DataFrame, races: DataFrame) -> DataFrame:
    """Rows of a fact table (laps, results, entries, payloads) that belong to ``races``."""
    return facts.join(races.select("race_id"), "race_id", "left_semi")


class Tables:
    """Lazy accessor for the feed tables under one folder: ``Tables(spark, root).laps``."""

    def __init__(self, spark: SparkSession, root: str, skip_unreadable: bool = False):
        self.spark = spark
        self.root = root
        self.skip_unreadable = skip_unreadable

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.skip_unreadable)
