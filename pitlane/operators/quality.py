"""Data-quality reports over the feeds: lap-feed counts, round coverage, dimension keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import key_text


def lap_quality_report(laps: DataFrame, late_after_hours: float = 6.0) -> DataFrame:
    """Per (race_id, session_type): deliveries, repeats, corrections, missing values, late rows.

    Rows equal in ``lap_id`` and ``recorded_at`` are copies of one version. One sort by lap, which
    can use the disk, tells the first row of each lap and version, so no task keeps a table of laps
    in memory. Late rows are counted in a second, narrow scan.
    """
    session = ["race_id", "session_type"]
    flags = {
        "null_lap_time": F.col("lap_time_ms").isNull(),
        "null_sector": F.col("sector1_ms").isNull() | F.col("sector2_ms").isNull() | F.col("sector3_ms").isNull(),
        "null_driver": F.col("driver").isNull(),
        "inaccurate": ~F.col("is_accurate"),
        "null_compound": F.col("compound").isNull(),
    }
    by_age = Window.partitionBy("lap_id", *session).orderBy("recorded_at")
    rows = (laps.select("lap_id", *session, "recorded_at", *[f.alias(name) for name, f in flags.items()]).repartition("lap_id")
            .withColumns({"_row": F.row_number().over(by_age), "_rank": F.rank().over(by_age), "_version": F.dense_rank().over(by_age)})
            .withColumn("_newest", F.max("recorded_at").over(Window.partitionBy("lap_id"))))
    first = F.col("_row") == F.col("_rank")  # of the copies of a version
    newest = first & (F.col("recorded_at") == F.col("_newest"))
    counts = rows.groupBy(*session).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_row") == 1).alias("laps"), F.count_if(~first).alias("exact_repeats"),
        F.count_if(first & (F.col("_version") == 2)).alias("corrected_laps"),
        *[F.count_if(newest & F.col(name)).alias(name) for name in flags])
    first_seen = laps.groupBy(*session).agg(F.min("recorded_at").alias("_first"))
    limit = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(late_after_hours * 3600.0))
    late = (laps.select(*session, "recorded_at").join(first_seen, session).groupBy(*session)
            .agg(F.count_if(F.col("recorded_at") > F.col("_first") + limit).alias("late_rows")))
    return counts.join(late, session)


def round_coverage(schedule: DataFrame, laps: DataFrame) -> DataFrame:
    """Per scheduled race: distinct race and qualifying laps, and processed/skipped status."""
    counts = (laps.select("race_id", "session_type", "lap_id").distinct()
              .groupBy("race_id")
              .agg(F.count_if(F.col("session_type") == "R").alias("race_laps"),
                   F.count_if(F.col("session_type") == "Q").alias("quali_laps")))
    return (schedule.select("race_id", "series", "season", "round").join(counts, "race_id", "left")
            .select("race_id", "series", "season", "round",
                    F.coalesce(F.col("race_laps"), F.lit(0)).alias("race_laps"),
                    F.coalesce(F.col("quali_laps"), F.lit(0)).alias("quali_laps"))
            .withColumn("status", F.when(F.col("race_laps") > 0, F.lit("processed")).otherwise(F.lit("skipped"))))


def duplicate_keys(df: DataFrame, table_name: str, key_name: str, keys: list[str]) -> DataFrame:
    """Key values (as text joined by '|', nulls included) that occur in more than one row."""
    return (df.select(key_text(*keys).alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"),
                    "key_value", "rows"))


def dimension_key_check(schedule: DataFrame, roster: DataFrame, team_points: DataFrame,
                        venues: DataFrame) -> DataFrame:
    """Every repeated dimension key; an empty result means lookups cannot multiply rows."""
    checks = [
        duplicate_keys(schedule, "schedule", "race_id", ["race_id"]),
        duplicate_keys(schedule, "schedule", "series|season|round", ["series", "season", "round"]),
        duplicate_keys(roster, "roster", "series|season|driver", ["series", "season", "driver"]),
        duplicate_keys(team_points, "team_points", "series|season|team", ["series", "season", "team"]),
        duplicate_keys(venues, "venues", "venue_id", ["venue_id"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def assert_unique_keys(report: DataFrame) -> DataFrame:
    """Fail the job with a message if the key report has any row; otherwise return it.

    The check is a filter (``raise_error``), so no key list is collected and no action skips it.
    """
    msg = F.concat(F.lit("duplicate dimension key: "), F.col("table_name"), F.lit(" "),
                   F.col("key_name"), F.lit("="), F.col("key_value"))
    return report.where(F.when(F.col("rows") > 1, F.raise_error(msg).cast("boolean")).otherwise(True))
