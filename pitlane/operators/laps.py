"""Lap-feed cleaning: latest version per lap, quick laps, clean-air laps, wet flags.

Design for scale: the feed is deduplicated with one shuffle on ``lap_id`` (a
high-cardinality key, so no hot partition even when one race or driver holds a
large share of rows). Rows are sorted after the shuffle alone, in its evenly sized
partitions, and not in those of the files, which can be too large for memory. Per-race fastest laps are a partial
aggregate of one row per race that is joined back; with adaptive execution
that join is broadcast when the measured race table is small and falls back to
a skew-split sort-merge join otherwise. No window spans a whole race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import is_quick, is_wet_lap, ms_to_s, wet_reason


def latest_laps(laps: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``lap_id``: the delivery with the latest ``recorded_at``.

    Deliveries tied on ``(lap_id, recorded_at)`` are identical copies, so any of
    them is the answer. ``columns`` limits the carried columns (``lap_id`` and
    ``recorded_at`` are always kept) so the shuffle moves only what is needed.
    """
    if columns is not None:
        keep = ["lap_id", "recorded_at"] + [c for c in columns if c not in ("lap_id", "recorded_at")]
        laps = laps.select(*keep)
    newest_first = Window.partitionBy("lap_id").orderBy(F.col("recorded_at").desc())
    # without this step Spark would also sort before its shuffle, to drop older versions early
    return (laps.repartition("lap_id").withColumn("_version", F.row_number().over(newest_first))
            .where(F.col("_version") == 1)
            .drop("_version"))


def session_laps(latest: DataFrame, session_type: str = "R") -> DataFrame:
    """Laps of one session type (``R`` race or ``Q`` qualifying)."""
    return latest.where(F.col("session_type") == F.lit(session_type))


def race_fastest(session: DataFrame) -> DataFrame:
    """Fastest non-null lap time per race: one row per race with any timed lap."""
    return (session.where(F.col("lap_time_ms").isNotNull())
            .groupBy("race_id").agg(F.min("lap_time_ms").alias("fastest_ms")))


def quick_laps(session: DataFrame) -> DataFrame:
    """Laps strictly under 107% of their race's fastest lap (any driver, pit or accuracy state).

    Adds ``fastest_ms``. The comparison is exact integer arithmetic, so 107.000 s
    against a 100.000 s fastest lap is not quick.
    """
    fastest = race_fastest(session)
    return (session.join(fastest, "race_id", "inner")
            .where(is_quick("lap_time_ms", "fastest_ms")))


def clean_laps(quick: DataFrame) -> DataFrame:
    """Quick laps with no pit entry, no pit exit and accurate timing."""
    return quick.where(F.col("pit_in_ms").isNull() & F.col("pit_out_ms").isNull()
                       & F.col("is_accurate"))


def quick_clean_race_laps(laps: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Race laps that count toward clean-air pace, with lap and fastest-lap seconds.

    Null drivers are kept here; pace tables drop them. ``deduplicated=True`` means that
    ``laps`` already holds one newest row per lap.
    """
    latest = laps if deduplicated else latest_laps(
        laps, ["race_id", "session_type", "driver", "driver_number", "lap_number", "lap_time_ms", "pit_in_ms",
               "pit_out_ms", "is_accurate"])
    quick = quick_laps(session_laps(latest, "R"))
    return (clean_laps(quick)
            .select("lap_id", "race_id", "driver", "driver_number", "lap_number",
                    ms_to_s("lap_time_ms").alias("lap_s"), ms_to_s("fastest_ms").alias("fastest_s")))


def flag_wet_laps(quick: DataFrame, slow_s: float | None = 110.0) -> DataFrame:
    """Add ``is_wet`` (never null) and ``reason`` (compound, slow or dry) to laps."""
    return quick.withColumns({
        "is_wet": is_wet_lap("compound", "lap_time_ms", slow_s),
        "reason": wet_reason("compound", "lap_time_ms", slow_s),
    })


def wet_lap_flags(laps: DataFrame, slow_s: float | None = 110.0, deduplicated: bool = False) -> DataFrame:
    """Every quick race lap marked wet or dry, with the reason."""
    latest = laps if deduplicated else latest_laps(
        laps, ["race_id", "session_type", "lap_time_ms", "driver_number", "compound"])
    return (flag_wet_laps(quick_laps(session_laps(latest, "R")), slow_s)
            .select("lap_id", "race_id", "driver_number", "compound",
                    ms_to_s("lap_time_ms").alias("lap_s"), "is_wet", "reason"))
