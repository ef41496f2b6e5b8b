"""Qualifying history and typed entries: sector summaries, parsed times, DNF penalties, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.functions.columns import NUMERIC_TIME_PATTERN, strip_ws
from pitlane.operators.laps import latest_laps, session_laps


def sector_summary(laps: DataFrame, session_type: str = "Q", deduplicated: bool = False) -> DataFrame:
    """Per (race_id, driver): mean sector and lap seconds over complete laps of one session.

    A complete lap has a driver, a lap time and all three sector times. No quick-lap,
    pit or accuracy filter applies. ``mean_lap_s`` is the training label.
    """
    cols = ["race_id", "session_type", "driver", "lap_time_ms", "sector1_ms", "sector2_ms", "sector3_ms"]
    latest = session_laps(laps.select("lap_id", *cols) if deduplicated else latest_laps(laps, cols), session_type)
    complete = latest.dropna(subset=["driver", "lap_time_ms", "sector1_ms", "sector2_ms", "sector3_ms"])
    agg = complete.groupBy("race_id", "driver").agg(
        F.sum("sector1_ms").alias("_s1"), F.sum("sector2_ms").alias("_s2"),
        F.sum("sector3_ms").alias("_s3"), F.sum("lap_time_ms").alias("_lap"),
        F.count(F.lit(1)).alias("laps"))
    n = F.col("laps") * 1000.0
    s1, s2, s3 = F.col("_s1") / n, F.col("_s2") / n, F.col("_s3") / n
    return agg.select("race_id", "driver", s1.alias("sector1_s"), s2.alias("sector2_s"),
                      s3.alias("sector3_s"), (s1 + s2 + s3).alias("total_sector_s"),
                      (F.col("_lap") / n).alias("mean_lap_s"), "laps")


def parse_entries(entries: DataFrame) -> DataFrame:
    """Typed qualifying entries to seconds, a DNF mark or an invalid mark.

    DNF: ``dnf_flag`` exactly ``DNF``, or the stripped time text equal to ``dnf`` in any
    case (a valid row with null time). Otherwise the stripped text must be digits with
    an optional decimal part; anything else is invalid with a null time.
    """
    text = strip_ws("time_text")
    is_dnf = F.coalesce(F.col("dnf_flag") == F.lit("DNF"), F.lit(False)) | \
        F.coalesce(F.upper(text) == F.lit("DNF"), F.lit(False))
    numeric = F.coalesce(text.rlike(NUMERIC_TIME_PATTERN), F.lit(False))
    return entries.select(
        "entry_id", "race_id", "driver",
        F.when(~is_dnf & numeric, text.try_cast("double")).alias("qualifying_s"),
        is_dnf.alias("is_dnf"),
        (is_dnf | numeric).alias("is_valid"))


def dnf_penalty(parsed: DataFrame, penalty_s: float = 5.0) -> DataFrame:
    """Valid entries with DNFs given the race's slowest valid time plus ``penalty_s``.

    The per-race maximum is a grouped aggregate joined back (not a window), so a race
    with very many entries never has to sit in one task. A race with no timed entry
    leaves its DNFs with a null time.
    """
    valid = parsed.where(F.col("is_valid"))
    slowest = valid.groupBy("race_id").agg(F.max("qualifying_s").alias("_slowest"))
    return (valid.join(slowest, "race_id", "left")
            .select("entry_id", "race_id", "driver",
                    F.when(F.col("is_dnf"), F.col("_slowest") + penalty_s)
                    .otherwise(F.col("qualifying_s")).alias("qualifying_s"),
                    "is_dnf"))


def history_races(schedule: DataFrame, season_offset: int = 1) -> DataFrame:
    """Map each race to the same series and round ``season_offset`` seasons earlier."""
    cur = schedule.select("race_id", "series", "season", "round")
    past = schedule.select(F.col("race_id").alias("history_race_id"), "series",
                           (F.col("season") + season_offset).alias("season"), "round")
    return cur.join(past, ["series", "season", "round"], "left").select("race_id", "history_race_id")


def training_labels(parsed: DataFrame, schedule: DataFrame, summary: DataFrame,
                    season_offset: int = 1) -> DataFrame:
    """Label per valid entrant: their mean complete qualifying lap at the history race."""
    hist = history_races(schedule, season_offset)
    labels = summary.select(F.col("race_id").alias("history_race_id"), "driver",
                            F.col("mean_lap_s").alias("label_s"))
    return (parsed.where(F.col("is_valid")).select("entry_id", "race_id", "driver")
            .join(hist, "race_id", "left")
            .join(labels, ["history_race_id", "driver"], "left")
            .select("entry_id", "race_id", "driver", "history_race_id", "label_s"))


def entrant_rows(penalized: DataFrame, summary: DataFrame) -> DataFrame:
    """Valid entries with a qualifying time ``q`` and their label ``y``.

    ``y`` is the entrant's mean complete qualifying lap of the same race (null if none).
    """
    y = summary.select("race_id", "driver", F.col("mean_lap_s").alias("y"))
    return (penalized.where(F.col("qualifying_s").isNotNull())
            .withColumnRenamed("qualifying_s", "q")
            .join(y, ["race_id", "driver"], "left"))
