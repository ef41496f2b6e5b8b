"""Streaming jobs run to completion over the delivered lap files (available-now trigger).

Each job keeps its stream checkpoint and output under one run folder; starting it
again on the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import ms_to_s
from pitlane.runtime import run_folder, table_state
from pitlane.sources import lap_store
from pitlane.sources.tables import Tables, table_path
from pitlane.streaming import live
from pitlane.streaming.ingest import lap_stream, start_lap_ingest

FILES_PER_BATCH = 64


def files_per_batch(files: int) -> int:
    """Files that a micro-batch takes from a backlog of ``files``.

    Each micro-batch rewrites the stored partitions that it touches, which can be all of them. So a
    backlog comes in one batch, however large, and no lap is compared and stored again for later ones.
    """
    return max(FILES_PER_BATCH, files)


def delivered_laps(spark: SparkSession, root: str) -> DataFrame:
    """The lap feed as a stream, whether its table is one file or a folder of part files."""
    state = table_state(spark, table_path(root, "laps"))
    # a stream reads a single file only through a pattern
    return lap_stream(spark, f"{root.rstrip('/')}/[l]aps.parquet",
                      max_files_per_trigger=files_per_batch(state[1] if state else 0))


def stream_lap_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest lap deliveries as a stream into the clean lap table and return the table."""
    t = Tables(spark, root)
    out = run_folder(spark, "stream_lap_ingest")
    q = start_lap_ingest(delivered_laps(spark, root), t.results, t.schedule,
                         f"{out}/laps", f"{out}/_checkpoint")
    q.awaitTermination()
    clean = spark.read.schema(lap_store.STORE).parquet(f"{out}/laps").where(F.col("reject_reason").isNull())
    return clean.select("lap_id", "race_id", "session_type", "driver", "driver_number", "lap_number",
                        ms_to_s("lap_time_ms").alias("lap_s"), "is_accurate", "compound", "recorded_at")


def _board(spark: SparkSession, root: str, name: str, keys: list[str], summarize) -> DataFrame:
    return live.run_board(spark, delivered_laps(spark, root), name, keys, summarize)


def live_driver_pace(spark: SparkSession, root: str) -> DataFrame:
    """Per car and session: lap count, timed laps, best and mean lap, last delivery time."""
    b = _board(spark, root, "live_driver_pace", live.DRIVER_PACE_KEYS, live.summarize_cars)
    return b.where(F.col("laps") > 0).select(*live.DRIVER_PACE_KEYS, "laps", "timed_laps", "best_lap_s",
                                             "mean_lap_s", "last_recorded_at")


def live_session_fastest(spark: SparkSession, root: str) -> DataFrame:
    """Per session: fastest lap, its holder, the 107% cutoff and the number of quick laps."""
    b = _board(spark, root, "live_session_fastest", live.SESSION_KEYS, live.summarize_sessions)
    return b.where(F.col("fastest_s").isNotNull())


def live_wet_race_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per race: race laps, wet laps, wet share and the first wet lap number."""
    b = _board(spark, root, "live_wet_race_monitor", live.RACE_KEYS, live.summarize_wet_races)
    return b.where(F.col("laps") > 0)
