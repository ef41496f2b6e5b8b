"""Continuous lap ingest: each micro-batch is upserted into the clean lap table.

Progress lives in the stream checkpoint; the upsert is idempotent (newest version
per lap wins, touched partitions are rewritten whole), so a micro-batch replayed
after a restart leaves the same table, and nothing is lost or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitlane.runtime import run_folder
from pitlane.sources import lap_store
from pitlane.sources.tables import LAPS


def lap_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lap deliveries as a stream of Parquet files arriving in ``folder``, with the declared schema.

    ``file_pattern`` restricts the stream to matching file names (for a folder that
    holds other tables too); ``max_files_per_trigger`` bounds each micro-batch.
    """
    r = spark.readStream.schema(LAPS)
    if file_pattern:
        r = r.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def start_lap_ingest(stream: DataFrame, results: DataFrame, schedule: DataFrame, store: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start upserting lap deliveries into the store at ``store``; returns the running query."""
    stage = run_folder(stream.sparkSession, "lap-merges")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            lap_store.merge_laps(batch, results, schedule, store, stage)

    w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "30 seconds")
    return w.start()
