"""Predicted orders that follow qualifying entries as they arrive.

A new entry can change every row of its race (a new slowest time moves the penalty of those who
retired), so each micro-batch predicts the races that it touches again, from all their entries so
far. Entries and orders are written to a folder of their own for each micro-batch. One that is
replayed after a stop replaces just that folder, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.sources.tables import ENTRIES

ORDER = ("entry_id long, race_id long, driver string, is_dnf boolean, predicted_s double, position int, batch long")


def entry_stream(spark: SparkSession, root: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Typed qualifying entries as a stream, whether their table is one file or a folder of part files."""
    # a stream reads a single file only through a pattern
    return (spark.readStream.schema(ENTRIES).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{root.rstrip('/')}/[e]ntries.parquet"))


def start_orders(stream: DataFrame, races: DataFrame, predicted: Callable[[DataFrame], DataFrame], folder: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the orders of ``races`` in ``folder``; entries of other races are passed over.

    ``predicted`` turns all entries of some races into their orders. Without a ``processing_time``
    the query ends once everything delivered has been read.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = f"{folder}/entries/batch={batch_id}"
        batch.join(races, "race_id", "left_semi").write.mode("overwrite").partitionBy("race_id").parquet(arrived)
        touched = spark.read.schema(ENTRIES).parquet(arrived).select("race_id").distinct()
        if touched.isEmpty():
            return
        # both tables have a folder for each race, so only those of the touched races are read
        entries = spark.read.schema(ENTRIES).parquet(f"{folder}/entries").join(touched, "race_id", "left_semi")
        predicted(entries).write.mode("overwrite").parquet(f"{folder}/orders/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{folder}/_checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The newest order of every race; empty before the first entry."""
    try:
        found = spark.read.schema(ORDER).parquet(f"{folder}/orders")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], ORDER)
    newest = found.groupBy("race_id").agg(F.max("batch").alias("batch"))
    return found.join(newest, ["race_id", "batch"], "left_semi").drop("batch")
