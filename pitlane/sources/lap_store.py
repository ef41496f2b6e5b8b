"""The clean lap table: one row per lap in its newest delivered version.

The store is Parquet partitioned by season, a hash bucket of series and round, and
session. So its folders stay few however many races the archive holds, and one session
is found in one folder, where its laps lie together. A merge takes a batch of raw
deliveries, reads only the stored partitions of the rounds that the batch touches,
keeps the newest version per ``lap_id`` and overwrites just those partitions
(dynamic partition overwrite). Merging is idempotent, so a batch replayed after a
failure or restart leaves the same table. Rejected laps (no driver after filling
from results, or a race missing from the schedule) are stored with a reason and
served by :func:`read_quarantine`; the newest version decides, so a later clean
version of a rejected lap replaces it.

A merge reads every session partition of the rounds its batch touches, so a
correction that moves a lap to the other session of its race removes the old
version: the partition it left is rewritten, keeping a ``superseded`` marker row if
nothing else remains there. Readers skip marker rows. A correction that moves a lap
to another race is traced back only where both races share their season and bucket
(anything else would need a lookup over the whole table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.functions.columns import ms_to_s
from pitlane.operators.laps import latest_laps
from pitlane.runtime import materialize
from pitlane.sources.tables import LAPS

BUCKETS = 16  # for each season and session
PARTITIONS = ["season", "bucket", "session_type"]
ROUNDS = ["season", "bucket"]
SUPERSEDED = "superseded"

STORE = T.StructType([
    T.StructField("lap_id", T.LongType()),
    T.StructField("race_id", T.LongType()),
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
    T.StructField("reject_reason", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("bucket", T.IntegerType()),
    T.StructField("session_type", T.StringType()),
])

RAW_COLUMNS = [f.name for f in LAPS.fields]


def _bucket(series: Column, round: Column) -> Column:
    return F.pmod(F.xxhash64(series, round.cast("int")), F.lit(BUCKETS)).cast("int")


def _prepare(batch: DataFrame, results: DataFrame, schedule: DataFrame) -> DataFrame:
    """Newest version per lap of a raw batch, driver filled from results, placed in the schedule."""
    latest = latest_laps(batch.select(*RAW_COLUMNS))
    known = results.select("race_id", "driver_number", F.col("driver").alias("_result_driver"))
    races = schedule.select("race_id", "series", "season", "round", F.lit(True).alias("_scheduled"))
    placed = (latest.join(known, ["race_id", "driver_number"], "left")
              .join(races, "race_id", "left")
              .withColumn("driver", F.coalesce(F.col("driver"), F.col("_result_driver"))))
    reason = (F.when(F.col("_scheduled").isNull(), F.lit("race_not_in_schedule"))
              .when(F.col("driver").isNull(), F.lit("no_driver")))
    return placed.withColumns({"reject_reason": reason, "bucket": _bucket(F.col("series"), F.col("round"))}).select(*[f.name for f in STORE.fields])


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORE).parquet(path)
    except Exception as err:  # the first merge finds no table yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _merged(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Newest version per lap of new and stored rows, and a marker in each partition that a stored lap has left."""
    newest_first = Window.partitionBy("lap_id").orderBy(F.col("recorded_at").desc())
    place = F.struct(*PARTITIONS)
    rows = (incoming.withColumn("_stored", F.lit(False)).unionByName(current.withColumn("_stored", F.lit(True)))
            .withColumns({"_version": F.row_number().over(newest_first), "_place": F.first(place).over(newest_first)}))
    newest = F.col("_version") == 1
    return (rows.where(newest | (F.col("_stored") & ~place.eqNullSafe(F.col("_place"))))
            .withColumn("reject_reason", F.when(newest, F.col("reject_reason")).otherwise(F.lit(SUPERSEDED)))
            .select(*[f.name for f in STORE.fields]))


def merge_laps(batch: DataFrame, results: DataFrame, schedule: DataFrame, path: str, stage: str | None = None) -> None:
    """Merge raw lap deliveries into the store at ``path``, rewriting only touched partitions.

    Merged rows are staged before they replace stored ones: at ``stage``, which each merge
    overwrites, or without it in a new folder.
    """
    spark = batch.sparkSession
    incoming = _prepare(batch, results, schedule)
    existing = _stored(spark, path)
    if existing is not None:
        incoming = materialize(incoming, "new-laps", stage and f"{stage}/new")
        touched = incoming.select(*ROUNDS).distinct()
        # null-safe semi-join so the partition of unscheduled races is found too
        cond = [existing[c].eqNullSafe(touched[c]) for c in ROUNDS]
        current = (existing.join(F.broadcast(touched), cond, "left_semi")
                   .where(~F.col("reject_reason").eqNullSafe(F.lit(SUPERSEDED))))
        # cut lineage to the files about to be replaced before overwriting them
        incoming = materialize(_merged(incoming, current), "merged-laps", stage and f"{stage}/merged")
    # rebalance rather than repartition: rows of one partition value meet in few tasks, but
    # adaptive execution splits one that holds a large share of the batch over several
    # writers (one file each) instead of one task writing all of it
    (incoming.hint("rebalance", *PARTITIONS).sortWithinPartitions(*PARTITIONS, "series", "round")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def read_clean_laps(spark: SparkSession, path: str) -> DataFrame:
    """Clean lap table: one row per lap, seconds instead of milliseconds."""
    return _clean(spark.read.schema(STORE).parquet(path))


def _clean(stored: DataFrame) -> DataFrame:
    s = stored.where(F.col("reject_reason").isNull())
    return s.select("lap_id", "race_id", "series", "season", "round", "session_type", "driver",
                    "driver_number", "lap_number", ms_to_s("lap_time_ms").alias("lap_s"),
                    ms_to_s("sector1_ms").alias("sector1_s"), ms_to_s("sector2_ms").alias("sector2_s"),
                    ms_to_s("sector3_ms").alias("sector3_s"), ms_to_s("pit_in_ms").alias("pit_in_s"),
                    ms_to_s("pit_out_ms").alias("pit_out_s"), "is_accurate", "compound", "recorded_at")


def read_session(spark: SparkSession, path: str, series: str, season: int, round: int, session_type: str) -> DataFrame:
    """Clean laps of one session. All four values place a lap, so only one folder of the store is read."""
    rows = spark.read.schema(STORE).parquet(path).where(F.col("bucket") == _bucket(F.lit(series), F.lit(round)))
    return _clean(rows).where(
        (F.col("series") == F.lit(series)) & (F.col("season") == F.lit(season)) & (F.col("round") == F.lit(round))
        & (F.col("session_type") == F.lit(session_type)))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected laps with their reason."""
    return (spark.read.schema(STORE).parquet(path)
            .where(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != F.lit(SUPERSEDED))))
