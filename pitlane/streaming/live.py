"""Live timing boards over the lap stream.

A board is kept current in three steps per micro-batch:

1. Checkpointed state, keyed by ``lap_id``: a streaming aggregation keeps the newest
   version of every lap (``max`` of a struct led by ``recorded_at``), so a correction
   or a late delivery replaces the old version instead of being counted twice, and
   late rows are never dropped. The state is spread over the high-cardinality lap key
   and runs JVM-side; no group of laps has to fit in one task.
2. The laps that changed in the batch are merged into a newest-lap table partitioned
   by a hash bucket of ``race_id``, so its folders stay few however many races there
   are; only the buckets the batch touches are read and rewritten.
3. The board rows of the touched races are recomputed from that table with built-in
   grouped aggregates (partial aggregation before the shuffle, so a race or session
   that holds a large share of all laps is summed by many tasks) and appended to an
   update log tagged with the batch id.

The board is the newest update per group. A micro-batch replayed after a restart
rewrites the same partitions and appends the same rows under the same batch id,
so the board does not change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitlane.functions.columns import QUICK_RATIO_DEN, QUICK_RATIO_NUM, is_wet_lap
from pitlane.runtime import materialize, run_folder, state_on_disk

# lap fields carried with the newest version of each lap
LAP_FIELDS = ["race_id", "session_type", "driver_number", "lap_number", "lap_time_ms", "compound"]
PARTITION = "bucket"
BUCKETS = 64


def newest_lap_updates(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per ``lap_id``, its newest version (checkpointed state).

    In update mode each micro-batch emits the laps that received deliveries in it.
    Versions tied on ``recorded_at`` are identical copies, so the struct maximum is
    the newest version.
    """
    newest = F.max(F.struct("recorded_at", *LAP_FIELDS)).alias("v")
    return stream.groupBy("lap_id").agg(newest).select("lap_id", "v.*")


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the first batch finds no table yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def _store_newest(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", PARTITION).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path))


def merge_newest(batch: DataFrame, path: str, stage: str) -> DataFrame:
    """Merge a batch's changed laps, one row each, into the newest-lap table at ``path``.

    The first merge has nothing to compare, so its laps go straight into the table. ``batch`` is
    evaluated once. Returns every stored and changed version of the touched races' laps with
    ``_newest`` marking the one version that counts per lap; older versions stay in
    the result so a group that lost all its laps to corrections still gets an update.
    """
    spark = batch.sparkSession
    cols = ["lap_id", "recorded_at", *LAP_FIELDS, PARTITION]
    rows = batch.withColumn(PARTITION, F.pmod(F.xxhash64("race_id"), F.lit(BUCKETS)).cast("int")).select(*cols)
    # the stored table is read with the batch's types, partition column included
    existing = _read_or_none(spark, path, rows.schema)
    if existing is None:
        _store_newest(rows, path)
        return spark.read.schema(rows.schema).parquet(path).select(*cols[:-1], F.lit(True).alias("_newest"))
    rows = changed = materialize(rows, path=f"{stage}/changed")
    touched = rows.select(PARTITION).distinct()
    rows = rows.unionByName(existing.join(touched, PARTITION, "left_semi").select(*cols))
    newest_first = Window.partitionBy("lap_id").orderBy(F.col("recorded_at").desc())
    # stored before the overwrite, which replaces the files this plan reads
    versions = materialize(rows.withColumn("_newest", F.row_number().over(newest_first) == 1), path=f"{stage}/versions")
    _store_newest(versions.where("_newest").drop("_newest"), path)
    # races with a new version, or with one that no longer counts
    races = changed.select("race_id").union(versions.where("NOT _newest").select("race_id")).distinct()
    return versions.drop(PARTITION).join(races, "race_id", "left_semi")


def board_stream(stream: DataFrame, folder: str, summarize: Callable[[DataFrame], DataFrame],
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a board: state and progress in ``folder/_checkpoint``, updates in ``folder/updates``.

    The newest-lap table lives in ``folder/laps``; each micro-batch after the first replaces
    two stage tables under ``folder/_stage``.

    ``summarize`` turns the touched races' lap versions (with ``_newest``) into board rows.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        versions = merge_newest(batch, f"{folder}/laps", f"{folder}/_stage")
        if versions.isEmpty():
            return
        (summarize(versions).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("append").parquet(f"{folder}/updates"))

    w = (newest_lap_updates(stream).writeStream.outputMode("update").foreachBatch(refresh)
         .option("checkpointLocation", f"{folder}/_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "5 seconds")
    with state_on_disk(stream.sparkSession):
        return w.start()


def latest_board(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest emitted summary per group."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
            .select(*keys, "_v.*"))


def run_board(spark: SparkSession, stream: DataFrame, name: str, keys: list[str],
              summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a board over everything delivered so far and return its newest rows."""
    folder = run_folder(spark, name)
    board_stream(stream, folder, summarize).awaitTermination()
    return latest_board(spark.read.parquet(f"{folder}/updates"), keys)


# --- per-car timing board -------------------------------------------------------

DRIVER_PACE_KEYS = ["race_id", "session_type", "driver_number"]


def _counted(col: str) -> Column:
    return F.when(F.col("_newest"), F.col(col))


def summarize_cars(versions: DataFrame) -> DataFrame:
    """Per car and session: laps, timed laps, best and mean lap, newest delivery time."""
    return versions.groupBy(*DRIVER_PACE_KEYS).agg(
        F.count_if("_newest").alias("laps"),
        F.count(_counted("lap_time_ms")).alias("timed_laps"),
        (F.min(_counted("lap_time_ms")) / 1000.0).alias("best_lap_s"),
        (F.avg(_counted("lap_time_ms")) / 1000.0).alias("mean_lap_s"),
        F.max(_counted("recorded_at")).alias("last_recorded_at"))


# --- per-session fastest lap ------------------------------------------------------

SESSION_KEYS = ["race_id", "session_type"]


def summarize_sessions(versions: DataFrame) -> DataFrame:
    """Per session: fastest lap, its holder (smaller lap id on ties), 107% cutoff and quick laps.

    A session without a timed lap gets a row with null fastest lap.
    """
    counted = F.col("_newest") & F.col("lap_time_ms").isNotNull()
    best = versions.groupBy(*SESSION_KEYS).agg(
        F.min(F.when(counted, F.struct("lap_time_ms", "lap_id", "driver_number"))).alias("b"))
    fastest = best.select(*SESSION_KEYS, F.col("b.lap_time_ms").alias("fastest_ms"),
                          F.col("b.driver_number").alias("holder"))
    is_quick = counted & (F.col("lap_time_ms") * QUICK_RATIO_DEN < F.col("fastest_ms") * QUICK_RATIO_NUM)
    quick = (versions.join(fastest.select(*SESSION_KEYS, "fastest_ms"), SESSION_KEYS)
             .groupBy(*SESSION_KEYS).agg(F.count_if(F.coalesce(is_quick, F.lit(False))).alias("quick_laps")))
    fastest_s = F.col("fastest_ms") / 1000.0
    return fastest.join(quick, SESSION_KEYS).select(
        *SESSION_KEYS, fastest_s.alias("fastest_s"), "holder",
        (F.lit(QUICK_RATIO_NUM / QUICK_RATIO_DEN) * fastest_s).alias("cutoff_s"), "quick_laps")


# --- per-race wet monitor ---------------------------------------------------------

RACE_KEYS = ["race_id"]


def summarize_wet_races(versions: DataFrame, slow_s: float = 110.0) -> DataFrame:
    """Per race: race-session laps, wet laps, wet share and the first wet lap number."""
    race = F.col("_newest") & (F.col("session_type") == F.lit("R"))
    wet = race & is_wet_lap("compound", "lap_time_ms", slow_s)
    return versions.groupBy(*RACE_KEYS).agg(
        F.count_if(race).alias("laps"),
        F.count_if(wet).alias("wet_laps"),
        F.try_divide(F.count_if(wet), F.count_if(race)).cast("double").alias("wet_share"),
        F.min(F.when(wet, F.col("lap_number"))).alias("first_wet_lap"))
