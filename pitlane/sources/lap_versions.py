"""A lap table kept current by merging late and re-sent deliveries.

Rows live in Parquet partitioned by a hash bucket of ``lap_id``, so a merge reads
and rewrites only the buckets its batch touches. Each stored lap keeps its newest
version and, per merged batch, how many deliveries that batch carried; replaying a
batch replaces its own count instead of adding to it, so a rerun leaves the table
unchanged and ``deliveries`` always equals the number of delivered rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.runtime import materialize

BUCKETS = 64
WRITERS = 8  # tasks that a bucket may be spread over
VALUE_COLUMNS = ["race_id", "driver_number", "lap_number", "lap_time_ms"]

STORE = T.StructType([
    T.StructField("lap_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_number", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("lap_time_ms", T.LongType()),
    T.StructField("batches", T.ArrayType(T.StructType([
        T.StructField("batch", T.StringType()), T.StructField("n", T.LongType())]))),
    T.StructField("bucket", T.IntegerType()),
])


def _bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64("lap_id"), F.lit(buckets)).cast("int")


def _merged(batch: DataFrame, current: DataFrame | None, batch_id: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per lap: newest version (ties are identical copies) and per-batch counts.

    A single shuffle brings deliveries and stored laps together and also places them for
    writing. Each bucket is spread over several tasks, so none has to hold a whole one.
    """
    version = F.struct("recorded_at", *VALUE_COLUMNS).alias("v")
    rows = batch.where(F.col("lap_id").isNotNull()).select(
        "lap_id", _bucket(buckets).alias("bucket"), version, F.lit(None).cast(STORE["batches"].dataType).alias("batches"))
    if current is not None:
        rows = rows.unionByName(current.select("lap_id", "bucket", version, "batches"))
    part = F.pmod(F.hash("lap_id"), F.lit(WRITERS))
    laps = (rows.withColumn("_part", part).repartition("bucket", "_part").groupBy("bucket", "_part", "lap_id")
            .agg(F.max("v").alias("v"), F.count_if(F.col("batches").isNull()).alias("_n"),
                 F.first("batches", ignorenulls=True).alias("_stored")))
    stored = F.coalesce("_stored", F.array().cast(STORE["batches"].dataType))
    # a batch that carries the lap replaces the count that an earlier run of it left
    others = F.filter(stored, lambda b: b["batch"] != F.lit(batch_id))
    own = F.array(F.struct(F.lit(batch_id).alias("batch"), F.col("_n").alias("n")))
    return laps.select("lap_id", "v.*", F.when(F.col("_n") > 0, F.sort_array(F.concat(others, own))).otherwise(stored)
                       .alias("batches"), "bucket")


def merge_deliveries(batch: DataFrame, path: str, batch_id: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of raw lap rows into the table at ``path`` under the name ``batch_id``."""
    spark = batch.sparkSession
    try:
        existing = spark.read.schema(STORE).parquet(path)
        existing.limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        existing = None
    if existing is None:
        merged = _merged(batch, None, batch_id, buckets)
    else:
        touched = batch.select(_bucket(buckets).alias("bucket")).distinct()
        current = existing.join(touched, "bucket", "left_semi")
        # cut lineage to the files about to be replaced before overwriting them
        merged = materialize(_merged(batch, current, batch_id, buckets), "merged-laps")
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_lap_versions(spark: SparkSession, path: str) -> DataFrame:
    """The merged table: newest version per lap and the total number of deliveries."""
    t = spark.read.schema(STORE).parquet(path)
    return t.select("lap_id", "race_id", "driver_number", "lap_number", "lap_time_ms", "recorded_at",
                    F.aggregate("batches", F.lit(0).cast("bigint"), lambda acc, b: acc + b["n"]).alias("deliveries"))
