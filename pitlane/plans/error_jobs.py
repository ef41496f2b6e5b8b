"""Median prediction errors from small summaries stored per race."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.plans.entry_jobs import qualifying_summary
from pitlane.plans.model_jobs import ridge_predictions
from pitlane.runtime import run_folder
from pitlane.sources.tables import Tables

# A sketch of this size keeps ranks within about 0.2 % and is exact up to some thousand values.
SKETCH_SIZE = 2000


def store_error_summaries(errors: DataFrame, path: str) -> None:
    """Write one sketch of ``error_s`` per race, replacing those at ``path``."""
    errors.groupBy("race_id").agg(F.kll_sketch_agg_double("error_s", F.lit(SKETCH_SIZE)).alias("sketch")).write.mode(
        "overwrite").parquet(path)


def merged_medians(summaries: DataFrame, schedule: DataFrame) -> DataFrame:
    """Number of errors and their median for each race, season, venue and the whole archive, from the sketches alone."""
    placed = summaries.join(schedule.select("race_id", "series", "season", "venue_id"), "race_id")
    levels = {"race": F.col("race_id").cast("string"), "season": F.concat_ws(" ", "series", "season"),
              "venue": F.col("venue_id").cast("string"), "archive": F.lit("all")}
    merged = [placed.groupBy(F.lit(level).alias("level"), name.alias("group_name")).agg(
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")) for level, name in levels.items()]
    return reduce(DataFrame.unionByName, merged).select(
        "level", "group_name", F.kll_sketch_get_n_double("sketch").alias("n"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_error_s"))


def median_error_levels(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Median error of the pooled ridge model at four levels, merged from sketches stored per race under ``store``."""
    t = Tables(spark, root)
    path = f"{store or run_folder(spark, 'median_error_levels')}/errors"
    real = qualifying_summary(t).select("race_id", "driver", "mean_lap_s")
    errors = (ridge_predictions(spark, root).join(real, ["race_id", "driver"])
              .select("race_id", F.abs(F.col("mean_lap_s") - F.col("pred_s")).alias("error_s")).where("error_s IS NOT NULL"))
    store_error_summaries(errors.join(t.schedule.select("race_id"), "race_id", "left_semi"), path)
    return merged_medians(spark.read.schema("race_id long, sketch binary").parquet(path), t.schedule)
