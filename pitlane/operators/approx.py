"""Approximate statistics with bounded memory: quantile and distinct-count sketches.

Each is a plain grouped aggregate whose partial state is a fixed-size sketch
(``percentile_approx``'s summary, HyperLogLog++), merged map-side before the
shuffle, so a venue or driver holding a large share of the laps never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most n / ACCURACY
ACCURACY = 10000
# HyperLogLog++ relative standard deviation
RSD = 0.01


def quantiles_by(values: DataFrame, by: list[str], col: str, probs: list[float], names: list[str],
                 accuracy: int = ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of ``col`` per group."""
    q = F.percentile_approx(col, probs, accuracy)
    return (values.where(F.col(col).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]))


def distinct_drivers(laps: DataFrame, schedule: DataFrame, rsd: float = RSD) -> DataFrame:
    """Approximate distinct drivers per (series, season), plus an ``ALL``/0 row over everything.

    One rollup pass: the per-season rows and the grand total share the scan. The grand
    total counts distinct (series, driver) pairs, since codes repeat across series.
    """
    timed = (laps.where(F.col("driver").isNotNull()).select("race_id", "driver")
             .join(schedule.select("race_id", "series", "season"), "race_id", "inner"))
    agg = (timed.rollup("series", "season")
           .agg(F.approx_count_distinct(F.struct("series", "driver"), rsd).alias("est"),
                F.count(F.lit(1)).alias("laps"), F.grouping_id().alias("_level")))
    return (agg.where(F.col("_level").isin(0, 3))
            .select(F.when(F.col("_level") == 3, F.lit("ALL")).otherwise(F.col("series")).alias("series"),
                    F.when(F.col("_level") == 3, F.lit(0)).otherwise(F.col("season")).alias("season"),
                    F.col("est").cast("bigint").alias("est"), "laps"))


def median_with_count(col: str, n_name: str, med_name: str, accuracy: int = ACCURACY) -> list:
    """Aggregate expressions: exact non-null count and approximate median of ``col``."""
    return [F.count(col).alias(n_name), F.percentile_approx(col, 0.5, accuracy).alias(med_name)]
