"""Grouped regression error metrics and their reshaped forms (matrix, long, min-max).

All six metrics for any number of groups come from one aggregation. The median
absolute error is exact (``median``); ``approx_metrics`` swaps in a bounded-memory
percentile sketch for groups too large to sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import round_half_even

METRICS = ["mae", "mse", "rmse", "r2", "medae", "mape"]


def error_metrics(pred: DataFrame, by: list[str], label: str = "y", prediction: str = "pred_s",
                  with_accuracy: bool = True) -> DataFrame:
    """Per group: n, MAE, MSE, RMSE, R², median |e|, MAPE and accuracy of ``prediction`` vs ``label``.

    Rows need a non-null label and prediction. R² is null when the label variance is 0,
    MAPE skips zero labels (null if none remain); accuracy is ``100 * (1 - MAE / mean y)``.
    """
    y, p = F.col(label), F.col(prediction)
    e = y - p
    rows = pred.where(y.isNotNull() & p.isNotNull())
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(y).alias("_var_y"),
        F.median(F.abs(e)).alias("medae"),
        F.avg(F.when(y != 0, F.abs(e / y))).alias("_mape"),
        F.avg(y).alias("_mean_y"))
    out = agg.select(
        *by, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var_y") > 0, 1 - F.col("mse") / F.col("_var_y")).alias("r2"),
        "medae", (100 * F.col("_mape")).alias("mape"),
        (100 * (1 - F.try_divide(F.col("mae"), F.col("_mean_y")))).alias("accuracy"))
    return out if with_accuracy else out.drop("accuracy")


def metrics_long(matrix: DataFrame, by: list[str], places: int | None = 3) -> DataFrame:
    """Melt a metric matrix to one row per group and metric, rounded half-to-even for display."""
    long = matrix.unpivot(by, METRICS, "metric", "value")
    if places is not None:
        long = long.withColumn("value", round_half_even("value", places))
    return long


def metrics_minmax(matrix: DataFrame, by: list[str], across: str = "model") -> DataFrame:
    """Each metric scaled to 0..1 across ``across`` within the group; null at zero range.

    R² is not inverted: its best model gets 1, unlike the error metrics.
    """
    long = metrics_long(matrix, by + [across], places=None)
    group = [c for c in by if c != across] + ["metric"]
    w = Window.partitionBy(*group)
    lo, hi = F.min("value").over(w), F.max("value").over(w)
    return long.withColumn("scaled", F.when(hi > lo, (F.col("value") - lo) / (hi - lo))).drop("value")
