"""Result tables from per-entrant predictions: order, display, podium, metrics, charts.

Every function takes a predictions DataFrame, one row per entrant of any number of
races, with ``entry_id, race_id, driver, is_dnf``, the penalized qualifying time
``q``, the label ``y`` (null when unknown) and the prediction ``pred_s``. Candidate
comparisons take the same rows in long form, one row per entrant and ``model`` with
the prediction in ``pred``. The per-race model jobs produce such rows; any other
predictor can be plugged in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import round_half_even
from pitlane.operators import metrics, ranking


def finishing_order_table(pred: DataFrame) -> DataFrame:
    """Predicted order per race with DNFs ranked by their penalized time like everyone else."""
    p = ranking.finishing_order(pred)
    return p.select("entry_id", "race_id", "driver", "is_dnf", "pred_s", "position")


def dnf_masked_table(pred: DataFrame) -> DataFrame:
    """Display results per race with DNFs shown as DNF, after all finishers."""
    return ranking.dnf_masked_results(pred)


def podium_table(pred: DataFrame) -> DataFrame:
    """Top three non-DNF predicted finishers per race."""
    p = ranking.podium(pred, k=3, exclude_dnf=True)
    return p.select("race_id", "place", "entry_id", "driver", round_half_even("pred_s", 2).alias("predicted_s"))


def race_error_metrics(pred: DataFrame) -> DataFrame:
    """Per race MAE, MSE, RMSE, R², median error, MAPE and accuracy of the predictions."""
    return metrics.error_metrics(pred, ["race_id"], "y", "pred_s")


def metrics_matrix(candidates: DataFrame) -> DataFrame:
    """Per race, the model-by-metric table of candidate models over labeled entrants."""
    rows = candidates.where(F.col("y").isNotNull())
    return metrics.error_metrics(rows, ["race_id", "model"], "y", "pred", with_accuracy=False).drop("n")


def metrics_long_table(matrix: DataFrame) -> DataFrame:
    """The metric matrix melted to one row per race, model and metric, rounded to 3 places."""
    return metrics.metrics_long(matrix, ["race_id", "model"])


def metrics_minmax_table(matrix: DataFrame) -> DataFrame:
    """Each metric scaled to 0..1 across the candidate models of a race."""
    return metrics.metrics_minmax(matrix, ["race_id"], "model")


def predictions_wide(candidates: DataFrame, models: list[str]) -> DataFrame:
    """One row per entrant with one prediction column per candidate model, in ``models`` order."""
    return (candidates.groupBy("entry_id", "race_id", "driver").pivot("model", models).agg(F.first("pred"))
            .select("entry_id", "race_id", "driver", *models))


def podium_by_model(candidates: DataFrame) -> DataFrame:
    """Best three predicted finishers per race and candidate model, DNFs included."""
    p = ranking.podium(candidates, k=3, exclude_dnf=False, by=["race_id", "model"], value="pred")
    return p.select("race_id", "model", "place", "entry_id", "driver", F.col("pred").alias("predicted_s"))


def pace_vs_prediction(pred: DataFrame, pace: DataFrame, schedule: DataFrame, season_offset: int = 1) -> DataFrame:
    """Chart data: last season's clean-air pace beside each entrant's prediction, ordered by pace.

    ``pace`` is the season pace table (``series, season, driver, clean_air_pace_s``).
    """
    last = pace.select("series", (F.col("season") + season_offset).alias("season"), "driver", "clean_air_pace_s")
    rows = (pred.join(schedule.select("race_id", "series", "season"), "race_id", "left")
            .join(last, ["series", "season", "driver"], "left"))
    w = (Window.partitionBy("race_id")
         .orderBy(F.col("clean_air_pace_s").asc_nulls_last(), F.col("driver"), F.col("entry_id")))
    ordered = rows.withColumn("pace_order", F.row_number().over(w).cast("int"))
    return ordered.select("entry_id", "race_id", "driver", "clean_air_pace_s", "pred_s", "pace_order")


def qualifying_vs_prediction(pred: DataFrame, schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Chart data: two series per entrant, qualifying time and prediction, with roster order."""
    rows = (pred.join(schedule.select("race_id", "series", "season"), "race_id", "left")
            .join(roster.select("series", "season", "driver", "entry_order"), ["series", "season", "driver"], "left"))
    long = rows.unpivot(["entry_id", "race_id", "driver", "entry_order"], ["q", "pred_s"], "series_name", "value")
    return long.withColumn("series_name", F.when(F.col("series_name") == "q", F.lit("qualifying"))
                           .otherwise(F.lit("predicted")))
