"""Finishing orders, DNF-masked result tables and podiums from per-entrant predictions.

Every order is a ``row_number`` window partitioned by race (and model), whose size is
the entrant count of one race; podiums filter ``row_number <= k`` so Spark applies a
group limit before the sort completes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions.columns import round_half_even


def _order(by: list[str], *keys: Column) -> Window:
    return Window.partitionBy(*by).orderBy(*keys)


def finishing_order(pred: DataFrame, by: list[str] | None = None, value: str = "pred_s") -> DataFrame:
    """Position 1.. per race by ascending prediction, ties by driver then entry; DNFs take part."""
    by = ["race_id"] if by is None else by
    w = _order(by, F.col(value).asc_nulls_last(), F.col("driver").asc(), F.col("entry_id").asc())
    return pred.withColumn("position", F.row_number().over(w).cast("int"))


def dnf_last_order(pred: DataFrame, value: str = "pred_s") -> DataFrame:
    """Position 1.. per race: finishers by prediction, then DNF rows by driver and entry."""
    w = _order(["race_id"], F.col("is_dnf").asc(),
               F.when(~F.col("is_dnf"), F.col(value)).asc_nulls_last(),
               F.col("driver").asc(), F.col("entry_id").asc())
    return pred.withColumn("position", F.row_number().over(w).cast("int"))


def predicted_order(pred: DataFrame, value: str = "pred_s") -> DataFrame:
    """Position 1.. per race by prediction, DNF rows after all others; null without a prediction."""
    w = _order(["race_id"], F.col(value).isNull(), F.col("is_dnf"), F.col(value), F.col("driver"), F.col("entry_id"))
    return pred.withColumn("position", F.when(F.col(value).isNotNull(), F.row_number().over(w)).cast("int"))


def format_time(col: str | Column, places: int = 2) -> Column:
    """Seconds rounded half-to-even to ``places`` decimals, shown as the shortest decimal text."""
    return round_half_even(col, places).cast("string")


def dnf_masked_results(pred: DataFrame, value: str = "pred_s", q: str = "q") -> DataFrame:
    """Display table: DNFs show ``DNF`` and no numbers, and come after all finishers."""
    ordered = dnf_last_order(pred, value)
    return ordered.select(
        "race_id", "entry_id", "driver", "position",
        F.when(F.col("is_dnf"), F.lit("DNF")).otherwise(format_time(q)).alias("qualifying_display"),
        F.when(F.col("is_dnf"), F.lit(None).cast("double"))
        .otherwise(round_half_even(value, 2)).alias("predicted_s"))


def podium(pred: DataFrame, k: int = 3, exclude_dnf: bool = True, by: list[str] | None = None,
           value: str = "pred_s") -> DataFrame:
    """Best ``k`` predicted finishers per race (and model), optionally leaving DNFs out.

    An entrant without a prediction gets no place.
    """
    by = ["race_id"] if by is None else by
    rows = pred.where(F.col(value).isNotNull())
    rows = rows.where(~F.col("is_dnf")) if exclude_dnf else rows
    w = _order(by, F.col(value).asc_nulls_last(), F.col("driver").asc(), F.col("entry_id").asc())
    return rows.withColumn("place", F.row_number().over(w).cast("int")).where(F.col("place") <= k)
