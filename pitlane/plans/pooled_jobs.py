"""The four pooled learners side by side: held-out errors per season, and the features that they rely on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.models import ridge
from pitlane.models.hist_boosting import fit_hist_boost
from pitlane.models.kernel_svr import fit_rff_svr
from pitlane.operators import shuffled, splits
from pitlane.operators.features import FEATURES, PRESETS
from pitlane.plans.model_jobs import boosted_scorer
from pitlane.plans.prediction_jobs import features_for
from pitlane.runtime import materialize
from pitlane.sources.tables import Tables

LEARNERS = ["gbt", "ridge", "regularized_gbt", "svr"]


def labelled_rows(t: Tables) -> DataFrame:
    """Entrants of all races with a label and a qualifying time, stored for repeated passes."""
    known = F.col("label_s").isNotNull() & F.col("qualifying_s").isNotNull()
    return materialize(features_for(t, PRESETS["web"]).where(known).select("entry_id", "race_id", "series", "season", *FEATURES, "label_s"))


def fit_all(train: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit each of ``LEARNERS`` once on ``train``; the result adds a column of predictions for each.

    Without training rows all predictions are null.
    """
    if train.isEmpty():
        return lambda rows: rows.withColumns({name: F.lit(None).cast("double") for name in LEARNERS})
    boosted = boosted_scorer(train, "gbt")
    linear = ridge.prediction(ridge.fit_ridge(train, FEATURES, "label_s"), FEATURES)
    regularized = fit_hist_boost(train, FEATURES, "label_s").prediction()
    kernel = fit_rff_svr(train, FEATURES, "label_s").prediction()
    return lambda rows: boosted(rows).withColumns({"ridge": linear, "regularized_gbt": regularized, "svr": kernel})


def pooled_model_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Errors of each learner on a fifth of every race's entrants, per series season, after one fit on all others.

    ``baseline_mae`` is the error of always predicting the mean label of the fitted rows.
    """
    rows = materialize(splits.split_train_test(labelled_rows(Tables(spark, root))), "pooled-split")
    train = rows.where(~F.col("is_test"))
    mean = train.agg(F.avg("label_s")).first()[0]
    scored = fit_all(train)(rows.where("is_test")).unpivot(["series", "season", "label_s"], LEARNERS, "learner", "pred_s")
    error = F.col("pred_s") - F.col("label_s")
    return scored.groupBy("series", "season", "learner").agg(
        F.count("*").alias("test_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("label_s") - F.lit(mean).cast("double"))).alias("baseline_mae"))


def pooled_feature_importance(spark: SparkSession, root: str, repeats: int = 10, seed: int = 34) -> DataFrame:
    """What each learner's R² loses when one feature is shuffled among all entrants of the archive."""
    rows = labelled_rows(Tables(spark, root))
    return shuffled.permutation_importance(rows, FEATURES, "label_s", fit_all(rows), LEARNERS, repeats=repeats, seed=seed)
