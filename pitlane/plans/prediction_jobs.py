"""Race prediction jobs: feature table, per-race models, ranked results, reports.

Three presets reproduce the three predictor variants: ``web`` (regularized boosting
per race, DNFs ranked last and off the podium, error over all rows), ``terminal``
(plain boosting per race, DNFs ranked like others, test-set error) and
``comparison`` (four learners on one shared split, test-set metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.functions.columns import round_half_even
from pitlane.models import per_race
from pitlane.operators import metrics, ranking, splits
from pitlane.operators.features import FEATURES, PRESETS, Preset, race_features
from pitlane.operators.weather import race_weather_nearest
from pitlane.plans.history import newest_laps
from pitlane.runtime import materialize, run_folder
from pitlane.sources.tables import Tables

COMPARED = ["ridge", "gbt", "regularized_gbt", "svr"]


def features_for(t: Tables, preset: Preset) -> DataFrame:
    return race_features(newest_laps(t), t.results, t.entries, t.schedule, t.roster, t.team_points,
                         t.forecast_payloads, preset)


def split_for(features: DataFrame) -> DataFrame:
    """Seeded per-race 80/20 split of the entrants (seed 34)."""
    return splits.split_train_test(features.select("race_id", "entry_id")).select("entry_id", "is_test")


def race_features_table(spark: SparkSession, root: str, preset: str = "web") -> DataFrame:
    """Feature and label table per entrant of every race."""
    return features_for(Tables(spark, root), PRESETS[preset])


def predictions(t: Tables, preset: Preset, models: list[str], repeats: int = 0) -> DataFrame:
    """Per-race fits of ``models`` joined back to the entrants' features and split.

    The fitted rows are checkpointed: the model stage runs once even when the result
    feeds several orderings and aggregates, and its lineage stays short.
    """
    feats = materialize(features_for(t, preset))
    split = split_for(feats)
    fits = per_race.fit_per_race(feats, split, models, repeats=repeats)
    return materialize(fits.join(feats, ["race_id", "entry_id"], "inner").join(split, "entry_id", "inner"))


def per_race_models(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of four learners trained separately for each race on its own entrants."""
    p = predictions(Tables(spark, root), PRESETS["comparison"], COMPARED)
    return p.select("race_id", "model", "entry_id", "driver", "is_test", "label_s", "pred_s")


def tree_importance(spark: SparkSession, root: str) -> DataFrame:
    """Normalized split-gain importances of the per-race boosted-tree models."""
    t = Tables(spark, root)
    feats = materialize(features_for(t, PRESETS["comparison"]))  # the split reads it too
    fits = per_race.fit_per_race(feats, split_for(feats), ["gbt", "regularized_gbt"], repeats=0)
    return per_race.importance_table(fits, "importance")


def permutation_importance(spark: SparkSession, root: str) -> DataFrame:
    """Mean drop in R² over ten seeded shuffles of each feature, per race and model."""
    t = Tables(spark, root)
    feats = materialize(features_for(t, PRESETS["comparison"]))  # the split reads it too
    fits = per_race.fit_per_race(feats, split_for(feats), COMPARED, repeats=10, seed=34)
    return per_race.importance_table(fits, "perm_importance").withColumnRenamed("importance", "mean_r2_drop")


def _scoped(pred: DataFrame, scope: str) -> DataFrame:
    return pred if scope == "all" else pred.where(F.col("is_test"))


def predict_races(t: Tables, preset: Preset) -> tuple[DataFrame, DataFrame]:
    """Ranked per-entrant results and per-race error for one preset's learner."""
    model = "regularized_gbt" if preset.learner == "regularized_gbt" else "gbt"
    pred = predictions(t, preset, [model]).withColumn("q", F.col("qualifying_s"))
    ordered = ranking.dnf_last_order(pred) if preset.dnf_last else ranking.finishing_order(pred)
    ordered = ordered.withColumn("position", F.when(F.col("pred_s").isNotNull(), F.col("position")))
    err = metrics.error_metrics(_scoped(pred, preset.error_scope), ["race_id"], "label_s", "pred_s")
    return ordered, err


def predict_races_web(spark: SparkSession, root: str) -> DataFrame:
    """Per-race predicted order with DNFs last and masked, podium places and error over all rows."""
    ordered, err = predict_races(Tables(spark, root), PRESETS["web"])
    podium = ranking.podium(ordered, k=3, exclude_dnf=True).select("entry_id", F.col("place").alias("podium_place"))
    return (ordered.join(podium, "entry_id", "left").join(err.select("race_id", "mae", "accuracy"), "race_id", "left")
            .select("race_id", "position", "entry_id", "driver", "team", "is_dnf",
                    F.when(F.col("is_dnf"), F.lit("DNF")).otherwise(ranking.format_time("qualifying_s"))
                    .alias("qualifying_display"),
                    F.when(F.col("is_dnf"), F.lit(None).cast("double"))
                    .otherwise(round_half_even("pred_s", 2)).alias("predicted_s"),
                    "podium_place", round_half_even("mae", 3).alias("race_mae"),
                    round_half_even("accuracy", 2).alias("race_accuracy")))


def predict_races_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Per-race predicted order with DNFs ranked like others, and test-set error per race."""
    ordered, err = predict_races(Tables(spark, root), PRESETS["terminal"])
    return (ordered.join(err.select("race_id", F.col("n").alias("test_rows"), F.col("mae").alias("test_mae")),
                         "race_id", "left")
            .select("race_id", "position", "entry_id", "driver", "team", "is_dnf", "qualifying_s", "pred_s",
                    "is_test", "label_s", "test_rows", "test_mae"))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Per race and learner: six test-set error metrics, the podium and feature importances."""
    t = Tables(spark, root)
    pred = predictions(t, PRESETS["comparison"], COMPARED, repeats=10)
    m = metrics.error_metrics(pred.where(F.col("is_test")), ["race_id", "model"], "label_s", "pred_s",
                              with_accuracy=False)
    top = ranking.podium(pred.where(F.col("pred_s").isNotNull()), k=3, exclude_dnf=False,
                         by=["race_id", "model"])
    pods = top.groupBy("race_id", "model").agg(
        F.sort_array(F.collect_list(F.struct("place", "driver", "pred_s"))).alias("podium"))
    names = F.array(*[F.lit(c) for c in FEATURES])
    imps = pred.groupBy("race_id", "model").agg(
        F.first("importance", ignorenulls=True).alias("_imp"),
        F.first("perm_importance", ignorenulls=True).alias("_perm"))
    imps = imps.select("race_id", "model",
                       F.when(F.col("_imp").isNotNull(), F.arrays_zip(names.alias("feature"),
                                                                     F.col("_imp").alias("importance")))
                       .alias("importances"),
                       F.when(F.col("_perm").isNotNull(), F.arrays_zip(names.alias("feature"),
                                                                      F.col("_perm").alias("mean_r2_drop")))
                       .alias("permutation_importances"))
    races = pred.select("race_id", "model").distinct()
    return (races.join(m, ["race_id", "model"], "left").join(pods, ["race_id", "model"], "left")
            .join(imps, ["race_id", "model"], "left"))


def race_reports(spark: SparkSession, root: str) -> DataFrame:
    """One JSON report per race (name, date, weather, podium, results, error, model settings), also saved."""
    t = Tables(spark, root)
    preset = PRESETS["web"]
    ordered, err = predict_races(t, preset)
    wx = race_weather_nearest(t.schedule, t.forecast_payloads)
    shown = ordered.select(
        "race_id", "position", "is_dnf", "driver", "team",
        F.when(F.col("is_dnf"), F.lit("DNF")).otherwise(ranking.format_time("qualifying_s")).alias("qualifying"),
        F.when(F.col("is_dnf"), F.lit("DNF")).otherwise(ranking.format_time("pred_s")).alias("predicted"))
    results = shown.groupBy("race_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "driver", "team", "qualifying", "predicted")))
        .alias("results"))
    podium = (ranking.podium(ordered, k=3, exclude_dnf=True)
              .groupBy("race_id").agg(F.sort_array(F.collect_list(
                  F.struct(F.col("place"), "driver", "team", round_half_even("pred_s", 2).alias("time"))))
                  .alias("podium")))
    params = per_race.DEFAULT_PARAMS["regularized_gbt"]
    doc = (t.schedule.select("race_id", "event_name")
           .join(wx.select("race_id", "race_start", "rain_probability", "temperature_c"), "race_id", "left")
           .join(podium, "race_id", "left").join(results, "race_id", "inner")
           .join(err.select("race_id", "mae", "accuracy"), "race_id", "left")
           .select("race_id", "event_name",
                   F.struct(F.col("event_name").alias("race"), F.col("race_start").cast("string").alias("date"),
                            F.struct("rain_probability", "temperature_c").alias("weather"),
                            F.coalesce("podium", F.array()).alias("podium"), "results",
                            round_half_even("mae", 3).alias("mae"), round_half_even("accuracy", 2).alias("accuracy"),
                            F.lit(params["trees"]).alias("trees"),
                            F.lit(params["rate"]).alias("learning_rate")).alias("report")))
    out = run_folder(spark, "race_reports")
    doc.write.mode("overwrite").json(out)
    return spark.read.schema(doc.schema).json(out).select("race_id", "event_name",
                                                           F.to_json("report").alias("report"))
