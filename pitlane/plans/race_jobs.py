"""Predictions race by race: one picked race, all races kept current, charts, importances, and a check against results."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.models import per_race
from pitlane.operators import pace as pace_ops
from pitlane.operators import ranking
from pitlane.operators.features import PRESETS, race_features
from pitlane.operators.weather import race_start_times
from pitlane.plans import result_jobs
from pitlane.plans.entry_jobs import penalized_entries
from pitlane.plans.history import newest_laps
from pitlane.plans.prediction_jobs import COMPARED, features_for, predictions, split_for
from pitlane.runtime import materialize, run_folder
from pitlane.sources import lap_store
from pitlane.sources.tables import Tables, for_races, select_races

PREDICTED = "entry_id long, race_id long, driver string, is_dnf boolean, is_test boolean, label_s double, " \
            "predicted_s double, position int"
SEASON = ["series", "season"]


def predicted_races(features: DataFrame) -> DataFrame:
    """Every entrant's prediction and place, from regularized boosted trees trained race by race."""
    features = materialize(features, "race-features")
    split = split_for(features)
    fits = per_race.fit_per_race(features, split, ["regularized_gbt"], repeats=0).select("entry_id", "pred_s")
    rows = features.join(split, "entry_id").join(materialize(fits, "race-fits"), "entry_id")
    return ranking.predicted_order(rows).select(
        "entry_id", "race_id", "driver", "is_dnf", "is_test", "label_s", F.col("pred_s").alias("predicted_s"), "position")


def features_of_races(races: DataFrame, laps: DataFrame, entries: DataFrame, payloads: DataFrame, t: Tables) -> DataFrame:
    """Features of ``races`` alone, from the laps of the seasons before them.

    A lap counts where its newest version stands, so all versions of the laps that were
    ever in those seasons are compared, and no others.
    """
    past = races.select("series", (F.col("season") - 1).alias("season")).distinct()
    seen = for_races(laps, t.schedule.join(past, SEASON, "left_semi")).select("lap_id").distinct()
    history = materialize(pace_ops.newest_history_laps(laps.join(seen, "lap_id", "left_semi")), "season-laps")
    return race_features(history, t.results, for_races(entries, races), t.schedule, t.roster, t.team_points,
                         for_races(payloads, races), PRESETS["web"])


def latest_race(schedule: DataFrame) -> DataFrame:
    """``race_id`` of the race that starts last; of several, the highest."""
    return (race_start_times(schedule).orderBy(F.desc_nulls_last("race_start"), F.desc("race_id"))
            .select("race_id").limit(1))


def history_session_laps(spark: SparkSession, root: str, store: str | None = None, series: str | None = None,
                         season: int | None = None, round: int | None = None, session_type: str = "Q") -> DataFrame:
    """Laps of one session of the lap archive that :func:`pitlane.plans.ingest_jobs.ingest_laps` keeps under ``store``.

    What isn't given comes from the race that starts last: its series and round, one season
    earlier. Without ``store`` the archive is made first. A session without laps gives no rows.
    """
    t = Tables(spark, root)
    race = t.schedule.join(latest_race(t.schedule), "race_id", "left_semi").first()
    if race:
        series, season, round = series or race["series"], season or race["season"] - 1, round or race["round"]
    if store is None:
        store = f"{run_folder(spark, 'history_session_laps')}/laps"
        lap_store.merge_laps(t.laps, t.results, t.schedule, store)
    return lap_store.read_session(spark, store, series, season, round, session_type).select(
        "lap_id", "race_id", "driver", "driver_number", "lap_number", "lap_s", "sector1_s", "sector2_s", "sector3_s",
        "is_accurate", "compound")


def predict_chosen_race(spark: SparkSession, root: str, series: str | None = None, season: int | None = None,
                        round: int | None = None) -> DataFrame:
    """Predicted order of one race: the latest of those that fit ``series``, ``season`` and ``round``."""
    t = Tables(spark, root)
    fitting = select_races(t.schedule, series=series, season=season, rounds=None if round is None else [round])
    race = t.schedule.join(latest_race(fitting), "race_id", "left_semi")
    return predicted_races(features_of_races(race, t.laps, t.entries, t.forecast_payloads, t))


def changed_races(t: Tables, since: datetime | None, until: datetime | None) -> DataFrame:
    """Schedule rows whose entries, forecasts, or laps of the season before arrived after ``since``, up to ``until``."""
    def new(table: DataFrame, arrived: str) -> DataFrame:
        return arrivals(table, arrived, until).where(F.lit(True) if since is None else F.col(arrived) > F.lit(since))

    # a new version of a lap also touches the race that an older version was in
    lap_races = t.laps.join(new(t.laps, "recorded_at").select("lap_id").distinct(), "lap_id", "left_semi")
    later = (t.schedule.join(lap_races.select("race_id").distinct(), "race_id", "left_semi")
             .select("series", (F.col("season") + 1).alias("season")).distinct())
    races = (new(t.entries, "submitted_at").select("race_id")
             .union(new(t.forecast_payloads, "fetched_at").select("race_id"))
             .union(t.schedule.join(later, SEASON, "left_semi").select("race_id"))).distinct()
    return t.schedule.join(races, "race_id", "left_semi")


def arrivals(table: DataFrame, arrived: str, until: datetime | None) -> DataFrame:
    """Rows that had arrived by ``until`` (all rows without it)."""
    return table if until is None else table.where(F.col(arrived) <= F.lit(until))


def read_predictions(spark: SparkSession, store: str) -> DataFrame:
    """The newest stored rows of every race."""
    rows = spark.read.schema(f"{PREDICTED}, run int").parquet(f"{store}/races")
    newest = rows.groupBy("race_id").agg(F.max("run").alias("run"))
    return rows.join(newest, ["race_id", "run"], "left_semi").select(
        "entry_id", "race_id", "driver", "is_dnf", "is_test", "label_s", "predicted_s", "position")


def refresh_run(t: Tables, store: str, until: datetime | None) -> None:
    """Predict the races that changed since the last finished run, and add their rows to ``store``.

    Rows are only ever added, under the number of their run, and the run is marked as
    finished last. One that was stopped is done again under a new number.
    """
    spark = t.spark
    marks = spark.createDataFrame([(-1, None)], "run int, until timestamp_ntz").coalesce(1)
    marks.write.mode("ignore").parquet(f"{store}/runs")
    since = spark.read.schema(marks.schema).parquet(f"{store}/runs").agg(F.max("until")).first()[0]
    empty = spark.createDataFrame([], f"{PREDICTED}, run int")
    empty.write.mode("ignore").parquet(f"{store}/races")
    last = spark.read.schema(empty.schema).parquet(f"{store}/races").agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    races = materialize(changed_races(t, since, until), "changed-races")
    features = features_of_races(races, arrivals(t.laps, "recorded_at", until),
                                 arrivals(t.entries, "submitted_at", until),
                                 arrivals(t.forecast_payloads, "fetched_at", until), t)
    predicted_races(features).withColumn("run", F.lit(run)).write.mode("append").parquet(f"{store}/races")
    done = until or newest_arrival(t)
    spark.createDataFrame([(run, done)], marks.schema).coalesce(1).write.mode("append").parquet(f"{store}/runs")


def _times(t: Tables) -> DataFrame:
    return (t.laps.select(F.col("recorded_at").alias("at")).union(t.entries.select("submitted_at"))
            .union(t.forecast_payloads.select("fetched_at")))


def newest_arrival(t: Tables) -> datetime | None:
    """When the last lap, entry or forecast arrived."""
    return _times(t).agg(F.max("at")).first()[0]


def refresh_predictions(spark: SparkSession, root: str, store: str | None = None, runs: int = 3) -> DataFrame:
    """Keep the stored predictions of all races current over ``runs`` runs, and return the final table.

    The runs end at evenly spread arrival times of the inputs, the last one at their end.
    """
    t = Tables(spark, root)
    store = store or run_folder(spark, "refresh_predictions")
    micros = F.unix_micros(F.col("at").cast("timestamp"))
    shares = [i / runs for i in range(1, runs)]
    cuts = _times(t).agg(F.percentile_approx(micros, shares, 1000)).first()[0] if shares else None
    for cut in sorted(set(cuts or [])):
        refresh_run(t, store, datetime(1970, 1, 1) + timedelta(microseconds=cut))
    refresh_run(t, store, None)
    return read_predictions(spark, store)


def mean_gain_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features of each race's regularized boosted trees by mean gain per split."""
    features = materialize(features_for(Tables(spark, root), PRESETS["web"]), "race-features")
    fits = per_race.fit_per_race(features, split_for(features), ["regularized_gbt"], repeats=0)
    return per_race.mean_gain_table(fits).drop("model")


def race_model_charts(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every entrant's prediction by each of its race's four models, beside qualifying time and last season's pace.

    The error metrics of each race and model on its test rows are stored under ``store``:
    as a table (``metrics``), in long form (``metrics_long``) and scaled across a race's
    models (``metrics_scaled``).
    """
    t = Tables(spark, root)
    store = store or run_folder(spark, "race_model_charts")
    pred = predictions(t, PRESETS["web"], COMPARED)
    tested = pred.where("is_test").select("race_id", "model", F.col("label_s").alias("y"), F.col("pred_s").alias("pred"))
    matrix = materialize(result_jobs.metrics_matrix(tested.where("pred IS NOT NULL")), path=f"{store}/metrics")
    result_jobs.metrics_long_table(matrix).write.mode("overwrite").parquet(f"{store}/metrics_long")
    result_jobs.metrics_minmax_table(matrix).write.mode("overwrite").parquet(f"{store}/metrics_scaled")
    pace = pace_ops.clean_air_pace(newest_laps(t), t.schedule, deduplicated=True)
    entrants = pred.where(F.col("model") == COMPARED[0]).select("entry_id", "race_id", "driver", "pred_s")
    chart = result_jobs.pace_vs_prediction(entrants, pace, t.schedule).select("entry_id", "clean_air_pace_s", "pace_order")
    return pred.drop("clean_air_pace_s").join(chart, "entry_id").select(
        "entry_id", "model", "race_id", "driver", "is_test", "qualifying_s", "clean_air_pace_s", "pace_order", "label_s",
        F.col("pred_s").alias("predicted_s"))


def podium_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many real podium places the predictions found per series season, and how many the qualifying order."""
    t = Tables(spark, root)
    model = materialize(predicted_races(features_for(t, PRESETS["web"])), "predicted-races")
    timed = penalized_entries(t).where(~F.col("is_dnf") & F.col("qualifying_s").isNotNull())
    podium = t.results.where("position BETWEEN 1 AND 3").select("race_id", "driver")
    races = (t.schedule.select("race_id", *SEASON)
             .join(timed, "race_id", "left_semi").join(model.where("label_s IS NOT NULL"), "race_id", "left_semi"))
    picks = {
        "_qualifying": ranking.podium(timed, value="qualifying_s"),
        "_model": model.where("NOT is_dnf AND position <= 3"),
    }
    found = podium.join(races, "race_id")
    for name, pick in picks.items():
        found = found.join(pick.select("race_id", "driver").distinct().withColumn(name, F.lit(1)), ["race_id", "driver"], "left")
    return found.groupBy(*SEASON).agg(
        F.count_distinct("race_id").alias("races"), F.count("*").alias("podium_places"),
        F.count("_qualifying").alias("qualifying_hits"), F.count("_model").alias("model_hits"))
