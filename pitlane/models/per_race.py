"""Per-race model fits for all races in one job.

Each race trains its own models on its own training entrants, as the original
predictor does for one race at a time. Spark spreads the races over its tasks; each
takes some dozens of races (grids of tens of rows) at a time, whose boosted trees grow
side by side. One pass returns, per race, model and entrant, the
prediction plus the race's model importances (normalized split gains for boosted
trees, absolute coefficients for ridge) and permutation importances (mean drop in R²
over seeded shuffles of one feature among all labeled entrants).

A race without labeled training rows, or without any qualifying time, gets null
predictions instead of failing the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.models import small_learners as sl
from pitlane.operators.features import FEATURES
from pitlane.runtime import parallelism, ship_library

DEFAULT_PARAMS = {
    "ridge": {"alpha": 1.0},
    "gbt": {"trees": 100, "rate": 0.05, "depth": 3, "l2": 0.0},
    "regularized_gbt": {"trees": 100, "rate": 0.05, "depth": 3, "l2": 1.0},
    "svr": {"C": 100.0, "gamma": 0.1, "eps": 0.1},
}

GROUP_ROWS = 2048

OUT = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("pred_s", T.DoubleType()),
    T.StructField("importance", T.ArrayType(T.DoubleType())),
    T.StructField("perm_importance", T.ArrayType(T.DoubleType())),
    T.StructField("gains", T.ArrayType(T.DoubleType())),
    T.StructField("splits", T.ArrayType(T.LongType())),
])


def _fit(model: str, params: dict, data: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    """For each race's ``(X, y)``: predictor, importances, and the gains and numbers of a boosted model's splits."""
    if model == "ridge":
        def ridge(X, y):
            b, w = sl.ridge_fit(X, y, params["alpha"])
            return (lambda rows: b + rows @ w), np.abs(w), None, None
        return [ridge(X, y) for X, y in data]
    if model in ("gbt", "regularized_gbt"):
        fitted = sl.boost_fit_many(data, params["trees"], params["rate"], params["depth"], params["l2"]) if data else []
        return [(m.predict, m.importance, m.gains, m.splits) for m in fitted]
    if model == "svr":
        def svr(X, y):
            m = sl.svr_fit(sl.standardize_from(X, X), y, params["C"], params["gamma"], params["eps"])
            return (lambda rows: m.predict(sl.standardize_from(X, rows))), None, None, None
        return [svr(X, y) for X, y in data]
    raise ValueError(f"unknown learner {model}")


def _permutation(predict, X: np.ndarray, y: np.ndarray, repeats: int, rng: np.random.Generator) -> list | None:
    """Mean drop in R² per feature over ``repeats`` seeded shuffles of that feature's column.

    All shuffled copies are scored in one call, so a boosted model walks its trees once
    per race instead of once per shuffle. A feature with one value in the whole race is the
    same after any shuffle, so its drop is 0 and no copy is scored for it.
    """
    if repeats <= 0:
        return None
    base = sl.r2_score(y, predict(X))
    if base is None:
        return None
    n, features = X.shape
    orders = np.array([[rng.permutation(n) for _ in range(repeats)] for _ in range(features)])
    varied = np.flatnonzero((X != X[0]).any(axis=0))
    drops = np.zeros(features)
    if len(varied):
        copies = np.tile(X, (len(varied), repeats, 1, 1))
        for i, f in enumerate(varied):
            copies[i, :, :, f] = X[orders[f], f]
        scored = predict(copies.reshape(-1, features)).reshape(len(varied), repeats, n)
        drops[varied] = (base - (1 - ((y - scored) ** 2).mean(axis=-1) / np.var(y))).mean(axis=-1)
    return drops.tolist()


def _whole_races(batches: Iterator[pd.DataFrame]) -> Iterator[list[pd.DataFrame]]:
    """Groups of whole races from rows sorted by race; their grids, padded to the longest, stay within ``GROUP_ROWS``."""
    def races() -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []  # of the race that the next batch may go on with
        for batch in batches:
            ids = batch["race_id"].to_numpy()
            cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for start, end in zip(cuts, cuts[1:]):
                if parts and end > start and parts[0]["race_id"].iloc[0] != ids[start]:
                    yield parts[0] if len(parts) == 1 else pd.concat(parts)
                    parts = []
                if end > start:
                    parts.append(batch.iloc[start:end])
        if parts:
            yield pd.concat(parts)

    group: list[pd.DataFrame] = []
    longest = 0
    for race in races():
        longest = max(longest, len(race))
        if group and longest * (len(group) + 1) > GROUP_ROWS:
            yield group
            group, longest = [], len(race)
        group.append(race)
    if group:
        yield group


def _races_fn(models: list[str], params: dict, repeats: int, seed: int, features: list[str]):
    def fit_group(group: list[pd.DataFrame]) -> pd.DataFrame:
        grids = []
        for pdf in group:
            X, y = pdf[features].to_numpy(dtype=float), pdf["label_s"].to_numpy(dtype=float)
            labeled = ~np.isnan(y)
            train = labeled & ~pdf["is_test"].to_numpy(dtype=bool)
            grids.append((int(pdf["race_id"].iloc[0]), pdf["entry_id"].to_numpy(), X, y, labeled, train,
                          train.any() and not np.isnan(X).any()))
        out = {f.name: [] for f in OUT.fields}
        for model in models:
            fits = iter(_fit(model, params[model], [(X[train], y[train]) for _, _, X, y, _, train, fit in grids if fit]))
            for race, entries, X, y, labeled, _, fit in grids:
                preds, imp, perm, gains, splits = np.full(len(entries), np.nan), None, None, None, None
                if fit:
                    predict, imp, gains, splits = next(fits)
                    preds = predict(X)
                    perm = _permutation(predict, X[labeled], y[labeled], repeats, np.random.default_rng([seed, race]))
                    imp = None if imp is None else [float(v) for v in imp]
                for name, values in (("entry_id", entries), ("pred_s", preds)):
                    out[name].extend(values)
                for name, v in (("race_id", race), ("model", model), ("importance", imp), ("perm_importance", perm),
                                ("gains", gains), ("splits", splits)):
                    out[name].extend([v] * len(entries))
        return pd.DataFrame(out)

    def fit_races(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_races(batches):
            yield fit_group(group)
    return fit_races


def fit_per_race(features: DataFrame, split: DataFrame, models: list[str], params: dict | None = None,
                 repeats: int = 10, seed: int = 34, feature_cols: list[str] | None = None) -> DataFrame:
    """Train ``models`` separately for every race and score every entrant of that race."""
    ship_library(features.sparkSession)
    params = {**DEFAULT_PARAMS, **(params or {})}
    cols = feature_cols or FEATURES
    rows = (features.select("race_id", "entry_id", "label_s", *cols)
            .join(split.select("entry_id", "is_test"), "entry_id", "inner")
            # an explicit partition count keeps adaptive execution from merging the races into few
            # Python tasks; by race_id itself, Spark would leave out the step where rows lie so already
            .repartition(parallelism(features.sparkSession), F.xxhash64("race_id")).sortWithinPartitions("race_id", "entry_id"))
    return rows.mapInPandas(_races_fn(models, params, repeats, seed, cols), OUT)


def importance_table(fits: DataFrame, column: str = "importance", feature_cols: list[str] | None = None) -> DataFrame:
    """One row per race, model and feature from a per-race fit's importance arrays."""
    names = F.array(*[F.lit(c) for c in (feature_cols or FEATURES)])
    per_race = (fits.where(F.col(column).isNotNull())
                .groupBy("race_id", "model").agg(F.first(column).alias("_imp")))
    return per_race.select("race_id", "model",
                           F.inline(F.arrays_zip(names.alias("feature"), F.col("_imp").alias("importance"))))


def mean_gain_table(fits: DataFrame, feature_cols: list[str] | None = None) -> DataFrame:
    """One row per race, boosted model and feature: splits, their total gain, and the share of mean gains.

    A feature's importance is its gain per split, scaled so that a race's importances sum
    to 1; a feature that no tree splits on has 0.
    """
    names = F.array(*[F.lit(c) for c in (feature_cols or FEATURES)])
    one = (fits.where(F.col("gains").isNotNull()).groupBy("race_id", "model")
           .agg(F.first(F.struct("gains", "splits")).alias("_m")))
    rows = one.select("race_id", "model", F.inline(F.arrays_zip(
        names.alias("feature"), F.col("_m.splits").alias("splits"), F.col("_m.gains").alias("total_gain"))))
    mean = F.coalesce(F.try_divide("total_gain", "splits"), F.lit(0.0))
    total = F.sum(mean).over(Window.partitionBy("race_id", "model"))  # as many rows as there are features
    return rows.withColumn("importance", F.coalesce(F.try_divide(mean, total), F.lit(0.0)))
