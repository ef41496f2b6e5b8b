"""Per-race fits equal a brute-force loop that trains each race's learners on its own rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.models import per_race
from pitlane.models import small_learners as sl
from pitlane.operators.features import FEATURES


def _entrants() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    rows = []
    entry = 0
    # race 3 has no labeled rows at all; race 2 has repeated feature values and one unlabeled row
    for race, n in ((1, 12), (2, 9), (3, 5)):
        for i in range(n):
            entry += 1
            x = rng.normal(size=len(FEATURES)) * [2.0, 0.3, 5.0, 0.2, 1.5] + [90, 0.4, 22, 0.6, 92]
            if race == 2:
                x[1] = 0.5
            y = None if race == 3 or (race == 2 and i == 4) else float(x[0] * 0.8 + x[4] * 0.3 + rng.normal())
            rows.append({"race_id": race, "entry_id": entry, "label_s": y, "is_test": i % 5 == 0,
                         **{f: float(v) for f, v in zip(FEATURES, x)}})
    return pd.DataFrame(rows)


def _brute_force(pdf: pd.DataFrame, model: str) -> dict[int, float | None]:
    out = {}
    params = per_race.DEFAULT_PARAMS[model]
    for _, race in pdf.groupby("race_id"):
        race = race.sort_values("entry_id")
        X = race[FEATURES].to_numpy(float)
        y = race["label_s"].to_numpy(float)
        train = ~np.isnan(y) & ~race["is_test"].to_numpy(bool)
        if not train.any():
            out.update({int(e): None for e in race["entry_id"]})
            continue
        if model == "ridge":
            b, w = sl.ridge_fit(X[train], y[train], params["alpha"])
            pred = b + X @ w
        elif model == "svr":
            m = sl.svr_fit(sl.standardize_from(X[train], X[train]), y[train], params["C"], params["gamma"],
                           params["eps"])
            pred = m.predict(sl.standardize_from(X[train], X))
        else:
            pred = sl.boost_fit(X[train], y[train], params["trees"], params["rate"], params["depth"],
                                params["l2"]).predict(X)
        out.update({int(e): float(p) for e, p in zip(race["entry_id"], pred)})
    return out


@pytest.mark.parametrize("model", ["ridge", "gbt", "regularized_gbt", "svr"])
def test_per_race_fit_equals_brute_force(spark, model):
    pdf = _entrants()
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    fits = per_race.fit_per_race(df.drop("is_test"), df.select("entry_id", "is_test"), [model], repeats=2)
    got = {r["entry_id"]: r["pred_s"] for r in fits.collect()}
    want = _brute_force(pdf, model)
    assert set(got) == set(want)
    for e, w in want.items():
        if w is None:
            assert got[e] is None or np.isnan(got[e])
        else:
            assert got[e] == pytest.approx(w, rel=1e-9, abs=1e-9), e


def test_permutation_importance_is_per_race_and_seeded(spark):
    pdf = _entrants()
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None))
    first = per_race.fit_per_race(df.drop("is_test"), df.select("entry_id", "is_test"), ["ridge"], repeats=3)
    again = per_race.fit_per_race(df.drop("is_test"), df.select("entry_id", "is_test"), ["ridge"], repeats=3)
    a = {r["race_id"]: r["perm_importance"] for r in first.collect()}
    b = {r["race_id"]: r["perm_importance"] for r in again.collect()}
    assert a == b
    assert a[3] is None and len(a[1]) == len(FEATURES)
    # the feature the label does not depend on barely moves R²; the leading one does
    assert a[1][0] > abs(a[1][2])


def test_races_fitted_together_equal_races_fitted_alone():
    rng = np.random.default_rng(5)
    data = [(rng.normal(size=(n, 3)).round(1), rng.normal(80, 2, n)) for n in (1, 2, 7, 14, 20)]
    for (X, y), m in zip(data, sl.boost_fit_many(data, trees=30, l2=1.0)):
        alone = sl.boost_fit(X, y, trees=30, l2=1.0)
        assert np.allclose(m.predict(X), alone.predict(X), atol=1e-9) and (m.splits == alone.splits).all()


def test_races_stay_whole_across_batches():
    rows = pd.DataFrame({"race_id": np.repeat([3, 5, 8, 9], [4, 1, 2500, 3])})
    groups = list(per_race._whole_races(iter([rows.iloc[:2], rows.iloc[2:4], rows.iloc[4:900], rows.iloc[900:]])))
    assert [[(g.race_id.iloc[0], len(g)) for g in group] for group in groups] == [[(3, 4), (5, 1)], [(8, 2500)], [(9, 3)]]


def test_features_with_one_value_are_not_scored_again():
    X, y, asked = np.array([[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]]), np.array([1.0, 2.0, 3.0]), []

    def predict(rows):
        asked.append(len(rows))
        return rows[:, 0]

    drops = per_race._permutation(predict, X, y, 4, np.random.default_rng(1))
    assert asked == [3, 4 * 3] and drops[0] > 0 and drops[1] == 0


def test_races_are_spread_over_tasks_wherever_their_rows_lie(spark):
    pdf = _entrants()
    rows = spark.createDataFrame(pdf.drop(columns="is_test"))
    dealt = rows.withColumn("n", F.count("*").over(Window.partitionBy("race_id")))
    split = F.broadcast(spark.createDataFrame(pdf[["entry_id", "is_test"]]))
    plan = per_race.fit_per_race(dealt, split, ["ridge"], repeats=0)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
