"""Pace of drivers who drove different races: each race's own pace is taken out.

A lap's time is taken as its race's value plus its driver's value, both fitted by least squares
over all laps of a series season. Only lap counts and sums per race and driver enter the fit, so
laps are summed where they lie, and a season is a small table however many laps it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.operators.pace import SEASON, with_season
from pitlane.runtime import ship_library

GAPS = "series string, season int, driver string, linked_group string, races bigint, laps bigint, gap_s double"


def linked_drivers(race: np.ndarray, driver: np.ndarray) -> np.ndarray:
    """For each driver number, the smallest one that it shares races with, directly or through others."""
    group = np.arange(driver.max() + 1)
    while True:
        least = np.full(race.max() + 1, len(group))
        np.minimum.at(least, race, group[driver])
        reached = group.copy()
        np.minimum.at(reached, driver, least[race])
        if (reached == group).all():
            return group
        group = reached


def season_gaps(sums: pd.DataFrame) -> pd.DataFrame:
    """Driver values of one season from its ``laps`` and ``sum_ms`` per race and driver.

    With the race values eliminated, one linear equation per driver is left. They fix a group of
    linked drivers up to a constant; the added group terms make its values sum to 0.
    """
    race, races = pd.factorize(sums["race_id"])
    driver, names = pd.factorize(sums["driver"], sort=True)
    laps = np.zeros((len(names), len(races)))
    np.add.at(laps, (driver, race), sums["laps"].to_numpy(dtype=float))
    seconds = np.zeros_like(laps)
    np.add.at(seconds, (driver, race), sums["sum_ms"].to_numpy(dtype=float) / 1000)
    group = linked_drivers(race, driver)
    in_race = laps.sum(0)
    left = np.diag(laps.sum(1)) - laps / in_race @ laps.T + (group[:, None] == group)
    right = (seconds - laps * (seconds.sum(0) / in_race)).sum(1)
    return pd.DataFrame({"series": sums["series"].iloc[0], "season": sums["season"].iloc[0], "driver": names,
                         "linked_group": np.asarray(names)[group], "races": (laps > 0).sum(1), "laps": laps.sum(1).astype(np.int64),
                         "gap_s": np.linalg.solve(left, right)})


def race_adjusted_pace(clean: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each driver's gap in seconds to the drivers linked with them, per series season; negative is fast.

    ``clean`` holds clean laps with ``race_id, driver, lap_time_ms``; those without a driver or of an
    unscheduled race are left out. ``linked_group`` names the smallest driver code among the linked ones.
    """
    ship_library(clean.sparkSession)
    sums = clean.where(F.col("driver").isNotNull() & F.col("lap_time_ms").isNotNull()).groupBy("race_id", "driver").agg(
        F.count("*").alias("laps"), F.sum("lap_time_ms").alias("sum_ms"))
    return with_season(sums, schedule).groupBy(*SEASON).applyInPandas(season_gaps, GAPS)
