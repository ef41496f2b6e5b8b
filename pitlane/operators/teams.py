"""Team strength from championship points, and entrants whose lookups miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEASON = ["series", "season"]


def team_score_table(team_points: DataFrame) -> DataFrame:
    """Points divided by the season's best team points, before any join (null if that best is 0)."""
    best = team_points.groupBy(*SEASON).agg(F.max("points").alias("_best"))
    return (team_points.join(best, SEASON, "inner")
            .select(*SEASON, "team", F.try_divide(F.col("points").cast("double"), F.col("_best")).alias("team_score")))


def team_scores(roster: DataFrame, team_points: DataFrame) -> DataFrame:
    """Per roster row, the score of the exactly matching team (case and spaces count)."""
    scores = team_score_table(team_points)
    return (roster.select("roster_id", *SEASON, "driver", "team")
            .join(scores, SEASON + ["team"], "left")
            .select("roster_id", *SEASON, "driver", "team", "team_score"))


def unmatched_entrants(entries: DataFrame, schedule: DataFrame, roster: DataFrame,
                       team_points: DataFrame) -> DataFrame:
    """Entries whose driver is not on the season roster or whose team finds no points row."""
    teams = team_points.select(*SEASON, "team").distinct().withColumn("_has_points", F.lit(True))
    rost = roster.select(*SEASON, "driver", "team").withColumn("_on_roster", F.lit(True))
    e = (entries.select("entry_id", "race_id", "driver")
         .join(schedule.select("race_id", *SEASON), "race_id", "left")
         .join(rost, SEASON + ["driver"], "left")
         .join(teams, SEASON + ["team"], "left"))
    reason = (F.when(F.col("_on_roster").isNull(), F.lit("not_on_roster"))
              .when(F.col("team").isNull(), F.lit("no_team"))
              .when(F.col("_has_points").isNull(), F.lit("team_not_in_points")))
    return (e.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("entry_id", "race_id", *SEASON, "driver", "team", "reason"))
