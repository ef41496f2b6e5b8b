"""Data-quality jobs over the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlane.operators import quality
from pitlane.sources.tables import Tables


def lap_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per race session: deliveries, repeats, corrections, missing values, inaccurate and late rows."""
    return quality.lap_quality_report(Tables(spark, root).laps)


def dimension_key_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Repeated dimension keys; with ``fail`` the job stops with a message when any exist."""
    t = Tables(spark, root)
    report = quality.dimension_key_check(t.schedule, t.roster, t.team_points, t.venues)
    return quality.assert_unique_keys(report) if fail else report
