"""The newest version of every lap: stored once, read by every job that looks at past laps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitlane.operators.pace import newest_history_laps
from pitlane.runtime import materialize_once
from pitlane.sources.tables import Tables, table_path


def newest_laps(t: Tables) -> DataFrame:
    """One newest row per lap of the feed.

    The first job of an application shuffles the feed on ``lap_id`` and stores the result;
    later ones read that table until the feed changes.
    """
    name = "newest-laps-readable" if t.skip_unreadable else "newest-laps"
    return materialize_once(newest_history_laps(t.laps), name, table_path(t.root, "laps"))
