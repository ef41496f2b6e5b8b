"""Column expressions used across operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tyre compounds that mark a lap as run in wet conditions.
WET_COMPOUNDS = ("WET", "INTERMEDIATE")

# Quick-lap threshold as an exact ratio 107/100 of the session's fastest lap.
QUICK_RATIO_NUM = 107
QUICK_RATIO_DEN = 100

# A numeric qualifying time: digits, optionally one decimal point followed by digits.
NUMERIC_TIME_PATTERN = r"^[0-9]+(\.[0-9]+)?$"


def ms_to_s(col: str | Column) -> Column:
    """Integer milliseconds to fractional seconds (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(1000.0)


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_quick(lap_ms: str | Column, fastest_ms: str | Column) -> Column:
    """True when a lap is strictly below 107% of the fastest lap, in exact integer arithmetic."""
    lap = F.col(lap_ms) if isinstance(lap_ms, str) else lap_ms
    best = F.col(fastest_ms) if isinstance(fastest_ms, str) else fastest_ms
    return lap.isNotNull() & (lap * QUICK_RATIO_DEN < best * QUICK_RATIO_NUM)


def is_wet_lap(compound: str | Column = "compound", lap_ms: str | Column = "lap_time_ms",
               slow_s: float | None = 110.0) -> Column:
    """Wet when the tyre is a wet compound or (if ``slow_s`` is set) the lap is slower than it.

    Never null: a missing compound or lap time counts as dry.
    """
    comp = F.col(compound) if isinstance(compound, str) else compound
    lap = F.col(lap_ms) if isinstance(lap_ms, str) else lap_ms
    cond = F.when(comp.isin(*WET_COMPOUNDS), F.lit(True))
    if slow_s is not None:
        cond = cond.when(lap > F.lit(int(round(slow_s * 1000))), F.lit(True))
    return cond.otherwise(F.lit(False))


def wet_reason(compound: str | Column = "compound", lap_ms: str | Column = "lap_time_ms",
               slow_s: float | None = 110.0) -> Column:
    """Why a lap is wet: ``compound`` (wins when both hold), ``slow``, else ``dry``."""
    comp = F.col(compound) if isinstance(compound, str) else compound
    lap = F.col(lap_ms) if isinstance(lap_ms, str) else lap_ms
    cond = F.when(comp.isin(*WET_COMPOUNDS), F.lit("compound"))
    if slow_s is not None:
        cond = cond.when(lap > F.lit(int(round(slow_s * 1000))), F.lit("slow"))
    return cond.otherwise(F.lit("dry"))


def round_half_even(col: str | Column, places: int) -> Column:
    """Round to ``places`` decimals with ties to even, on the binary double value."""
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * scale) / scale


def key_text(*cols: str) -> Column:
    """Key columns as one text value joined by '|', with nulls spelled ``null``."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def _parse_day(season: Column, date_text: Column) -> Column:
    """Calendar date from the season year and ``May 4`` text (any letter case), or null."""
    text = F.concat_ws(" ", season.cast("string"), F.initcap(F.lower(strip_ws(date_text))))
    return F.try_to_date(text, "yyyy MMMM d")


def _day_at(day: Column, hhmm: Column) -> Column:
    """``day`` at wall-clock ``H:MM``, as a timestamp without time zone (no zone arithmetic)."""
    hours = F.regexp_extract(hhmm, r"^([0-9]{1,2}):([0-9]{2})$", 1)
    minutes = F.regexp_extract(hhmm, r"^([0-9]{1,2}):([0-9]{2})$", 2)
    offset = F.make_dt_interval(F.lit(0), hours.try_cast("int"), minutes.try_cast("int"), F.lit(0))
    return day.cast("timestamp_ntz") + offset


def race_start_ts(season: str | Column = "season", date_text: str | Column = "date_text",
                  time_text: str | Column = "time_text", default_time: str = "06:00") -> Column:
    """Start timestamp (no time zone) from season year, ``May 4`` date text and ``HH:MM`` time.

    White space around the texts is ignored, a missing time means ``default_time``,
    and a missing or unparsable date gives null.
    """
    s = F.col(season) if isinstance(season, str) else season
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return _day_at(_parse_day(s, d), F.coalesce(strip_ws(t), F.lit(default_time)))


def race_day_at(season: str | Column = "season", date_text: str | Column = "date_text",
                time_of_day: str = "06:00") -> Column:
    """Race day (season year and ``May 4`` date text) at a fixed time of day, or null."""
    s = F.col(season) if isinstance(season, str) else season
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    return _day_at(_parse_day(s, d), F.lit(time_of_day))
