"""Season, UTC date and time-of-day helpers, all independent of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEASONS = ["winter", "spring", "summer", "autumn"]
DAYS_PER_YEAR = 365.25


def season(day: Column) -> Column:
    """Return the meteorological season (three months each, with winter starting in December)."""
    return F.get(F.lit(SEASONS), (F.month(day) % 12 / 3).cast("int"))


def encode_day_of_year(day: Column) -> dict[str, Column]:
    """Encode the day of year as cyclical sine and cosine features, so 31 December is adjacent to 1 January."""
    angle = 2 * math.pi * F.dayofyear(day) / DAYS_PER_YEAR
    return {"season_sin": F.sin(angle), "season_cos": F.cos(angle)}


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def window_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / window_seconds) * window_seconds
    )


def parse_clock_minutes(text: Column) -> Column:
    """Parse ``H:MM`` or ``HH:MM`` into minutes since midnight; return null for any other format."""
    hours, minutes = (
        F.substring_index(text, ":", count).try_cast("int") for count in (1, -1)
    )
    return F.when(text.rlike(r"\A\d\d?:\d\d\z"), hours * 60 + minutes)


def format_clock_minutes(minutes: Column) -> Column:
    """Format minutes since midnight as zero-padded ``HH:MM``."""
    parts = [F.floor(minutes / 60), minutes % 60]
    return F.concat_ws(
        ":",
        *(F.concat(F.when(n < 10, "0").otherwise(""), n.cast("string")) for n in parts),
    )
