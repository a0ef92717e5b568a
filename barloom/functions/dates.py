"""Trading calendar helpers for regular hours, bar sizes and lookbacks, all independent of the session time zone."""

import calendar
import datetime as dt
import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import as_column

TRADING_DAYS_PER_YEAR = 252
WEEKS_PER_YEAR = 52
TUESDAY = 1

# Regular trading hours as offsets from midnight. The open is inclusive and the close is exclusive.
MARKET_OPEN = dt.timedelta(hours=9, minutes=30)
MARKET_CLOSE = dt.timedelta(hours=16)

ONE_DAY = dt.timedelta(days=1)
_BAR_UNITS = {"sec": "seconds", "min": "minutes", "hour": "hours", "day": "days"}


def parse_bar_size(bar_size: str) -> dt.timedelta:
    """Parse a broker bar size such as "30 secs", "1 min", "5 mins", "1 hour" or "1 day" into a duration."""
    match = re.fullmatch(r"([1-9][0-9]*) (sec|min|hour|day)s?", bar_size)
    if not match:
        raise ValueError(f"Unknown bar size {bar_size!r}")
    duration = dt.timedelta(**{_BAR_UNITS[match[2]]: int(match[1])})
    if ONE_DAY % duration:
        raise ValueError(f"Bars of {bar_size!r} don't divide a day")
    return duration


def subtract_months(date: dt.date, months: int) -> dt.date:
    """Subtract ``months`` from ``date``, clamping to the last day of the resulting month."""
    year, month = divmod(date.year * 12 + date.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(date.day, calendar.monthrange(year, month + 1)[1])
    )


def get_lookback_start(end: dt.date, lookback: str) -> dt.date:
    """Return the start date of the lookback window that ends on ``end``, inclusive.

    "5 D" counts weekdays, while "2 W", "6 M" and "1 Y" are calendar periods.
    """
    match = re.fullmatch(r"([1-9][0-9]*) ([DWMY])", lookback)
    if not match:
        raise ValueError(f"Unknown look-back {lookback!r}")
    count, unit = int(match[1]), match[2]
    if unit == "D":
        return np.busday_offset(end, 1 - count, roll="backward").item()
    if unit == "W":
        return end - dt.timedelta(weeks=count) + ONE_DAY
    return subtract_months(end, count if unit == "M" else 12 * count) + ONE_DAY


def start_of_day(date: dt.date) -> Column:
    """Return midnight on ``date`` as a timestamp.

    Comparing a timestamp column with it allows Parquet predicate pushdown, which casting the column to a date prevents.
    """
    return F.lit(date).cast("timestamp_ntz")


def to_calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(time).cast("date")


def is_day_of_week(date: Column | str, weekday: int = TUESDAY) -> Column:
    """Return whether ``date`` falls on ``weekday``, where Monday is 0."""
    return F.weekday(date) == weekday


def interval_start(time: Column | str, duration: dt.timedelta) -> Column:
    """Return the start of the midnight-aligned tumbling window that contains ``time``."""
    return F.window(time, f"{int(duration.total_seconds())} seconds").getField("start")


def _time_of_day(time: Column | str) -> Column:
    return as_column(time) - to_calendar_date(time).cast("timestamp_ntz")


def in_regular_hours(time: Column | str) -> Column:
    """Return whether a timestamp is within regular trading hours."""
    time_of_day = _time_of_day(time)
    return (time_of_day >= MARKET_OPEN) & (time_of_day < MARKET_CLOSE)


def overlaps_regular_hours(bar_start: Column | str, duration: dt.timedelta) -> Column:
    """Return whether any part of a bar is within regular trading hours."""
    time_of_day = _time_of_day(bar_start)
    return (time_of_day > MARKET_OPEN - duration) & (time_of_day < MARKET_CLOSE)
