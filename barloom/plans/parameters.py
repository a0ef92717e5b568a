"""Parameters for the predefined queries. The underlying jobs and operators are not tied to these values."""

import datetime as dt

UNIVERSE = "broad"
WATCHLIST = "watchlist"

BACKFILL_START = dt.date(2023, 1, 1)
BACKFILL_END = dt.date(2026, 3, 9)
AS_OF = dt.date(2026, 3, 17)

# Start date of the watchlist feature request.
REQUEST_START = dt.date(2024, 3, 9)

# Dates on which the saved direction model is retrained, as of market close.
RETRAINING_DAYS = (dt.date(2024, 12, 31), dt.date(2025, 6, 30), dt.date(2025, 12, 31))

# Every calendar day after the backfill, through the as-of date.
RUN_DAYS = tuple(
    BACKFILL_END + dt.timedelta(days=offset + 1)
    for offset in range((AS_OF - BACKFILL_END).days)
)

# The first fetch day after an outage, on which lagging tickers catch up.
CATCH_UP_DAY = dt.date(2026, 3, 12)

# A day whose fetch passes the data quality gate despite missing some tickers.
PARTIAL_COVERAGE_DAY = dt.date(2026, 3, 13)

DOWNLOAD_START = dt.date(2020, 1, 1)
DOWNLOAD_END = dt.date(2020, 12, 31)
EXPECTED_DOWNLOAD_END = dt.date(2021, 3, 31)

MACRO_GROUP_NAMES = ("rates", "growth")
MACRO_START = dt.date(2020, 1, 1)
