"""Time-series window functions for long-format tables."""

import dataclasses
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Timeline:
    """A time-series window definition, partitioned by ``key`` and ordered by ``time``.

    Offsets count rows, not calendar time. Use a timeline only on data deduplicated by key and time: partition size
    is then bounded by the calendar, however many duplicates or ticks the source contains. All expressions built from
    one timeline share a single shuffle and sort. ``within`` adds partition columns that split each series into
    independent segments, and ``ties`` adds tiebreaker columns for rows with the same timestamp.
    """

    key: str
    time: str
    within: tuple[str, ...] = ()
    ties: tuple[str, ...] = ()

    @property
    def series(self) -> tuple[str, ...]:
        """The window's partition columns."""
        return (self.key, *self.within)

    @property
    def order(self) -> tuple[str, ...]:
        """The window's sort columns."""
        return (self.time, *self.ties)

    def cut_by(self, column: str) -> "Timeline":
        """Return a copy of this timeline that is also partitioned by ``column``."""
        return dataclasses.replace(self, within=(*self.within, column))

    @property
    def window(self) -> WindowSpec:
        """The window spec, partitioned by series and ordered by time."""
        return Window.partitionBy(*self.series).orderBy(*self.order)

    def earlier(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` ``offset`` rows before the current row (lag)."""
        return F.lag(column, offset).over(self.window)

    def later(self, column: Column | str, offset: int = 1) -> Column:
        """Return the value of ``column`` ``offset`` rows after the current row (lead)."""
        return F.lead(column, offset).over(self.window)

    def carried(self, column: Column | str) -> Column:
        """Forward-fill ``column`` with its last non-null value, with no staleness limit."""
        return self.so_far(F.last(column, ignorenulls=True))

    def so_far(self, aggregate: Column) -> Column:
        """Compute ``aggregate`` cumulatively, up to and including the current row."""
        return aggregate.over(self.window.rowsBetween(Window.unboundedPreceding, 0))

    def overall(self, aggregate: Column) -> Column:
        """Compute ``aggregate`` over the current row's entire window partition."""
        return aggregate.over(
            self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )


TICKER_DAYS = Timeline("ticker", "trade_date")
SECURITY_DAYS = Timeline("permno", "trade_date")
CONTRACT_INTERVALS = Timeline("con_id", "bar_start")
CONTRACT_TICKS = Timeline("con_id", "tick_time", ties=("tick_id",))
SERIES_DATES = Timeline("series_id", "obs_date")
