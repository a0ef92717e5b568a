"""Rolling means and standard deviations that are null until their window is full.

Spark recomputes a sliding frame for every row, so a 63-row standard deviation costs 63 updates per row. Differencing
cumulative sums would be cheap, but one price spike would degrade the precision of every later window. Instead, each
row stores partial aggregates for the short block of rows ending at it, and a long window combines the aggregates of
its non-overlapping blocks. Each result depends only on its own window, and is null if any row is null or missing.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.timeline import Timeline

# Close to the square root of typical window sizes, and a divisor of a trading month and quarter.
BLOCK_ROWS = 7


@dataclass(frozen=True)
class RollingMean:
    """The mean of ``column`` over the last ``rows`` rows, including the current row."""

    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError("A rolling mean needs at least one row")


@dataclass(frozen=True)
class RollingStd:
    """The sample standard deviation of ``column`` over the last ``rows`` rows, multiplied by ``scale``."""

    column: str
    rows: int
    scale: float = 1.0

    def __post_init__(self) -> None:
        if self.rows < 2:
            raise ValueError("A rolling standard deviation needs at least two rows")


Rolling = RollingMean | RollingStd


@dataclass(frozen=True)
class _WindowSegment:
    """A contiguous part of a window (a full block or a single row) ending ``back`` rows before the current row."""

    column: str
    rows: int
    back: int

    @property
    def total(self) -> str:
        """The quoted name of the column that holds the segment's sum."""
        return f"`_total_{self.column}_{self.rows}_{self.back}`"

    @property
    def squares(self) -> str:
        """The quoted name of the column that holds the sum of squared deviations from the segment's mean."""
        return f"`_squares_{self.column}_{self.rows}_{self.back}`"


def add_rolling(
    panel: DataFrame, statistics: Mapping[str, Rolling], timeline: Timeline
) -> DataFrame:
    """Add one column per rolling statistic, computing all of them in two passes over the sorted series."""
    if not statistics:
        return panel
    block_segments = {
        statistic.column: [
            _WindowSegment(statistic.column, 1, offset) for offset in range(BLOCK_ROWS)
        ]
        for statistic in statistics.values()
    }
    block_stats = _with_segment_stats(
        panel, block_segments.values(), timeline
    ).selectExpr(
        *(f"`{name}`" for name in panel.columns),
        *(
            f"{_sum_sql(segments)} AS `_block_total_{column}`"
            for column, segments in block_segments.items()
        ),
        *(
            f"{_squares(segments)} AS `_block_squares_{column}`"
            for column, segments in block_segments.items()
        ),
    )
    segment_stats = _with_segment_stats(
        block_stats, map(_split_window, statistics.values()), timeline
    )
    passthrough_cols = [name for name in panel.columns if name not in statistics]
    return segment_stats.select(
        *passthrough_cols,
        *(
            F.expr(_statistic_sql(statistic)).alias(name)
            for name, statistic in statistics.items()
        ),
    )


def _split_window(statistic: Rolling) -> list[_WindowSegment]:
    """Split the window into as many full blocks as fit, followed by single rows for the remainder."""
    n_covered = statistic.rows - statistic.rows % BLOCK_ROWS
    blocks = [
        _WindowSegment(statistic.column, BLOCK_ROWS, offset)
        for offset in range(0, n_covered, BLOCK_ROWS)
    ]
    return blocks + [
        _WindowSegment(statistic.column, 1, offset)
        for offset in range(n_covered, statistic.rows)
    ]


def _with_segment_stats(
    df: DataFrame, windows: Iterable[list[_WindowSegment]], timeline: Timeline
) -> DataFrame:
    """Add each segment's partial aggregates to the current row. Spark prunes the columns that no statistic uses."""
    partition_by, order_by = (
        ", ".join(f"`{name}`" for name in names)
        for names in (timeline.series, timeline.order)
    )
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"

    def lag_sql(expr: str, offset: int) -> str:
        return f"lag({expr}, {offset}) OVER ({window_spec})" if offset else expr

    columns = []
    for segment in dict.fromkeys(segment for window in windows for segment in window):
        if segment.rows == 1:
            total = f"double({lag_sql(f'`{segment.column}`', segment.back)})"
            squares = "0D"
        else:
            total = lag_sql(f"`_block_total_{segment.column}`", segment.back)
            squares = lag_sql(f"`_block_squares_{segment.column}`", segment.back)
        columns += [f"{total} AS {segment.total}", f"{squares} AS {segment.squares}"]
    return df.selectExpr("*", *columns)


def _sum_sql(segments: list[_WindowSegment]) -> str:
    return f"({' + '.join(segment.total for segment in segments)})"


def _squares(segments: list[_WindowSegment]) -> str:
    """Build the SQL for the sum of squared deviations from the segments' combined mean.

    Deviations are measured from the current value and then corrected (the shifted data algorithm). That value is in
    the window, so the correction is never much larger than the result, which avoids catastrophic cancellation.
    """
    current = f"`{segments[0].column}`"
    n_rows = sum(segment.rows for segment in segments)
    shifted_squares = " + ".join(
        f"{segment.squares} + {segment.rows} * pow({segment.total} / {segment.rows} - {current}, 2)"
        for segment in segments
    )
    return f"abs({shifted_squares} - {n_rows} * pow({_sum_sql(segments)} / {n_rows} - {current}, 2))"


def _statistic_sql(statistic: Rolling) -> str:
    segments = _split_window(statistic)
    if isinstance(statistic, RollingMean):
        return f"{_sum_sql(segments)} / {statistic.rows}"
    return f"sqrt({_squares(segments)} / {statistic.rows - 1}) * {float(statistic.scale)!r}D"
