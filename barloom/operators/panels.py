"""Filter, union and deduplicate long-format tables."""

import datetime as dt
import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.dates import TUESDAY, subtract_months, is_day_of_week
from barloom.functions.numeric import as_column, finite
from barloom.schemas import BAR_COLUMNS

RETENTION_YEARS = 2


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def select_base_columns(panel: DataFrame) -> DataFrame:
    """Select the bar columns of a panel, dropping any derived columns."""
    return panel.select(*BAR_COLUMNS)


def filter_date_range(
    df: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    time: str = "trade_date",
) -> DataFrame:
    """Filter to rows dated from ``start`` to ``end``. Both bounds are inclusive and optional."""
    if start is not None:
        df = df.where(F.col(time) >= start)
    if end is not None:
        df = df.where(F.col(time) <= end)
    return df


def retention_start(as_of: dt.date, years: int = RETENTION_YEARS) -> dt.date:
    """Return the earliest date that ``retain_recent`` keeps."""
    return subtract_months(as_of, 12 * years)


def retain_recent(
    panel: DataFrame, as_of: dt.date, years: int = RETENTION_YEARS
) -> DataFrame:
    """Filter to rows dated at most ``years`` calendar years before ``as_of``."""
    return filter_date_range(panel, start=retention_start(as_of, years))


def filter_rebalance_days(
    panel: DataFrame, weekday: int = TUESDAY, time: str = "trade_date"
) -> DataFrame:
    """Filter to rows dated on the weekly rebalance day."""
    return panel.where(is_day_of_week(time, weekday))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    return df.dropna(subset=list(columns))


def sort_panel_partitions(panel: DataFrame) -> DataFrame:
    """Sort each partition by ticker and date before writing. This adds no cost after a time-series window."""
    return panel.sortWithinPartitions("ticker", "trade_date")


def filter_to_members(
    df: DataFrame, members: DataFrame, join_key: str = "ticker"
) -> DataFrame:
    """Filter to rows whose join key appears in ``members``.

    Membership tables grow with the data, so Spark decides from their size whether to broadcast them. Deduplicate
    first where possible: Spark pushes a broadcast join below the aggregation automatically, and a shuffle join
    then has no hot key.
    """
    return df.join(members.select(join_key), join_key, "left_semi")


def union_panels(panels: Iterable[DataFrame]) -> DataFrame:
    """Union panels by column name. Missing columns are filled with null and numeric types are widened."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels
    )


def union_sources(
    panels: Mapping[str, DataFrame], source_col: str = "origin"
) -> DataFrame:
    """Apply ``union_panels``, adding a leading column that identifies each row's source panel."""
    return union_panels(
        panel.select(F.lit(name).alias(source_col), "*")
        for name, panel in panels.items()
    )


def explode_cases(
    label_col: str, cases: Mapping[str | int, Mapping[str, Column | str]]
) -> Column:
    """Build a generator column that explodes each row into one row per case, labelled in ``label_col``.

    Unlike ``DataFrame.unpivot``, this supports multiple values per case and preserves the input partitioning.
    """
    structs = [
        F.struct(
            F.lit(case).alias(label_col),
            *(as_column(value).alias(name) for name, value in values.items())
        )
        for case, values in cases.items()
    ]
    return F.inline(F.array(*structs))


def get_latest_records(
    df: DataFrame, keys: Sequence[str], recency: Column | str = "fetched_at"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire row with the greatest ``recency``, including its null values.

    Using an aggregation rather than a window deduplicates on the map side, so even a heavily skewed key shuffles
    only one row per task.
    """
    latest_values = [
        F.max_by(name, recency).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)
