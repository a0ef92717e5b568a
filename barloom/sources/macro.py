"""Ingestion of economic series. Frequencies vary, so each series keeps its own dates in one long-format table."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import growth
from barloom.functions.parsing import parse_number
from barloom.functions.timeline import SERIES_DATES
from barloom.operators.cleaning import forward_fill
from barloom.operators.panels import (
    filter_date_range,
    get_latest_records,
    filter_to_members,
)
from barloom.reporting import create_small_df
from barloom.sources.catalogues import as_name_list, require_group_series
from barloom.sources.offenders import PartialResult, quarantine_records


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest fetched numeric value per series and date. Placeholders and malformed values become null."""
    latest = get_latest_records(
        observations.withColumn("obs_value", parse_number("obs_value")),
        ["series_id", "obs_date"],
    )
    return latest.select("series_id", "obs_date", "obs_value")


def ingest_series(
    observations: DataFrame,
    series: DataFrame | str | Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
    skipped_dir: str | None = None,
) -> PartialResult:
    """Ingest observations for ``series`` (IDs or a DataFrame). Quarantine series with no data to ``skipped_dir``."""
    if not isinstance(series, DataFrame):
        series = create_small_df(
            observations.sparkSession,
            [(name,) for name in as_name_list(series)],
            "series_id string",
        )
    in_range = filter_date_range(observations, start, end, "obs_date")
    unmatched = series.join(
        in_range.select("series_id").distinct(), "series_id", "left_anti"
    )
    skipped = quarantine_records(unmatched, "series without data", skipped_dir)
    return PartialResult(
        filter_to_members(get_latest_observations(in_range), series, "series_id"),
        skipped,
    )


def ingest_groups(
    observations: DataFrame,
    groups: DataFrame,
    group_names: str | Sequence[str],
    start: dt.date | None = None,
    end: dt.date | None = None,
    skipped_dir: str | None = None,
) -> PartialResult:
    """Run ``ingest_series`` for all series in the given groups, deduplicating series shared between groups."""
    return ingest_series(
        observations, require_group_series(groups, group_names), start, end, skipped_dir
    )


def build_fetch_report(observations: DataFrame, groups: DataFrame) -> DataFrame:
    """Report the distinct date count and date range per catalogue entry. Series with no data are marked "failed"."""
    series_stats = observations.groupBy("series_id").agg(
        F.count_distinct("obs_date").alias("n_dates"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    return (
        groups.distinct()
        .join(series_stats, "series_id", "left")
        .selectExpr(
            "group_name",
            "series_id",
            "if(n_dates IS NULL, 'failed', 'fetched') AS status",
            "coalesce(n_dates, 0) AS n_observations",
            "first_date",
            "last_date",
        )
    )


def forward_fill_with_change(observations: DataFrame) -> DataFrame:
    """Forward-fill nulls in each series, adding ``was_filled`` and the ``rel_change`` from the previous observation."""
    flagged = observations.withColumn("was_missing", F.isnull("obs_value"))
    filled = forward_fill(flagged, ["obs_value"], SERIES_DATES)
    return filled.select(
        *observations.columns,
        F.expr("was_missing AND obs_value IS NOT NULL").alias("was_filled"),
        growth("obs_value", SERIES_DATES.earlier("obs_value")).alias("rel_change"),
    )
