"""Queries that turn landed vendor data into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.panels import nullify_non_finite, union_sources
from barloom.plans.parameters import AS_OF, MACRO_GROUP_NAMES, MACRO_START
from barloom.sources import broker, catalogues, constituents, macro
from barloom.sources.landed import read_landed
from barloom.workspace import new_scratch_path


def normalize_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in contract specification defaults and add the instrument key used in panels."""
    return broker.normalize_instruments(read_landed(spark, data_dir, "instruments"))


def broker_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one year of the broker's daily trade bars for all instrument types into one panel."""
    bars_df = read_landed(spark, data_dir, "contract_bars")
    instruments_df = read_landed(spark, data_dir, "instruments")
    return broker.ingest_broker_bars(
        bars_df, instruments_df, AS_OF, look_back="1 Y", bar_size="1 day"
    ).rows


def broker_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the last five trading days of hourly trade bars that overlap regular trading hours."""
    bars_df = read_landed(spark, data_dir, "contract_bars")
    instruments_df = read_landed(spark, data_dir, "instruments")
    return broker.ingest_broker_bars(
        bars_df, instruments_df, AS_OF, look_back="5 D", bar_size="1 hour"
    ).rows


def macro_group_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rate and growth series since 2020 into one typed, long-format table."""
    landed_df = read_landed(spark, data_dir, "macro_observations")
    groups_df = read_landed(spark, data_dir, "macro_groups")
    return macro.ingest_groups(
        landed_df, groups_df, MACRO_GROUP_NAMES, MACRO_START
    ).rows


def macro_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observation count and fetch status of each catalogued series."""
    landed_df = read_landed(spark, data_dir, "macro_observations")
    groups_df = read_landed(spark, data_dir, "macro_groups")
    return macro.build_fetch_report(landed_df, groups_df)


def universe_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars of each universe member and flag members that have none."""
    universes_df = read_landed(spark, data_dir, "universes")
    landed_df = read_landed(spark, data_dir, "daily_bars")
    return catalogues.count_member_bars(universes_df, landed_df)


def constituents_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the index constituents to CSV and read them back."""
    export_dir = new_scratch_path(spark, "constituents")
    constituents.export_constituents(
        read_landed(spark, data_dir, "constituents"), export_dir
    )
    return constituents.read_constituents_export(spark, export_dir)


def share_class_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index constituents whose symbol contains a dot and add the symbol in the broker's format."""
    members_df = read_landed(spark, data_dir, "constituents")
    universes_df = read_landed(spark, data_dir, "universes")
    return constituents.find_share_class_members(members_df, universes_df)


def stack_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union downloaded prices and broker bars, whose schemas differ, into one long-format table."""
    tables = {"download": "price_downloads", "broker": "daily_bars"}
    return nullify_non_finite(
        union_sources(
            {source: read_landed(spark, data_dir, tables[source]) for source in tables}
        )
    )
