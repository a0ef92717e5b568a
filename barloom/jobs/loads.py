"""One-off batch loads of landed files into clean tables."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.errors import ValidationError
from barloom.operators.cleaning import clean_history, latest_bars
from barloom.operators.features import add_daily_features
from barloom.operators.panels import select_base_columns, filter_to_members
from barloom.operators.quality import validate_tickers_strict
from barloom.operators.sizing import broadcast_if_small
from barloom.reporting import report_panel_size
from barloom.schemas import PRICE_COLUMNS
from barloom.sources.csv_files import TOO_LONG, TOO_SHORT
from barloom.sources.downloads import (
    summarize_missing_headers,
    parse_downloads,
    raise_on_invalid_records,
    inspect_downloads,
)
from barloom.sources.offenders import PartialResult, quarantine_records
from barloom.sources.securities import (
    LOADED,
    count_outcomes,
    classify_records,
    read_extracts,
)
from barloom.sources.tables import SnapshotTable
from barloom.workspace import checkpoint, materialize_to_parquet

log = logging.getLogger(__name__)


class ExtractLoadResult(NamedTuple):
    """Loaded ``rows`` and ``rejected`` records read back from storage, with per-extract counts in ``accounts``."""

    rows: DataFrame
    rejected: DataFrame
    accounts: DataFrame

    def report(self) -> DataFrame:
        """Join each rejected record to its extract's record counts. An extract with no rejects gets a single row."""
        with_rejects = self.rejected.join(
            broadcast_if_small(self.accounts), "source_file"
        )
        return with_rejects.unionByName(
            self.accounts.where("n_rejected = 0"), allowMissingColumns=True
        )


def load_security_file(
    spark: SparkSession,
    paths: str | Sequence[str],
    table_dir: str,
    multiline: bool = False,
    fail_on_long_records: bool = False,
) -> ExtractLoadResult:
    """Parse the research vendor's CSV extracts into one table, quarantining records with a wrong field count.

    Quarantined records go to ``<table_dir>/rejected``, and both tables are overwritten. A record with too many fields
    usually has an unquoted comma; with ``fail_on_long_records`` it raises ``ValidationError`` before either table is
    written.

    The extracts are parsed once. After writing, the job verifies the stored schema and reconciles row counts: the
    loaded, filtered and rejected records must add up to the records read.
    """
    classified = materialize_to_parquet(
        classify_records(read_extracts(spark, paths, multiline)), "vendor-records"
    )
    outcome = F.col("outcome")
    if fail_on_long_records and (
        record := classified.where(outcome == TOO_LONG).first()
    ):
        raise ValidationError(
            f"{record.source_file} has a record with too many fields: {record.record_text}"
        )

    malformed = (
        classified.where(outcome.isin(TOO_SHORT, TOO_LONG))
        .withColumnRenamed("outcome", "reason")
        .drop("day")
    )
    rejected = quarantine_records(
        malformed, "records with too few or too many fields", f"{table_dir}/rejected"
    )
    parsed = classified.where(outcome == LOADED).select("day.*")
    table = SnapshotTable(spark, table_dir)
    table.replace(parsed)

    stored = table.read()
    file_counts = checkpoint(count_outcomes(classified))
    n_read, n_filtered = (
        total or 0
        for total in file_counts.agg(F.sum("n_read"), F.sum("n_filtered")).first()
    )
    outcome_counts = stored.count(), n_filtered, rejected.count()
    summary = "{} records read: {} loaded, {} filtered and {} rejected".format(
        n_read, *outcome_counts
    )
    if sum(outcome_counts) != n_read or stored.dtypes != parsed.dtypes:
        raise ValidationError(
            f"{table.path} doesn't read back as written: {summary}, with the types {stored.dtypes}"
        )
    log.info("Loaded and verified %s, %s", table.path, summary)
    return ExtractLoadResult(stored, rejected, file_counts)


def load_downloads(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    tickers: str | Sequence[str] | None = None,
    quarantine: bool = False,
) -> DataFrame:
    """Overwrite the raw table with the downloads for ``tickers`` (all by default) and return the stored rows.

    ``end`` is exclusive. A requested download with missing columns or invalid records raises an error before the table
    is written. With ``quarantine``, invalid records go to ``<table_dir>/rejected`` and the rest are loaded.
    """
    files = inspect_downloads(spark, landing_dir, tickers)
    return _save_raw_tables(
        parse_downloads(files, start, end), table_dir, quarantine
    ).rows


class IngestionResult(NamedTuple):
    """Raw table ``rows`` and ``rejected`` records read back from storage, and a ``report`` with a row per download."""

    rows: DataFrame
    report: DataFrame
    rejected: DataFrame

    def accounts(self) -> DataFrame:
        """Join each rejected record to its ticker's ``n_loaded`` and ``n_rejected`` counts.

        A ticker with no rejects gets a single row.
        """
        counts = self.rejected.groupBy("ticker").agg(F.count("*").alias("n_rejected"))
        totals = checkpoint(
            self.report.select("ticker", "n_loaded")
            .join(counts, "ticker", "left")
            .fillna(0)
        )
        with_rejects = self.rejected.drop("path").join(
            broadcast_if_small(totals), "ticker"
        )
        return with_rejects.unionByName(
            totals.where("n_rejected = 0"), allowMissingColumns=True
        )


def intake_downloads(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    tickers: str | Sequence[str] | None = None,
    quarantine: bool = False,
) -> IngestionResult:
    """Load like ``load_downloads``, but skip files with missing columns and list them in ``<table_dir>/incomplete``.

    The report lists each ``ticker`` with its ``missing_columns``, its loaded row count as ``n_loaded``, the
    ``first_date`` and ``last_date`` loaded, and the prices and volume on ``last_date``.
    """
    files = inspect_downloads(spark, landing_dir, tickers)
    header_checks = summarize_missing_headers(files)
    incomplete = header_checks.where(F.isnotnull("missing_columns"))
    complete = files.join(incomplete, "ticker", "left_anti")
    raw, rejected = _save_raw_tables(
        parse_downloads(complete, start, end), table_dir, quarantine
    )
    quarantine_records(
        incomplete, "downloads without a required column", f"{table_dir}/incomplete"
    )

    value_columns = (*PRICE_COLUMNS, "adj_close", "volume")
    load_stats = raw.groupBy("ticker").agg(
        F.count("*").alias("n_loaded"),
        F.min("trade_date").alias("first_date"),
        F.max(
            F.struct(
                F.col("trade_date").alias("last_date"), "fetched_at", *value_columns
            )
        ).alias("last"),
    )
    report = header_checks.join(load_stats, "ticker", "left").fillna(0, ["n_loaded"])
    return IngestionResult(
        raw, report.select("*", "last.*").drop("last", "fetched_at"), rejected
    )


def _save_raw_tables(
    parsed: PartialResult, table_dir: str, quarantine: bool
) -> PartialResult:
    """Write the raw and rejected tables and return their stored rows.

    The rejected table is always overwritten so that no records remain from a previous load.
    """
    if not quarantine:
        raise_on_invalid_records(parsed.skipped)
    rejected = quarantine_records(
        parsed.skipped, "faulty records of downloads", f"{table_dir}/rejected"
    )
    raw = SnapshotTable(parsed.rows.sparkSession, table_dir).replace(parsed.rows)
    report_panel_size(raw, f"Raw table {table_dir}")
    return PartialResult(raw, rejected)


class ScreenedFeatures(NamedTuple):
    """Features for valid tickers, per-ticker validation results, rejected tickers and tickers with null prices."""

    features: DataFrame
    verdicts: DataFrame
    rejected: DataFrame
    with_nulls: DataFrame


def screen_and_build_features(
    downloads: DataFrame, report_dir: str
) -> ScreenedFeatures:
    """Strictly validate each ticker's downloaded prices, then clean those that pass and add the daily features.

    The ``verdicts``, ``rejected`` and ``null_prices`` tables are saved under ``report_dir`` and referenced in the
    logged warnings. A rejected ticker does not block the others.
    """
    bars = latest_bars(downloads)
    validation = SnapshotTable(
        downloads.sparkSession, f"{report_dir}/verdicts"
    ).replace(validate_tickers_strict(bars))
    rejected = validation.where("NOT is_valid").select("ticker", "first_error")
    with_nulls = validation.where(
        "null_open + null_high + null_low + null_close > 0"
    ).drop("first_error", "is_valid")
    valid_bars = filter_to_members(
        select_base_columns(bars), validation.where("is_valid")
    )
    return ScreenedFeatures(
        add_daily_features(
            clean_history(
                valid_bars.withColumn("volume", F.col("volume").cast("double"))
            )
        ),
        validation,
        quarantine_records(rejected, "tickers rejected", f"{report_dir}/rejected"),
        quarantine_records(
            with_nulls, "tickers with null prices", f"{report_dir}/null_prices"
        ),
    )
