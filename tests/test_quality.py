"""Tests for each data quality check, with both passing and failing inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barloom.errors import ValidationError
from barloom.jobs.loads import screen_and_build_features
from barloom.operators import quality
from barloom.operators.cleaning import latest_bars
from barloom.sources.landed import read_landed_strict
from tests.builders import (
    FETCHED_AT,
    INF,
    NAN,
    make_bar,
    bars,
    column,
    make_price_history,
    collect_sorted_tuples,
    universe,
    weekday,
    write_parquet_file,
)

TODAY = weekday(0)
REFETCHED_AT = FETCHED_AT + dt.timedelta(hours=1)


def test_valid_history_has_no_findings(spark):
    raw_df = bars(
        spark,
        make_price_history("A", [10, 11, 12]) + make_price_history("OUTSIDER", [-1]),
    )
    assert quality.validate_panel(
        raw_df, universe(spark, ["A", "A", None]), "backfill"
    ).isEmpty()


def test_backfill_checks_report_affected_tickers(spark, reports):
    rows = [
        *make_price_history("NEGATIVE", [10] * 5),
        make_bar("NEGATIVE", weekday(5), open_px=-1, high_px=-INF, low_px=0),
        *make_price_history("NULL", [None, NAN]),
        *make_price_history("THIN", [10] * 2),
        *make_price_history("HALF", [10] * 3),
        *make_price_history("REPEATED", [10] * 6),
        *make_price_history("REPEATED", [10] * 2),
        *make_price_history("SPIKE", [10, None, 30, 10, 10, 10, 10]),
        *make_price_history("SOUND", [10] * 6),
    ]
    universe_df = universe(spark, {row[0] for row in rows} | {"ABSENT"})
    findings = quality.validate_panel(bars(spark, rows), universe_df, "backfill")
    assert collect_sorted_tuples(findings, "check_name", "ticker", "n") == [
        ("all_null", "NULL", 2),
        ("duplicates", "REPEATED", 2),
        ("low_coverage", "NULL", 0),
        ("low_coverage", "THIN", 2),
        ("missing_ticker", "ABSENT", 0),
        ("negative_open", "NEGATIVE", 1),
        ("return_outlier", "SPIKE", 2),
    ]
    assert quality.report_findings(findings, "History") == ()
    assert "History: 7 warnings and 0 critical findings" in reports.text


@pytest.mark.parametrize("mode", ["backfill", "daily"])
def test_universe_without_bars_reports_only_empty_finding(spark, mode):
    findings = quality.validate_panel(
        bars(spark, make_price_history("OUTSIDER", [1])),
        universe(spark, ["A"]),
        mode,
        TODAY,
    )
    assert collect_sorted_tuples(findings, "check_name", "severity", "n") == [
        ("empty", "critical", 0)
    ]


def test_unknown_mode_raises_value_error(spark):
    with pytest.raises(ValueError, match="weekly"):
        quality.validate_panel(bars(spark, []), universe(spark, []), "weekly")


def test_daily_checks_report_severity_and_count(spark):
    raw_df = bars(
        spark,
        [
            make_bar("A", TODAY, close_px=-1),
            make_bar("A", TODAY, close_px=-1),
            make_bar("B", TODAY, None),
        ],
    )
    findings = quality.validate_panel(
        raw_df, universe(spark, "AB"), "daily", weekday(1)
    )
    assert collect_sorted_tuples(findings, "check_name", "severity", "n") == [
        ("all_null_rows", "warning", 1),
        ("coverage", "ok", 2),
        ("duplicates", "warning", 1),
        ("expected_date", "critical", 0),
        ("negative_close", "warning", 2),
    ]


@pytest.mark.parametrize("expected_date", [TODAY, None])
def test_valid_day_reports_only_coverage(spark, expected_date):
    findings = quality.validate_panel(
        bars(spark, [make_bar("A", TODAY)]),
        universe(spark, "A"),
        "daily",
        expected_date,
    )
    assert collect_sorted_tuples(findings, "check_name", "severity") == [
        ("coverage", "ok")
    ]


@pytest.mark.parametrize(
    ("strict_bounds", "at_95"), [(False, "warning"), (True, "critical")]
)
def test_coverage_boundaries(spark, strict_bounds, at_95):
    severity_col = quality.coverage_severity(F.col("id"), F.lit(100), strict_bounds)
    severities = column(
        spark.range(101).withColumn("grade", severity_col), "grade", ["id"]
    )
    assert [severities[n_present] for n_present in (96, 95, 81, 80)] == [
        "ok",
        at_95,
        "warning",
        "critical",
    ]


def test_distinguishes_identical_from_conflicting_duplicates(spark):
    rows = [
        *[make_bar("COPY", TODAY)] * 3,
        *(make_bar("REVISED", TODAY, 10), make_bar("REVISED", TODAY, 11, REFETCHED_AT)),
        *(
            make_bar("MISSING", TODAY, None),
            make_bar("MISSING", TODAY, NAN, REFETCHED_AT),
        ),
        *(make_bar("ZERO", TODAY, 0.0), make_bar("ZERO", TODAY, -0.0, REFETCHED_AT)),
        *make_price_history("FLAT", [10, 10]),
    ]
    assert collect_sorted_tuples(
        quality.find_duplicate_days(bars(spark, rows)).drop("trade_date")
    ) == [
        ("COPY", 2, 1, 1, False),
        ("MISSING", 1, 2, 1, False),
        ("REVISED", 1, 2, 2, True),
        ("ZERO", 1, 2, 1, False),
    ]


def test_strict_validation_prioritizes_errors_by_rule_not_date(spark):
    rows = [
        *(
            make_bar("BOTH", weekday(0), high_px=9),
            make_bar("BOTH", weekday(1), low_px=0),
        ),
        make_bar("CROSSED", TODAY, high_px=9),
        make_bar("GAPPY", TODAY, open_px=NAN),
    ]
    validation_df = quality.validate_tickers_strict(
        latest_bars(bars(spark, rows)), universe(spark, ["ABSENT", "GAPPY", None])
    )
    assert collect_sorted_tuples(
        validation_df, "ticker", "null_open", "first_error", "is_valid"
    ) == [
        ("ABSENT", 0, "empty", False),
        ("BOTH", 0, "non_positive_low", False),
        ("CROSSED", 0, "high_below_low", False),
        ("GAPPY", 1, None, True),
    ]
    quality.require_valid(validation_df.where("ticker = 'GAPPY'"))
    with pytest.raises(ValidationError, match="ABSENT: empty"):
        quality.require_valid(validation_df)


def test_missing_column_raises_even_with_explicit_schema(spark, tmp_path):
    no_volume_df = bars(spark, [make_bar("A", TODAY)]).drop("volume")
    write_parquet_file(no_volume_df, tmp_path / "price_downloads.parquet")
    with pytest.raises(ValidationError, match="volume"):
        read_landed_strict(spark, str(tmp_path), "price_downloads")
    with pytest.raises(ValidationError, match="volume"):
        quality.validate_tickers_strict(no_volume_df)


def test_rejected_ticker_is_reported_without_blocking_valid_tickers(
    spark, tmp_path, reports
):
    downloads = bars(
        spark,
        make_price_history("BAD", [10, 0]) + make_price_history("GAPPY", [10, None]),
    )
    result = screen_and_build_features(downloads, str(tmp_path))
    assert collect_sorted_tuples(result.verdicts, "ticker", "first_error") == [
        ("BAD", "non_positive_open"),
        ("GAPPY", None),
    ]
    assert collect_sorted_tuples(result.features, "ticker", "close_px") == [
        ("GAPPY", 10),
        ("GAPPY", 10),
    ]
    assert (
        collect_sorted_tuples(result.rejected) == [("BAD", "non_positive_open")]
        and "1 tickers rejected" in reports.text
    )
    assert (
        collect_sorted_tuples(result.with_nulls, "ticker") == [("GAPPY",)]
        and "1 tickers with null prices" in reports.text
    )


def test_time_range_coverage_counts_distinct_days_even_outside_range(spark):
    raw_df = bars(
        spark,
        make_price_history("ENOUGH", [None] * 227)
        + make_price_history("SHORT", [1] * 226) * 2,
    )
    date_range = (dt.date(2021, 1, 1), dt.date(2022, 1, 1))
    coverage = quality.compute_time_range_coverage(raw_df, *date_range)
    assert collect_sorted_tuples(
        coverage, "n_days", "expected_days", "is_sufficient"
    ) == [(226, 252, False), (227, 252, True)]
    with pytest.raises(ValueError):
        quality.compute_time_range_coverage(raw_df, *reversed(date_range))
