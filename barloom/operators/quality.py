"""Data-quality checks. They change nothing and return findings as rows, however many tickers offend.

A finding is "ok", a "warning" that cleaning can live with, or "critical", which stops a load. Every check starts by
collapsing the landed rows to one per ticker and day, so a ticker that was sent over and over overloads no task.
"""

import datetime as dt
import itertools
import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.errors import ValidationError
from barloom.functions.dates import TRADING_DAYS_PER_YEAR
from barloom.functions.numeric import percent
from barloom.operators.cleaning import add_returns, forward_fill, has_price
from barloom.operators.panels import (
    nullify_non_finite,
    explode_cases,
    filter_to_members,
)
from barloom.reporting import create_small_df
from barloom.schemas import BAR_VALUE_COLUMNS, PRICE_COLUMNS
from barloom.workspace import checkpoint

log = logging.getLogger(__name__)

OK = "ok"
WARNING = "warning"
CRITICAL = "critical"

# A day is ok above the first percentage of expected tickers and a warning above the second.
OK_COVERAGE_PCT = 95
WARNING_COVERAGE_PCT = 80

# A ticker's history is thin below this share of the median ticker's.
LOW_COVERAGE_SHARE = 0.5

_PRICE_NAMES = {price.removesuffix("_px"): price for price in PRICE_COLUMNS}
_NEGATIVE_CHECKS = {f"negative_{name}": price for name, price in _PRICE_NAMES.items()}


def validate_panel(
    landed: DataFrame,
    members: DataFrame,
    mode: str,
    expected_date: dt.date | None = None,
) -> DataFrame:
    """The findings of the "backfill" or the "daily" checks on the bars of ``members``."""
    if mode == "backfill":
        return run_backfill_checks(aggregate_day_stats(landed, members), members)
    if mode == "daily":
        return run_daily_checks(
            aggregate_single_run_stats(landed, members, expected_date)
        )
    raise ValueError(f"Unknown validation mode {mode!r}; use 'backfill' or 'daily'")


def report_findings(findings: DataFrame, subject: str) -> tuple[str, ...]:
    """Log the findings by check, with the numbers of warnings and critical ones. Return the critical checks' names."""
    return _log_summary(_summarize_findings(findings), subject)


def report_findings_by_run(
    findings: DataFrame, subject: str
) -> dict[dt.date, tuple[str, ...]]:
    """``report_findings`` for each ``run_date`` in turn, from a single job."""
    runs = itertools.groupby(
        _summarize_findings(findings, "run_date"), lambda row: row.run_date
    )
    return {day: _log_summary(list(rows), f"{subject} {day}") for day, rows in runs}


def _summarize_findings(findings: DataFrame, *by: str) -> list[Row]:
    by_check = findings.groupBy(*by, "check_name", "severity")
    return sorted(
        by_check.agg(F.count("*").alias("findings"), F.sum("n").alias("n")).collect()
    )


def _log_summary(rows: list[Row], subject: str) -> tuple[str, ...]:
    levels = {OK: logging.INFO, WARNING: logging.WARNING, CRITICAL: logging.CRITICAL}
    for *_, check_name, severity, count, n in rows:
        log.log(
            levels[severity],
            "%s: check %s, %d finding(s), n = %d",
            subject,
            check_name,
            count,
            n,
        )
    warnings, criticals = (
        sum(row.findings for row in rows if row.severity == level)
        for level in (WARNING, CRITICAL)
    )
    log.info("%s: %d warnings and %d critical findings", subject, warnings, criticals)
    return tuple(row.check_name for row in rows if row.severity == CRITICAL)


def aggregate_day_stats(
    landed: DataFrame, members: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per member and day: counters over all its landed rows, and the bar of its latest fetch."""
    days = (
        nullify_non_finite(landed)
        .groupBy(*by, "ticker", "trade_date")
        .agg(
            *_row_counters(),
            F.bool_or(F.isnotnull("close_px")).alias("has_close"),
            *(F.max_by(name, "fetched_at").alias(name) for name in BAR_VALUE_COLUMNS),
        )
    )
    return filter_to_members(days, members)


def run_backfill_checks(days: DataFrame, members: DataFrame) -> DataFrame:
    """One warning per check and offending member, from their ``tally_days``.

    Only a history without any bar is critical, and then stands alone.
    """
    per_ticker = (
        add_returns(forward_fill(days, ["close_px"]))
        .groupBy("ticker")
        .agg(
            *_sums("n_rows", "n_all_null", *_NEGATIVE_CHECKS),
            F.count("*").alias("n_bars"),
            F.count_if("has_close").alias("n_closes"),
            F.count_if("is_outlier").alias("n_outliers"),
        )
    )
    per_ticker = checkpoint(per_ticker)
    # The exact median keeps a count per distinct value, and there are no more of those than dates.
    median_closes = per_ticker.agg(F.median("n_closes")).first()[0]
    if median_closes is None:
        schema = "check_name string, ticker string, severity string, n bigint"
        return create_small_df(days.sparkSession, [("empty", "", CRITICAL, 0)], schema)
    checks = {
        "missing_ticker": _finding_columns(F.isnull("n_rows"), F.lit(0)),
        **{name: _count_warning(name) for name in _NEGATIVE_CHECKS},
        "all_null": _finding_columns(F.expr("n_all_null = n_rows"), F.col("n_rows")),
        "low_coverage": _finding_columns(
            F.col("n_closes") < LOW_COVERAGE_SHARE * median_closes, F.col("n_closes")
        ),
        "duplicates": _count_warning("n_rows - n_bars"),
        "return_outlier": _count_warning("n_outliers"),
    }
    expected = _distinct_tickers(members).join(per_ticker, "ticker", "left")
    return _unpivot_findings(expected, ["ticker"], checks).select(
        "check_name", "ticker", "severity", "n"
    )


def aggregate_run_stats(
    landed: DataFrame,
    members: DataFrame,
    run_dates: Iterable[dt.date | None],
    has_repeats: bool = True,
) -> DataFrame:
    """One row of counters for each of ``run_dates``, over the members' bars that have it in column ``run_date``.

    Turn ``has_repeats`` off where a run has one row per ticker and day. Only the tickers' totals are then shuffled.
    """
    if has_repeats:
        days = aggregate_day_stats(landed, members, by=["run_date"])
        parts = days.withColumns(
            {"n_bars": F.lit(1), "n_current": F.expr("int(trade_date = run_date)")}
        )
    else:
        tickers = nullify_non_finite(landed).groupBy("run_date", "ticker")
        own = (
            F.count("*").alias("n_bars"),
            F.expr("count_if(trade_date = run_date) AS n_current"),
        )
        parts = filter_to_members(tickers.agg(*_row_counters(), *own), members)
    counters = ("n_rows", "n_all_null", *_NEGATIVE_CHECKS)
    tallies = parts.groupBy(F.col("run_date").alias("tallied_date")).agg(
        *_sums(*counters, "n_bars"),
        F.count_distinct("ticker").alias("n_tickers"),
        *_sums("n_current"),
    )
    runs = create_small_df(
        landed.sparkSession, [(day,) for day in run_dates], "run_date date"
    )
    return (
        runs.join(tallies, F.expr("run_date <=> tallied_date"), "left")
        .drop("tallied_date")
        .fillna(0)
        .withColumn("n_expected", members.agg(F.count_distinct("ticker")).scalar())
    )


def aggregate_single_run_stats(
    landed: DataFrame, members: DataFrame, run_date: dt.date | None
) -> DataFrame:
    """``tally_runs`` where all bars belong to one run. Without ``run_date`` no particular date is expected."""
    return aggregate_run_stats(
        landed.withColumn("run_date", F.lit(run_date).cast("date")), members, [run_date]
    )


def run_daily_checks(tallies: DataFrame, strict_bounds: bool = False) -> DataFrame:
    """Grade each row of ``tally_runs``. Coverage is always reported, unless the run is empty."""
    has_rows = F.col("n_rows") > 0
    lacks_date = F.expr("run_date IS NOT NULL AND n_current = 0")
    grade = coverage_severity(F.col("n_tickers"), F.col("n_expected"), strict_bounds)
    checks = {
        "empty": _finding_columns(~has_rows, F.lit(0), F.lit(CRITICAL)),
        "coverage": _finding_columns(has_rows, F.col("n_tickers"), grade),
        **_daily_row_checks(),
        "expected_date": _finding_columns(
            has_rows & lacks_date, F.lit(0), F.lit(CRITICAL)
        ),
    }
    return _unpivot_findings(tallies, ["run_date"], checks)


def find_failing_tickers(
    landed: DataFrame, members: DataFrame, run_dates: Iterable[dt.date]
) -> DataFrame:
    """The tickers behind ``daily_findings``: one row per run, check and ticker, absent members included.

    ``n`` counts the ticker's offending rows. "empty" and "expected_date" concern a whole run and have the ticker "".
    """
    run_dates = list(run_dates)
    per_ticker = checkpoint(
        aggregate_day_stats(
            landed.where(F.col("run_date").isin(run_dates)), members, by=["run_date"]
        )
        .groupBy("run_date", "ticker")
        .agg(
            *_sums("n_rows", "n_all_null", *_NEGATIVE_CHECKS),
            F.count("*").alias("n_bars"),
            F.expr("bool_or(trade_date = run_date) AS is_current"),
        )
    )
    has_own_day = dict(
        per_ticker.groupBy("run_date").agg(F.bool_or("is_current")).collect()
    )
    stale = [day for day in run_dates if not has_own_day.get(day)]
    rows = [
        (day, "expected_date" if day in has_own_day else "empty", "", 0)
        for day in stale
    ]
    whole_runs = create_small_df(
        landed.sparkSession,
        rows,
        "run_date date, check_name string, ticker string, n bigint",
    )

    runs_with_rows = F.lit(list(has_own_day)).cast("array<date>")
    expected = _distinct_tickers(members).withColumn(
        "run_date", F.explode(runs_with_rows)
    )
    checks = {
        "missing_ticker": _finding_columns(F.isnull("n_rows"), F.lit(0)),
        **_daily_row_checks(),
    }
    by_ticker = _unpivot_findings(
        expected.join(per_ticker, ["run_date", "ticker"], "left"),
        ["run_date", "ticker"],
        checks,
    )
    return whole_runs.union(by_ticker.select(*whole_runs.columns))


def coverage_severity(
    present: Column, expected: Column, strict_bounds: bool = False
) -> Column:
    """The grade of a day's ticker coverage, compared in whole numbers.

    With ``strict_bounds`` the warning band is open at both ends, so exactly 95% is critical.
    """
    hundredfold = 100 * present
    is_warning = hundredfold > WARNING_COVERAGE_PCT * expected
    if strict_bounds:
        is_warning &= hundredfold < OK_COVERAGE_PCT * expected
    return (
        F.when(hundredfold > OK_COVERAGE_PCT * expected, OK)
        .when(is_warning, WARNING)
        .otherwise(CRITICAL)
    )


def compute_coverage_history(landed: DataFrame, memberships: DataFrame) -> DataFrame:
    """Grade every universe on every date that has any bar. ``memberships`` has one row per universe and ticker."""
    ticker_days = landed.select("ticker", "trade_date").distinct()
    member_days = ticker_days.join(memberships, "ticker")
    present = member_days.groupBy("universe", "trade_date").agg(
        F.count("*").alias("n_present")
    )
    calendar = landed.agg(F.collect_set("trade_date")).scalar()
    return (
        memberships.groupBy("universe")
        .agg(F.count("*").alias("n_expected"))
        .withColumn("calendar", calendar)
        .select("universe", F.explode("calendar").alias("trade_date"), "n_expected")
        .join(present, ["universe", "trade_date"], "left")
        .fillna(0, ["n_present"])
        .withColumn("coverage_pct", percent("n_present", "n_expected"))
        .withColumn(
            "severity", coverage_severity(F.col("n_present"), F.col("n_expected"))
        )
    )


def find_duplicate_days(landed: DataFrame) -> DataFrame:
    """The ticker days that were landed more than once, and whether their versions disagree."""
    day = ["ticker", "trade_date"]
    # Copies collapse first. What remains of a day is one row per fetch, so one more shuffle serves all that follows.
    fetches = (
        nullify_non_finite(landed)
        .groupBy(*day, "fetched_at", *BAR_VALUE_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    by_version = fetches.repartition(*day).groupBy(*day, *BAR_VALUE_COLUMNS)
    versions = by_version.agg(*_sums("n_rows"), F.count("*").alias("n_fetches"))
    return (
        versions.groupBy(*day)
        .agg(
            (F.sum("n_rows") - 1).alias("n_extra"),
            *_sums("n_fetches"),
            F.count("*").alias("n_versions"),
        )
        .where("n_extra > 0")
        .withColumn("is_conflict", F.col("n_versions") > 1)
    )


def require_bar_columns(columns: Sequence[str]) -> None:
    """Raise unless ``columns`` has the four prices and the volume."""
    missing = [name for name in BAR_VALUE_COLUMNS if name not in columns]
    if missing:
        raise ValidationError(f"Missing required columns: {', '.join(missing)}")


def validate_tickers_strict(
    bars: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """One verdict per ticker of ``bars`` or ``expected``, naming its first error. Null prices are only counted.

    ``bars`` has one row per ticker and day.
    """
    require_bar_columns(bars.columns)
    rules = {
        f"non_positive_{name}": F.col(price) <= 0
        for name, price in _PRICE_NAMES.items()
    }
    rules["high_below_low"] = F.col("high_px") < F.col("low_px")
    verdicts = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"),
        *(
            F.count_if(F.isnull(price)).alias(f"null_{name}")
            for name, price in _PRICE_NAMES.items()
        ),
        F.coalesce(
            *(F.when(F.bool_or(is_broken), name) for name, is_broken in rules.items())
        ).alias("first_error"),
    )
    if expected is not None:
        verdicts = verdicts.join(_distinct_tickers(expected), "ticker", "full").fillna(
            0
        )
    first_error = F.when(F.col("n_bars") == 0, "empty").otherwise(F.col("first_error"))
    return verdicts.withColumn("first_error", first_error).withColumn(
        "is_valid", F.isnull("first_error")
    )


def require_valid(verdicts: DataFrame) -> None:
    """Raise for the first rejected ticker of ``strict_verdicts``, for callers that want all tickers or none."""
    rejected = verdicts.where("NOT is_valid").orderBy("ticker").first()
    if rejected:
        raise ValidationError(f"{rejected.ticker}: {rejected.first_error}")


def compute_time_range_coverage(
    landed: DataFrame, start: dt.date, end: dt.date, min_coverage: float = 0.9
) -> DataFrame:
    """Each ticker's number of days, wherever they lie, against the trading days expected from ``start`` to ``end``."""
    if end <= start:
        raise ValueError("The expected range must end after it starts")
    expected_days = (end - start).days * TRADING_DAYS_PER_YEAR / 365
    coverage = F.col("n_days") / expected_days
    return (
        landed.groupBy("ticker")
        .agg(F.count_distinct("trade_date").alias("n_days"))
        .withColumns({"expected_days": F.lit(expected_days), "coverage": coverage})
        .withColumn("is_sufficient", F.col("coverage") >= min_coverage)
    )


def _distinct_tickers(listed: DataFrame) -> DataFrame:
    return listed.select("ticker").dropna().distinct()


def _row_counters() -> list[Column]:
    negative = (
        F.count_if(F.col(price) < 0).alias(name)
        for name, price in _NEGATIVE_CHECKS.items()
    )
    return [
        F.count("*").alias("n_rows"),
        F.count_if(~has_price()).alias("n_all_null"),
        *negative,
    ]


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _finding_columns(
    applies: Column, n: Column, severity: Column | None = None
) -> dict[str, Column]:
    return {
        "severity": F.when(applies, WARNING if severity is None else severity),
        "n": n.cast("bigint"),
    }


def _count_warning(count: str) -> dict[str, Column]:
    return _finding_columns(F.expr(count) > 0, F.expr(count))


def _daily_row_checks() -> dict[str, dict[str, Column]]:
    return {
        **{name: _count_warning(name) for name in _NEGATIVE_CHECKS},
        "all_null_rows": _count_warning("n_all_null"),
        "duplicates": _count_warning("n_rows - n_bars"),
    }


def _unpivot_findings(
    tallies: DataFrame,
    subject: Sequence[str],
    checks: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    return tallies.select(*subject, explode_cases("check_name", checks)).where(
        F.isnotnull("severity")
    )
