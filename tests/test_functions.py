"""Tests for parsing, numeric and date expressions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barloom.functions import dates
from barloom.functions.numeric import finite, growth, relative_gap
from barloom.functions.parsing import parse_date, parse_number, parse_whole
from barloom.reporting import create_small_df
from tests.builders import INF, NAN, column


def evaluate_expression(spark, expression, values, value_type="string"):
    df = create_small_df(spark, enumerate(values), f"position int, value {value_type}")
    return column(df.withColumn("result", expression("value")), "result", ["position"])


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        ".5": 0.5,
        "7.": 7.0,
        "2.5E-4": 0.00025,
        " -3 ": -3.0,
        "+1e2": 100.0,
        "1e-9999": 0.0,
    }
    # Synthetic, deliberately malformed inputs.
    invalid = [
        None,
        "",
        " ",
        ".",
        "C",
        "NaN",
        "inf",
        "1d",
        "1f",
        "0x10",
        "1,204.5",
        "1e999",
        "e5",
    ]
    invalid += ["1\n", "\t1", "1 2", "\N{ARABIC-INDIC DIGIT ONE}"]
    assert evaluate_expression(spark, parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_whole_preserves_precision_and_returns_null_on_overflow(spark):
    cases = {
        "3": 3,
        "3.0": 3,
        " -4 ": -4,
        "1.5e1": 15,
        "-0.0": 0,
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "3.5": None,
        "1e-30": None,
        "1e30": None,
        "1e-999999999": None,
        "PERMNO": None,
    }
    assert evaluate_expression(spark, parse_whole, cases) == list(cases.values())
    as_int = evaluate_expression(
        spark,
        lambda text: parse_whole(text, "int"),
        ["2147483647", "2147483648", "3e9"],
    )
    assert as_int == [2**31 - 1, None, None]


def test_parse_date_requires_exact_format_and_valid_date(spark):
    leap_days = ["20240229", "2024-02-29", "02/29/2024", " 20240229 "]
    invalid = [
        None,
        "20230229",
        "2024-2-9",
        "2/9/2024",
        "29/02/2024",
        "2024-02-29 10:00",
        "2024",
        "00000101",
    ]
    assert evaluate_expression(spark, parse_date, leap_days + invalid) == [
        dt.date(2024, 2, 29)
    ] * 4 + [None] * len(invalid)


def test_finite_preserves_finite_values_and_nulls_nan_and_infinity(spark):
    numbers = [-0.0, 5e-324, 0.1, -1.7976931348623157e308]
    result = evaluate_expression(
        spark, finite, [*numbers, NAN, INF, -INF, None], "double"
    )
    assert result == [*numbers, None, None, None, None]
    assert math.copysign(1, result[0]) == -1


@pytest.mark.parametrize("change", [growth, relative_gap])
def test_relative_change_from_zero_is_null(spark, change):
    changes = evaluate_expression(
        spark, lambda base: change(F.lit(3.0), base), [2.0, 0.0, -0.0, None], "double"
    )
    assert changes == [0.5, None, None, None]


def test_regular_hours_include_open_and_exclude_close(spark):
    boundary_times = [(9, 29, 59, 999_999), (9, 30), (15, 59, 59, 999_999), (16, 0)]
    timestamps = [dt.datetime(2026, 3, 8, *time) for time in boundary_times]
    assert evaluate_expression(
        spark, dates.in_regular_hours, timestamps, "timestamp_ntz"
    ) == [False, True, True, False]


def test_intervals_ignore_daylight_saving(spark):
    new_york_dst_gap_ts = dt.datetime(2026, 3, 8, 2, 34, 56)
    bar_duration = dates.parse_bar_size("5 mins")
    starts = evaluate_expression(
        spark,
        lambda time: dates.interval_start(time, bar_duration),
        [new_york_dst_gap_ts],
        "timestamp_ntz",
    )
    assert starts == [dt.datetime(2026, 3, 8, 2, 30)]


@pytest.mark.parametrize(
    ("end", "look_back", "start"),
    [
        ("2026-03-17", "5 D", "2026-03-11"),
        ("2026-03-15", "1 D", "2026-03-13"),
        ("2026-03-17", "2 W", "2026-03-04"),
        ("2026-03-31", "1 M", "2026-03-01"),
        ("2024-02-29", "1 Y", "2023-03-01"),
    ],
)
def test_computes_lookback_start_date(end, look_back, start):
    assert (
        dates.get_lookback_start(dt.date.fromisoformat(end), look_back).isoformat()
        == start
    )


@pytest.mark.parametrize("bar_size", ["", "0 mins", "7 mins", "2 days", "1 week"])
def test_bar_size_must_evenly_divide_a_day(bar_size):
    with pytest.raises(ValueError):
        dates.parse_bar_size(bar_size)


def test_rejects_unknown_lookback_unit():
    with pytest.raises(ValueError):
        dates.get_lookback_start(dt.date(2026, 1, 1), "1 Q")
