"""Numeric column expressions that always represent missing values as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"if(abs(`{name}`) < double('inf'), `{name}`, NULL)")


def growth(later: Column | str, earlier: Column | str) -> Column:
    """Return ``later / earlier - 1``, or null if ``earlier`` is zero."""
    return F.try_divide(later, earlier) - 1


def relative_gap(value: Column | str, base: Column | str) -> Column:
    """Return ``(value - base) / base``, or null if ``base`` is zero.

    Floating-point rounding can make this differ from ``growth`` in the last bit, enough to change ties in a ranking.
    """
    return F.try_divide(as_column(value) - as_column(base), base)


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or zero if ``denominator`` is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is zero."""
    return F.try_divide(100 * as_column(numerator), denominator)
