"""Strict parsers for vendor strings. Unparseable values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import as_column

# A signed ASCII decimal with optional exponent and surrounding spaces. A plain cast would also accept "1d" and "NaN".
_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
NUMBER_PATTERN = rf"\A *{_MANTISSA}(?:[eE][+-]?[0-9]+)? *\z"

# NUMBER_PATTERN with the exponent's magnitude below 1000: rescaling "1e-999999999" as a decimal would stall the task.
_SHORT_EXPONENT_PATTERN = rf"\A *{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,3}})? *\z"

# Supported date formats, each with its 1-based year, month and day positions: yyyyMMdd, yyyy-MM-dd, MM/dd/yyyy.
DATE_LAYOUTS = (
    (r"\A(?!0000)[0-9]{8}\z", 1, 5, 7),
    (r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 1, 6, 9),
    (r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z", 7, 1, 4),
)


def parse_number(text: Column | str) -> Column:
    """Parse ``text`` as a finite double. Return null for letter codes, placeholders and malformed numbers."""
    text = as_column(text)
    # Modulo infinity turns an overflow into NaN and leaves finite values unchanged. A comparison would parse twice.
    return F.when(
        text.rlike(NUMBER_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def parse_whole(text: Column | str, whole_type: str = "bigint") -> Column:
    """Parse ``text`` as an integer, accepting "3.0". Return null if it is fractional or overflows ``whole_type``."""
    text = as_column(text)
    # Casting via decimal preserves precision above 2**53, unlike double. Digit-only strings skip this slower cast.
    rounded = text.try_cast("decimal(20, 0)").try_cast(whole_type)
    is_integer = text.rlike(_SHORT_EXPONENT_PATTERN) & (
        rounded == text.try_cast("double")
    )
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(whole_type)).when(
        is_integer, rounded
    )


def parse_date(text: Column | str) -> Column:
    """Parse ``text`` as a valid date in one of ``DATE_LAYOUTS``, regardless of the session's time parser policy."""
    text = F.trim(text)
    candidates = [
        F.when(
            text.rlike(pattern),
            F.concat_ws(
                "-", text.substr(year, 4), text.substr(month, 2), text.substr(day, 2)
            ),
        )
        for pattern, year, month, day in DATE_LAYOUTS
    ]
    return F.coalesce(*candidates).try_cast("date")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
