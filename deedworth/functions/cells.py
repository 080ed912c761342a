"""Expressions for cleaning and parsing raw values: missing-value markers, numeric strings and dates."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, isnan, substring, translate, when

# Sentinel strings for missing values. Matching is exact: '-' and '0.0' are ordinary values.
MISSING_VALUE_MARKERS = (" -  ", "0")

# Spark's cast is too lenient for validation: it also accepts '950f', 'Infinity' and hexadecimal strings.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
DAY_PATTERN = r"\A[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison covers both."""
    return F.abs(number) < math.inf


def unmarked_text(
    text: Column, markers: Sequence[str] = MISSING_VALUE_MARKERS
) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*markers), text)


def null_if_zero_or_nan(number: Column) -> Column:
    """Replace 0 and NaN with null."""
    return when((number != 0) & ~isnan(number), number)


def to_number(text: Column, markers: Sequence[str] = ()) -> Column:
    """Parse decimal or scientific notation as a finite double. Return null for invalid input and ``markers``."""
    number = text.try_cast("double")
    is_number = text.rlike(NUMBER_PATTERN) & is_finite(number)
    return when(~text.isin(*markers) & is_number if markers else is_number, number)


def to_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Return null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def is_malformed(text: Column) -> Column:
    """Return true for non-null strings that are neither a missing-value marker nor a valid number."""
    return (
        text.isNotNull() & ~text.isin(*MISSING_VALUE_MARKERS) & to_number(text).isNull()
    )


def to_day(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` or ``YYYY/MM/DD`` prefix as a date. Return null if it is not a valid calendar date."""
    return when(
        text.rlike(DAY_PATTERN),
        translate(substring(text, 1, 10), "/", "-").try_cast("date"),
    )


def to_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return date_format(timestamp.cast("date"), "yyyy-MM")


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``. Unlike ``least(greatest(...))``, this preserves nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)
