"""Parse numbers, dates and delimited lists from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    floor,
    lit,
    octet_length,
    replace,
    rint,
    split,
    transform,
    when,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DECIMAL_PATTERN = r"^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def finite_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null. Allows a sign, an exponent and surrounding spaces.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal forms.
    """
    number = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def whole_number(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, or return null. Accepts forms such as ``12.0`` and ``1e1``."""
    double_value = finite_number(text)
    decimal_value = text.try_cast("decimal(38, 19)")
    is_integer = (double_value == rint(double_value)) & (
        decimal_value == floor(decimal_value)
    )
    return coalesce(
        text.try_cast("bigint"),
        when(double_value == 0, 0).when(is_integer, decimal_value.try_cast("bigint")),
    )


def calendar_date(text: Column) -> Column:
    """Parse all of ``text`` as a year-month-day date with optional zero padding, or return null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def local_timestamp(text: Column) -> Column:
    """The zoneless time if ``text`` is a real time written like ``2019-12-16 22:26:04``; otherwise null."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def count_split_parts(text: Column, separator: str) -> Column:
    """Count the tokens in ``text`` split on ``separator``, including empty ones. Returns 0 for null and ``''``."""
    separator_bytes = octet_length(text) - octet_length(replace(text, lit(separator)))
    return (
        when(text != "", separator_bytes / len(separator.encode()) + 1)
        .otherwise(0)
        .cast("bigint")
    )


def distinct_pieces(text: Column) -> Column:
    """Split ``text`` on commas, then trim and deduplicate the tokens. Returns an empty array for null and ``''``."""
    tokens = transform(split(text, ","), lambda token: btrim(token, lit(WHITE_SPACE)))
    return when(text != "", array_distinct(tokens)).otherwise(array())


def parse_name_list(text: Column) -> Column:
    """Return the distinct non-empty names in a comma-separated list."""
    return array_remove(distinct_pieces(text), "")
