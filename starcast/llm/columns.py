"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Matches a run of a-z, digits and non-ASCII characters in lowercased text. Characters are listed explicitly because
# Java matches them with a lookup table, which is much faster than its range checks.
WORD_PATTERN = f"[{ascii_lowercase}{digits}\x80-\U0010ffff]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version or locale."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def plain_words(folded: Column) -> Column:
    """Tokenize the output of :func:`ascii_lower` into words, dropping ASCII punctuation."""
    return regexp_extract_all(folded, lit(WORD_PATTERN), 0)


def ceil_percent(count: Column, percent: int) -> Column:
    """Return ``count * percent / 100``, rounded up to an integer."""
    return floor((count * percent + 99) / 100)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. In higher-order functions Spark re-evaluates every reference."""
    return transform(array(value), lambda x: func(x))[0]
