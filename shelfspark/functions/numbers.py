"""Number parsing and formatting. Invalid input returns null or a default instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    btrim,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    when,
)

from shelfspark.functions.text import TRIM_CHARS, as_column

# CSS class names for ratings of one to five stars.
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")
CURRENCY_SIGN = "£"

# Spark's casts also accept forms such as '1d', '0x1p3' and 'Infinity', which are not valid numbers in a record.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def parse_integer(text: Column) -> Column:
    """Parse trimmed text as a 32-bit integer in ASCII digits. Return null if invalid."""
    return _full_match_or_null(text, _INTEGER_PATTERN).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Parse trimmed text as an ASCII decimal with optional sign and exponent. Return null if invalid."""
    return _full_match_or_null(text, _DECIMAL_PATTERN).try_cast("double")


def parse_price(label: Column | str) -> Column:
    """Parse a price label, defaulting to 0. Only digits and dots are kept, so '12,99' parses as 1299."""
    return coalesce(
        finite_or_null(regexp_replace(label, "[^0-9.]+", "").try_cast("double")),
        lit(0.0),
    )


def rating_from_words(words: Column | str) -> Column:
    """Return the star rating for the first rating word in an array of class names, or 0 if there is none."""
    rating_words = lit(list(RATING_WORDS))
    first_match = get(array_intersect(words, rating_words), 0)
    return coalesce(array_position(rating_words, first_match).cast("int"), lit(0))


def to_pence(amount: Column) -> Column:
    """Round to two decimals using the exact binary value: 2.675 gives 2.67, whereas `bround` gives 2.68."""
    return _format_two_decimals(amount).try_cast("double")


def money_label(amount: Column) -> Column:
    """Format an amount as '£1234.50'."""
    return concat(lit(CURRENCY_SIGN), _format_two_decimals(amount))


def _full_match_or_null(text: Column, pattern: str) -> Column:
    trimmed = btrim(text, lit(TRIM_CHARS))
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed)


def _format_two_decimals(amount: Column) -> Column:
    return call_function("format_number", amount, lit("0.00"))
