"""Parse price strings into numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import WHITESPACE_PATTERN

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:[.,](?:{_DIGITS_PATTERN})?)?|[.,]{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
# Exclude the sign of a NaN from the capture group, because Spark's cast rejects it.
_NUMBER_PATTERN = rf"(?i)\A{WHITESPACE_PATTERN}*+(?:[+-](?=nan))?([+-]?(?:{_DECIMAL_PATTERN}|infinity|inf)|nan){WHITESPACE_PATTERN}*+\z"


def parse_number(text: Column | str) -> Column:
    """Parse a number with a decimal point or comma, returning null for invalid input.

    Surrounding whitespace, exponents, underscores between digits, ``inf`` and ``nan`` are accepted. Thousands
    separators are not: ``1 234`` and ``1,234.5`` return null, and ``1,234`` parses as 1.234.
    """
    return F.translate(F.regexp_extract(text, _NUMBER_PATTERN, 1), ",_", ".").try_cast(
        "double"
    )


def parse_number_or_default(text: Column | str, default: float = 0.0) -> Column:
    return F.coalesce(parse_number(text), F.lit(default))


def parse_valid_price(text: Column | str) -> Column:
    """Parse ``text`` as a price, returning null unless it is finite and positive."""
    number = parse_number(text)
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return F.when((number > 0) & (number < float("inf")), number)
