"""Helpers for string and binary columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four ASCII separators. Spark's built-in trim only removes plain spaces.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"

# By default, Spark's JSON parser treats a record as corrupt if it contains a string of over 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including non-breaking spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}++|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim, as a browser does when rendering text."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase runs of letters and decimal digits. Null returns an empty array."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(null_to_empty(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null if they are not strictly valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def is_invalid_utf8(payload: Column) -> Column:
    """Return whether the payload is non-null and not valid UTF-8."""
    return payload.isNotNull() & ~F.is_valid_utf8(payload.cast("string"))


def to_hex(payload: Column | str) -> Column:
    return F.lower(F.hex(payload))


def sha256(payload: Column | str) -> Column:
    return F.sha2(payload, 256)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once. Spark would otherwise re-evaluate it in every branch."""
    return F.transform(F.array(value), func)[0]
