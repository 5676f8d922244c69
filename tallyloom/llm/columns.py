"""Column expressions shared by the corpus operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY_TYPE = "struct<nameless: boolean, id: bigint, version: bigint>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. All-ASCII text uses ``lower``, which gives the same result faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def pack_columns(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack ``columns`` (all by default) into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(
        *(F.col(_quote_identifier(name)) for name in columns or df.columns)
    ).alias("row")


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Unpack the ``pack_columns`` struct and append ``results``. A result replaces a column of the same name."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    # In a single projection, a result could resolve to an unpacked column instead of the intermediate column of the
    # same name.
    computed_df = df.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    return computed_df.select(
        *(f"row.{_quote_identifier(name)}" for name in passthrough_columns), *results
    )


def row_key(row_id: str, content: Column) -> Column:
    """Build a row key for ids that may be null or duplicated. Keys join null-safely and sort by id, nulls last."""
    row_id = F.col(row_id).cast("long")
    return (
        F.struct(row_id.isNull(), row_id, F.xxhash64(content))
        .cast(ROW_KEY_TYPE)
        .alias("key")
    )


def unique_row_id() -> Column:
    """Return a surrogate id that is unique even for duplicate rows. It is stable only after the rows are staged."""
    return F.monotonically_increasing_id().alias("serial")


def array_literal(values: Sequence[int] | Sequence[str], element_type: str) -> Column:
    """Build an array of integers or comma-free strings from a single literal, avoiding one JVM call per value."""
    elements = (
        F.split(F.lit(",".join(map(str, values))), ",") if len(values) else F.array()
    )
    return elements.cast(f"array<{element_type}>")


def count_at_most(
    bounds: Sequence[int] | Sequence[str], element_type: str, value: Column
) -> Column:
    """Count the ascending ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = array_literal(bounds, element_type)
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance_search(acc: Column, stride: Column) -> Column:
        candidate = acc.passed + stride
        count = F.when(
            F.get(bounds_array, candidate - 1) <= acc.value, candidate
        ).otherwise(acc.passed)
        return F.struct(acc.value.alias("value"), count.alias("passed"))

    return F.aggregate(
        strides,
        F.struct(value.alias("value"), F.lit(0).alias("passed")),
        advance_search,
    ).passed


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
