"""Shared keys, column expressions, and cleaning and sorting transformations for stored product records.

An *offer* is a product in one run of a shop. A *listing* is the latest state of a product in a shop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.fields import (
    field,
    build_fields,
    get_field_value,
    disambiguate_field_names,
)
from tallyloom.functions.prices import (
    parse_number_or_default,
    parse_number,
    parse_valid_price,
)
from tallyloom.functions.text import null_to_empty
from tallyloom.operators.ranking import first_per_key, descending_key, with_row_number
from tallyloom.plans.sizing import repartition_if_small

RUN_KEYS = ["shop", "run_at"]
LISTING_KEYS = ["shop", "url"]
OFFER_KEYS = ["shop", "run_at", "url"]

# Attribute names that shops use for the article number, shop-specific product code and barcode.
ARTICLE_NUMBER = "Артикул"
PRODUCT_CODE = "Код товара"
BARCODE = "Штрихкод"

_PRICE_COLUMNS = ("list_price", "price", "price_old")


def get_distinct_offers(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate to one row per offer, keeping ``record_id`` and ``columns`` from its first record."""
    return first_per_key(
        records.select(*OFFER_KEYS, "record_id", *columns), OFFER_KEYS, ["record_id"]
    )


def get_latest_listings(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per listing, keeping ``record_id`` and ``columns`` from the first record of its latest run."""
    return first_per_key(
        records.select(*OFFER_KEYS, "record_id", *columns),
        LISTING_KEYS,
        latest_first_order("run_at"),
    )


def latest_first_order(timestamp_col: str) -> list[Column | str]:
    return [descending_key(F.unix_micros(timestamp_col)), "record_id"]


def price_value() -> Column:
    return parse_valid_price("price").alias("price_value")


def attribute_values(name: str) -> Column:
    """Return the values of all attributes in a record whose key exactly matches ``name``."""
    matching_values = F.filter(
        "attrs", lambda attribute: attribute["attr_key"] == name
    )["attr_value"]
    return F.coalesce(matching_values, F.array())


def valid_barcodes() -> Column:
    """Return a record's valid barcodes: exactly 13 digits and not all zeros."""
    trimmed = F.transform(attribute_values(BARCODE), lambda value: F.trim(value))
    return F.filter(trimmed, lambda value: value.rlike(r"\A(?!0{13})[0-9]{13}\z"))


def category_breadcrumbs() -> Column:
    """Return the category breadcrumbs. In layout B, the last of multiple entries is the product and is dropped."""
    breadcrumbs = F.array_compact("breadcrumbs")
    ends_with_product = (F.col("layout") == "B") & (F.size(breadcrumbs) > 1)
    return F.slice(breadcrumbs, 1, F.size(breadcrumbs) - ends_with_product.cast("int"))


def format_breadcrumbs(records: DataFrame) -> DataFrame:
    """Return each record's breadcrumbs as a single string, along with its leaf category."""
    return records.select(
        "record_id",
        F.array_join("breadcrumbs", " > ").alias("breadcrumbs"),
        F.try_element_at(category_breadcrumbs(), F.lit(-1)).alias("last_breadcrumb"),
    )


def normalize_prices(
    records: DataFrame, columns: Sequence[str] = _PRICE_COLUMNS, default: float = 0.0
) -> DataFrame:
    """Parse each price column into ``<column>_value``, flagging unparseable values in ``<column>_defaulted``."""
    parsed = records.select(
        "record_id", *(parse_number(column).alias(column) for column in columns)
    )
    output_columns = []
    for column in columns:
        output_columns.append(
            F.coalesce(column, F.lit(default)).alias(f"{column}_value")
        )
        output_columns.append(F.col(column).isNull().alias(f"{column}_defaulted"))
    return parsed.select("record_id", *output_columns)


def record_fields(**leading_fields: Column) -> Column:
    """Build a record's field array: ``leading_fields``, fixed fields, then attributes with disambiguated names."""
    attributes = F.transform(
        "attrs",
        lambda attribute: field(
            null_to_empty(attribute["attr_key"]), attribute["attr_value"]
        ),
    )
    base_fields = build_fields(**leading_fields, **_fixed_fields())
    return F.when(
        F.size("attrs") > 0, disambiguate_field_names(F.concat(base_fields, attributes))
    ).otherwise(base_fields)


def disambiguate_attribute_names(records: DataFrame) -> DataFrame:
    """Return one row per attribute, with a name that is unique among its record's attributes and fixed fields."""
    attributes = F.slice(record_fields(), len(_fixed_fields()) + 1, F.size("attrs"))
    exploded = (
        repartition_if_small(records)
        .where(F.size("attrs") > 0)
        .select("record_id", F.posexplode(attributes).alias("i", "field"))
    )
    return exploded.selectExpr(
        "record_id",
        "i + 1 AS pos",
        "field.name AS attr_name",
        "field.value AS attr_value",
    )


def sort_key(
    article: Column | str,
    code: Column | str,
    name: Column | str,
    price: Column | str,
    url: Column | str,
) -> Column:
    """Build the export sort key. Strings sort by code point, nulls as empty strings and unparseable prices as zero."""
    return F.struct(
        null_to_empty(article).alias("article"),
        null_to_empty(code).alias("code"),
        null_to_empty(name).alias("name"),
        parse_number_or_default(price).alias("price"),
        null_to_empty(url).alias("url"),
    )


def stored_sort_key() -> Column:
    """Build a stored record's ``sort_key`` from list page fields for layout A and product page fields otherwise."""
    attributes = F.col("attrs").cast("array<struct<name: string, value: string>>")
    article = get_field_value(attributes, ARTICLE_NUMBER)
    code = get_field_value(attributes, PRODUCT_CODE)
    list_page_key = sort_key("sku", F.lit(""), "product_name", "list_price", "url")
    product_page_key = sort_key(article, code, "product_name", "price", "url")
    return F.when(F.col("layout") == "A", list_page_key).otherwise(product_page_key)


def assign_export_order(records: DataFrame) -> DataFrame:
    """Assign each record its ``row_index`` in its run's export. Ties keep insertion order (``record_id``)."""
    keyed = records.select(
        "record_id", *RUN_KEYS, "layout", stored_sort_key().alias("sort_key")
    )
    return with_row_number(
        keyed, [*RUN_KEYS, "layout"], ["sort_key", "record_id"], "row_index", start=0
    ).drop("sort_key")


def _fixed_fields() -> dict[str, Column]:
    return {
        "list_title": F.col("list_title"),
        "list_price": F.col("list_price"),
        "url": F.col("url"),
        "breadcrumbs": F.array_join("breadcrumbs", " > "),
        "sku": F.col("sku"),
        "name": F.col("product_name"),
        "price": F.col("price"),
        "price_old": F.col("price_old"),
    }
