"""Field extraction for layout B, used by the shops that are crawled without a browser.

Each field holds the raw text of all elements matching its selector. Every element is optional: missing
text yields an empty string and a missing HTML attribute yields null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.crawl.extraction import extract
from tallyloom.crawl.selectors import (
    all_text,
    attribute,
    descendant,
    child,
    each,
    first,
    own_text,
    parent,
    self_or_below,
    text_nodes,
)
from tallyloom.functions.fields import field
from tallyloom.functions.text import strip
from tallyloom.functions.urls import resolve_url, url_key
from tallyloom.operators.ranking import first_per_key

PRODUCT_KEYS = ["run_id", "url_key"]

# Selectors for the layout B markup.
_CITY = all_text(descendant("a", "class", ".*city.*"), first)
_NAME_LINK = descendant("a", "itemprop", "name")
_PRICE_LIST = descendant("span", "class", "price-list")
_SMALL_PRINT = descendant("small", "class", "sku")
_PRICE = descendant("div", "id", "mnogo_prd_price")
_OVERVIEW = descendant("div", "id", "overview")

CARDS = {
    "list_title": all_text(descendant("h1")),
    "list_city": _CITY,
    "cards_b": each(
        descendant("article", "itemtype", ".*/Product"),
        href=attribute("href", _NAME_LINK),
        list_name=all_text(_NAME_LINK),
        list_price_text=all_text(_PRICE_LIST, descendant("span", "data-repid_price")),
        list_price_attr=attribute("data-repid_price", _PRICE_LIST, descendant("span")),
        list_price_hidden=all_text(
            _PRICE_LIST, descendant("span", "itemprop", "price")
        ),
        list_price_older=all_text(descendant("span", "class", "price-older")),
        list_discount=all_text(descendant("div", "class", "b_discount_amount")),
        list_meas=all_text(descendant("span", "class", "measure")),
        list_instock=all_text(descendant("span", "class", ".*stock.*")),
        labelled=each(
            descendant("div", "itemprop", "description"), _SMALL_PRINT, text=all_text()
        ),
        positional=each(
            descendant("div", "class", "small-bottom"), _SMALL_PRINT, text=all_text()
        ),
    ),
}

DETAILS = {
    "city": _CITY,
    "trail": text_nodes(
        descendant("ul", "itemtype", ".*/BreadcrumbList"),
        descendant("li"),
        descendant("span", "itemprop", "name"),
    ),
    "name": all_text(descendant("h2", "itemprop", "name")),
    "price": attribute("data-repid_price", _PRICE),
    "price_text": own_text(_PRICE),
    "price_old": all_text(_PRICE, parent, descendant("div", "class", ".*price-old.*")),
    "price_discount": all_text(
        _PRICE, parent, descendant("div", "class", ".*b_discount_amount.*")
    ),
    "meas": all_text(descendant("*", "class", "pack")),
}

ATTRIBUTE_FIELDS = {
    "overview": each(
        _OVERVIEW,
        descendant("div", "class", ".*wrap-param.*"),
        label=all_text(descendant("span", "class", r"(?a)(.*\s)?param(\s.*)?")),
        value=all_text(descendant("span", "class", r"(?a)(.*\s)?value(\s.*)?")),
    ),
    "lead": text_nodes(_OVERVIEW, self_or_below, child("p", 1)),
    "description": all_text(
        descendant("section", "id", "product-desc"), descendant("p")
    ),
    "technical": each(
        descendant("section", "id", "product-technicals"),
        child("div"),
        name=all_text(child("span", 1)),
        value=all_text(child("span", 2)),
    ),
}

# Export column names for card fields, small-print attributes and product page descriptions.
CARD_COLUMNS = (
    "list_url",
    "list_title",
    "list_city",
    "list_name",
    "list_price_text",
    "list_price_attr",
    "list_price_hidden",
    "list_price_older",
    "list_discount",
    "list_meas",
)
CARD_PREFIX = "list_"
UNLABELLED_NAME_TEMPLATE = "sku_top_%d"
POSITIONAL_NAMES = ["country", "weight"]
EXTRA_POSITIONAL_NAME_TEMPLATE = "sku_bottom_%d"
OVERVIEW_PREFIX = "Описание "
LEAD_NAME = "Описание топ"
DESCRIPTION_NAME = "Описание текст"


def extract_list_cards(captures: DataFrame) -> DataFrame:
    """Extract the product cards from every list page."""
    return all_cards(captures).select(
        "capture_id", "pos", "product_url", *CARD_COLUMNS, "list_instock"
    )


def extract_card_attributes(captures: DataFrame, attributes: Column) -> DataFrame:
    """Return one row per card and field in ``attributes``, e.g. ``small_print_attributes()``."""
    cards_df = all_cards(captures).withColumnRenamed("pos", "card_pos")
    return _explode_attributes(cards_df, ["capture_id", "card_pos"], attributes)


def extract_distinct_cards(captures: DataFrame) -> DataFrame:
    """Return the first card for each run and product, with the product's card count in that run."""
    return deduplicate_cards(
        all_cards(captures).select(
            "run_id", "capture_id", "pos", "product_url", "list_name"
        )
    )


def extract_product_details(captures: DataFrame) -> DataFrame:
    """Extract the name, breadcrumbs, prices and unit of measure from every product page."""
    columns = {"url": F.col("address"), **detail_columns()}
    return (
        extract(captures, {"product_b": DETAILS})
        .withColumns(columns)
        .select("capture_id", *columns)
    )


def extract_product_attributes(captures: DataFrame, attributes: Column) -> DataFrame:
    """Return one row per product page and field in ``attributes``, e.g. ``page_attributes()``."""
    pages = extract(captures, {"product_b": ATTRIBUTE_FIELDS})
    return _explode_attributes(pages, ["capture_id"], attributes)


def all_cards(captures: DataFrame) -> DataFrame:
    return cards(extract(captures, {"list_b": CARDS}, "run_id"))


def cards(pages: DataFrame) -> DataFrame:
    """Explode list pages extracted with ``CARDS`` into one row per card."""
    exploded = pages.select("*", F.posexplode("page.cards_b").alias("index", "card"))
    return exploded.select(
        "run_id",
        "capture_id",
        (F.col("index") + 1).alias("pos"),
        resolve_url(F.col("address"), F.col("card.href")).alias("product_url"),
        F.col("address").alias("list_url"),
        "page.list_title",
        "page.list_city",
        "card.*",
    ).drop("href")


def deduplicate_cards(cards_df: DataFrame) -> DataFrame:
    """Keep the first card per run and ``url_key``, mirroring a crawler's duplicate request filter."""
    cards_with_url = cards_df.where(F.col("product_url").isNotNull()).withColumn(
        "url_key", url_key("product_url")
    )
    return first_per_key(
        cards_with_url, PRODUCT_KEYS, ["capture_id", "pos"], card_count=F.count("*")
    )


def small_print_attributes() -> Column:
    return F.concat(labelled_attributes(), positional_attributes())


def labelled_attributes() -> Column:
    """Parse a card's ``label: value`` strings into fields. Strings without a colon are named by position."""

    def parse_labelled_field(text: Column, i: Column) -> Column:
        label = F.when(text.contains(":"), strip(F.substring_index(text, ":", 1)))
        name = F.concat(
            F.lit(CARD_PREFIX),
            F.coalesce(label, F.format_string(UNLABELLED_NAME_TEMPLATE, i + 1)),
        )
        return field(name, strip(F.substr(text, F.instr(text, ":") + 1)))

    return F.transform("labelled.text", parse_labelled_field)


def positional_attributes() -> Column:
    """Convert a card's unlabelled values into fields named by position."""

    def build_positional_field(text: Column, i: Column) -> Column:
        label = F.coalesce(
            F.get(F.lit(POSITIONAL_NAMES), i),
            F.format_string(EXTRA_POSITIONAL_NAME_TEMPLATE, i + 1),
        )
        return field(F.concat(F.lit(CARD_PREFIX), label), strip(text))

    return F.transform("positional.text", build_positional_field)


def detail_columns() -> dict[str, Column]:
    """Return the columns for a page extracted with ``DETAILS``. Breadcrumbs end with the category, then the product."""
    breadcrumbs = F.col("page.trail")
    passthrough_fields = (
        "name",
        "price",
        "price_text",
        "price_old",
        "price_discount",
        "meas",
    )
    return {
        "city": F.col("page.city"),
        "breadcrumbs": F.array_join(breadcrumbs, " > "),
        "last_breadcrumb": F.coalesce(
            F.try_element_at(breadcrumbs, F.lit(-2)), F.get(breadcrumbs, 0)
        ),
        **{name: F.col(f"page.{name}") for name in passthrough_fields},
    }


def page_attributes() -> Column:
    return F.concat(overview_attributes(), technical_attributes())


def overview_attributes() -> Column:
    """Return the overview, lead paragraph and description fields of a page extracted with ``ATTRIBUTE_FIELDS``."""

    def build_overview_field(row: Column) -> Column:
        label = strip(F.rtrim(strip(row["label"]), F.lit(":")))
        return field(F.concat(F.lit(OVERVIEW_PREFIX), label), strip(row["value"]))

    description_fields = F.array(
        field(F.lit(LEAD_NAME), F.array_join("page.lead", " ")),
        field(F.lit(DESCRIPTION_NAME), F.col("page.description")),
    )
    return F.concat(
        F.transform("page.overview", build_overview_field), description_fields
    )


def technical_attributes() -> Column:
    return F.col("page.technical")


def _explode_attributes(
    df: DataFrame, keys: list[str], attributes: Column
) -> DataFrame:
    exploded = df.select(*keys, F.posexplode(attributes).alias("index", "attribute"))
    return exploded.selectExpr(
        *keys,
        "index + 1 AS pos",
        "attribute.name AS attr_key",
        "attribute.value AS attr_value",
    )
