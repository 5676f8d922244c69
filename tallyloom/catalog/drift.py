"""Detect page layout drift after a shop redesign and propose replacement selectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.catalog import layout_a, layout_b
from tallyloom.crawl.extraction import ANY_KIND, extract
from tallyloom.crawl.selectors import descendant, each, parent, visible_text, start_tag
from tallyloom.crawl.triage import is_usable
from tallyloom.functions.fields import field, build_fields
from tallyloom.functions.text import empty_to_null, normalize_whitespace
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import top_n_per_key
from tallyloom.plans.staging import stage, stage_if_large

MONITORED_FIELDS_A = ("city", "sku_text", "sku", "name", "availability")
MONITORED_FIELDS_B = ("city", "name", "price", "meas")

_FIELD_KEYS = ["shop", "kind", "field_name"]
_RUN_FIELD_KEYS = ["shop", "run_id", "kind", "field_name"]

# HTML attributes that identify an element, and those that hold a machine-readable value.
_IDENTIFYING_ATTRIBUTE_PATTERN = r"\A(?:id|class|slot|itemprop|data-qa.*|data-testid)\z"
_VALUE_ATTRIBUTE_PATTERN = r"\A(?:content|value|data-.*)\z"
_ELEMENT_FIELDS = {
    "elements": each(
        descendant("*"), tag=start_tag(), outer=start_tag(parent), text=visible_text()
    )
}


def extract_monitored_values(captures: DataFrame) -> DataFrame:
    """Return one row per usable product page and monitored field, with its ``value``, or null if it is empty."""
    layouts = {
        "product_a": {name: layout_a.DETAILS[name] for name in MONITORED_FIELDS_A},
        "product_b": {name: layout_b.DETAILS[name] for name in MONITORED_FIELDS_B},
    }
    columns_a = layout_a.detail_columns()
    columns_b = layout_b.detail_columns()
    monitored_fields = F.when(
        F.col("kind") == "product_a",
        build_fields(**{name: columns_a[name] for name in MONITORED_FIELDS_A}),
    ).otherwise(build_fields(**{name: columns_b[name] for name in MONITORED_FIELDS_B}))
    pages = extract(
        captures,
        layouts,
        "shop",
        "run_id",
        "url",
        "captured_at",
        "state",
        only=is_usable(),
    )
    values = pages.where(is_usable()).select(
        "shop",
        "run_id",
        "kind",
        "url",
        "capture_id",
        "captured_at",
        F.inline(monitored_fields).alias("field_name", "value"),
    )
    return values.withColumn("value", empty_to_null("value"))


def build_drift_report(values: DataFrame) -> DataFrame:
    """Compute each field's null rate per run and in the shop's previous run, from ``extract_monitored_values``."""
    run_stats = values.groupBy(*_RUN_FIELD_KEYS).agg(
        F.count("*").alias("page_count"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.min("captured_at").alias("started_at"),
    )
    null_rates = run_stats.withColumn(
        "missing_share", F.col("missing") / F.col("page_count")
    )
    previous_rate = F.lag("missing_share").over(
        Window.partitionBy(*_FIELD_KEYS).orderBy("started_at", "run_id")
    )
    return null_rates.withColumn("previous_share", previous_rate).drop("started_at")


def propose_selectors(
    captures: DataFrame, min_increase: float = 0.3, max_proposals: int = 3
) -> DataFrame:
    """Rank replacement XPath selectors for each field whose null rate rose by at least ``min_increase`` in a run.

    Every candidate selector from the affected pages is evaluated on all of them. It gets full credit on a page if
    it extracts a value that the same product had before (``same_values``). Since stock and prices change, it gets
    half credit if the value only matches a format that the field had before in this shop (``similar_values``).
    """
    values = stage(extract_monitored_values(captures))
    drifted = build_drift_report(values).where(
        F.col("missing_share") - F.col("previous_share") >= min_increase
    )
    drifted = drifted.select(*_RUN_FIELD_KEYS, F.col("missing").alias("lost_pages"))
    missing = stage(
        join_lookup(
            values.where(F.col("value").isNull()).drop("value"),
            drifted,
            _RUN_FIELD_KEYS,
            "inner",
        )
    )
    candidates = missing.join(
        _evaluate_candidate_selectors(
            captures.join(missing, "capture_id", "left_semi")
        ),
        "capture_id",
    )
    candidates = stage_if_large(candidates)

    history = values.dropna(subset=["value"]).withColumns(
        _value_hashes(normalize_whitespace("value"))
    )
    known_formats = history.groupBy(*_FIELD_KEYS, "form").agg(
        F.min("captured_at").alias("form_since")
    )
    known_values = history.groupBy(*_FIELD_KEYS, "url", "value").agg(
        F.min("captured_at").alias("value_since")
    )
    format_matches = join_lookup(
        candidates, known_formats, [*_FIELD_KEYS, "form"], "inner"
    ).where(F.col("form_since") < F.col("captured_at"))
    scored = (
        join_lookup(
            stage_if_large(format_matches), known_values, [*_FIELD_KEYS, "url", "value"]
        )
        .groupBy(*_RUN_FIELD_KEYS, "selector", "lost_pages")
        .agg(
            F.count_if(F.col("value_since") < F.col("captured_at")).alias(
                "same_values"
            ),
            F.count("*").alias("similar_values"),
        )
        .withColumn(
            "score",
            (F.col("same_values") + F.col("similar_values"))
            / (2 * F.col("lost_pages")),
        )
    )
    # Break ties in favour of attribute selectors, which are more robust than taking the first element with a tag.
    rank_order = [
        F.desc("score"),
        ~F.col("selector").contains("[@"),
        F.length("selector"),
        "selector",
    ]
    return top_n_per_key(
        scored, _RUN_FIELD_KEYS, rank_order, max_proposals, "proposal_no"
    )


def _evaluate_candidate_selectors(captures: DataFrame) -> DataFrame:
    """Return every candidate ``selector`` of each page, with the value and format hashes of its first match."""
    pages = extract(captures, {ANY_KIND: _ELEMENT_FIELDS})
    elements = pages.select(
        "capture_id", F.posexplode("page.elements").alias("number", "element")
    )
    extracted = elements.select(
        "capture_id",
        "number",
        _candidate_xpaths().alias("paths"),
        F.inline(_extractable_values()),
    )
    extracted = extracted.withColumns(
        _value_hashes(normalize_whitespace("value"))
    ).withColumn("path", F.explode("paths"))
    by_selector = extracted.groupBy(
        "capture_id", F.concat("path", "name").alias("selector")
    )
    return by_selector.agg(
        *(
            F.min_by(hash_column, "number").alias(hash_column)
            for hash_column in ("value", "form")
        )
    )


def _candidate_xpaths() -> Column:
    """Build XPaths that select an ``element`` by its own attributes, by its parent's, and by its tag alone."""

    def attribute_xpaths(tag: Column) -> Column:
        identifying_attrs = F.filter(
            tag["attributes"],
            lambda attr: attr["name"].rlike(_IDENTIFYING_ATTRIBUTE_PATTERN)
            & ~attr["value"].contains("'"),
        )
        return F.transform(
            identifying_attrs,
            lambda attr: F.format_string(
                "//%s[@%s='%s']", tag["name"], attr["name"], attr["value"]
            ),
        )

    element_tag = F.col("element.tag")
    parent_tag = F.col("element.outer")
    via_parent = F.transform(
        attribute_xpaths(parent_tag),
        lambda path: F.concat_ws("/", path, element_tag["name"]),
    )
    return F.concat(
        attribute_xpaths(element_tag),
        via_parent,
        F.array(F.concat(F.lit("//"), element_tag["name"])),
    )


def _extractable_values() -> Column:
    """Return the text and value attributes of an ``element``, each named by the XPath suffix that selects it."""
    value_attrs = F.filter(
        "element.tag.attributes",
        lambda attr: attr["name"].rlike(_VALUE_ATTRIBUTE_PATTERN),
    )
    values = F.transform(
        value_attrs,
        lambda attr: field(F.concat(F.lit("/@"), attr["name"]), attr["value"]),
    )
    return F.array_prepend(values, field(F.lit(""), F.col("element.text")))


def _value_hashes(value: Column) -> dict[str, Column]:
    """Hash a ``value``, which may be a page's whole text, and its format (``form``): the value with numbers masked."""
    return {
        "value": F.xxhash64(value),
        "form": F.xxhash64(F.regexp_replace(value, "[0-9]+", "0")),
    }
