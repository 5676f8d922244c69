"""Schema matching for product attributes across shops.

Matching is based on values rather than names: two attributes match if they consistently hold the same value
for the same article, identified by its barcode. Numbers are compared by their significant digits, so
``1,5 kg`` matches ``1500 g``, which also yields the unit conversion factor.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.catalog.records import LISTING_KEYS, valid_barcodes, get_latest_listings
from tallyloom.functions.prices import parse_number
from tallyloom.functions.text import empty_to_null, normalize_whitespace
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.paths import resolve_chain_ends
from tallyloom.operators.ranking import (
    first_per_key,
    descending_key,
    range_partition_and_sort,
)
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage, stage_and_aggregate, stage_if_large

# A unit follows a number in the value, or ends the name after a comma or in brackets. Ranges and dimensions have none.
_NUMBER_WITH_UNIT_PATTERN = r"\A([-+−]?[0-9]++(?:[.,][0-9]++)?) ?((?![-–xх×*/] ?[0-9])[^0-9 ,.][^ ]*+(?: [^0-9]++)?)?\z"
_UNIT_SUFFIX_PATTERN = r"(?:, ?|\()([^ ,()]++)\)?\z"

_VARIANT_KEYS = ["attr_key", "unit"]
_PAIR_KEYS = ["name", "leader"]
_MAX_CHANCE_PROBABILITY = 0.01
_ROWS_PER_BUCKET = 20_000


def parse_attribute_values(records: DataFrame) -> DataFrame:
    """Return each non-empty attribute of each listing as ``attr_key, unit, text``, with the listing's ``barcodes``.

    Numeric values, with or without a unit, also get the parsed ``number`` and its source string, ``numeral``.
    """
    latest = get_latest_listings(records, "attrs").select(
        *LISTING_KEYS, valid_barcodes().alias("barcodes"), F.inline("attrs")
    )
    non_empty = latest.withColumn("text", normalize_whitespace("attr_value")).where(
        "attr_key IS NOT NULL AND text <> ''"
    )
    numeral = F.translate(
        F.regexp_extract("text", _NUMBER_WITH_UNIT_PATTERN, 1), "\N{MINUS SIGN}+", "-"
    )
    value_unit = empty_to_null(F.regexp_extract("text", _NUMBER_WITH_UNIT_PATTERN, 2))
    unit = F.coalesce(
        value_unit,
        F.regexp_extract(normalize_whitespace("attr_key"), _UNIT_SUFFIX_PATTERN, 1),
    )
    return non_empty.drop("attr_value").withColumns(
        {"unit": unit, "numeral": numeral, "number": parse_number(numeral)}
    )


def align_attributes(
    records: DataFrame, min_articles: int = 3, min_agreement: float = 0.7
) -> DataFrame:
    """Map each shop's ``attr_key`` and ``unit`` to a ``common_key`` and ``common_unit``, with a conversion ``factor``.

    Among the attributes that share a value for an article, only the most frequent becomes a candidate match for
    the others. Each attribute is scored against all of its candidates, and is merged into one if they agree on at
    least ``min_articles`` articles and their chance-corrected agreement is at least ``min_agreement``. Merges are
    resolved transitively. Unmatched attributes map to themselves.
    """
    attribute_values = stage(parse_attribute_values(records))
    variants = _assign_variant_ids(attribute_values)
    shop_variants = attribute_values.groupBy("shop", *_VARIANT_KEYS).agg(
        F.count("*").alias("value_count")
    )
    articles = F.col("articles")
    chance = F.col("chance")
    meets_min_agreement = (
        F.try_divide(F.col("agreement") - chance, 1 - chance) >= min_agreement
    )
    is_match = (
        (articles >= min_articles)
        & meets_min_agreement
        & (F.pow(chance, articles) <= _MAX_CHANCE_PROBABILITY)
    )
    matches = _score_candidate_matches(_sightings(attribute_values, variants)).where(
        is_match
    )
    best_matches = stage(
        first_per_key(matches, ["name"], [descending_key("articles"), "leader"])
    )
    roots = resolve_chain_ends(
        best_matches.withColumnsRenamed({"name": "src", "leader": "dst"}),
        F.col("power"),
    )
    mapping = roots.toDF("name", "leader", "power").join(
        best_matches.select("name", "articles", "agreement"), "name"
    )
    factor = F.concat(F.lit("1e"), "power").try_cast("double").alias("factor")
    canonical_variants = variants.select(
        F.col("name").alias("leader"), F.struct(*_VARIANT_KEYS).alias("common")
    )
    mapping = mapping.join(canonical_variants, "leader").join(variants, "name")
    mapping = mapping.select(*_VARIANT_KEYS, "common", factor, "articles", "agreement")
    return join_lookup(stage_if_large(shop_variants), mapping, _VARIANT_KEYS).select(
        "shop",
        *_VARIANT_KEYS,
        "value_count",
        F.coalesce("common.attr_key", "attr_key").alias("common_key"),
        F.coalesce("common.unit", "unit").alias("common_unit"),
        F.coalesce("factor", F.lit(1.0)).alias("factor"),
        F.coalesce("articles", F.lit(0)).alias("articles"),
        "agreement",
    )


def apply_attribute_alignment(records: DataFrame, alignment: DataFrame) -> DataFrame:
    """Map listing attributes to the common schema: ``common_key``, ``text``, and ``number`` in ``common_unit``."""
    mapped = join_lookup(
        stage_if_large(parse_attribute_values(records)),
        alignment,
        ["shop", *_VARIANT_KEYS],
    )
    return mapped.select(
        *LISTING_KEYS,
        F.coalesce("common_key", "attr_key").alias("common_key"),
        F.coalesce("common_unit", "unit").alias("common_unit"),
        "text",
        (F.col("number") * F.coalesce("factor", F.lit(1.0))).alias("number"),
    )


def _assign_variant_ids(attribute_values: DataFrame) -> DataFrame:
    """Assign each ``attr_key`` and ``unit`` pair a numeric id, ``name``. The most frequent gets the smallest id."""
    variants = stage(
        attribute_values.groupBy(*_VARIANT_KEYS).agg(F.count("*").alias("uses"))
    )
    ranked = range_partition_and_sort(
        variants, [descending_key("uses"), *_VARIANT_KEYS]
    )
    return ranked.select(*_VARIANT_KEYS, F.col("_position").alias("name"))


def _sightings(attribute_values: DataFrame, variants: DataFrame) -> DataFrame:
    """Return one observation per article, value signature and variant id (``name``)."""
    values = attribute_values.select(
        *_VARIANT_KEYS, "barcodes", _value_signature(), "number"
    )
    articles = F.explode(F.col("barcodes").cast("array<bigint>"))
    article_values = join_lookup(values, variants, _VARIANT_KEYS, "inner").withColumn(
        "article", articles
    )
    return stage(
        article_values.groupBy("article", "value", "name").agg(
            F.min("number").alias("number")
        )
    )


def _value_signature() -> Column:
    """Return the comparison key: a number's sign and significant digits (empty for zero), or the lowercased text."""
    sign = F.when(F.col("number") < 0, "-").otherwise("")
    digits = F.concat(sign, F.btrim(F.translate("numeral", "-.,", ""), F.lit("0")))
    return (
        F.when(F.col("number").isNotNull(), digits)
        .otherwise(F.lower("text"))
        .alias("value")
    )


def _find_candidate_matches(observations: DataFrame) -> DataFrame:
    """Return the candidate ``name, leader`` pairs. Rare pairs are kept, as chance matches can outnumber true ones."""
    leaders = observations.groupBy("article", "value").agg(
        F.min("name").alias("leader")
    )
    pairs = join_lookup(observations, leaders, ["article", "value"], "inner").where(
        F.col("name") != F.col("leader")
    )
    return stage(pairs.select(*_PAIR_KEYS).distinct())


def _score_candidate_matches(observations: DataFrame) -> DataFrame:
    """Score each candidate pair: matching ``articles``, the ``agreement`` rate, and the rate expected by ``chance``.

    ``power`` is the base-10 exponent of the ratio between their numbers. Zeros and texts match any exponent.
    """
    candidates = _find_candidate_matches(observations)
    power = (
        F.rint(F.log10(F.abs("leader_number")) - F.log10(F.abs("number")))
        .try_cast("int")
        .alias("found_power")
    )
    by_power = _join_candidate_rows(
        observations, candidates, "article", "value"
    ).groupBy(*_PAIR_KEYS, power)
    power_support = F.when(F.col("found_power").isNotNull(), F.col("equal")).otherwise(
        0
    )
    match_counts = by_power.agg(F.count_distinct("article").alias("equal")).groupBy(
        *_PAIR_KEYS
    )
    match_counts = match_counts.agg(
        F.coalesce(
            F.max_by("found_power", F.struct(power_support, "found_power")), F.lit(0)
        ).alias("power"),
        (F.max(power_support) + F.sum(F.col("equal") - power_support)).alias(
            "articles"
        ),
    )
    cooccurrences = _join_candidate_rows(
        observations.select("article", "name").distinct(), candidates, "article"
    )
    variant_counts = observations.groupBy("name").agg(F.count("*").alias("uses"))
    shares = join_lookup(
        stage_if_large(observations.groupBy("name", "value").count()),
        variant_counts,
        ["name"],
        "inner",
    )
    shares = shares.select(
        "name", "value", (F.col("count") / F.col("uses")).alias("share")
    )
    chance = F.sum(F.col("share") * F.col("leader_share")).alias("chance")
    scored = match_counts.join(
        _join_candidate_rows(shares, candidates, "value")
        .groupBy(*_PAIR_KEYS)
        .agg(chance),
        _PAIR_KEYS,
    )
    agreement = F.least(F.col("articles") / F.col("count"), F.lit(1.0))
    return scored.join(
        cooccurrences.groupBy(*_PAIR_KEYS).count(), _PAIR_KEYS
    ).withColumn("agreement", agreement)


def _join_candidate_rows(df: DataFrame, candidates: DataFrame, *keys: str) -> DataFrame:
    """Self-join ``df`` on ``keys`` for the candidate pairs only, adding ``leader`` and ``leader_<column>`` columns.

    Two plain joins would shuffle each row once per candidate, and candidates per name grow with the table. Instead,
    each row is shuffled once to the hash bucket of its keys, and cogrouped with the candidates for that bucket's names.
    """
    leader_columns = {
        "name": "leader",
        **{
            column: f"leader_{column}"
            for column in df.columns
            if column not in ("name", *keys)
        },
    }
    schema = df.withColumns(
        {alias: F.col(column) for column, alias in leader_columns.items()}
    ).schema.toNullable()
    df, row_count = stage_and_aggregate(df, F.count("*"))
    num_partitions = num_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(max(num_partitions, row_count // _ROWS_PER_BUCKET))
    ).alias("bucket")

    def join_bucket(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = rows.drop_columns("bucket")
        with_leaders = rows.join(
            pairs.select(_PAIR_KEYS), "name", join_type="inner", use_threads=False
        )
        joined = with_leaders.join(
            rows.rename_columns(leader_columns),
            ["leader", *keys],
            join_type="inner",
            use_threads=False,
        )
        return joined.select(schema.names)

    bucket_candidates = df.select("name", bucket).distinct().join(candidates, "name")
    # Buckets are small but compute-heavy, so the partition count is fixed rather than derived from the data size.
    sides = (
        side.toDF(*side.columns).repartition(num_partitions, "bucket")
        for side in (df.select("*", bucket), bucket_candidates)
    )
    grouped_rows, grouped_pairs = (side.groupBy("bucket") for side in sides)
    return grouped_rows.cogroup(grouped_pairs).applyInArrow(join_bucket, schema)
