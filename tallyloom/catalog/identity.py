"""Entity resolution: identify listings that refer to the same product."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.catalog.records import (
    LISTING_KEYS,
    PRODUCT_CODE,
    attribute_values,
    valid_barcodes,
    get_latest_listings,
)
from tallyloom.functions.text import words
from tallyloom.operators.components import find_connected_components
from tallyloom.operators.joins import tiled_join, join_lookup
from tallyloom.operators.similarity import find_similar_sets
from tallyloom.plans.staging import stage, stage_if_large

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def group_by_identifiers(records: DataFrame) -> DataFrame:
    """Transitively group listings that ever shared a barcode, or a product code or SKU within the same shop."""
    codes = F.filter(
        F.array_append(attribute_values(PRODUCT_CODE), F.col("sku")),
        lambda code: code != "",
    )
    identifiers = F.concat(
        F.transform(
            valid_barcodes(),
            lambda code: F.struct(
                F.lit(None).cast("string").alias("within"), code.alias("code")
            ),
        ),
        F.transform(
            codes,
            lambda code: F.struct(F.col("shop").alias("within"), code.alias("code")),
        ),
    )
    listing_ids = stage(
        records.groupBy(*LISTING_KEYS).agg(F.min("record_id").alias("listing_id"))
    )
    listing_identifiers = stage_if_large(
        records.select(*LISTING_KEYS, F.explode(identifiers).alias("mark")).distinct()
    )
    components = find_connected_components(
        join_lookup(listing_identifiers, listing_ids, LISTING_KEYS, "inner"),
        "listing_id",
        ["mark"],
    )
    grouped = listing_ids.join(components, "listing_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "listing_id")
    )
    return _with_group_sizes(grouped)


def match_by_name(
    records: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs of listings from different shops whose name token similarity is at least ``threshold``.

    Names are compared once per distinct token set, regardless of how many listings share it. Matches are
    expanded to shop pairs first and to listing pairs last, so the cost scales with the output size:
    listings from the same shop are never paired.
    """
    tokenized = _tokenize_listing_names(records)
    shop_name = F.struct(F.min("record_id").alias("id"), "shop").alias("shop_name")
    shop_token_sets = stage_if_large(tokenized.groupBy("tokens", "shop").agg(shop_name))
    token_sets = stage(
        shop_token_sets.groupBy("tokens").agg(F.min("shop_name.id").alias("set_id"))
    )
    exact_matches = token_sets.selectExpr(
        "set_id AS left_id", "set_id AS right_id", "1D AS similarity"
    )
    shop_pairs = _expand_to_member_pairs(
        exact_matches.union(find_similar_sets(token_sets, threshold)),
        join_lookup(shop_token_sets, token_sets, ["tokens"], "inner").select(
            "set_id", "shop_name"
        ),
    )
    members = join_lookup(
        tokenized, shop_token_sets, ["tokens", "shop"], "inner"
    ).select("shop_name", "record_id")
    return _expand_to_member_pairs(
        shop_pairs.where("left_id.shop <> right_id.shop"), members
    )


def group_by_name(
    records: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Transitively group named listings by name similarity, within and across shops.

    Unlike ``match_by_name``, this returns one row per listing, so the output stays small for very common names.
    """
    tokenized = _tokenize_listing_names(records)
    token_sets = stage(
        tokenized.groupBy("tokens").agg(F.min("record_id").alias("set_id"))
    )
    pair = F.array("large_id", "small_id")
    edges = stage(
        find_similar_sets(token_sets, threshold).select(
            F.explode(pair).alias("set_id"), pair.alias("pair")
        )
    )
    grouped = token_sets.join(
        find_connected_components(edges, "set_id", ["pair"]), "set_id", "left"
    )
    group_ids = grouped.select(
        "tokens", F.coalesce("group_id", "set_id").alias("group_id")
    )
    return _with_group_sizes(join_lookup(tokenized, group_ids, ["tokens"], "inner"))


def _with_group_sizes(grouped: DataFrame) -> DataFrame:
    grouped = stage_if_large(grouped.select(*LISTING_KEYS, "group_id"))
    sizes = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_listings"),
        F.count_distinct("shop").alias("group_shops"),
    )
    return join_lookup(grouped, sizes, ["group_id"]).select(
        *LISTING_KEYS, "group_id", "group_listings", "group_shops"
    )


def _tokenize_listing_names(records: DataFrame) -> DataFrame:
    """Split each listing's name into sorted ``tokens``, dropping listings that have none."""
    tokens = F.sort_array(words("product_name")).alias("tokens")
    return stage(
        get_latest_listings(records, "product_name")
        .select(*LISTING_KEYS, "record_id", tokens)
        .where(F.size("tokens") > 0)
    )


def _expand_to_member_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into member pairs. ``members`` has two columns: group ID, then member ID."""
    members = stage(members)
    left_expanded = tiled_join(
        members.toDF("left_id", "left"),
        stage(group_pairs),
        ["left_id"],
        "left",
        "right_id",
    )
    pairs = tiled_join(
        left_expanded, members.toDF("right_id", "right"), ["right_id"], "left", "right"
    )
    return pairs.where("left_id <> right_id OR left < right").selectExpr(
        "least(left, right) AS left_id",
        "greatest(left, right) AS right_id",
        "similarity",
    )
