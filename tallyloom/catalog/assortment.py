"""Assortment reports: changes between runs, category trees and attribute profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.catalog.records import (
    OFFER_KEYS,
    RUN_KEYS,
    category_breadcrumbs,
    get_latest_listings,
    get_distinct_offers,
    price_value,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import descending_key
from tallyloom.plans.staging import stage_if_large


def diff_consecutive_runs(records: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive runs of each shop."""
    shop_window = Window.partitionBy("shop").orderBy("run_at")
    runs = records.select(*RUN_KEYS).distinct()
    runs = runs.withColumns(
        {
            "earlier": F.lag("run_at").over(shop_window),
            "later": F.lead("run_at").over(shop_window),
        }
    )
    compared_fields = F.struct("product_name", "list_price", "price").alias("shown")
    offers = join_lookup(
        stage_if_large(get_distinct_offers(records, compared_fields)),
        runs,
        RUN_KEYS,
        "inner",
    )
    # Emit each offer twice: as the new side of its own run's diff, and as the old side of the next run's.
    sides = offers.withColumn("offer", F.struct("record_id", "shown")).selectExpr(
        "shop",
        "url",
        "stack(2, run_at, earlier, NULL, offer, later, run_at, offer, NULL) AS (run_at, previous_run_at, old, new)",
    )
    pairs = sides.dropna(subset=["run_at", "previous_run_at"]).groupBy(
        *OFFER_KEYS, "previous_run_at"
    )
    pairs = pairs.agg(F.max("old").alias("old"), F.max("new").alias("new"))
    old, new = F.col("old"), F.col("new")
    return pairs.where(~old["shown"].eqNullSafe(new["shown"])).select(
        *OFFER_KEYS,
        "previous_run_at",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        old["record_id"].alias("old_record_id"),
        new["record_id"].alias("new_record_id"),
        old["shown"]["price"].alias("old_price"),
        new["shown"]["price"].alias("new_price"),
    )


def build_category_tree(records: DataFrame) -> DataFrame:
    """Roll up listing counts and price ranges to every level of each shop's category hierarchy."""
    latest = get_latest_listings(
        records, category_breadcrumbs().alias("trail"), price_value()
    )
    leaves = latest.groupBy("shop", "trail").agg(
        F.count("*").alias("listings"),
        F.min("price_value").alias("low"),
        F.max("price_value").alias("high"),
    )
    levels = leaves.where(F.size("trail") > 0).withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.size("trail")))
    )
    path = F.array_join(F.slice("trail", 1, "depth"), " > ").alias("category_path")
    return levels.groupBy("shop", "depth", path).agg(
        F.sum("listings").alias("listings"),
        F.sum(
            F.when(F.col("depth") == F.size("trail"), F.col("listings")).otherwise(0)
        ).alias("direct_listings"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    )


def profile_attributes(records: DataFrame) -> DataFrame:
    """Compute the fill rate, distinct value count and most common value of each attribute per category."""
    non_empty_attrs = F.filter(
        "attrs",
        lambda attribute: attribute["attr_key"].isNotNull()
        & (attribute["attr_value"] != ""),
    )
    listings = get_latest_listings(records, "list_title", "attrs").dropna(
        subset=["list_title"]
    )
    listings = stage_if_large(
        listings.select("list_title", F.array_distinct(non_empty_attrs).alias("attrs"))
    )
    exploded = listings.select(
        "list_title",
        F.col("attrs.attr_key").alias("keys"),
        F.posexplode("attrs").alias("i", "use"),
    )
    # Count only the first occurrence of a key, so a listing with several values for it is counted once.
    is_first_of_key = F.array_position("keys", F.col("use.attr_key")) == F.col("i") + 1
    value_counts = exploded.groupBy("list_title", "use.attr_key", "use.attr_value").agg(
        F.count("*").alias("holders"), F.count_if(is_first_of_key).alias("listings")
    )
    attribute_stats = value_counts.groupBy("list_title", "attr_key").agg(
        F.sum("listings").alias("listings"),
        F.count("*").alias("distinct_values"),
        F.min_by("attr_value", F.struct(descending_key("holders"), "attr_value")).alias(
            "top_value"
        ),
    )
    profiled = join_lookup(
        stage_if_large(attribute_stats),
        listings.groupBy("list_title").count(),
        ["list_title"],
        "inner",
    )
    fill_share = (F.col("listings") / F.col("count")).alias("fill_share")
    return profiled.select(
        "list_title", "attr_key", "listings", fill_share, "distinct_values", "top_value"
    )
