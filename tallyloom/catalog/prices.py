"""Price reports within a run, across runs and across shops.

Windows over runs are partitioned by listing or by shop. Records are deduplicated first, so each window
partition holds one row per run regardless of how many records a product or shop has.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.catalog.records import (
    LISTING_KEYS,
    OFFER_KEYS,
    RUN_KEYS,
    valid_barcodes,
    get_latest_listings,
    get_distinct_offers,
    price_value,
)
from tallyloom.functions.prices import parse_valid_price
from tallyloom.functions.times import to_micros, utc_date
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import approx_percentiles
from tallyloom.operators.ranking import top_n_per_key
from tallyloom.plans.staging import stage


def rank_cheapest_per_category(
    records: DataFrame, pages: int = 1, page_size: int = 10
) -> DataFrame:
    """Return the ``pages * page_size`` cheapest products per run and category, ranked by ascending price."""
    priced_offers = get_distinct_offers(
        records, "list_title", "product_name", price_value()
    ).dropna(subset=["list_title", "price_value"])
    ranked = top_n_per_key(
        priced_offers,
        [*RUN_KEYS, "list_title"],
        ["price_value", "url"],
        pages * page_size,
        "price_rank",
    )
    return ranked.select(
        *RUN_KEYS, "list_title", "price_rank", "url", "product_name", "price_value"
    )


def find_price_mismatches(records: DataFrame) -> DataFrame:
    """Return records whose list page price differs numerically from their product page price."""
    parsed_prices = [
        parse_valid_price("list_price").alias("list_value"),
        parse_valid_price("price").alias("page_value"),
    ]
    candidates = records.where(F.col("list_price") != F.col("price")).select(
        "record_id", *OFFER_KEYS, *parsed_prices
    )
    return candidates.where("list_value <> page_value").withColumn(
        "ratio", F.col("list_value") / F.col("page_value")
    )


def validate_discounts(
    records: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Check whether each advertised discount price is below the product's lowest price in the ``lookback`` period."""
    price = F.col("price_value")
    prior_low = F.col("prior_low")
    lookback_window = (
        Window.partitionBy(*LISTING_KEYS)
        .orderBy(F.unix_micros("run_at"))
        .rangeBetween(-to_micros(lookback), -1)
    )
    priced_offers = get_distinct_offers(
        records, price_value(), parse_valid_price("price_old").alias("claimed_old")
    ).where(price.isNotNull())
    discounted_offers = priced_offers.withColumn(
        "prior_low", F.min(price).over(lookback_window)
    ).where(F.col("claimed_old") > price)
    verdict = (
        F.when(prior_low.isNull(), "unknown")
        .when(price < prior_low, "lower")
        .otherwise("not_lower")
    )
    return discounted_offers.select(
        *OFFER_KEYS, price, "claimed_old", prior_low, verdict.alias("verdict")
    )


def compute_price_index(records: DataFrame) -> DataFrame:
    """Compute a chained price index per shop.

    Each link is the geometric mean of the price ratios of products present in two consecutive runs.
    """
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("run_at")
    log_changes = get_distinct_offers(records, price_value()).withColumns(
        {
            "seen_at": F.lag("run_at").over(listing_window),
            "step": F.log("price_value")
            - F.log(F.lag("price_value").over(listing_window)),
        }
    )
    # Only products last seen in the immediately preceding run count. If any exist, they have the maximum seen_at.
    changes_by_prior_run = log_changes.groupBy(*RUN_KEYS, "seen_at").agg(
        F.count("step").alias("matched"), F.avg("step").alias("step")
    )
    runs = changes_by_prior_run.groupBy(*RUN_KEYS).agg(
        F.max(F.struct("seen_at", "matched", "step")).alias("latest")
    )
    shop_window = Window.partitionBy("shop").orderBy("run_at")
    link = F.when(
        F.col("latest.seen_at") == F.lag("run_at").over(shop_window), F.col("latest")
    )
    chain_links = (
        runs.withColumn("link", link)
        .select(*RUN_KEYS, "link.matched", "link.step")
        .fillna(0)
    )
    index = 100 * F.exp(F.sum("step").over(shop_window))
    return chain_links.select(
        *RUN_KEYS,
        "matched",
        F.exp("step").alias("link_ratio"),
        index.alias("price_index")
    )


def compare_shop_prices(records: DataFrame) -> DataFrame:
    """Rank shops by their lowest current price for each barcode sold by more than one shop."""
    latest_listings = get_latest_listings(
        records, price_value(), valid_barcodes().alias("barcodes")
    ).dropna(subset=["price_value"])
    barcode_prices = latest_listings.select(
        F.explode("barcodes").alias("barcode"), "shop", "price_value"
    )
    shop_prices = stage(
        barcode_prices.groupBy("barcode", "shop").agg(
            F.min("price_value").alias("shop_price")
        )
    )
    # Rank distinct prices, so all shops with the same price take up a single row in the window.
    barcode_window = Window.partitionBy("barcode")
    cheaper_shop_count = F.sum("count").over(
        barcode_window.orderBy("shop_price")
    ) - F.col("count")
    price_levels = shop_prices.groupBy("barcode", "shop_price").count()
    price_levels = price_levels.select(
        "barcode",
        "shop_price",
        F.min("shop_price").over(barcode_window).alias("best_price"),
        F.sum("count").over(barcode_window).alias("shop_count"),
        (cheaper_shop_count + 1).alias("price_rank"),
    )
    ranked = join_lookup(
        shop_prices,
        price_levels.where(F.col("shop_count") > 1),
        ["barcode", "shop_price"],
        "inner",
    )
    return ranked.select(
        "barcode", "shop", "shop_price", "best_price", "shop_count", "price_rank"
    )


def compute_price_quantiles(records: DataFrame) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th price percentiles per category and month, across all shops."""
    priced_offers = get_distinct_offers(records, "list_title", price_value()).dropna(
        subset=["list_title", "price_value"]
    )
    by_category_month = priced_offers.groupBy(
        "list_title", F.trunc(utc_date("run_at"), "month").alias("month_start")
    )
    return by_category_month.agg(
        F.count("*").alias("offer_count"),
        *approx_percentiles("price_value", [10, 50, 90])
    )
