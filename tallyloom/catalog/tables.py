"""Incrementally maintained catalog tables. Results do not depend on load order or batch boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.catalog import layout_b
from tallyloom.catalog.layout_b import PRODUCT_KEYS
from tallyloom.catalog.records import (
    LISTING_KEYS,
    latest_first_order,
    get_distinct_offers,
    price_value,
)
from tallyloom.crawl.extraction import extract
from tallyloom.crawl.triage import is_accepted
from tallyloom.functions.urls import url_key
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.loads import LoadPartitionedTable, corrections, get_active_rows


class CurrentCatalog:
    """The latest record for every product listed by any shop. Delisted products are retained and flagged."""

    def __init__(self, spark: SparkSession, path: str):
        schema = """shop string, url string, record_id bigint, first_seen timestamp, last_seen timestamp,
            product_name string, price string"""
        self._sightings = LoadPartitionedTable(spark, path, schema, by="shop")

    def load(self, records: DataFrame, load_id: str) -> None:
        timestamp_columns = (
            F.col("run_at").alias(name) for name in ("first_seen", "last_seen")
        )
        observations = records.select(
            *LISTING_KEYS, "record_id", *timestamp_columns, "product_name", "price"
        )
        self._sightings.append(self._latest(observations), load_id)

    def read(self) -> DataFrame:
        """Return the catalog with ``listed`` derived at read time.

        Storing the flag would force each new run to rewrite all products of its shop.
        """
        observations = self._sightings.read()
        products = stage_if_large(self._latest(observations))
        latest_runs = products.groupBy("shop").agg(
            F.max("last_seen").alias("latest_run")
        )
        is_listed = (F.col("last_seen") == F.col("latest_run")).alias("listed")
        return join_lookup(products, latest_runs, ["shop"], "inner").select(
            *observations.columns, is_listed
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return first_per_key(
            df,
            LISTING_KEYS,
            latest_first_order("last_seen"),
            first_seen=F.min("first_seen"),
        )


def build_price_periods(priced_offers: DataFrame) -> DataFrame:
    """Collapse each listing's offers into periods of constant ``price_value``. Null prices do not close a period."""
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("run_at")
    price = F.col("price_value")
    numbered_offers = priced_offers.where(price.isNotNull()).withColumns(
        {
            "number": F.row_number().over(listing_window),
            "total": F.count("*").over(Window.partitionBy(*LISTING_KEYS)),
            "begins": ~price.eqNullSafe(F.lag(price).over(listing_window)),
        }
    )
    next_start_row = F.coalesce(
        F.lead("number").over(listing_window), F.col("total") + 1
    )
    return numbered_offers.where("begins").select(
        *LISTING_KEYS,
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(listing_window).alias("valid_to"),
        price,
        (next_start_row - F.col("number")).alias("observations"),
    )


class PriceHistory:
    """Price history for each listing, stored as validity periods (SCD Type 2).

    A late-arriving run can split a period, and recomputing it requires the individual runs in that period.
    Offers are therefore stored alongside the periods. Each load corrects the periods of the affected
    listings and reads only those listings' shops.
    """

    def __init__(self, spark: SparkSession, path: str):
        offers_schema = "shop string, run_at timestamp, url string, record_id bigint, price_value double"
        periods_schema = """shop string, url string, valid_from timestamp, valid_to timestamp, price_value double,
            observations bigint, change bigint"""
        self._offers = LoadPartitionedTable(
            spark, f"{path}/offers", offers_schema, by="shop"
        )
        self._periods = LoadPartitionedTable(spark, f"{path}/periods", periods_schema)

    def load(self, records: DataFrame, load_id: str) -> None:
        incoming = stage(get_distinct_offers(records, price_value()))
        existing = self._offers.read(incoming).join(
            incoming.select(*LISTING_KEYS).distinct(), LISTING_KEYS, "left_semi"
        )
        offers_before = stage_if_large(get_distinct_offers(existing, "price_value"))
        offers_after = get_distinct_offers(
            offers_before.unionByName(incoming), "price_value"
        )
        # Write the periods first, because they are computed from the offers stored before this load.
        self._periods.append(
            corrections(
                build_price_periods(offers_before), build_price_periods(offers_after)
            ),
            load_id,
        )
        self._offers.append(incoming, load_id)

    def read(self) -> DataFrame:
        return get_active_rows(self._periods.read())


class EnrichedCards:
    """Layout B cards joined to their product pages, regardless of which is captured first.

    A stream-stream join could neither wait indefinitely for a match nor retract a row when an earlier
    capture arrives late. Instead, the earliest card and earliest page seen so far are stored per product.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = """run_id string, url_key string,
            card struct<card_capture_id: bigint, pos: int, list_name: string, list_price_attr: string>,
            page struct<page_capture_id: bigint, name: string, price: string>"""
        self._halves = LoadPartitionedTable(
            spark, f"{path}/halves", schema, by="run_id"
        )
        self._joined = LoadPartitionedTable(spark, f"{path}/joined", schema)

    def load(self, captures: DataFrame, load_id: str) -> None:
        detail_fields = {name: layout_b.DETAILS[name] for name in ("name", "price")}
        layouts = {"list_b": layout_b.CARDS, "product_b": detail_fields}
        should_extract = (F.col("kind") == "list_b") | is_accepted()
        pages = stage(
            extract(
                captures,
                layouts,
                "run_id",
                "url",
                "attempt",
                "state",
                only=should_extract,
            )
        )
        card = F.struct(
            F.col("capture_id").alias("card_capture_id"),
            "pos",
            "list_name",
            "list_price_attr",
        )
        cards = layout_b.cards(pages).select(
            "run_id", url_key("product_url").alias("url_key"), card.alias("card")
        )
        page = F.struct(
            F.col("capture_id").alias("page_capture_id"), "page.name", "page.price"
        )
        products = pages.where((F.col("kind") == "product_b") & is_accepted())
        products = products.select(
            "run_id", url_key("url").alias("url_key"), page.alias("page")
        )
        incoming = stage(
            self._best(cards.unionByName(products, allowMissingColumns=True))
        ).dropna(subset=["url_key"])
        existing = self._halves.read(incoming).join(incoming, PRODUCT_KEYS, "left_semi")
        self._joined.append(
            self._best(incoming.unionByName(existing)).dropna(), load_id
        )
        self._halves.append(incoming, load_id)

    def read(self) -> DataFrame:
        return (
            self._best(self._joined.read())
            .select(*PRODUCT_KEYS, "card.*", "page.*")
            .drop("pos")
        )

    @staticmethod
    def _best(df: DataFrame) -> DataFrame:
        return df.groupBy(*PRODUCT_KEYS).agg(
            F.min("card").alias("card"), F.min("page").alias("page")
        )
