"""Build product records from a run's captures by joining list page cards to their product pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.catalog import layout_a, layout_b
from tallyloom.catalog.layout_b import PRODUCT_KEYS
from tallyloom.catalog.records import ARTICLE_NUMBER, PRODUCT_CODE, sort_key
from tallyloom.crawl.file_names import file_names
from tallyloom.crawl.navigation import extract_crawled_pages, follow_pagination
from tallyloom.crawl.triage import is_accepted
from tallyloom.functions.fields import (
    build_fields,
    get_field_value,
    upsert_fields,
    disambiguate_field_names,
)
from tallyloom.functions.urls import url_key
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key
from tallyloom.plans.branches import run_concurrently
from tallyloom.plans.sizing import will_be_broadcast
from tallyloom.plans.staging import stage, stage_if_large


class CrawlA:
    """The layout A runs of a captures table, with every page parsed once."""

    kinds = ("start_a", "list_a", "product_a")

    def __init__(self, captures: DataFrame):
        layouts = {
            "list_a": layout_a.CARDS,
            "product_a": layout_a.DETAILS | layout_a.PRICES | layout_a.SPECS,
        }
        parsed_columns = layout_a.detail_columns() | layout_a.price_columns()
        parsed_columns["priceCurrency"] = parsed_columns.pop("price_currency")
        parsed_fields = F.concat(
            build_fields(**parsed_columns), layout_a.specs()
        ).alias("read_fields")
        product = F.struct(parsed_fields, layout_a.page_problem().alias("problem"))
        self._pages = _stage_pages(
            extract_crawled_pages(captures, layouts),
            "product_a",
            product,
            list(layouts["product_a"]),
        )
        self._products = _products(self._pages)
        cards = stage(layout_a.cards(_filter_reachable_pages(self._pages, "list_a")))
        self._cards = cards.withColumn(
            "list_fields", build_fields(*layout_a.CARD_COLUMNS)
        )

    def records(self, filenames: DataFrame) -> DataFrame:
        """Return one record per valid card, including duplicates. A card whose page failed has only its list fields.

        ``filenames`` comes from ``read_with_archive_filenames``. Returns ``run_id``, the card's ``capture_id`` and
        ``pos``, ``page_capture_id``, the card's ``list_fields``, all ``fields`` and the ``sort_key``.
        """
        list_fields = F.col("list_fields")
        products = self._products.join(filenames, "capture_id")
        joined = self._cards_with(
            products, disambiguate_field_names(_page_fields()).alias("page_fields")
        )
        fields = F.coalesce(
            upsert_fields(list_fields, F.col("page_fields")), list_fields
        ).alias("fields")
        records = joined.select(
            "run_id", "capture_id", "pos", "page_capture_id", list_fields, fields
        )
        sku, name, price, href = _get_field_values(
            "prod_list_sku", "prod_list_name", "prod_list_price", "prod_dom_url"
        )
        return records.withColumn(
            "sort_key", sort_key(sku, F.lit(""), name, price, href)
        )

    def rejects(self) -> DataFrame:
        """Return cards and product pages missing a required element, with the ``problem``. Pages have a null ``pos``."""
        columns = ["run_id", "capture_id", "problem"]
        combined = self._cards.select(*columns, "pos").union(
            self._products.select(*columns, F.lit(None))
        )
        return combined.where(F.col("problem").isNotNull())

    def coverage(self) -> DataFrame:
        """Count the records of each run that matched a product page. A run without records is 100% done."""
        counts = self._cards_with(self._products).groupBy("run_id")
        counts = counts.agg(
            F.count("*").alias("total"), F.count("page_capture_id").alias("done")
        )
        runs = (
            self._pages.where(F.col("kind").isin(*self.kinds))
            .select("run_id")
            .distinct()
        )
        total, done = F.col("total"), F.col("done")
        percent = F.coalesce(
            F.bround(F.try_divide(done * 100, total)), F.lit(100)
        ).cast("int")
        run_counts = runs.join(counts, "run_id", "left").fillna(0)
        return run_counts.withColumns({"failed": total - done, "percent_done": percent})

    def _cards_with(self, products: DataFrame, *columns: Column) -> DataFrame:
        """Left-join the valid cards to ``columns`` of the first valid product page requested at their URL."""
        is_valid = F.col("problem").isNull()
        join_keys = ["run_id", "prod_abs_url"]
        id_columns = [
            "run_id",
            F.col("url").alias("prod_abs_url"),
            F.col("capture_id").alias("page_capture_id"),
        ]
        first_pages = first_per_key(
            products.where(is_valid).select(*id_columns, *columns),
            join_keys,
            ["page_capture_id"],
        )
        return join_lookup(self._cards.where(is_valid), first_pages, join_keys)


class CrawlB:
    """The layout B runs of a captures table, with every page parsed once."""

    kinds = ("list_b", "product_b")

    def __init__(self, captures: DataFrame):
        layouts = {
            "list_b": layout_b.CARDS,
            "product_b": layout_b.DETAILS | layout_b.ATTRIBUTE_FIELDS,
        }
        parsed_fields = F.concat(
            build_fields(**layout_b.detail_columns()), layout_b.page_attributes()
        ).alias("read_fields")
        pages = _stage_pages(
            extract_crawled_pages(captures, layouts),
            "product_b",
            F.struct(parsed_fields),
            list(layouts["product_b"]),
        )
        self._products = _products(pages)
        self._cards = layout_b.deduplicate_cards(
            layout_b.cards(_filter_reachable_pages(pages, "list_b"))
        )

    def records(self, filenames: DataFrame) -> DataFrame:
        """Return one record per product that has both a card and a usable page.

        ``filenames`` comes from ``read_with_archive_filenames``.
        Returns ``run_id, url_key, page_capture_id, fields, sort_key``.
        """
        products = self._products.join(filenames, "capture_id").select(
            "run_id",
            url_key("url").alias("url_key"),
            F.col("capture_id").alias("page_capture_id"),
            _page_fields().alias("page_fields"),
        )
        joined = self._cards.join(
            first_per_key(products, PRODUCT_KEYS, ["page_capture_id"]), PRODUCT_KEYS
        )
        list_fields = F.concat(
            build_fields(*layout_b.CARD_COLUMNS),
            layout_b.small_print_attributes(),
            build_fields("list_instock"),
        )
        fields = disambiguate_field_names(F.concat(list_fields, "page_fields")).alias(
            "fields"
        )
        sort_values = _get_field_values(
            ARTICLE_NUMBER, PRODUCT_CODE, "name", "price", "url"
        )
        return joined.select(*PRODUCT_KEYS, "page_capture_id", fields).withColumn(
            "sort_key", sort_key(*sort_values)
        )


def filter_runs_with_kinds(captures: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Return all captures of the runs that contain a page of one of the given ``kinds``."""
    matches_kind = F.col("kind").isin(*kinds)
    runs = stage_if_large(captures.where(matches_kind).select("run_id").distinct())
    if will_be_broadcast(runs):
        return captures.join(runs, "run_id", "left_semi")
    # Pages of these kinds always belong to a matching run, so they bypass the join to avoid shuffling their HTML.
    other_captures = join_lookup(
        captures.where(~matches_kind.eqNullSafe(True)), runs, ["run_id"], "left_semi"
    )
    return other_captures.unionByName(
        captures.where(matches_kind & F.col("run_id").isNotNull())
    )


def read_with_archive_filenames[Crawl: (CrawlA, CrawlB)](
    crawl_cls: type[Crawl], captures: DataFrame
) -> tuple[Crawl, DataFrame]:
    """Parse a layout's runs and concurrently compute the archive ``filename`` of each ``capture_id``."""
    captures = filter_runs_with_kinds(captures, crawl_cls.kinds)

    def stage_filenames() -> DataFrame:
        return stage(
            file_names(captures.where(F.col("html").isNotNull())).select(
                "capture_id", "filename"
            )
        )

    crawl, filenames = run_concurrently(
        captures.sparkSession, lambda: crawl_cls(captures), stage_filenames
    )
    return crawl, filenames


def all_cards(captures: DataFrame) -> DataFrame:
    """Union the cards of both layouts, keeping duplicates. Columns missing from a layout are null."""
    cards_a = layout_a.all_cards(captures)
    cards_b = layout_b.all_cards(captures)
    cards_a = cards_a.select(
        F.lit("A").alias("layout"),
        "run_id",
        "capture_id",
        "pos",
        *layout_a.CARD_COLUMNS,
    )
    return cards_a.unionByName(
        cards_b.drop("labelled", "positional").withColumn("layout", F.lit("B")),
        allowMissingColumns=True,
    )


def _stage_pages(
    pages: DataFrame, kind: str, product: Column, raw_fields: list[str]
) -> DataFrame:
    """Stage the pages, replacing the raw fields of accepted product pages with the parsed ``product`` struct."""
    parsed = pages.withColumn(
        "product", F.when((F.col("kind") == kind) & is_accepted(), product)
    )
    return stage(parsed.withColumn("page", F.col("page").dropFields(*raw_fields)))


def _products(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("product").isNotNull()).select(
        "run_id", "capture_id", "url", "address", "product.*"
    )


def _page_fields() -> Column:
    return F.concat(
        build_fields(url=F.col("address"), filename=F.col("filename")), "read_fields"
    )


def _get_field_values(*names: str) -> list[Column]:
    return [get_field_value(F.col("fields"), name) for name in names]


def _filter_reachable_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where(F.col("kind") == kind).join(
        follow_pagination(pages), "capture_id", "left_semi"
    )
