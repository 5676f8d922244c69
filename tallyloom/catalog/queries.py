"""Catalogue job entry points. Jobs read tables from a folder and write any output to a new directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.catalog import (
    alignment,
    assembly,
    assortment,
    drift,
    export,
    identity,
    layout_b,
    models,
    prices,
    records,
)
from tallyloom.catalog.tables import CurrentCatalog, EnrichedCards, PriceHistory
from tallyloom.plans.staging import new_output_path
from tallyloom.sources.record_files import (
    CsvTable,
    JsonLines,
    count_csv_cells,
    read_csv_cells,
    read_json_records,
)
from tallyloom.sources.tables import validate_table_schemas, read_table
from tallyloom.streaming.replay import drain_to_table, split_into_loads, stream_table


def list_cards_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract product cards with their price fields, unit of measure and stock status from layout B list pages."""
    return layout_b.extract_list_cards(_read_captures(spark, folder))


def card_attributes_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the labelled and positional small-print attributes from layout B cards."""
    return layout_b.extract_card_attributes(
        _read_captures(spark, folder), layout_b.small_print_attributes()
    )


def catalog_labelled_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract only the ``label: value`` attributes from layout B cards."""
    return layout_b.extract_card_attributes(
        _read_captures(spark, folder), layout_b.labelled_attributes()
    )


def catalog_positional_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract only the positional attributes from layout B cards."""
    return layout_b.extract_card_attributes(
        _read_captures(spark, folder), layout_b.positional_attributes()
    )


def product_details_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the name, breadcrumbs, prices and unit of measure from layout B product pages."""
    return layout_b.extract_product_details(_read_captures(spark, folder))


def product_attributes_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract overview attributes, descriptions and technical specifications from layout B product pages."""
    return layout_b.extract_product_attributes(
        _read_captures(spark, folder), layout_b.page_attributes()
    )


def product_overview_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract only the overview attributes and descriptions from layout B product pages."""
    return layout_b.extract_product_attributes(
        _read_captures(spark, folder), layout_b.overview_attributes()
    )


def product_specs_b(spark: SparkSession, folder: str) -> DataFrame:
    """Extract only the technical specifications from layout B product pages."""
    return layout_b.extract_product_attributes(
        _read_captures(spark, folder), layout_b.technical_attributes()
    )


def catalog_url_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate layout B cards by run and normalized product URL."""
    return layout_b.extract_distinct_cards(_read_captures(spark, folder))


def catalog_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union the cards from all runs and both layouts into one table."""
    return assembly.all_cards(_read_captures(spark, folder))


def catalog_enrich_left(spark: SparkSession, folder: str) -> DataFrame:
    """Left join layout A cards to their product pages and return JSON records."""
    crawl, archive_filenames = assembly.read_with_archive_filenames(
        assembly.CrawlA, _read_captures(spark, folder)
    )
    record = JsonLines().content().alias("record")
    return crawl.records(archive_filenames).select(
        "run_id", "capture_id", "pos", "page_capture_id", record
    )


def catalog_enrich_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join layout B cards to their product pages and return one JSON record per run and product."""
    crawl, archive_filenames = assembly.read_with_archive_filenames(
        assembly.CrawlB, _read_captures(spark, folder)
    )
    return crawl.records(archive_filenames).select(
        "run_id", "url_key", "page_capture_id", JsonLines().content().alias("record")
    )


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many listed products have a captured product page in each layout A run."""
    return assembly.CrawlA(
        assembly.filter_runs_with_kinds(
            _read_captures(spark, folder), assembly.CrawlA.kinds
        )
    ).coverage()


def catalog_export_a(spark: SparkSession, folder: str) -> DataFrame:
    """Export every layout A run as JSON and CSV, then read back the non-empty CSV cells."""
    validate_table_schemas(spark, folder, "captures")
    export_path = export.export_a(
        _read_captures(spark, folder), new_output_path(spark, "exports"), date.today()
    )
    return read_csv_cells(spark, export_path, export.SORTED_CSV, "run_id")


def catalog_export_b(spark: SparkSession, folder: str) -> DataFrame:
    """Export every layout B run as JSON and CSV, then read back the non-empty CSV cells."""
    validate_table_schemas(spark, folder, "captures")
    export_path = export.export_b(
        _read_captures(spark, folder), new_output_path(spark, "exports"), date.today()
    )
    return read_csv_cells(spark, export_path, export.SORTED_CSV, "run_id")


def layout_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each product field's missing-value rate across runs."""
    return drift.build_drift_report(
        drift.extract_monitored_values(_read_captures(spark, folder))
    )


def layout_selector_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Propose replacement selectors for fields broken by a site redesign."""
    return drift.propose_selectors(_read_captures(spark, folder))


def catalog_enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally join layout B cards to their product pages from the capture stream."""
    return drain_to_table(
        stream_table(spark, folder, "captures"), EnrichedCards, "enriched-cards"
    )


def catalog_normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Parse stored price strings into numbers and flag unparseable values."""
    return records.normalize_prices(_records(spark, folder))


def catalog_unique_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored attribute with a name that is unique within its record."""
    return records.disambiguate_attribute_names(_records(spark, folder))


def catalog_breadcrumbs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored record's breadcrumb string and leaf category."""
    return records.format_breadcrumbs(_records(spark, folder))


def catalog_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored record's row index in its run's export."""
    return records.assign_export_order(_records(spark, folder))


def catalog_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write one wide CSV table per shop and return the non-empty cell count for each column."""
    path = new_output_path(spark, "wide")
    export.export_shops(_records(spark, folder), path, {export.SORTED_CSV: CsvTable()})
    return count_csv_cells(spark, path, export.SORTED_CSV, "shop")


def catalog_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each shop's stored records to undated and dated indexed CSV files, then read back the cells."""
    path = new_output_path(spark, "csv")
    export.export_shops(
        _records(spark, folder), path, export.build_csv_tables(date.today())
    )
    return read_csv_cells(spark, path, export.SORTED_CSV, "shop")


def catalog_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each shop's stored records as JSON Lines, then read them back and count the fields."""
    path = new_output_path(spark, "json")
    export.export_shops(
        _records(spark, folder), path, {export.SORTED_JSON: JsonLines()}
    )
    fields = read_json_records(spark, path, export.SORTED_JSON, "shop").select(
        "shop", F.inline("fields")
    )
    return fields.groupBy("shop", F.col("name").alias("field_name")).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("value") != "").alias("filled_fields"),
    )


def category_cheapest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten cheapest products per run and category."""
    return prices.rank_cheapest_per_category(_records(spark, folder))


def catalog_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find products whose list page price differs from their product page price."""
    return prices.find_price_mismatches(_records(spark, folder))


def catalog_discount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate advertised discounts against each product's prices over the previous 30 days."""
    return prices.validate_discounts(_records(spark, folder))


def catalog_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each shop's chained price index across runs."""
    return prices.compute_price_index(_records(spark, folder))


def catalog_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest prices across shops, matching products by barcode."""
    return prices.compare_shop_prices(_records(spark, folder))


def catalog_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate 10th, 50th and 90th price percentiles per category and month."""
    return prices.compute_price_quantiles(_records(spark, folder))


def catalog_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each product's price history as validity intervals, merging two loads that both span all runs."""
    history = PriceHistory(spark, new_output_path(spark, "history"))
    for load_df, load_id in split_into_loads(_records(spark, folder), "record_id", 2):
        history.load(load_df, load_id)
    return history.read()


def catalog_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the record stream into the current catalogue of all shops."""
    return drain_to_table(
        stream_table(spark, folder, "product_records"),
        CurrentCatalog,
        "current-catalog",
    )


def catalog_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products added, removed or changed since each shop's previous run."""
    return assortment.diff_consecutive_runs(_records(spark, folder))


def catalog_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build each shop's category tree with product counts and price ranges."""
    return assortment.build_category_tree(_records(spark, folder))


def catalog_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile attribute frequencies and values per category."""
    return assortment.profile_attributes(_records(spark, folder))


def catalog_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one group ID to all listings of the same product, across shops, URLs and barcodes."""
    return identity.group_by_identifiers(_records(spark, folder))


def catalog_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of listings from different shops with near-duplicate names."""
    return identity.match_by_name(_records(spark, folder))


def catalog_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one group ID to listings with near-duplicate names, for use when barcodes are missing."""
    return identity.group_by_name(_records(spark, folder))


def catalog_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on names and attributes and predict each listing's category."""
    return models.learn_categories(
        _records(spark, folder), new_output_path(spark, "category-model")
    )


def catalog_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on product descriptions and predict each listing's price."""
    return models.learn_prices(
        _records(spark, folder), new_output_path(spark, "price-model")
    )


def catalog_attribute_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Map each shop's attributes to canonical names and units."""
    return alignment.align_attributes(_records(spark, folder))


def catalog_aligned_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listing's attributes with canonical names and numeric values converted to canonical units."""
    records_df = _records(spark, folder)
    return alignment.apply_attribute_alignment(
        records_df, alignment.align_attributes(records_df)
    )


def catalog_measure_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Map attributes to canonical names and units for shops that use their own units of measure."""
    return alignment.align_attributes(read_table(spark, folder, "measured_records"))


def layout_redesign_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Propose replacement selectors for broken fields in shops whose markup changes between runs."""
    return drift.propose_selectors(read_table(spark, folder, "redesign_captures"))


def _read_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_records")
