"""Export catalogues as JSON and as sorted wide CSV, so that the exports of two runs can be compared."""

from collections.abc import Callable
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyloom.catalog.assembly import CrawlA, CrawlB, read_with_archive_filenames
from tallyloom.catalog.records import RUN_KEYS, record_fields, stored_sort_key
from tallyloom.functions.times import format_utc_timestamp
from tallyloom.plans.sizing import repartition_if_small
from tallyloom.sources.folders import Folder
from tallyloom.sources.record_files import CsvTable, JsonLines, PartSize, write_records

LIST_ONLY_JSON = "list-only.json"
UNSORTED_JSON = "unsorted.json"
SORTED_JSON = "sorted.json"
SORTED_CSV = "sorted.csv"
DATED_CSV = "sorted-with-date.csv"
REJECTS_PARQUET = "rejects.parquet"


def export_a(
    captures: DataFrame,
    output: str,
    export_date: date,
    part_size: PartSize = PartSize(),
) -> str:
    """Export every layout A run to a new folder under ``output``, and return its path.

    The folder contains the list-only and the full records as JSON, the sorted table with and without
    ``export_date`` as CSV, and the cards and pages that failed extraction.
    """
    spark = captures.sparkSession
    crawl_order = ("capture_id", "pos")
    crawl, filenames = read_with_archive_filenames(CrawlA, captures)
    files = {
        LIST_ONLY_JSON: JsonLines("list_fields", crawl_order),
        UNSORTED_JSON: JsonLines("fields", crawl_order),
        **build_csv_tables(export_date),
    }

    def write(path: str) -> None:
        write_records(
            crawl.records(filenames),
            "run_id",
            ["sort_key", *crawl_order],
            path,
            files,
            part_size,
        )
        crawl.rejects().write.parquet(f"{path}/{REJECTS_PARQUET}")

    return _write_atomically(spark, output, f"layout-a-{export_date}", write)


def export_b(
    captures: DataFrame,
    output: str,
    export_date: date,
    part_size: PartSize = PartSize(),
) -> str:
    """Export every layout B run to a new folder under ``output``, and return its path.

    The folder contains the unsorted and sorted records as JSON, and the sorted CSV with and without ``export_date``.
    """
    spark = captures.sparkSession
    crawl_order = ("page_capture_id",)
    crawl, filenames = read_with_archive_filenames(CrawlB, captures)
    files = {
        UNSORTED_JSON: JsonLines(order=crawl_order),
        SORTED_JSON: JsonLines(),
        **build_csv_tables(export_date),
    }

    def write(path: str) -> None:
        write_records(
            crawl.records(filenames),
            "run_id",
            ["sort_key", *crawl_order],
            path,
            files,
            part_size,
        )

    return _write_atomically(spark, output, f"layout-b-{export_date}", write)


def build_csv_tables(export_date: date) -> dict[str, CsvTable]:
    """Define the dated and undated CSV outputs. Undated exports differ only where the catalogue changed."""
    dated = CsvTable(
        with_index=True, constants={"export_date": export_date.isoformat()}
    )
    return {SORTED_CSV: CsvTable(with_index=True), DATED_CSV: dated}


def export_shops(
    records: DataFrame, path: str, files: dict[str, JsonLines | CsvTable]
) -> None:
    """Write all stored runs grouped by shop, in chronological order and in export order within each run."""
    order = ["run_at", "layout", "sort_key", "record_id"]
    fields = record_fields(run_at=format_utc_timestamp("run_at")).alias("fields")
    keyed = repartition_if_small(records).select(
        *RUN_KEYS, "layout", stored_sort_key().alias("sort_key"), "record_id", fields
    )
    write_records(keyed, "shop", order, path, files)


def _write_atomically(
    spark: SparkSession, output: str, name: str, write: Callable[[str], None]
) -> str:
    """Write to a hidden folder, then rename it to the first unused name, so exports are never partial or overwritten."""
    folder = Folder(spark, output)
    pending = folder.pending()
    write(pending.path)
    targets = (folder / (f"{name}-{suffix}" if suffix else name) for suffix in count())
    target = next(target for target in targets if not target.exists())
    pending.move_to(target)
    return target.path
