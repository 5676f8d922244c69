"""Import legacy crawl exports from ``<shop>-<yyyy-MM-dd-HHmm>`` folders as product records."""

import io
import re
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.functions.fields import get_field_value
from tallyloom.functions.text import empty_to_null, null_to_empty
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key
from tallyloom.plans.staging import stage_and_aggregate
from tallyloom.sources.exported_records import iter_csv_records, iter_json_records
from tallyloom.sources.file_tree import deal_out, file_system, list_files, open_file
from tallyloom.sources.folders import Folder
from tallyloom.sources.imports import Imports
from tallyloom.sources.tables import SCHEMAS

# The export files of each layout, in order of preference: JSON distinguishes null from empty fields, and
# the last file of layout A has no product page data.
EXPORT_FILE_LAYOUTS = {
    "output-02-incl-individ-prod-pages.json": "A",
    "output-03-sorted-without-date.csv": "A",
    "output-04-sorted-with-date.csv": "A",
    "output-01-from-list-pages-only.json": "A",
    "output-unsorted.json": "B",
    "output-sorted.json": "B",
    "output.csv": "B",
    "output-plus-date.csv": "B",
}
DATED_EXPORTS = ("output-04-sorted-with-date.csv", "output-plus-date.csv")

# The source field for each product record column, followed by its fallback fields from the list pages.
COLUMN_FIELDS = {
    "url": ["url", "prod_abs_url"],
    "list_title": ["list_title"],
    "sku": ["sku", "prod_list_sku"],
    "product_name": ["name", "prod_list_name", "list_name"],
    "list_price": ["list_price", "prod_list_price", "list_price_text"],
    "price": ["price"],
    "price_old": ["price_old"],
    "breadcrumbs": ["breadcrumbs"],
}

_EXPORT_PATH_PATTERN = rf"(?:\A|/)([^/]+)-(\d{{4}}-\d\d-\d\d-\d{{4}})/({'|'.join(map(re.escape, EXPORT_FILE_LAYOUTS))})\z"
_PARSED_SCHEMA = "file_path string, row_index bigint, fields array<struct<name: string, value: string>>, problem string"
_RECORDS_PER_BATCH = 1_000
_BYTES_PER_READ = 1 << 20


def import_exports(spark: SparkSession, root: str, output: str) -> Imports:
    """Incrementally import new runs under ``root`` into the tables at ``output``. Folder times are parsed as UTC.

    A run is keyed by shop, minute and layout. It is loaded from the first file in ``EXPORT_FILE_LAYOUTS`` that parses
    completely, and later files are not opened. ``records`` has the ``product_records`` schema; fields without a
    dedicated column go into ``attrs``, in file order. ``fields`` holds each raw exported record with its ``row_index``.
    ``set_aside`` lists the files that failed, with the ``problem``. A failed run is retried when one of its files changes.
    """
    imports = Imports(spark, output)
    files = (
        list_files(spark, root, _EXPORT_PATH_PATTERN)
        .withColumn("run", _parse_run_key())
        .where(F.col("run.run_at").isNotNull())
    )
    files, new_file_count = stage_and_aggregate(
        imports.changed(imports.unseen(files, "runs", "run"), "run"), F.count("*")
    )
    if imports and not new_file_count:
        return imports
    parsed = _parse_first_valid_exports(files, Folder(spark, root).uri)
    file_statuses = parsed.where(F.col("row_index").isNull()).select(
        _parse_run_key().alias("run"), "file_path", "problem"
    )
    failed_files = file_statuses.dropna(subset=["problem"])
    valid_records = join_lookup(
        parsed.dropna(subset=["row_index"]), failed_files, ["file_path"], "left_anti"
    )
    fields = valid_records.withColumn("run", _parse_run_key()).select(
        "run.*", "row_index", "fields"
    )
    last_id = (
        imports.read("records").agg(F.max("record_id")).first()[0] if imports else None
    )
    imports.add(
        records=_to_product_records(fields, (last_id or 0) + 1),
        fields=fields,
        runs=file_statuses.where(F.col("problem").isNull()).drop("problem"),
        set_aside=failed_files.select("run.*", "file_path", "problem"),
        files=files,
    )
    return imports


def _parse_run_key() -> Column:
    shop, minute, filename = (
        F.regexp_extract("file_path", _EXPORT_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    run_at = F.try_to_timestamp(F.concat(minute, F.lit("Z")), F.lit("yyyy-MM-dd-HHmmX"))
    layout = F.map_from_arrays(
        F.lit(list(EXPORT_FILE_LAYOUTS)), F.lit(list(EXPORT_FILE_LAYOUTS.values()))
    )[filename]
    return F.struct(shop.alias("shop"), run_at.alias("run_at"), layout.alias("layout"))


def _parse_first_valid_exports(pending_files: DataFrame, uri: str) -> DataFrame:
    """Parse the preferred file of every run, falling back to the next file until one succeeds or none remain."""
    preference = F.array_position(
        F.lit(list(EXPORT_FILE_LAYOUTS)), F.substring_index("file_path", "/", -1)
    )
    attempts, failures = [], True
    while failures:
        preferred_files = first_per_key(
            pending_files, ["run"], [preference, "file_path"]
        )
        parsed, failures = stage_and_aggregate(
            _parse_export_files(preferred_files, uri), F.count("problem")
        )
        failed_files = parsed.dropna(subset=["problem"]).select(
            "file_path", _parse_run_key().alias("run")
        )
        pending_files = pending_files.join(failed_files, "run", "left_semi").join(
            failed_files, "file_path", "left_anti"
        )
        attempts.append(parsed)
    return reduce(DataFrame.union, attempts)


def _parse_export_files(files: DataFrame, uri: str) -> DataFrame:
    """Return a row per record read before any error, then a status row per file with a null ``row_index``."""
    arrow_type = to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = file_system(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            date_column = "export_date" if path.endswith(DATED_EXPORTS) else None
            problem = None
            try:
                stream = io.BufferedReader(
                    open_file(fs, f"{base_path}/{path}"), _BYTES_PER_READ
                )
                with io.TextIOWrapper(stream, "utf-8-sig", newline="") as file:
                    records = (
                        iter_json_records(file)
                        if path.endswith(".json")
                        else iter_csv_records(file, date_column)
                    )
                    for chunk in batched(enumerate(records), _RECORDS_PER_BATCH):
                        yield to_record_batch(
                            [(path, index, record, None) for index, record in chunk]
                        )
            except UnicodeError:
                problem = "not readable as UTF-8"
            except (
                ValueError,
                RecursionError,
                FileNotFoundError,
                PermissionError,
            ) as error:
                problem = str(error)
            yield to_record_batch([(path, None, None, problem)])

    return (
        deal_out(files).select("file_path").mapInArrow(parse_partition, _PARSED_SCHEMA)
    )


def _to_product_records(exported: DataFrame, first_id: int) -> DataFrame:
    fields = F.col("fields")
    primary_field_names = [names[0] for names in COLUMN_FIELDS.values()]
    values = {
        column: F.coalesce(*(get_field_value(fields, name) for name in names))
        for column, names in COLUMN_FIELDS.items()
    }
    attrs = F.filter(fields, lambda field: ~field["name"].isin(primary_field_names))
    columns = values | {
        "record_id": F.monotonically_increasing_id() + first_id,
        "url": null_to_empty(values["url"]),
        "breadcrumbs": F.split(empty_to_null(values["breadcrumbs"]), " > "),
        "attrs": attrs.cast("array<struct<attr_key: string, attr_value: string>>"),
    }
    return exported.withColumns(columns).select(
        *StructType.fromDDL(SCHEMAS["product_records"]).names
    )
