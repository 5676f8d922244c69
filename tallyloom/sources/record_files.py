"""Read and write CSV and JSON files of records whose schema varies by group.

Spark's CSV source supports one schema per job. This module builds the lines with Spark expressions and writes them
with the text source, so a single job writes any number of groups, each with its own columns, and field names need not
be valid column names. The output layout is ``file=<name>/<group>=<value>/part-<n>.csv`` or ``.json``. Each part file
is sorted and holds a bounded number of records and bytes.
"""

import csv
import io
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched, compress, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.functions.csv_lines import csv_cell, format_sparse_cells
from tallyloom.functions.text import (
    UNLIMITED_STRING_OPTIONS,
    empty_to_null,
    evaluate_once,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_running_sums
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage, stage_and_aggregate
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import empty_table

# Spark map lookups are linear scans, so a table's column numbers are hash-bucketed into this many maps.
_NUM_COLUMN_BUCKETS = 32
_ROWS_PER_BATCH = 2_000
# On a mounted folder, Hadoop writes a hidden checksum file for each part and may spawn a process per file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@dataclass(frozen=True)
class PartSize:
    """Part file size limits. A part ends after ``rows`` records, or with the record that takes it past about ``bytes``."""

    rows: int = 20_000
    bytes: int = 32_000_000


@dataclass(frozen=True)
class JsonLines:
    """JSON Lines format: one object per record, with only that record's ``fields``. ``order`` overrides the sort order."""

    fields: str = "fields"
    order: tuple[str, ...] = ()
    extension = "json"

    def content(self) -> Column:
        return F.to_json(F.map_from_entries(self.fields))

    def line(self, content: Column) -> Column:
        return content

    def header(self) -> Column:
        return F.lit(None)


@dataclass(frozen=True)
class CsvTable:
    """CSV format whose columns are the group's field names in order of first appearance. Every part has a header.

    ``with_index`` prepends an unnamed, zero-based row index. ``constants`` are appended as extra columns;
    a field whose name collides with one is renamed to ``<name>_1``, or to the next unused suffix.
    """

    with_index: bool = False
    constants: Mapping[str, str] = field(default_factory=dict)
    fields, order, extension = "fields", (), "csv"

    def content(self) -> Column:
        return F.transform(F.col(self.fields)["value"], csv_cell)

    def line(self, content: Column) -> Column:
        column_numbers = F.transform(
            "names", lambda name: F.col("table.numbers")[_column_bucket(name)][name]
        )
        cells = format_sparse_cells(column_numbers, content, F.col("table.width"))
        return self._framed(
            F.col("row").cast("string"), cells, list(self.constants.values())
        )

    def header(self) -> Column:
        used_names = F.concat("names", F.array(*map(F.lit, self.constants)))

        def format_header_cell(name: Column) -> Column:
            candidates = F.transform(
                F.sequence(F.lit(1), F.size(used_names)),
                lambda n: F.format_string("%s_%d", name, n),
            )
            unique_name = F.when(
                name.isin(*self.constants), F.array_except(candidates, used_names)[0]
            ).otherwise(name)
            return F.concat(F.lit(","), csv_cell(unique_name))

        return self._framed(
            F.lit(""),
            F.array_join(F.transform("names", format_header_cell), ""),
            list(self.constants),
        )

    def _framed(
        self, index: Column, cells: Column, trailing_values: Sequence[str]
    ) -> Column:
        """Build a CSV line from the optional ``index``, the comma-prefixed ``cells`` and ``trailing_values``."""
        cells = F.concat_ws(
            ",", cells, *(csv_cell(F.lit(value)) for value in trailing_values)
        )
        if self.with_index:
            return F.concat(index, cells)
        # CSV readers skip blank lines, so quote a single empty cell.
        return evaluate_once(
            F.substr(cells, F.lit(2)),
            lambda line: F.coalesce(empty_to_null(line), F.lit('""')),
        )


def write_records(
    records: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    path: str,
    file_formats: Mapping[str, JsonLines | CsvTable],
    part_size: PartSize = PartSize(),
) -> None:
    """Write each file in ``file_formats`` for every group to the new folder ``path``. ``order_by`` must have no ties.

    Spark writes and commits the part files, which are then renamed to add their part numbers and extensions.
    """
    lines = serialize_records(records, group_col, order_by, file_formats, part_size)
    folder = Folder(records.sparkSession, path)
    options = _NO_CHECKSUM_OPTIONS if folder.is_mounted else {}
    lines.write.partitionBy("file", group_col).options(
        maxRecordsPerFile=0, **options
    ).text(path, compression="none")
    for name, fmt in file_formats.items():
        (folder / f"file={name}").number_parts(fmt.extension)


def serialize_records(
    records: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    file_formats: Mapping[str, JsonLines | CsvTable],
    part_size: PartSize = PartSize(),
) -> DataFrame:
    """Return the sorted ``line`` rows of each ``file`` and group. A partition holds at most one part of a group.

    Regardless of the number of files, each record is shuffled to its part once and each task sorts once.
    """
    sort_orders = [*dict.fromkeys([(), *(fmt.order for fmt in file_formats.values())])]
    order_index_by_file = {
        name: sort_orders.index(fmt.order) for name, fmt in file_formats.items()
    }
    content_col_by_file = {
        name: f"{fmt.fields}_{fmt.extension}" for name, fmt in file_formats.items()
    }
    sort_keys = {
        f"key_{i}": F.struct(*(sort_order or order_by))
        for i, sort_order in enumerate(sort_orders)
    }
    derived_columns = {
        **{
            content_col_by_file[name]: fmt.content()
            for name, fmt in file_formats.items()
        },
        **sort_keys,
        "names": F.col("fields.name"),
        "size": F.octet_length(F.concat_ws('":"', "fields.name", "fields.value")).cast(
            "long"
        ),
        "id": F.monotonically_increasing_id(),
    }
    staged = stage(
        records.withColumns(derived_columns).select(
            F.col(group_col).alias("owner"), *derived_columns
        )
    )
    assigned, max_part = _assign_parts(staged, len(sort_orders), part_size)
    if csv_files := [
        name for name, fmt in file_formats.items() if isinstance(fmt, CsvTable)
    ]:
        assigned = assigned.unionByName(
            _build_header_rows(_assign_column_numbers(assigned)),
            allowMissingColumns=True,
        )

    # Send parts to consecutive partitions, so each becomes a separate file and the file names sort in part order.
    num_partitions = num_shuffle_partitions(records.sparkSession)
    part_columns = [F.col(f"part_{i}") for i in range(len(sort_orders))]
    routed = assigned.withColumn(
        "part", F.explode(F.array_distinct(F.array_compact(F.array(*part_columns))))
    )
    routed = routed.withColumn(
        "task",
        (F.pmod(F.hash("owner"), F.lit(num_partitions)) + F.col("part")).cast("int"),
    )
    target_files = F.array(
        *(
            F.when(part_columns[order_index_by_file[name]] == F.col("part"), name)
            for name in file_formats
        )
    )
    file_rows = routed.repartitionById(num_partitions + max_part, "task").withColumn(
        "file", F.explode_outer(target_files)
    )

    file = F.col("file")
    is_record = F.col("id").isNotNull()
    order_index = F.coalesce(
        *(F.when(file == name, i) for name, i in order_index_by_file.items())
    )
    file_rows = file_rows.withColumns(
        {key: F.when(order_index == i, F.col(key)) for i, key in enumerate(sort_keys)}
    )
    # Header rows have null sort keys, so they sort first.
    file_window = Window.partitionBy("file", "owner", "task").orderBy(*sort_keys)
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    ordered = file_rows.where(file.isNotNull()).withColumns(
        {
            "table": (
                F.nth_value("table", 1).over(running_window)
                if csv_files
                else F.lit(None)
            ),
            "row": F.coalesce("row", F.row_number().over(file_window) - 2),
            "has_records": is_record | F.lead("id").over(file_window).isNotNull(),
        }
    )
    line = F.coalesce(
        *(
            F.when(
                file == name,
                F.when(is_record, fmt.line(F.col(content_col_by_file[name]))).otherwise(
                    fmt.header()
                ),
            )
            for name, fmt in file_formats.items()
        )
    )
    has_line = F.col("has_records") & (is_record | file.isin(csv_files))
    # This matches the window's ordering. Spark skips the sort if the window has run, and prunes the window if unused.
    lines = ordered.where(has_line).sortWithinPartitions(
        "file", "owner", "task", *sort_keys
    )
    return lines.select(file, F.col("owner").alias(group_col), line.alias("line"))


def _assign_parts(
    records: DataFrame, num_orders: int, part_size: PartSize
) -> tuple[DataFrame, int]:
    """Return the records with a ``part_<n>`` column for each sort order, and the highest part number.

    Multi-part groups are ranked using only their sort keys, and their records also get a ``row`` index in the first order.
    """
    min_row_bytes = max(part_size.bytes // part_size.rows, 1)
    part_bytes = min_row_bytes * part_size.rows
    part_columns = [f"part_{i}" for i in range(num_orders)]
    exploded_fields = records.select(
        "owner", "size", F.posexplode_outer("names").alias("place", "name")
    )
    is_first_field = F.coalesce(F.col("place") == 0, F.lit(True))
    group_stats = exploded_fields.groupBy("owner").agg(
        F.approx_count_distinct("name").alias("commas"),
        F.count_if(is_first_field).alias("rows"),
        F.sum(F.when(is_first_field, F.col("size"))).alias("bytes"),
    )
    is_large = (F.col("rows") > part_size.rows) | (
        F.col("bytes") + F.col("rows") * F.col("commas") > part_bytes
    )
    large_groups, num_large_groups = stage_and_aggregate(
        group_stats.where(is_large).select("owner", "commas"), F.count("*")
    )
    single_part_columns = {
        **dict.fromkeys(part_columns, F.lit(0).cast("long")),
        "row": F.lit(None).cast("long"),
    }
    if not num_large_groups:
        return records.withColumns(single_part_columns), 0

    large_group_records = join_lookup(records, large_groups, ["owner"], "inner")
    max_part = 0
    row_weight = F.greatest(F.col("size") + F.col("commas"), F.lit(min_row_bytes))
    assignments = stage(
        large_group_records.select(
            "owner",
            "id",
            row_weight.alias("load"),
            *(f"key_{i}" for i in range(num_orders)),
        )
    )
    for i, part_col in reversed(list(enumerate(part_columns))):
        assignments = with_running_sums(
            assignments,
            ["owner"],
            [f"key_{i}"],
            {"rows": F.lit(1), "loads": F.col("load")},
        )
        assignments = assignments.withColumns(
            {
                part_col: F.expr(f"(loads - load) div {part_bytes}"),
                "row": F.col("rows") - 1,
            }
        )
        assignments, order_max_part = stage_and_aggregate(
            assignments.drop("rows", "loads", f"key_{i}"), F.max(part_col)
        )
        max_part = max(max_part, order_max_part)
    small_group_records = join_lookup(
        records, large_groups, ["owner"], "left_anti"
    ).withColumns(single_part_columns)
    return (
        small_group_records.unionByName(
            large_group_records.drop("commas").join(
                assignments.drop("owner", "load"), "id"
            )
        ),
        max_part,
    )


def _assign_column_numbers(records: DataFrame) -> DataFrame:
    """Return one row per ``owner`` and field ``name``, with its one-based column ``number`` by first appearance.

    Only field names and sort keys are read. Each partition of the final window holds just one row per header column.
    A record without fields yields a null name, so that ``last_part`` accounts for every part.
    """
    part_window = Window.partitionBy("owner", "part_0").orderBy("key_0")
    ranked = records.withColumn(
        "row", F.coalesce("row", F.row_number().over(part_window))
    )
    exploded_fields = ranked.select(
        "owner", "part_0", "row", F.posexplode_outer("names").alias("place", "name")
    )
    # Pack row and position into one number to keep a hash aggregation; a struct would make Spark sort all fields.
    first_seen = F.min(F.col("row") * 2**24 + F.col("place")).alias("seen")
    field_names = exploded_fields.groupBy("owner", "name").agg(
        first_seen, F.max("part_0").alias("last_part")
    )
    header_window = Window.partitionBy("owner").orderBy(F.asc_nulls_last("seen"))
    return field_names.withColumn("number", F.row_number().over(header_window))


def _build_header_rows(columns: DataFrame) -> DataFrame:
    """Build a header row for each part, with the column ``names`` and a ``table`` struct for column number lookups."""
    column = F.when(F.col("name").isNotNull(), F.struct("number", "name"))
    buckets = columns.groupBy("owner", _column_bucket(F.col("name")).alias("map"))
    buckets = buckets.agg(
        F.collect_list(column).alias("columns"), F.max("last_part").alias("last_part")
    )
    column_numbers = F.map_from_entries(
        F.collect_list(
            F.struct("map", F.map_from_arrays("columns.name", "columns.number"))
        )
    )
    headers = buckets.groupBy("owner").agg(
        F.sort_array(F.flatten(F.collect_list("columns")))["name"].alias("names"),
        F.struct(
            column_numbers.alias("numbers"),
            F.sum(F.size("columns")).cast("int").alias("width"),
        ).alias("table"),
        F.max("last_part").alias("last_part"),
    )
    return headers.withColumn(
        "part_0", F.explode(F.sequence(F.lit(0), "last_part"))
    ).drop("last_part")


def _column_bucket(name: Column) -> Column:
    return F.pmod(F.hash(name), F.lit(_NUM_COLUMN_BUCKETS))


def read_json_records(
    spark: SparkSession, path: str, name: str, group_col: str
) -> DataFrame:
    """Read the JSON files called ``name`` and return the group and ``fields`` of each record."""
    entries = F.map_entries(
        F.from_json(
            "value",
            "map<string, string>",
            {"mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS},
        )
    )
    fields = entries.cast("array<struct<name: string, value: string>>").alias("fields")
    return _read_text(spark, path, name, group_col, whole_files=False).select(
        group_col, fields
    )


def read_csv_cells(
    spark: SparkSession, path: str, name: str, group_col: str
) -> DataFrame:
    """Read the non-empty cells of indexed CSV files as the group and ``row_index, column_index, column_name, cell``."""

    def extract_non_empty_cells(
        header: list[str], lines: Iterator[list[str]]
    ) -> Iterator[tuple]:
        names = header[1:]
        for index, *cells in lines:
            yield int(index), [
                (column, names[column], cells[column])
                for column in compress(count(), cells)
            ]

    schema = "row_index bigint, cells array<struct<column_index: int, column_name: string, cell: string>>"
    files = _read_text(spark, path, name, group_col, whole_files=True)
    return _parse_csv(files, group_col, schema, extract_non_empty_cells).select(
        group_col, "row_index", F.inline("cells")
    )


def count_csv_cells(
    spark: SparkSession, path: str, name: str, group_col: str
) -> DataFrame:
    """Count rows (``row_count``) and non-empty cells (``filled_cells``) per group, ``column_index`` and ``column_name``."""

    def count_per_column(
        header: list[str], lines: Iterator[list[str]]
    ) -> Iterator[tuple]:
        non_empty_counts, line_count = Counter(), 0
        for cells in lines:
            non_empty_counts.update(compress(count(), cells))
            line_count += 1
        return (
            (column, column_name, line_count, non_empty_counts[column])
            for column, column_name in enumerate(header)
        )

    schema = (
        "column_index int, column_name string, row_count bigint, filled_cells bigint"
    )
    counts = _parse_csv(
        _read_text(spark, path, name, group_col, whole_files=True),
        group_col,
        schema,
        count_per_column,
    )
    grouped = counts.groupBy(group_col, "column_index", "column_name")
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("filled_cells").alias("filled_cells"),
    )


def _read_text(
    spark: SparkSession, path: str, name: str, group_col: str, whole_files: bool
) -> DataFrame:
    schema = f"value string, {group_col} string"
    folder = Folder(spark, path)
    written_without_records = folder.exists() and not any(
        entry.startswith("file=") for entry in folder.names()
    )
    if written_without_records:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .text(f"{path}/file={name}", wholetext=whole_files)
        .fillna({group_col: ""})
    )


def _parse_csv(
    files: DataFrame,
    group_col: str,
    schema: str,
    parse_file: Callable[[list[str], Iterator[list[str]]], Iterator[tuple]],
) -> DataFrame:
    """Apply ``parse_file(header, lines)`` to each whole file, since each file has its own header."""
    row_type = StructType.fromDDL(f"{group_col} string, {schema}")
    arrow_type = to_arrow_type(row_type)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for group_value, text in zip(batch[group_col].to_pylist(), batch["value"]):
                lines = csv.reader(io.StringIO(text.as_py(), newline=""), strict=True)
                yield from (
                    (group_value, *row) for row in parse_file(next(lines), lines)
                )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return files.mapInArrow(parse_batches, row_type)
