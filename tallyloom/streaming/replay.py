"""Replay stored tables as streams or as a series of batch loads to run incremental jobs over historical data."""

from collections.abc import Callable, Iterator
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.staging import new_output_path, new_scratch_path
from tallyloom.sources.tables import SCHEMAS, read_table
from tallyloom.streaming.runner import run_aggregation, run_micro_batches

_BYTES_PER_CORE_AND_BATCH = 512 * 1024**2


class IncrementalTable(Protocol):
    """An incrementally loaded table. Loads are idempotent: a repeated ``load_id`` is ignored."""

    def load(self, rows: DataFrame, load_id: str, /) -> None: ...

    def read(self) -> DataFrame: ...


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files.

    Unless ``files_per_batch`` is given, the micro-batch size in bytes scales with the number of cores.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BYTES_PER_CORE_AND_BATCH,
        )
    # The file stream source rejects a single file path but accepts a glob that matches one.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def stream_in_batches(
    spark: SparkSession, folder: str, name: str, num_batches: int
) -> DataFrame:
    """Stream a table in about ``num_batches`` batches of whole files, repartitioning first if it has too few files."""
    table = read_table(spark, folder, name)
    num_files = len(table.inputFiles())
    if num_files < num_batches:
        folder = new_scratch_path(spark, "split")
        num_files = max(num_batches, spark.sparkContext.defaultParallelism)
        table.repartition(num_files).write.parquet(f"{folder}/{name}.parquet")
    return stream_table(spark, folder, name, ceil(num_files / num_batches))


def split_into_loads(
    rows: DataFrame, key_col: str, num_loads: int
) -> Iterator[tuple[DataFrame, str]]:
    """Hash-partition ``rows`` into ``num_loads`` ``(load, load_id)`` pairs, to populate a table in separate commits."""
    for bucket in range(num_loads):
        yield rows.where(
            F.pmod(F.xxhash64(key_col), F.lit(num_loads)) == bucket
        ), f"{bucket + 1}-of-{num_loads}"


def drain_to_table(
    stream: DataFrame,
    open_table: Callable[[SparkSession, str], IncrementalTable],
    name: str,
) -> DataFrame:
    """Load all available stream data into a new table in an output folder called ``name``, and return its contents."""
    output_path = new_output_path(stream.sparkSession, name)
    table = open_table(stream.sparkSession, f"{output_path}/table")
    run_micro_batches(stream, f"{output_path}/checkpoint", table.load)
    return table.read()


def drain_aggregation(aggregation: DataFrame, name: str) -> DataFrame:
    """Run a low-cardinality streaming aggregation over all available data and return the result."""
    output_path = new_output_path(aggregation.sparkSession, name)
    return run_aggregation(
        aggregation, f"{output_path}/table", f"{output_path}/checkpoint"
    )
