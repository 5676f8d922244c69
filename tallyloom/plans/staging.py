"""Staging of intermediate results on shared storage, where they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tallyloom.plans.sizing import is_small
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import write_table

OUTPUT_DIR = "spark.tallyloom.outputDir"

_PROCESS_FOLDER = f"tallyloom-{uuid4().hex}"
_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, in a folder that this process makes and removes at exit."""
    return f"{(_scratch_scope.get() or _get_process_folder(spark)).path}/{name}-{uuid4().hex}"


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique, persistent output path for a named query, under ``OUTPUT_DIR`` or else the shared folder."""
    output_dir = (
        spark.conf.get(OUTPUT_DIR, None)
        or f"{_get_shared_folder(spark)}/tallyloom-output"
    )
    path = f"{output_dir}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    logging.getLogger(__name__).info("Writing %s to %s", name, path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so that long-running jobs do not accumulate scratch files."""
    with _get_process_folder(spark).temporary_subfolder() as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return that table.

    Besides truncating the lineage, a Parquet table allows column pruning and gives Spark accurate size
    statistics for deciding whether to broadcast.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    _staged_paths[staged_df := write_table(rows, path)] = path
    return staged_df


def stage_and_aggregate(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and return the table along with the value of ``aggregate``, for driver-side control flow.

    An ``Observation`` would avoid the extra job, but it blocks on a listener event that a busy driver may drop.
    """
    staged_df = stage(rows)
    return (
        staged_df,
        (staged_df.coalesce(1) if is_small(staged_df) else staged_df)
        .agg(aggregate)
        .first()[0],
    )


def restage(rows: DataFrame, spent: DataFrame) -> DataFrame:
    """Stage the next iteration of a loop and delete ``spent``, a table from ``stage`` that must not be read again."""
    staged_df = stage(rows)
    Folder(rows.sparkSession, _staged_paths.pop(spent)).discard()
    return staged_df


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage a reused DataFrame, unless its input is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else stage(rows)


def _get_process_folder(spark: SparkSession) -> Folder:
    folder = Folder(spark, f"{_get_shared_folder(spark)}/{_PROCESS_FOLDER}")
    folder.create_temporary()
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyloom-")
