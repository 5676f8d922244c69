"""Read and append to the trace log written by database jobs."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ledger.audit import JOB_TAG, company_sort_order
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.quantiles import approx_percentiles
from tallyloom.operators.ranking import (
    first_per_key,
    with_row_number,
    with_running_sums,
)
from tallyloom.plans.staging import stage_if_large
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import read_table

_TIME_ORDER_COLUMNS = ["date_stamp", "time_stamp", "rn"]
_JOB_COMPANY_KEYS = ["job_tag", "data1"]


class TraceTable:
    """The ``trace_log`` table in ``folder``. Lines are appended as whole partitions, by one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._root = Folder(spark, folder)

    def create(self, history_df: DataFrame) -> None:
        """Create the table from ``history_df`` if it does not already exist."""
        self._root.publish(
            "trace_log.parquet",
            lambda path: history_df.write.parquet(f"{path}/load=history"),
        )

    def read(self) -> DataFrame:
        return read_table(self._spark, self._root.path, "trace_log").drop("load")

    def next_lines(
        self, audit_df: DataFrame, companies_df: DataFrame, started_at: datetime
    ) -> DataFrame:
        """Convert ``build_audit_lines`` output to trace lines with ``company_id``, continuing the stored ``rn``."""
        if not (self._root / "trace_log.parquet/load=history").exists():
            raise ValueError(
                f"{self._root.path} holds no trace table that lines can be added to"
            )
        next_rn = (self.read().agg(F.max("rn")).first()[0] or 0) + 1
        since_midnight = started_at - started_at.replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        enriched_df = join_lookup(
            audit_df,
            companies_df.select("company_id", "company_name"),
            ["company_id"],
            "inner",
        )
        return with_row_number(
            enriched_df, [], [*company_sort_order(), "line_no"], "rn", next_rn
        ).select(
            "company_id",
            "rn",
            F.lit(started_at.date()).alias("date_stamp"),
            F.lit(since_midnight // timedelta(milliseconds=10))
            .cast("long")
            .alias("time_stamp"),
            *_JOB_COMPANY_KEYS,
            "data2",
            F.lit(None).cast("long").alias("elapsed_time"),
        )

    def take(self, source_folder: Folder) -> None:
        """Move a folder of ``next_lines`` output into the table as a new partition."""
        source_folder.move_to(self._root / f"trace_log.parquet/load={uuid4().hex}")


def build_trace_report(trace_df: DataFrame, job_tag: str = JOB_TAG) -> DataFrame:
    """Return one job's trace lines, numbered chronologically, each with the job's total elapsed time."""
    lines_df = trace_df.where(F.col("job_tag") == job_tag).drop("job_tag")
    total_elapsed = lines_df.agg(F.sum("elapsed_time")).scalar()
    return with_row_number(lines_df, [], _TIME_ORDER_COLUMNS, "line_no").select(
        "rn",
        "line_no",
        "date_stamp",
        "data1",
        "data2",
        "elapsed_time",
        total_elapsed.alias("total_elapsed"),
    )


def sessionize_company_passes(trace_df: DataFrame) -> DataFrame:
    """Sessionize lines into passes per job and company. A pass starts at the first line and at each ``==header==``."""
    is_header = (
        F.col("data2").startswith("==") & F.col("data2").endswith("==")
    ).eqNullSafe(True)
    lines_df = (
        trace_df.dropna(subset=_JOB_COMPANY_KEYS)
        .withColumn("has_header", is_header)
        .drop("data2")
    )
    sessionized_df = with_running_sums(
        lines_df,
        _JOB_COMPANY_KEYS,
        _TIME_ORDER_COLUMNS,
        {"headers": F.col("has_header").cast("long")},
    )
    passes_df = first_per_key(
        sessionized_df,
        [*_JOB_COMPANY_KEYS, "headers"],
        _TIME_ORDER_COLUMNS,
        line_count=F.count("*"),
        elapsed=F.coalesce(F.sum("elapsed_time"), F.lit(0)),
    )
    passes_df = stage_if_large(passes_df)
    # The running header count starts at 0 if any lines precede the first header, and at 1 otherwise.
    min_headers_df = passes_df.groupBy(*_JOB_COMPANY_KEYS).agg(
        F.min("headers").alias("start")
    )
    return join_lookup(passes_df, min_headers_df, _JOB_COMPANY_KEYS, "inner").select(
        F.col("rn").alias("first_rn"),
        *_JOB_COMPANY_KEYS,
        (F.col("headers") - F.col("start") + 1).alias("pass_no"),
        F.col("date_stamp").alias("start_date"),
        "has_header",
        "line_count",
        "elapsed",
    )


def compute_elapsed_quantiles(trace_df: DataFrame) -> DataFrame:
    """Compute the line count, total and approximate p50, p95 and p99 of elapsed time per job and month."""
    timed_df = trace_df.dropna(subset=["job_tag", "elapsed_time"])
    return timed_df.groupBy(
        "job_tag", F.trunc("date_stamp", "month").alias("month_start")
    ).agg(
        F.count("*").alias("line_count"),
        F.sum("elapsed_time").alias("total_elapsed"),
        *approx_percentiles("elapsed_time", [50, 95, 99]),
    )
