"""Backfill reports for accountants: per-company counts, unmatched postings and the audit log."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.text import null_to_empty
from tallyloom.ledger.matching import (
    MatchingRule,
    resolve_eligible_accounts,
    resolve_eligible_postings,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.folders import Folder

# The job tag, date format and message templates follow the log format that the accountants are used to.
JOB_TAG = "FILL_BALUNIT"
DATE_FORMAT = "dd.MM.yyyy"
COMPANY_TAG_TEMPLATE = "nCOMPANY=%s"
HEADER_TEMPLATE = "==%s=="
OPERATION_LABEL_TEMPLATE = "%s-%s, %s"
LOOKUP_MISS_TEMPLATE = "ХО %s: Не найдено ПБЕ со значением свойства %s или %s: ???%s"
SELECTED_COUNT_TEMPLATE = "Количество отобранных проводок с %s: %s."
NOT_FOUND_COUNT_TEMPLATE = "Сколько раз не удалось найти ПБЕ: %s."
UPDATED_COUNT_TEMPLATE = "Сколько раз ПБЕ записано в проводку: %s."

_AUDIT_SCHEMA = "company_id bigint, line_no bigint, job_tag string, data1 string, data2 string, run_at timestamp"


def company_sort_order() -> list[Column]:
    """Return the processing order for companies: by name with nulls last, then by ID."""
    return [F.asc_nulls_last("company_name"), F.asc("company_id")]


def add_company_counts(companies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each company's count of ``selected`` postings, broken down into ``not_found`` and ``updated``."""
    posting_count = F.col("posting_count")
    is_matched = F.col("unit_id").isNotNull()
    counts = outcomes.groupBy("company_id").agg(
        F.sum(posting_count).alias("selected"),
        F.sum(F.when(~is_matched, posting_count)).alias("not_found"),
        F.sum(F.when(is_matched, posting_count)).alias("updated"),
    )
    return companies.join(counts, "company_id", "left").fillna(
        0, ["selected", "not_found", "updated"]
    )


def summarize_backfill(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Count each company's postings that need a unit, and how many of them the rule can and cannot fill."""
    # An unpartitioned window is safe here: the companies table is small and does not grow with the postings.
    company_order = (
        F.row_number().over(Window.orderBy(*company_sort_order())).cast("long")
    )
    return add_company_counts(
        ledger.companies.withColumn("company_order", company_order),
        resolve_eligible_accounts(ledger, rule),
    )


def get_unmatched_postings(
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Return eligible postings with no matching unit, with an operation label that is null if the operation is missing."""
    unmatched = stage_if_large(
        resolve_eligible_postings(ledger, rule, outcomes).where(
            F.col("unit_id").isNull()
        )
    )
    label_parts = (
        "operation_pref",
        "operation_numb",
        F.date_format("operation_date", DATE_FORMAT),
    )
    label = F.when(
        F.col("has_operation"), _format_line(OPERATION_LABEL_TEMPLATE, *label_parts)
    ).alias("operation_label")
    joined = join_lookup(
        unmatched,
        ledger.operations.withColumn("has_operation", F.lit(True)),
        ["operation_id"],
    )
    return joined.select("posting_id", "company_id", "operation_id", "match_key", label)


def build_audit_lines(
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Build the audit log for one backfill: for each company, a header, one line per unmatched posting and three totals."""
    outcomes = (
        stage(resolve_eligible_accounts(ledger, rule)) if outcomes is None else outcomes
    )
    header_section = 0
    unmatched_section = 1
    totals_section = 2
    header_lines = ledger.companies.select(
        "company_id",
        F.lit(header_section).alias("section"),
        F.lit(0).alias("item"),
        _format_line(HEADER_TEMPLATE, "company_name"),
    )
    unmatched_message = _format_line(
        LOOKUP_MISS_TEMPLATE,
        "operation_label",
        F.lit(rule.expense_code),
        F.lit(rule.income_code),
        "match_key",
    )
    unmatched_lines = get_unmatched_postings(ledger, rule, outcomes).select(
        "company_id", F.lit(unmatched_section), "posting_id", unmatched_message
    )
    total_messages = F.array(
        _format_line(
            SELECTED_COUNT_TEMPLATE,
            F.date_format(F.lit(rule.cutoff), DATE_FORMAT),
            "selected",
        ),
        _format_line(NOT_FOUND_COUNT_TEMPLATE, "not_found"),
        _format_line(UPDATED_COUNT_TEMPLATE, "updated"),
    )
    total_lines = add_company_counts(ledger.companies, outcomes).select(
        "company_id", F.lit(totals_section), F.posexplode(total_messages)
    )
    lines = (
        header_lines.union(unmatched_lines)
        .union(total_lines)
        .toDF("company_id", "section", "item", "data2")
    )
    return with_row_number(
        lines, ["company_id"], ["section", "item"], "line_no"
    ).select(
        "company_id",
        "line_no",
        F.lit(JOB_TAG).alias("job_tag"),
        _format_line(COMPANY_TAG_TEMPLATE, "company_id").alias("data1"),
        "data2",
    )


def append_audit(
    lines: DataFrame, audit_table: str, run_at: datetime | None = None
) -> DataFrame:
    """Atomically append one run's lines to the audit table and return the stored rows."""
    spark = lines.sparkSession
    run_at = run_at or datetime.now(UTC)
    timestamped_lines = lines.withColumn("run_at", F.lit(run_at))
    run_folder = Folder(spark, audit_table).publish(
        f"run={run_at:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}", timestamped_lines.write.parquet
    )
    return read_audit(spark, run_folder.path)


def read_audit(spark: SparkSession, audit_table: str) -> DataFrame:
    return spark.read.schema(_AUDIT_SCHEMA).parquet(audit_table)


def _format_line(template: str, *values: Column | str) -> Column:
    """Format ``template`` with ``values``, rendering nulls as empty strings."""
    columns = (F.col(value) if isinstance(value, str) else value for value in values)
    return F.format_string(
        template, *(null_to_empty(column.cast("string")) for column in columns)
    )
