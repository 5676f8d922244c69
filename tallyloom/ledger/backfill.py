"""Run the backfill as a batch job, or build a change set that can be reviewed, applied and rolled back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.ledger.audit import append_audit, build_audit_lines, add_company_counts
from tallyloom.ledger.matching import (
    MatchingRule,
    needs_unit,
    resolve_eligible_accounts,
    resolve_eligible_postings,
    join_outcomes,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.plans.branches import run_concurrently
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.tables import write_table


@dataclass(frozen=True)
class BackfillResult:
    """The outputs of a backfill run."""

    postings: DataFrame
    audit: DataFrame
    counts: DataFrame


def run_backfill(
    spark: SparkSession,
    source: str,
    output: str,
    cutoff: date = MatchingRule.cutoff,
    companies: Sequence[int] | None = None,
    audit_table: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> BackfillResult:
    """Run ``backfill`` on the ledger at ``source`` (a directory or JDBC URL) for the given companies, or all by default.

    Fails before writing anything if a table has a missing column or a type mismatch.
    """
    if source.startswith("jdbc:"):
        ledger = Ledger.read_database(spark, source, jdbc_options or {})
    else:
        ledger = Ledger.read(spark, source, check=True)
    return backfill(
        ledger.for_companies(companies), output, MatchingRule(cutoff), audit_table
    )


def backfill(
    ledger: Ledger,
    output: str,
    rule: MatchingRule = MatchingRule(),
    audit_table: str | None = None,
) -> BackfillResult:
    """Write the filled ledger as the new table ``<output>/postings.parquet`` and log what was done.

    The input is never changed. The log goes to ``audit_table``, by default ``<output>/audit_log``, and is
    appended only once the postings are stored. A run on the result updates nothing and logs the same misses.
    """
    # The postings are scanned twice: once to select the few that need a unit, and once to copy the rest.
    pending_ledger = ledger.with_tables(
        postings=stage_if_large(ledger.postings.where(needs_unit(rule)))
    )
    outcomes = stage(resolve_eligible_accounts(pending_ledger, rule))
    filled_postings = _get_unchanged_postings(ledger.postings, rule).unionByName(
        _fill_pending_postings(pending_ledger.postings, outcomes)
    )
    postings, audit_lines = run_concurrently(
        outcomes.sparkSession,
        lambda: write_table(filled_postings, f"{output}/postings.parquet"),
        lambda: build_audit_lines(pending_ledger, rule, outcomes),
    )
    audit = append_audit(audit_lines, audit_table or f"{output}/audit_log")
    return BackfillResult(
        postings, audit, add_company_counts(ledger.companies, outcomes)
    )


def fill_units(
    postings: DataFrame, outcomes: DataFrame, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return all postings, setting the debit and credit units from ``outcomes`` on those that need a unit.

    An existing credit unit is overwritten. Ineligible postings bypass the join.
    """
    return _get_unchanged_postings(postings, rule).unionByName(
        _fill_pending_postings(postings.where(needs_unit(rule)), outcomes)
    )


def _get_unchanged_postings(postings: DataFrame, rule: MatchingRule) -> DataFrame:
    return postings.where(~needs_unit(rule).eqNullSafe(True))


def _fill_pending_postings(
    pending_postings: DataFrame, outcomes: DataFrame
) -> DataFrame:
    joined = join_outcomes(
        pending_postings, outcomes.where(F.col("unit_id").isNotNull()), "left"
    )
    return joined.withColumns(_debit_credit_updates("unit_id")).select(
        *pending_postings.columns
    )


def build_change_set(ledger: Ledger, rule: MatchingRule = MatchingRule()) -> DataFrame:
    """Return every change that the backfill would make, including the previous credit unit."""
    changes = resolve_eligible_postings(ledger, rule).where(
        F.col("unit_id").isNotNull()
    )
    return changes.select(
        "posting_id",
        "company_id",
        F.col("unit_id").alias("new_unit"),
        "matched_by",
        F.col("unit_credit").alias("old_credit"),
        (F.col("unit_credit") != F.col("unit_id"))
        .eqNullSafe(True)
        .alias("credit_overwritten"),
    )


def apply_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set to the postings, producing the same result as the backfill."""
    joined = postings.join(
        changes.select("posting_id", "new_unit"), "posting_id", "left"
    )
    return joined.withColumns(_debit_credit_updates("new_unit")).select(
        *postings.columns
    )


def undo_changes(postings: DataFrame, changes: DataFrame) -> DataFrame:
    """Roll back ``apply_changes``, skipping postings that have since been corrected manually."""
    joined = postings.join(
        changes.select("posting_id", "new_unit", "old_credit"), "posting_id", "left"
    )
    is_still_applied = (F.col("unit_debit") == F.col("new_unit")) & (
        F.col("unit_credit") == F.col("new_unit")
    )
    restored_columns = {
        "unit_debit": F.when(is_still_applied, None).otherwise(F.col("unit_debit")),
        "unit_credit": F.when(is_still_applied, F.col("old_credit")).otherwise(
            F.col("unit_credit")
        ),
    }
    return joined.withColumns(restored_columns).select(*postings.columns)


def _debit_credit_updates(unit_col: str) -> dict[str, Column]:
    return {
        target_col: F.coalesce(unit_col, target_col)
        for target_col in ("unit_debit", "unit_credit")
    }
