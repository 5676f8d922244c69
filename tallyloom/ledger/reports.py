"""Reports on backfill eligibility, unit conflicts, coverage and split operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.ledger.backfill import fill_units
from tallyloom.ledger.matching import (
    MATCH_JOIN_KEYS,
    MatchingRule,
    resolve_account_units,
    is_updatable,
    is_on_balance,
    is_unregistered,
    resolve_eligible_accounts,
    get_unit_match_keys,
    join_outcomes,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage_if_large


def build_selection_funnel(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Count each company's postings and distinct operations by the first eligibility condition they fail."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    companies = ledger.companies.select(
        "company_id", F.lit(True).alias("known_company")
    )
    accounts = ledger.accounts.select("account_id", is_on_balance().alias("on_balance"))
    postings = join_lookup(
        join_lookup(ledger.postings, companies, ["company_id"]),
        accounts,
        ["account_id"],
    )
    funnel_stage = (
        F.when(F.col("known_company").isNull(), "unknown_company")
        .when(F.col("on_balance").isNull(), "no_account")
        .when(~F.col("on_balance"), "off_balance")
        .when(is_false_or_null(F.col("op_date") >= rule.cutoff), "before_cutoff")
        .when(is_false_or_null(is_unregistered()), "external_status")
        .when(F.col("unit_debit").isNotNull(), "already_filled")
        .otherwise("selected")
    )
    return postings.groupBy("company_id", funnel_stage.alias("stage")).agg(
        F.count("*").alias("posting_count"),
        F.count_distinct("operation_id").alias("operation_count"),
    )


def find_unit_conflicts(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Find postings that the backfill skips as already filled but that the rule resolves to a different unit.

    ``also_matches`` is true if the existing unit has the same match key but a lower priority.
    """
    filled = ledger.postings.where(is_updatable(rule) & F.col("unit_debit").isNotNull())
    resolved = join_outcomes(filled, resolve_account_units(filled, ledger, rule))
    conflicts = stage_if_large(resolved.where(F.col("unit_id") != F.col("unit_debit")))
    unit_keys = get_unit_match_keys(ledger, rule).select(
        *MATCH_JOIN_KEYS,
        F.col("unit_id").alias("unit_debit"),
        F.lit(True).alias("holds")
    )
    return join_lookup(
        conflicts, unit_keys.distinct(), [*MATCH_JOIN_KEYS, "unit_debit"]
    ).select(
        "posting_id",
        "company_id",
        "unit_debit",
        F.col("unit_id").alias("rule_unit"),
        F.col("holds").isNotNull().alias("also_matches"),
    )


def compute_monthly_coverage(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Compute unit coverage since the cutoff, before and after the backfill, per company and month with totals."""
    postings = _preview_backfill(ledger, rule).where(F.col("op_date") >= rule.cutoff)
    monthly_counts = postings.groupBy(
        "company_id", F.trunc("op_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("posting_count"),
        F.count_if("was_filled").alias("filled_before"),
        F.count("unit_debit").alias("filled_after"),
    )
    count_cols = ["posting_count", "filled_before", "filled_after"]
    # A rollup of empty input has no grand total, so add a row of zeros and filter out its month and company rows.
    zero_row = postings.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0).alias(name) for name in count_cols)
    )
    grain = (
        F.when(F.grouping_id() == 0, "month")
        .when(F.grouping_id() == 1, "company")
        .otherwise("all")
    )
    rolled_up = (
        monthly_counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup("company_id", "month_start")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in count_cols))
        .where((F.col("grain") == "all") | (F.col("posting_count") > 0))
    )
    share_after = F.try_divide("filled_after", "posting_count").alias("share_after")
    return rolled_up.select(
        "grain", "company_id", "month_start", *count_cols, share_after
    )


def find_split_operations(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Find operations that the backfill updates and leaves split across units or only partially filled."""
    debit_unit = F.col("unit_debit")
    operation_stats = (
        _preview_backfill(ledger, rule)
        .groupBy("operation_id")
        .agg(
            F.count("*").alias("posting_count"),
            F.count_if(debit_unit.isNotNull() & ~F.col("was_filled")).alias("updated"),
            F.count_if(debit_unit.isNull()).alias("still_empty"),
            F.count_distinct(debit_unit).alias("unit_count"),
        )
    )
    return operation_stats.where(
        (F.col("updated") > 0)
        & ((F.col("unit_count") > 1) | (F.col("still_empty") > 0))
    )


def _preview_backfill(ledger: Ledger, rule: MatchingRule) -> DataFrame:
    """Return the backfilled postings, with ``was_filled`` flagging those that already had a debit unit."""
    flagged = ledger.postings.withColumn("was_filled", F.col("unit_debit").isNotNull())
    return fill_units(flagged, resolve_eligible_accounts(ledger, rule), rule)
