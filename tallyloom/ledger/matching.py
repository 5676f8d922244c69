"""Matching logic that selects postings without a balance unit and resolves the unit for each.

A unit is mapped to accounts through two properties: its expense structure and its income structure. Each
value is a short code followed by an account number prefix, the *match key*.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import empty_to_null
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage_if_large

ACCOUNT_JOIN_KEYS = ["company_id", "account_id"]
MATCH_JOIN_KEYS = ["company_id", "match_key"]


@dataclass(frozen=True)
class MatchingRule:
    """Matching rule parameters. The defaults are the accounting system's codes and lengths."""

    cutoff: date = date(2023, 1, 1)
    expense_code: str = "Структура расходов"
    income_code: str = "Структура доходов"
    unit_entity: str = "BalanceUnits"
    skipped_characters: int = 3
    key_length: int = 17


def get_unit_properties(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return balance unit property values with their codes. ``company_id`` comes from the unit."""
    unit_values = ledger.prop_values.where(F.col("unitcode") == rule.unit_entity).drop(
        "company_id", "unitcode"
    )
    with_codes = join_lookup(unit_values, ledger.doc_props, ["prop_id"], "inner")
    with_units = join_lookup(with_codes, ledger.balance_units, ["unit_id"], "inner")
    return with_units.select("value_id", "company_id", "unit_id", "code", "str_value")


def get_unit_match_keys(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Extract the ``match_key`` from each unit's expense and income structures, without deduplicating."""
    structures = get_unit_properties(ledger, rule).where(
        F.col("code").isin(rule.expense_code, rule.income_code)
    )
    with_keys = structures.withColumn(
        "match_key", F.substr("str_value", F.lit(rule.skipped_characters + 1))
    )
    return with_keys.where(F.col("match_key") != "").select(
        *MATCH_JOIN_KEYS, "code", "unit_id"
    )


def get_min_unit_ids(ledger: Ledger, rule: MatchingRule = MatchingRule()) -> DataFrame:
    """Return the minimum unit ID per company, match key and structure code."""
    return (
        get_unit_match_keys(ledger, rule)
        .groupBy(*MATCH_JOIN_KEYS, "code")
        .agg(F.min("unit_id").alias("unit_id"))
    )


def build_unit_lookup(ledger: Ledger, rule: MatchingRule = MatchingRule()) -> DataFrame:
    """Map each company and match key to its minimum expense unit ID, falling back to the minimum income unit ID."""
    expense_unit_id = F.when(F.col("code") == rule.expense_code, F.col("unit_id"))
    income_unit_id = F.when(F.col("code") == rule.income_code, F.col("unit_id"))
    candidates = (
        get_unit_match_keys(ledger, rule)
        .groupBy(*MATCH_JOIN_KEYS)
        .agg(
            F.min(expense_unit_id).alias("expense_unit"),
            F.min(income_unit_id).alias("income_unit"),
            F.count_distinct(expense_unit_id).alias("expense_units"),
            F.count_distinct(income_unit_id).alias("income_units"),
        )
    )
    candidate_count = F.when(
        F.col("expense_units") > 0, F.col("expense_units")
    ).otherwise(F.col("income_units"))
    return candidates.withColumns(
        {
            "unit_id": F.coalesce("expense_unit", "income_unit"),
            "ambiguous": candidate_count > 1,
        }
    )


def get_accounts_with_match_key(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return every account with its ``match_key``, which is null if the account number is empty."""
    match_key = empty_to_null(F.substring("acc_number", 1, rule.key_length))
    return ledger.accounts.select(
        "account_id", "acc_balance", match_key.alias("match_key")
    )


def join_posting_accounts(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Inner join postings to their debit account, adding ``acc_balance`` and ``match_key``."""
    return join_lookup(
        ledger.postings,
        get_accounts_with_match_key(ledger, rule),
        ["account_id"],
        "inner",
    )


def is_on_balance() -> Column:
    return F.col("acc_balance").eqNullSafe(1)


def is_unregistered() -> Column:
    """Exclude postings that are registered, rejected or pending in the external register, as they must not change."""
    return F.col("ext_status") == 0


def is_updatable(rule: MatchingRule) -> Column:
    return (F.col("op_date") >= rule.cutoff) & is_unregistered()


def needs_unit(rule: MatchingRule) -> Column:
    """Return the eligibility conditions that can be evaluated on a posting without a join."""
    return is_updatable(rule) & F.col("unit_debit").isNull()


def get_eligible_postings(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return the postings eligible for the backfill.

    Eligible postings belong to a known company, debit a balance account, are dated on or after the cutoff,
    are not in the external register and have no debit unit.
    """
    candidates = join_lookup(
        ledger.postings.where(needs_unit(rule)),
        ledger.companies,
        ["company_id"],
        "left_semi",
    )
    with_accounts = join_posting_accounts(ledger.with_tables(postings=candidates), rule)
    return with_accounts.where(is_on_balance()).select(*ledger.postings.columns)


def resolve_account_units(
    postings: DataFrame,
    ledger: Ledger,
    rule: MatchingRule,
    unit_lookup: DataFrame | None = None,
) -> DataFrame:
    """Resolve the unit once per known company and balance account in ``postings``.

    Returns ``match_key``, ``unit_id`` (null if unmatched) and ``matched_by``, plus the posting count and date
    range. Postings are pre-aggregated, so even a high-volume account enters the joins as one row per company.
    """
    account_stats = postings.groupBy(*ACCOUNT_JOIN_KEYS).agg(
        F.count("*").alias("posting_count"),
        F.min("op_date").alias("first_date"),
        F.max("op_date").alias("last_date"),
    )
    balance_accounts = (
        get_accounts_with_match_key(ledger, rule)
        .where(is_on_balance())
        .drop("acc_balance")
    )
    with_keys = stage_if_large(
        account_stats.join(ledger.companies, "company_id", "left_semi").join(
            balance_accounts, "account_id"
        )
    )
    matched_by = (
        F.when(F.col("expense_unit").isNotNull(), "expense")
        .otherwise("income")
        .alias("matched_by")
    )
    unit_lookup = (
        build_unit_lookup(ledger, rule) if unit_lookup is None else unit_lookup
    )
    return join_lookup(
        with_keys,
        unit_lookup.select(*MATCH_JOIN_KEYS, "unit_id", matched_by),
        MATCH_JOIN_KEYS,
    )


def resolve_eligible_accounts(
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
    unit_lookup: DataFrame | None = None,
) -> DataFrame:
    """Run ``resolve_account_units`` on the eligible postings. This grain is sufficient for count-only reports."""
    return resolve_account_units(
        ledger.postings.where(needs_unit(rule)), ledger, rule, unit_lookup
    )


def join_outcomes(
    postings: DataFrame, account_units: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each posting to its account's ``match_key``, ``unit_id`` and ``matched_by``."""
    return join_lookup(
        postings,
        account_units.select(*ACCOUNT_JOIN_KEYS, "match_key", "unit_id", "matched_by"),
        ACCOUNT_JOIN_KEYS,
        how,
    )


def resolve_eligible_postings(
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
    account_units: DataFrame | None = None,
) -> DataFrame:
    """Return the eligible postings with their resolved unit, or null if unmatched.

    Pass ``account_units`` to reuse the result of ``resolve_eligible_accounts``.
    """
    account_units = (
        resolve_eligible_accounts(ledger, rule)
        if account_units is None
        else account_units
    )
    return join_outcomes(ledger.postings.where(needs_unit(rule)), account_units)
