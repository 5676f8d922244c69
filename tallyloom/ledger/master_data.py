"""Master data reports for the maintainers of balance units and their properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.ledger.matching import (
    MATCH_JOIN_KEYS,
    MatchingRule,
    resolve_eligible_accounts,
    get_unit_match_keys,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.components import find_connected_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import stage, stage_if_large


def get_unmatched_keys(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return each company's match keys that have no unit, with counts of the affected postings and accounts."""
    unmatched_accounts = resolve_eligible_accounts(ledger, rule).where(
        F.col("unit_id").isNull()
    )
    return unmatched_accounts.groupBy(*MATCH_JOIN_KEYS).agg(
        F.sum("posting_count").alias("posting_count"),
        F.count("*").alias("account_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def rank_unmatched_keys(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Return ``get_unmatched_keys`` with a per-company ``key_rank``, ordered by descending posting count."""
    sort_order = [F.desc("posting_count"), F.asc_nulls_last("match_key")]
    return with_row_number(
        get_unmatched_keys(ledger, rule), ["company_id"], sort_order, "key_rank"
    )


def find_near_miss_units(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Find likely typos: unit keys at edit distance 1 from an unmatched key in the same company.

    Two distinct strings are at edit distance 1 if and only if they share a single-wildcard pattern, so an
    equi-join on the patterns finds exactly those pairs.
    """
    unmatched_keys = (
        get_unmatched_keys(ledger, rule)
        .dropna(subset=["match_key"])
        .select(*MATCH_JOIN_KEYS, "posting_count")
    )
    candidate_keys = (
        get_unit_match_keys(ledger, rule)
        .where(F.length("match_key") <= rule.key_length + 1)
        .groupBy("company_id", F.col("match_key").alias("candidate_key"))
        .agg(F.min("unit_id").alias("unit_id"))
    )
    # Unmatched keys never exceed the key length, so full-length candidates need no insertion patterns.
    candidate_patterns = _generate_edit_patterns(candidate_keys, "candidate_key").where(
        (F.col("blanked") == 1) | (F.length("rest") < rule.key_length)
    )
    pairs = _generate_edit_patterns(unmatched_keys, "match_key").join(
        candidate_patterns, ["company_id", "gap", "rest"]
    )
    return pairs.select(
        *MATCH_JOIN_KEYS, "candidate_key", "unit_id", "posting_count"
    ).distinct()


def _generate_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode ``text_col`` into ``gap, rest`` patterns, one for each way to insert a wildcard or replace a character with one."""
    position = F.col("gap")
    removed_count = F.col("blanked")
    return (
        df.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(text_col))))
        .withColumn("blanked", F.explode(F.lit([0, 1])))
        .where(position + removed_count <= F.length(text_col))
        .withColumn(
            "rest",
            F.concat(
                F.left(text_col, position),
                F.substr(text_col, position + removed_count + 1),
            ),
        )
    )


def group_units_by_shared_keys(
    ledger: Ledger, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Group each company's units that share a match key, directly or transitively."""
    unit_keys = stage(
        get_unit_match_keys(ledger, rule).select(*MATCH_JOIN_KEYS, "unit_id")
    )
    components = find_connected_components(unit_keys, "unit_id", MATCH_JOIN_KEYS)
    # Each key belongs to exactly one group, so attributing it to its lowest unit ID avoids double counting.
    key_counts = (
        unit_keys.groupBy(*MATCH_JOIN_KEYS)
        .agg(F.min("unit_id").alias("unit_id"))
        .groupBy("unit_id")
        .count()
    )
    units = ledger.balance_units.join(components, "unit_id", "left").join(
        key_counts, "unit_id", "left"
    )
    units = stage_if_large(
        units.withColumn("group_id", F.coalesce("group_id", "unit_id")).fillna(
            {"count": 0}
        )
    )
    group_sizes = units.groupBy("group_id").agg(
        F.count("*").alias("group_units"), F.sum("count").alias("group_keys")
    )
    return join_lookup(units, group_sizes, ["group_id"]).select(
        "unit_id", "company_id", "group_id", "group_units", "group_keys"
    )
