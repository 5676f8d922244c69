"""Data quality checks to run before a backfill."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.ledger.matching import MatchingRule
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.joins import join_lookup


def validate_inputs(ledger: Ledger, rule: MatchingRule = MatchingRule()) -> DataFrame:
    """Return a ``check_name, row_id`` row for each invalid foreign key and each duplicate or unmatchable property value.

    Each check reads only the two or three columns it needs, to avoid shuffling full posting rows.
    """
    postings = ledger.postings
    units = ledger.balance_units
    prop_values = ledger.prop_values.where(F.col("unitcode") == rule.unit_entity)
    findings = [
        _check_foreign_key(
            "posting_company", postings, "posting_id", ledger.companies, "company_id"
        ),
        _check_foreign_key(
            "posting_operation",
            postings,
            "posting_id",
            ledger.operations,
            "operation_id",
        ),
        _check_foreign_key(
            "posting_account", postings, "posting_id", ledger.accounts, "account_id"
        ),
        _check_unit_ownership(postings, units),
        _check_foreign_key(
            "unit_company", units, "unit_id", ledger.companies, "company_id"
        ),
        _check_foreign_key("value_unit", prop_values, "value_id", units, "unit_id"),
        _check_foreign_key(
            "value_prop", prop_values, "value_id", ledger.doc_props, "prop_id"
        ),
        _check_duplicate_values(prop_values),
        _check_value_lengths(prop_values, ledger.doc_props, rule),
    ]
    return reduce(DataFrame.unionByName, findings)


def _to_findings(df: DataFrame, check_name: Column | str, id_col: str) -> DataFrame:
    return df.select(
        F.lit(check_name).alias("check_name"), F.col(id_col).alias("row_id")
    )


def _check_foreign_key(
    check_name: str,
    child_df: DataFrame,
    id_col: str,
    parent_df: DataFrame,
    foreign_key: str,
) -> DataFrame:
    references = child_df.select(id_col, foreign_key).where(
        F.col(foreign_key).isNotNull()
    )
    return _to_findings(
        join_lookup(
            references, parent_df.select(foreign_key), [foreign_key], "left_anti"
        ),
        check_name,
        id_col,
    )


def _check_unit_ownership(postings: DataFrame, units: DataFrame) -> DataFrame:
    unit_ids = F.array("unit_debit", F.nullif("unit_credit", "unit_debit"))
    posting_units = postings.select(
        "posting_id", "company_id", F.explode(unit_ids).alias("unit_id")
    ).dropna(subset=["unit_id"])
    with_owner = join_lookup(
        posting_units, units.withColumnRenamed("company_id", "owner"), ["unit_id"]
    )
    check_name = F.when(F.col("owner").isNull(), "posting_unit").otherwise(
        "posting_foreign_unit"
    )
    return _to_findings(
        with_owner.where(~F.col("owner").eqNullSafe(F.col("company_id"))),
        check_name,
        "posting_id",
    ).distinct()


def _check_duplicate_values(prop_values: DataFrame) -> DataFrame:
    key_cols = ["unit_id", "prop_id"]
    key_counts = prop_values.groupBy(*key_cols).agg(
        F.min("value_id").alias("first_id"), F.count("*").alias("entries")
    )
    duplicates = join_lookup(
        prop_values, key_counts.where(F.col("entries") > 1), key_cols, "inner"
    )
    return _to_findings(
        duplicates.where(F.col("value_id") > F.col("first_id")),
        "value_repeated",
        "value_id",
    )


def _check_value_lengths(
    prop_values: DataFrame, props: DataFrame, rule: MatchingRule
) -> DataFrame:
    key_length = F.length("str_value") - rule.skipped_characters
    invalid_values = prop_values.where(
        ~key_length.between(1, rule.key_length).eqNullSafe(True)
    )
    match_props = props.where(F.col("code").isin(rule.expense_code, rule.income_code))
    return _to_findings(
        join_lookup(invalid_values, match_props, ["prop_id"], "left_semi"),
        "value_length",
        "value_id",
    )
