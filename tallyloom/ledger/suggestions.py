"""Unit suggestions for unmatched postings, based on the units that accountants assigned historically."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.ledger.matching import (
    ACCOUNT_JOIN_KEYS,
    MATCH_JOIN_KEYS,
    MatchingRule,
    get_accounts_with_match_key,
    resolve_eligible_postings,
)
from tallyloom.ledger.tables import Ledger
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key, descending_key
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.tables import write_table

HOLDOUT_START_DATE = date(2023, 10, 1)

_SCOPE_KEYS = {
    "account": ACCOUNT_JOIN_KEYS,
    "key": MATCH_JOIN_KEYS,
    "company": ["company_id"],
}


def train_suggestion_model(
    ledger: Ledger, holdout_start: date, rule: MatchingRule = MatchingRule()
) -> DataFrame:
    """Build a table of the most frequent unit for each company and for each of its accounts and match keys.

    ``confidence`` is the unit's share of the postings, smoothed by adding one to the denominator so that
    suggestions based on few observations score lower.
    """
    train_postings = ledger.postings.where(
        F.col("unit_debit").isNotNull() & (F.col("op_date") < holdout_start)
    )
    unit_counts = train_postings.groupBy(
        *ACCOUNT_JOIN_KEYS, F.col("unit_debit").alias("unit_id")
    ).count()
    scope = F.when(F.grouping("account_id") == 0, "account").when(
        F.grouping("match_key") == 0, "key"
    )
    counts_by_scope = (
        unit_counts.join(
            get_accounts_with_match_key(ledger, rule), "account_id", "left"
        )
        .groupingSets(
            [[*keys, "unit_id"] for keys in _SCOPE_KEYS.values()],
            *ACCOUNT_JOIN_KEYS,
            "match_key",
            "unit_id",
        )
        .agg(scope.otherwise("company").alias("scope"), F.sum("count").alias("votes"))
    )
    return first_per_key(
        counts_by_scope,
        ["scope", *ACCOUNT_JOIN_KEYS, "match_key"],
        [descending_key("votes"), "unit_id"],
        confidence=F.max("votes") / (F.sum("votes") + 1),
    )


def score(
    postings: DataFrame,
    model: DataFrame,
    ledger: Ledger,
    rule: MatchingRule = MatchingRule(),
) -> DataFrame:
    """Add ``suggested_unit``, ``confidence`` and each scope's own prediction as ``by_<scope>``.

    Uses the account or match key prediction with the higher confidence, falling back to the company
    prediction only if neither the account nor the match key was seen in training.
    """
    accounts = (
        postings.select(*ACCOUNT_JOIN_KEYS)
        .distinct()
        .join(get_accounts_with_match_key(ledger, rule), "account_id", "left")
    )
    for scope, keys in _SCOPE_KEYS.items():
        scope_predictions = model.where(F.col("scope") == scope).select(
            *keys, F.struct("confidence", "unit_id").alias(scope)
        )
        accounts = join_lookup(stage_if_large(accounts), scope_predictions, keys)
    best_prediction = F.coalesce(F.greatest("account", "key"), "company")
    suggestions = accounts.select(
        *ACCOUNT_JOIN_KEYS,
        best_prediction["unit_id"].alias("suggested_unit"),
        best_prediction["confidence"].alias("confidence"),
        *(F.col(scope)["unit_id"].alias(f"by_{scope}") for scope in _SCOPE_KEYS),
    )
    return join_lookup(postings, suggestions, ACCOUNT_JOIN_KEYS, nulls_match=True)


def suggest_units(
    ledger: Ledger,
    output_path: str,
    rule: MatchingRule = MatchingRule(),
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train on postings before ``holdout_start``, then score the holdout (``test``) and unmatched (``open``) postings.

    Writes the model to ``<output_path>/model``. Writes its test accuracy to ``<output_path>/accuracy``, along
    with baselines that always predict the company's or the account's most frequent unit.
    """
    model = write_table(
        train_suggestion_model(ledger, holdout_start, rule), f"{output_path}/model"
    )
    columns = ["posting_id", *ACCOUNT_JOIN_KEYS, "unit_debit"]
    holdout = ledger.postings.where(
        F.col("unit_debit").isNotNull() & (F.col("op_date") >= holdout_start)
    )
    unmatched = resolve_eligible_postings(ledger, rule).where(F.col("unit_id").isNull())
    scoring_input = holdout.select(*columns, F.lit("test").alias("subset")).union(
        unmatched.select(*columns, F.lit("open"))
    )
    scored = stage(score(stage(scoring_input), model, ledger, rule))
    prediction_cols = {
        "accuracy": "suggested_unit",
        "company_baseline": "by_company",
        "account_baseline": "by_account",
    }
    accuracy = scored.where(F.col("subset") == "test").agg(
        F.count("*").alias("test_rows"),
        *(
            F.avg(F.equal_null(prediction_col, "unit_debit").cast("int")).alias(metric)
            for metric, prediction_col in prediction_cols.items()
        ),
    )
    write_table(accuracy, f"{output_path}/accuracy")
    return scored.select(
        "posting_id", "company_id", "subset", "suggested_unit", "confidence"
    )
