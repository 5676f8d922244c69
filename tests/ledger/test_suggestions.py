from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyloom.ledger.queries import ledger_unit_suggestions
from tallyloom.ledger.sql import BASELINE_ACCURACIES, UNMATCHED_POSTINGS
from tallyloom.ledger.suggestions import HOLDOUT_START_DATE, score, suggest_units
from tallyloom.ledger.tables import Ledger
from tests.ledger.conftest import make_posting
from tests.support import assert_matches_sql, make_df, collect_sorted, fetch_sql_rows


def test_holdout_accuracy_meets_or_exceeds_both_baselines(spark, data_dir, tmp_path):
    ledger = Ledger.read(spark, data_dir)
    suggestions_df = suggest_units(ledger, str(tmp_path))
    [baselines] = fetch_sql_rows(BASELINE_ACCURACIES, data_dir)
    holdout_rows = (
        suggestions_df.where("subset = 'test'")
        .join(ledger.postings, "posting_id")
        .collect()
    )
    accuracy = sum(row.suggested_unit == row.unit_debit for row in holdout_rows) / len(
        holdout_rows
    )
    assert accuracy >= max(baselines)
    reported_metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(holdout_rows), accuracy, *baselines)
    )
    unmatched_df = (
        ledger_unit_suggestions(spark, data_dir)
        .where("subset = 'open'")
        .select("posting_id")
    )
    assert_matches_sql(
        unmatched_df, f"SELECT posting_id FROM ({UNMATCHED_POSTINGS})", data_dir
    )
    assert suggestions_df.where(
        "confidence NOT BETWEEN 0 AND 1 OR isnull(confidence) <> isnull(suggested_unit)"
    ).isEmpty()


def test_suggestions_use_only_pre_holdout_postings_of_same_company(
    spark, odd_ledger, tmp_path
):
    holdout_fields = {"op_date": HOLDOUT_START_DATE, "unit_debit": 99}
    postings = [
        *(
            make_posting(i, 1, unit_debit=7, op_date=date(2023, 9, 30))
            for i in (1, 2, 3)
        ),
        *(make_posting(i, 2, unit_debit=3) for i in (4, 5)),
        make_posting(6, 2, **holdout_fields),
        make_posting(7, 9, **holdout_fields),
        make_posting(8, None, **holdout_fields),
        make_posting(9, 1, company_id=2, **holdout_fields),
    ]
    ledger = Ledger.read(spark, odd_ledger).with_tables(
        postings=make_df(spark, "postings", postings)
    )
    expected = [
        (6, 3, pytest.approx(2 / 3)),
        (7, 7, 3 / 4),
        (8, 7, 3 / 6),
        (9, None, None),
    ]
    assert (
        collect_sorted(
            suggest_units(ledger, str(tmp_path)),
            "posting_id",
            "suggested_unit",
            "confidence",
        )
        == expected
    )
    rescored_df = score(
        ledger.postings.where(F.col("posting_id") > 5),
        spark.read.parquet(f"{tmp_path}/model"),
        ledger,
    )
    assert (
        collect_sorted(rescored_df, "posting_id", "suggested_unit", "confidence")
        == expected
    )
