"""Tests for physical plan properties that cannot be verified from query results alone."""

import re

import pytest

from tallyloom.registry import named_queries


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query_name):
        named_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan, table):
    return re.findall(
        rf"/{table}\.parquet\]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)", plan
    )


def test_summary_pushes_down_filters_and_prunes_postings_columns(plan_of):
    [(pushed_filters, read_schema)] = find_table_scans(
        plan_of("ledger_backfill_summary"), "postings"
    )
    for predicate in (
        "GreaterThanOrEqual(op_date,2023-01-01)",
        "EqualTo(ext_status,0)",
        "IsNull(unit_debit)",
    ):
        assert predicate in pushed_filters
    assert "posting_id" not in read_schema and "unit_credit" not in read_schema


def test_extraction_pushes_down_kind_filter_and_parses_once(plan_of):
    plan = plan_of("card_attributes_b")
    [(pushed_filters, _)] = find_table_scans(plan, "captures")
    assert "EqualTo(kind,list_b)" in pushed_filters
    assert len(re.findall(r"\) MapInArrow", plan)) == 1


@pytest.mark.parametrize(
    ("name", "table", "bulky"),
    [
        ("crawl_rate_audit", "captures", "html"),
        ("message_lag_quantiles", "topic_messages", "msg_value"),
        ("catalog_price_index", "product_records", "attrs"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, name, table, bulky):
    [(_, read_schema)] = find_table_scans(plan_of(name), table)
    assert bulky not in read_schema


@pytest.mark.parametrize(
    "name", ["catalog_normalize_prices", "catalog_unique_attributes"]
)
def test_plan_has_no_python_udfs(plan_of, name):
    assert not re.search("Python|InArrow|InPandas", plan_of(name))


def test_triage_uses_single_arrow_udf_with_native_prefilter(plan_of):
    plan = plan_of("page_best_attempt")
    assert re.findall(r"\) (\w*(?:Python|InArrow|InPandas))", plan) == [
        "ArrowEvalPython"
    ]
    assert re.search(r"label_pages\(CASE WHEN .*Contains\(", plan)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("category_cheapest"))


@pytest.mark.parametrize(
    "name", ["ledger_trace_report", "ledger_near_miss_units", "catalog_name_matches"]
)
def test_all_joins_are_equi_joins(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
