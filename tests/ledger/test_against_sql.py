import pytest

from tallyloom.ledger import queries, sql
from tests.support import (
    assert_matches_sql,
    assert_quantiles,
    parametrize_queries,
    run_queries_concurrently,
    fetch_sql_rows,
)

SQL_BY_QUERY = {
    queries.ledger_scan: sql.TABLE_EXTENTS,
    queries.ledger_posting_accounts: sql.POSTING_ACCOUNTS,
    queries.ledger_status_exclusion: sql.UNREGISTERED_POSTINGS,
    queries.ledger_eligible_postings: sql.ELIGIBLE_POSTINGS,
    queries.ledger_unit_properties: sql.UNIT_PROPERTIES,
    queries.ledger_min_unit: sql.SMALLEST_UNITS,
    queries.ledger_unit_lookup: sql.UNIT_LOOKUP,
    queries.ledger_resolve_unit: sql.RESOLVED_UNITS,
    queries.ledger_backfill: sql.FILLED_POSTINGS,
    queries.ledger_backfill_summary: sql.BACKFILL_SUMMARY,
    queries.ledger_audit_log: sql.AUDIT_LINES,
    queries.ledger_backfill_restart: sql.COUNTS_OF_TWO_RUNS,
    queries.ledger_backfill_stream: sql.POSTINGS_PER_UNIT,
    queries.ledger_change_set: sql.CHANGE_SET,
    queries.ledger_input_checks: sql.INPUT_FINDINGS,
    queries.ledger_selection_funnel: sql.SELECTION_FUNNEL,
    queries.ledger_unmatched_report: sql.UNMATCHED_POSTINGS,
    queries.ledger_unit_conflicts: sql.UNIT_CONFLICTS,
    queries.ledger_monthly_coverage: sql.MONTHLY_COVERAGE,
    queries.ledger_split_operations: sql.SPLIT_OPERATIONS,
    queries.ledger_missing_keys: sql.RANKED_MISSED_KEYS,
    queries.ledger_near_miss_units: sql.NEAR_MISS_UNITS,
    queries.ledger_unit_groups: sql.UNIT_GROUPS,
    queries.ledger_backfill_trace: sql.TRACE_OF_TWO_RUNS,
    queries.ledger_trace_report: sql.TRACE_REPORT,
    queries.trace_company_passes: sql.COMPANY_PASSES,
}


@pytest.fixture(scope="module")
def on_samples(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_odd_rows(large_spark, odd_ledger):
    return run_queries_concurrently(large_spark, odd_ledger, SQL_BY_QUERY)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(on_samples, data_dir, query):
    assert_matches_sql(on_samples(query), SQL_BY_QUERY[query], data_dir)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    on_odd_rows, odd_ledger, query
):
    assert_matches_sql(on_odd_rows(query), SQL_BY_QUERY[query], odd_ledger)


def test_elapsed_quantiles_match_sql(spark, data_dir):
    elapsed_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(sql.MONTHLY_ELAPSED_TIMES, data_dir)
    }
    result = queries.trace_elapsed_quantiles(spark, data_dir)
    assert_quantiles(result, elapsed_by_group)
    assert {row[:2]: row[2:4] for row in result.collect()} == {
        key: (len(v), sum(v)) for key, v in elapsed_by_group.items()
    }
