import pytest

from tallyloom.crawl import queries, sql
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    run_queries_concurrently,
)

SQL_BY_QUERY = {
    queries.page_triage: sql.PAGE_STATES,
    queries.page_best_attempt: sql.BEST_ATTEMPTS,
    queries.crawl_rate_audit: sql.REQUEST_RATES,
    queries.page_redirect_targets: sql.REDIRECT_TARGETS,
    queries.crawl_health_stream: sql.CRAWL_HEALTH,
    queries.page_scan: sql.CAPTURED_PAGES,
}


@pytest.fixture(scope="module")
def on_samples(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_odd_rows(large_spark, odd_crawl):
    return run_queries_concurrently(large_spark, odd_crawl, SQL_BY_QUERY)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(on_samples, data_dir, query):
    assert_matches_sql(on_samples(query), SQL_BY_QUERY[query], data_dir)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_large_input_settings(
    on_odd_rows, odd_crawl, query
):
    assert_matches_sql(on_odd_rows(query), SQL_BY_QUERY[query], odd_crawl)
