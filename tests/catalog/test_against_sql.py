import pytest

from tallyloom.catalog import queries, sql
from tests.support import (
    assert_matches_sql,
    parametrize_queries,
    run_queries_concurrently,
)

SQL_BY_QUERY = {
    queries.catalog_normalize_prices: sql.NORMALIZED_PRICES,
    queries.catalog_sort: sql.EXPORT_ORDER,
    queries.category_cheapest: sql.CHEAPEST_PER_CATEGORY,
    queries.catalog_run_diff: sql.RUN_DIFFERENCES,
    queries.catalog_price_history: sql.PRICE_PERIODS,
    queries.catalog_category_tree: sql.CATEGORY_TREE,
    queries.catalog_attribute_profile: sql.ATTRIBUTE_PROFILE,
    queries.catalog_price_mismatches: sql.PRICE_MISMATCHES,
    queries.catalog_discount_check: sql.DISCOUNT_CHECK,
    queries.catalog_price_index: sql.PRICE_INDEX,
    queries.catalog_price_comparison: sql.PRICE_COMPARISON,
    queries.catalog_product_groups: sql.PRODUCT_GROUPS,
    queries.catalog_current_upsert: sql.CURRENT_CATALOG,
    queries.catalog_name_matches: sql.NAME_MATCHES,
    queries.catalog_name_groups: sql.NAME_GROUPS,
    queries.catalog_unique_attributes: sql.UNIQUE_ATTRIBUTES,
    queries.catalog_wide_table: sql.WIDE_TABLE_COLUMNS,
    queries.catalog_breadcrumbs: sql.BREADCRUMBS,
    queries.catalog_json_export: sql.EXPORTED_FIELDS,
}


@pytest.fixture(scope="module")
def on_samples(spark, data_dir):
    return run_queries_concurrently(spark, data_dir, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_odd_rows(large_spark, odd_records):
    return run_queries_concurrently(large_spark, odd_records, SQL_BY_QUERY)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(on_samples, data_dir, query):
    assert_matches_sql(on_samples(query), SQL_BY_QUERY[query], data_dir)


@parametrize_queries(SQL_BY_QUERY)
def test_matches_sql_on_edge_cases_with_large_table_plans(
    on_odd_rows, odd_records, query
):
    assert_matches_sql(on_odd_rows(query), SQL_BY_QUERY[query], odd_records)
