"""Test streaming tables with out-of-order rows across micro-batches and recovery from a mid-stream crash."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.catalog.sql import CURRENT_CATALOG, PRICE_PERIODS
from tallyloom.catalog.tables import CurrentCatalog, EnrichedCards, PriceHistory
from tallyloom.crawl.monitoring import CrawlHealth
from tallyloom.crawl.sql import CRAWL_HEALTH
from tallyloom.sources.tables import read_table
from tallyloom.streaming.replay import drain_to_table, stream_table
from tallyloom.streaming.runner import run_micro_batches
from tests.catalog.brute_force import enriched_cards
from tests.crawl.brute_force import load_captures
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_stream_file,
    shuffled_loads,
)


@pytest.fixture
def shuffled_stream(spark, tmp_path):
    def open_stream(folder, table_name):
        for batch in shuffled_loads(pq.read_table(f"{folder}/{table_name}.parquet"), 3):
            append_stream_file(tmp_path, table_name, batch)
        return stream_table(spark, str(tmp_path), table_name, files_per_batch=1)

    return open_stream


@pytest.fixture
def fed_across_a_crash(spark, tmp_path, shuffled_stream, crash_before_write):
    def load_with_restart(table_cls, folder, table_name, fail_on_write):
        stream_df = shuffled_stream(folder, table_name)
        checkpoint_dir = f"{tmp_path}/checkpoint"
        crash_before_write(fail_on_write)
        with pytest.raises(StreamingQueryException, match="killed for the test"):
            run_micro_batches(
                stream_df, checkpoint_dir, table_cls(spark, f"{tmp_path}/table").load
            )
        table = table_cls(spark, f"{tmp_path}/table")
        run_micro_batches(stream_df, checkpoint_dir, table.load)
        streamed_rows = table.read().collect()
        table.load(read_table(spark, folder, table_name), "everything-again")
        assert_same_rows(table.read(), streamed_rows)
        return table.read()

    return load_with_restart


def test_current_catalog(fed_across_a_crash, odd_records, as_if_large):
    assert_matches_sql(
        fed_across_a_crash(CurrentCatalog, odd_records, "product_records", 2),
        CURRENT_CATALOG,
        odd_records,
    )


def test_late_runs_split_and_merge_price_periods(
    fed_across_a_crash, odd_records, as_if_large
):
    assert_matches_sql(
        fed_across_a_crash(PriceHistory, odd_records, "product_records", 4),
        PRICE_PERIODS,
        odd_records,
    )


def test_cards_join_product_pages_regardless_of_arrival_order(
    fed_across_a_crash, small_data_dir, as_if_large
):
    joined_df = fed_across_a_crash(EnrichedCards, small_data_dir, "captures", 4)
    assert_same_rows(joined_df, enriched_cards(load_captures(small_data_dir)))


def test_crawl_health_includes_late_captures(shuffled_stream, small_data_dir):
    health_df = drain_to_table(
        shuffled_stream(small_data_dir, "captures"), CrawlHealth, "health"
    )
    assert_matches_sql(health_df, CRAWL_HEALTH, small_data_dir)
