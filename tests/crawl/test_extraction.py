"""Test memory usage and Arrow batch sizing during extraction. All pages in this file are synthetic."""

from weakref import WeakValueDictionary

import pytest
from pyspark.sql import functions as F

from tallyloom.catalog import layout_b
from tallyloom.crawl.extraction import extract
from tallyloom.crawl.selectors import Field, descendant, each, visible_text
from tests.crawl.odd_pages import HOST, list_b
from tests.support import make_df

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def peak_pages_in_memory(spark, fields, html, pages_per_core):
    """Return the peak number of pages whose extracted values a task holds in memory as Python objects."""
    tracker_state = {}

    class TrackedStr(str):
        pass

    def count_live_values(page, element):
        live_values = tracker_state.setdefault("values", WeakValueDictionary())
        value = TrackedStr(len(live_values) + 1)
        live_values[id(value)] = value
        return value

    num_pages = pages_per_core * spark.sparkContext.defaultParallelism
    rows = [
        {"capture_id": i, "kind": "list_b", "url": HOST, "html": html}
        for i in range(num_pages)
    ]
    pages_df = extract(
        make_df(spark, "captures", rows),
        {"list_b": {**fields, "held": Field("string", count_live_values)}},
    )
    peak, capture_ids = pages_df.agg(
        F.max(F.col("page.held").cast("int")), F.collect_list("capture_id")
    ).first()
    assert sorted(capture_ids) == list(range(num_pages))
    return peak


def test_large_page_values_are_not_buffered_for_whole_batch(spark):
    fields = {"texts": each(descendant("*"), text=visible_text())}
    assert (
        peak_pages_in_memory(
            spark, fields, f"<div><p>{'x' * 600_000}</div>{list_b('p')}", 3
        )
        == 1
    )


def test_buffered_cards_do_not_grow_with_list_page_count(spark):
    html = list_b(*map(str, range(10))).ljust(50_000)
    assert peak_pages_in_memory(
        spark, layout_b.CARDS, html, 20
    ) == peak_pages_in_memory(spark, layout_b.CARDS, html, 60)


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    layout_b.extract_list_cards(make_df(session, "captures", []))
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"
