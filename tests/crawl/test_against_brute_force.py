from collections import Counter

import pytest

from tallyloom.crawl import queries
from tests.crawl import brute_force
from tests.support import assert_same_rows, run_queries_concurrently

QUERIES = [
    queries.page_triage,
    queries.page_links,
    queries.category_links,
    queries.pagination_walk,
    queries.crawl_link_depth,
    queries.crawl_frontier,
    queries.crawl_request_schedule,
]


@pytest.fixture(scope="module")
def result(crawl):
    return run_queries_concurrently(*crawl, QUERIES)


def test_triage(result, captures):
    expected = [
        (page.capture_id, page.run_id, page.kind, page.state) for page in captures
    ]
    assert_same_rows(result(queries.page_triage), expected)


def test_links(result, captures):
    expected = [
        (page.capture_id, pos, page.address, *link)
        for page in captures
        for pos, *link in page.links
    ]
    assert_same_rows(result(queries.page_links), expected)


def test_category_links(result, runs):
    expected = [
        (run_id, name, *link)
        for run_id in runs
        for name, link in brute_force.category_links(runs[run_id]).items()
    ]
    assert_same_rows(result(queries.category_links), expected)


def test_pagination_walk(result, runs):
    expected = [
        (run_id, seed, page_no, page.url, page.capture_id)
        for run_id in runs
        for seed, pages in brute_force.pagination_walks(runs[run_id]).items()
        for page_no, page in enumerate(pages, 1)
    ]
    assert_same_rows(result(queries.pagination_walk), expected)


def test_link_depth(result, runs):
    expected = [
        (run_id, *url_depth)
        for run_id in runs
        for url_depth in brute_force.crawl_depths(runs[run_id]).items()
    ]
    assert_same_rows(result(queries.crawl_link_depth), expected)


def test_frontier(result, runs):
    expected = [
        (run_id, key, *link)
        for run_id in runs
        for key, link in brute_force.frontier(runs[run_id]).items()
    ]
    assert_same_rows(result(queries.crawl_frontier), expected)


def test_schedule_covers_frontier_and_rate_limits_each_site(result, runs):
    schedule_df = result(queries.crawl_request_schedule)
    frontier = {
        (run_id, key): link
        for run_id in runs
        for key, link in brute_force.frontier(runs[run_id]).items()
    }
    assert_same_rows(
        schedule_df.select("run_id", "url_key", "tries"),
        [(*key, link[2]) for key, link in frontier.items()],
    )
    site_counts = Counter()
    scheduled_rows = schedule_df.where("decision = 'scheduled'").collect()
    for row in sorted(
        scheduled_rows,
        key=lambda row: (row.tries, frontier[row.run_id, row.url_key][1], row.url_key),
    ):
        site_counts[row.site] += 1
        assert (row.turn, row.wait_seconds) == (
            site_counts[row.site],
            2 * site_counts[row.site] - 2,
        ) and row.tries_left > 0
    assert site_counts
