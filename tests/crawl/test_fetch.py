from collections import defaultdict
from email.message import Message
from io import BytesIO
from itertools import pairwise
from urllib.error import HTTPError
from urllib.request import Request
from urllib.response import addinfourl

import pytest

from tallyloom.crawl.fetch import (
    HttpTransport,
    SameSiteRedirectHandler,
    fetch_pending_requests,
)
from tallyloom.crawl.links import build_frontier
from tallyloom.crawl.schedule import write_schedule
from tallyloom.sources.tables import read_table
from tests.crawl.odd_pages import HOST, make_capture, list_b, with_ids_and_timestamps
from tests.support import append_stream_file, make_df, collect_sorted

DELAY_SECONDS = 0.2


def test_fetches_frontier_with_rate_limit_and_retries(spark, tmp_path):
    def open_url(request, timeout):
        """Stub the network with synthetic shops and responses."""
        url, headers = request.full_url, Message()
        if url.endswith("/slow"):
            raise TimeoutError
        if url.endswith("/busy"):
            raise HTTPError(url, 503, "busy", headers, BytesIO(b"later"))
        declared_charset, actual_charset = (
            ("no-such-charset", "utf-8") if "other" in url else ("cp1251", "cp1251")
        )
        headers["Content-Type"] = f"text/html; charset={declared_charset}"
        return addinfourl(BytesIO("<p>Товар".encode(actual_charset)), headers, url, 200)

    offsite_urls = ["file:///etc/hostname", "http://elsewhere.example/p"]
    existing_captures = [
        make_capture(
            "list_b",
            "/c",
            list_b(
                "/я",
                "/slow",
                "/busy",
                "/spent",
                "/done",
                *offsite_urls,
                next_page="?page=2",
            ),
        ),
        make_capture("product_b", "/done", "<p>ok"),
        *[make_capture("product_b", "/spent", None)] * 101,
        make_capture(
            "list_b",
            "",
            list_b("/p"),
            run_id="other",
            shop="other.example",
            url="http://other.example/",
        ),
    ]
    append_stream_file(tmp_path, "captures", with_ids_and_timestamps(existing_captures))
    transport = HttpTransport(pause_seconds=DELAY_SECONDS, open_url=open_url)
    skipped_df = fetch_pending_requests(
        read_table(spark, tmp_path, "captures"),
        f"{tmp_path}/captures.parquet",
        transport,
        1,
        wave_size=3,
    )

    expected_decisions = {
        offsite_urls[0]: "bad_address",
        offsite_urls[1]: "foreign_host",
        f"{HOST}/spent": "spent",
    }
    assert dict(collect_sorted(skipped_df, "url", "decision")) == expected_decisions
    captures_df = read_table(spark, tmp_path, "captures")
    new_captures_df = captures_df.where(f"capture_id >= {len(existing_captures)}")
    assert collect_sorted(
        new_captures_df, "url", "kind", "attempt", "status", "html"
    ) == [
        ("http://other.example/p", "product_b", 1, 200, "<p>Товар"),
        (f"{HOST}/busy", "product_b", 1, 503, "later"),
        (f"{HOST}/busy", "product_b", 2, 503, "later"),
        (f"{HOST}/c?page=2", "list_b", 1, 200, "<p>Товар"),
        (f"{HOST}/slow", "product_b", 1, None, None),
        (f"{HOST}/slow", "product_b", 2, None, None),
        (f"{HOST}/я", "product_b", 1, 200, "<p>Товар"),
    ]
    assert collect_sorted(captures_df, "capture_id") == list(
        zip(range(len(existing_captures) + 7))
    )
    timestamps_by_shop = defaultdict(list)
    for shop, captured_at in collect_sorted(new_captures_df, "shop", "captured_at"):
        timestamps_by_shop[shop].append(captured_at)
    assert (
        min(
            (b - a).total_seconds()
            for a, b in pairwise(timestamps_by_shop["shop.example"])
        )
        >= DELAY_SECONDS
    )
    remaining_urls = {row.url for row in build_frontier(captures_df).collect()}
    assert remaining_urls == {
        *offsite_urls,
        *(HOST + path for path in ("/slow", "/busy", "/spent")),
    }


@pytest.mark.parametrize(
    ("target", "followed"),
    [
        ("http://WWW.shop.example:8080/b", True),
        ("https://elsewhere.example/", False),
        ("ftp://shop.example/", False),
    ],
)
def test_follows_only_same_site_redirects(target, followed):
    redirect = SameSiteRedirectHandler().redirect_request(
        Request(f"{HOST}/a"), None, 302, "Found", Message(), target
    )
    assert (redirect is not None) == followed


def test_all_runs_of_a_site_share_one_queue(spark, tmp_path):
    links = [
        "/b",
        "HTTP://me@WWW.Shop.example:81/a",
        "/tried",
        "/spent",
        "//www.www.shop.example/",
        "https:///x",
    ]
    existing_captures = [
        make_capture("list_b", "/c", list_b(*links)),
        make_capture(
            "list_b", "/c", list_b("/a"), run_id="second", shop="www.shop.example"
        ),
        *(
            make_capture("product_b", path, None)
            for path in ("/tried", "/spent", "/spent")
        ),
    ]
    schedule_df = write_schedule(
        make_df(spark, "captures", with_ids_and_timestamps(existing_captures)),
        str(tmp_path),
        5,
        {"product_b": 2},
    )
    assert collect_sorted(
        schedule_df, "turn", "decision", "wait_seconds", "url_key", "tries_left"
    ) == [
        (None, "bad_address", None, "https:///x", 2),
        (None, "foreign_host", None, "https://www.www.shop.example/", 2),
        (None, "spent", None, f"{HOST}/spent", 0),
        (1, "scheduled", 0, links[1], 2),
        (2, "scheduled", 5, f"{HOST}/b", 2),
        (3, "scheduled", 10, f"{HOST}/a", 2),
        (4, "scheduled", 15, f"{HOST}/tried", 1),
    ]
    assert spark.read.parquet(f"{tmp_path}/requests/site=shop.example").count() == 4
