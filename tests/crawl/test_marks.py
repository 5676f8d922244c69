"""Tests for marker detection, using synthetic pages with nested, escaped and decoy markers."""

import random
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from tallyloom.crawl.extraction import ANY_KIND, extract
from tallyloom.crawl.marks import (
    Marker,
    classify_html,
    classify_page,
    may_contain_marker,
)
from tallyloom.crawl.selectors import all_text, descendant, each
from tallyloom.crawl.tree import Page
from tallyloom.crawl.triage import STATE_MARKERS, is_usable, classify_captures
from tallyloom.sources.tables import read_table
from tests.support import assert_same_rows, make_df, collect_sorted

OUT_OF_STOCK_HTML = '<div data-qa="out-of-stock-lable">'

EXPECTED_STATES = {
    **{
        "<svg>" * depth
        + "</svg>" * (depth - 1)
        + f"<title/></svg>{OUT_OF_STOCK_HTML}": "out_of_stock"
        for depth in (4, 5, 50)
    },
    "<svg>" * 50 + "</svg>" * 50 + f"<title/>{OUT_OF_STOCK_HTML}": "usable",
    f'<div><svg></div><script src="a.js"/>{OUT_OF_STOCK_HTML}</script>': "usable",
    f'<div><svg><script src="a.js"/>{OUT_OF_STOCK_HTML}</script>': "out_of_stock",
    '<script src="&#x2F;js&#x2F;qauth_utm_v2.js"></script>': "challenge",
    "<script src=&sol;qauth&lowbar;utm&UnderBar;v2&period;js></script>": "challenge",
    '<script src="&#00047qauth_utm_v2.js"></script>': "challenge",
    '<script src="&amp;#x2F;qauth_utm_v2.js"></script>': "usable",
    "<div data-qa='out&#45;of&#X2d;stock-labl&#101'>": "out_of_stock",
    "<div data-qa='&#79;ut-of-stock-lable'>": "usable",
    "<div data&#45;qa-error-block><uc&#45;502-error-page>": "usable",
    "&lt;div data-qa-error-block&gt;": "usable",
    f'{OUT_OF_STOCK_HTML}<script src="/qauth_utm_v2.js"></script><UC-502-Error-Page>': "error_page",
}


@pytest.fixture
def marked_captures(spark):
    rows = [
        {"capture_id": capture_id, "kind": "list_a", "html": html}
        for capture_id, html in enumerate(EXPECTED_STATES)
    ]
    return make_df(spark, "captures", rows)


def test_classifies_nested_and_escaped_markers(marked_captures):
    assert_same_rows(
        classify_captures(marked_captures).select("capture_id", "state"),
        enumerate(EXPECTED_STATES.values()),
    )


def test_extract_assigns_same_states_in_single_pass(marked_captures, capsys):
    pages_df = extract(
        marked_captures, {ANY_KIND: {"text": all_text()}}, "state", only=is_usable()
    )
    expected = [
        (capture_id, state, state == "usable")
        for capture_id, state in enumerate(EXPECTED_STATES.values())
    ]
    assert (
        collect_sorted(
            pages_df.select("capture_id", "state", F.col("page").isNotNull())
        )
        == expected
    )
    pages_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan


def test_http_status_takes_precedence_over_markers(spark):
    rows = [
        {"capture_id": status, "status": status, "html": OUT_OF_STOCK_HTML}
        for status in (200, 301, 503)
    ]
    states = collect_sorted(
        classify_captures(make_df(spark, "captures", rows)), "capture_id", "state"
    )
    assert states == [(200, "out_of_stock"), (301, "failed"), (503, "retry_status")]


def test_prefilter_does_not_miss_escaped_markers(spark):
    rng = random.Random(4)
    named_entities = {
        char: [f"&{name}" for name, decoded in html5.items() if decoded == char]
        for char in "/_."
    }

    def escape_randomly(value):
        chars = list(value)
        for index in rng.sample(range(len(value)), rng.randint(1, 2)):
            char, zeros = value[index], "0" * rng.randrange(3)
            references = [
                f"&#{zeros}{ord(char)}",
                f"&#x{zeros}{ord(char):x}",
                f"&#X{ord(char):X}",
            ]
            with_nonprintable = f"&#{rng.choice([1, 0x7F, 0xFDD0, 0x2FFFF])};{char}"
            numeric_reference = rng.choice(references) + rng.choice(["", ";"])
            chars[index] = rng.choice(
                [numeric_reference, with_nonprintable, *named_entities.get(char, [])]
            )
        return "".join(chars)

    pages = {
        f'<div data-qa="{escape_randomly("out-of-stock-lable")}">' for _ in range(2_000)
    }
    pages |= {
        f"<script src={escape_randomly('/qauth_utm_v2.js')}>" for _ in range(2_000)
    }
    pages.add("<div data-qa-error-bloc\N{KELVIN SIGN}>")
    expected = [(html, classify_page(Page(html), STATE_MARKERS)) for html in pages]
    assert sum(label is not None for _, label in expected) > len(pages) / 2
    classified_df = make_df(spark, "html string", zip(pages)).select(
        "html", classify_html(F.col("html"), STATE_MARKERS)
    )
    assert_same_rows(classified_df, expected)


def test_markers_and_selectors_agree_on_random_markup(spark):
    rng = random.Random(12)
    fragments = [
        "<div",
        "<div m=v>",
        "<div m=&#118;>",
        "</div>",
        "<b",
        " m",
        " x",
        "=",
        "v",
        "&#x76",
        '"',
        "'",
        ">",
        "/",
    ]
    fragments += [
        "<",
        "<!--",
        "-->",
        "<script>",
        "<script/>",
        "</script",
        "<svg>",
        "<svg>",
        "</svg>",
        "<title/>",
    ]
    pages = {
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(20_000)
    }
    select_matches = each(descendant("div", "m", "v")).read
    has_marker = classify_html(
        F.col("html"), {"found": [Marker("div", "m", equals="v")]}
    ).isNotNull()
    expected = [
        (html, bool(select_matches(page := Page(html), page.root))) for html in pages
    ]
    assert_same_rows(
        make_df(spark, "html string", zip(pages)).select("html", has_marker), expected
    )


def test_prefilter_excludes_most_sample_pages(spark, data_dir):
    captures_df = read_table(spark, data_dir, "captures")
    assert (
        captures_df.where(may_contain_marker(F.col("html"), STATE_MARKERS)).count()
        < captures_df.count() / 4
    )
