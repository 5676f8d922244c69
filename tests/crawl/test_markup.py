"""Tests for HTML parsing, using synthetic, deliberately malformed pages."""

import pytest
from tallyloom.crawl.links import build_link_graph
from tallyloom.crawl.selectors import all_text, attribute, descendant, each, text_nodes
from tallyloom.crawl.tree import Page
from tallyloom.crawl.triage import classify_captures
from tests.crawl.odd_pages import SELF_CLOSING_ICONS
from tests.support import assert_same_rows, make_df


def read(field, html):
    page = Page(html)
    return field.read(page, page.root)


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d", ["a", "bc", "c"]),
        ("<li>a<br>b</span>c</LI>d", ["abc"]),
        ("<li>1 < 2 &lt;&#8381;&amp;amp;", ["1 < 2 <₽&amp;"]),
        ("<li>a<!-- <li>b --->c<!-->d<!-- <li>e", ["acd"]),
        ("<li><script>'</li>&amp;'</script>a<b title='</li>'>b<i", ["'</li>&amp;'ab"]),
        ("<title><li>a</title><textarea><li>b</textarea>", []),
        (f"{SELF_CLOSING_ICONS}<li>a<svg/><li>b<title/><li>c</title>", ["a", "b<li>c"]),
        (
            "<ul><li><b>a<li><span><i>b<ul><li>c</ul><li><p><b>d<li>e</ul>",
            ["a", "bc", "c", "d", "e"],
        ),
    ],
)
def test_parses_nesting_and_text(html, texts):
    assert [
        text for (text,) in read(each(descendant("li"), text=all_text()), html)
    ] == texts


@pytest.mark.parametrize(
    ("tag", "href"),
    [
        ("<A HREF = '/a b'>", "/a b"),
        ("<a href=/p/1/>", "/p/1/"),
        ("<a href>", ""),
        ('<a title="href=x>" href="1"href="2">', "1"),
        ('<a href="?a=1&copy=2&amp;b=&#51;">', "?a=1&copy=2&b=3"),
        ('<a href="&amp &notit;">', "& &notit;"),
        ('<a href="never closed>', None),
    ],
)
def test_parses_attributes(tag, href):
    assert read(attribute("href", descendant("a")), tag) == href


@pytest.mark.parametrize(
    ("tag", "html", "texts"),
    [
        ("p", "<p><b>a<p><span>b<div>c</div><p><button>d<p>e", ["a", "b", "de", "e"]),
        ("a", "<a><b>x<a>y</a><svg><a href=/p/>z</a><a/>no</svg>", ["x", "y", "z", ""]),
    ],
)
def test_unclosed_inline_elements_do_not_block_implied_end_tags(tag, html, texts):
    assert [
        text for (text,) in read(each(descendant(tag), text=all_text()), html)
    ] == texts


def test_parses_deep_and_long_pages_without_truncation():
    assert (
        read(
            text_nodes(descendant("div")),
            "<div>" * 50_000 + "</b>" * 50_000 + "x" * 10**6 + "<b>end",
        )[-1]
        == "end"
    )


def test_handles_oversized_numeric_character_references():
    assert read(all_text(), f"&#{'9' * 5_000};&#{'0' * 5_000}65;") == "\ufffdA"


def test_state_depends_only_on_parsed_elements(spark):
    expected_states = {
        "<Div class='a>b'\nDATA-QA-ERROR-BLOCK=\"\"/>": "error_page",
        "<b>x</b>" * 200_000 + "<uc-502-error-page>": "error_page",
        "<div title=' data-qa-error-block '><span data-qa-error-block><div data-qa-error-block-x>": "usable",
        "<a title='<uc-502-error-page>'><uc-502-error-pages><style><uc-502-error-page></style>": "usable",
        "<script>'<!--'</script><script async SRC=/a/qauth_utm_v2.js></script>": "challenge",
        "<script src='/qauth_utm_v2.js?x'></script><script>'<script src=/qauth_utm_v2.js>'</script>": "usable",
        "<!-- <script> --><div data-qa = 'out-of-stock-lable'>": "out_of_stock",
        "<div data-qa='x' data-qa='out-of-stock-lable'><div data-qa='an out-of-stock-lable'>": "usable",
        "out-of-stock-lable <div data-qa='Out-of-stock-lable'><div data-qa='out-of-stock-lable'": "usable",
    }
    captures_df = make_df(
        spark,
        "captures",
        [{"capture_id": i, "html": html} for i, html in enumerate(expected_states)],
    )
    assert_same_rows(
        classify_captures(captures_df).select("capture_id", "state"),
        enumerate(expected_states.values()),
    )
