"""Tests for href extraction, using synthetic, deliberately malformed pages."""

import random

from tallyloom.crawl import tree
from tallyloom.crawl.tree import Page, extract_hrefs

HTML_FRAGMENTS = """<a href=1>|<A HREF='2>'>|<a/href=&amp;/>|<a>|</a>|<abbr href=4>|<svg>|</svg>|<title/>|<title>|</title>|
|<script>|</SCRIPT >|<script a=b/>|<style x/>|</style>|<textarea>|<!--|-->|<|>|</|<b t="|"|'|=| |x|<?|<!|<a|</a x='>"""


def test_extract_hrefs_matches_parse_tree():
    rng = random.Random(0)
    for _ in range(5_000):
        html = "".join(rng.choices(HTML_FRAGMENTS.split("|"), k=rng.randrange(20)))
        anchor_attrs = (anchor.attributes for anchor in Page(html).by_tag["a"])
        assert extract_hrefs(html) == [
            attrs["href"] for attrs in anchor_attrs if "href" in attrs
        ], html


def test_extract_hrefs_skips_parse_tree_for_typical_page(monkeypatch):
    monkeypatch.delattr(tree, "Page")
    assert extract_hrefs(
        "<title><a href=a></title><!-- <a href=b> --><p><a href=c>c</a><a href=''>"
    ) == ["c", ""]
