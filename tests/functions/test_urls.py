import random
from urllib.parse import unquote

from pyspark.sql import functions as F

from tallyloom.functions.urls import percent_decode, resolve_url, url_key
from tests.support import assert_same_rows, make_df

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_resolve_url_follows_rfc_3986(spark):
    cases = [
        *(
            ("http://a/b/c/d;p?q", href, target)
            for href, target in RFC_EXAMPLES.items()
        ),
        ("http://a", "g", "http://a/g"),
        ("http://a?x=/y/", "g", "http://a/g"),
        ("HTTP://A/b/#f", "%2e%2E/C d?#", "HTTP://A/b/%2e%2E/C d?#"),
        ("http://a/b//c/d", "../e//f", "http://a/b//e//f"),
        ("http://a/b?q#f", "?", "http://a/b?"),
        ("http://a/b", "https://c/d/../e", "https://c/e"),
        ("http://a/b", None, None),
    ]
    links_df = make_df(spark, "base string, href string", cases)
    assert_same_rows(
        links_df.select("*", resolve_url(F.col("base"), F.col("href"))), cases
    )


def test_url_key_ignores_only_fragment_and_query_parameter_order(spark):
    expected_keys = {
        "http://a/P/?b=2&a=1&b=2#x": "http://a/P/?a=1&b=2&b=2",
        "http://a/p?#x": "http://a/p",
        "http://a/p#x?b&a": "http://a/p",
        "http://a/p?b=?&": "http://a/p?&b=?",
        "http://a/%41?я&z": "http://a/%41?z&я",
    }
    assert_same_rows(
        make_df(spark, "url string", zip(expected_keys)).select("url", url_key("url")),
        expected_keys.items(),
    )


def test_percent_decode_matches_python(spark):
    rng = random.Random(3)
    fragments = [
        "%",
        "+",
        "a",
        "%2",
        "%20",
        "%2B",
        "%25",
        "%D1",
        "%8f",
        "%FF",
        "%E2%82",
        "%ED",
        "%A0",
        "%F0%9F",
        "я",
        "🛠",
    ]
    texts = {"".join(rng.choices(fragments, k=4)) for _ in range(5_000)}
    result = make_df(spark, "t string", zip(texts)).select(
        "t", percent_decode(F.col("t"))
    )
    assert_same_rows(result, [(text, unquote(text)) for text in texts])
