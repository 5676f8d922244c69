"""Parse and resolve URLs per RFC 3986. Spark's ``parse_url`` rejects many shop URLs, such as those with spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import evaluate_once

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN_PATTERN = rf"\A(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = (
    rf"(?s)\A(?:{_SCHEME_PATTERN})?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?"
)


def extract_authority(url: Column | str) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 1)


def path(url: Column | str) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def query(url: Column | str) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 3)


def fragment(url: Column | str) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 4)


def strip_fragment(url: Column | str) -> Column:
    return F.substring_index(url, "#", 1)


def strip_query(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(strip_fragment(url), "?", 1)


def url_key(url: Column | str) -> Column:
    """Normalize a URL so equivalent requests share a key: drop the fragment and sort the query parameters."""
    sorted_query = F.array_join(F.sort_array(F.split(query(url), "&")), "&")
    has_query = F.length(strip_fragment(url)) > F.length(strip_query(url)) + 1
    return F.when(
        has_query, F.concat(strip_query(url), F.lit("?"), sorted_query)
    ).otherwise(strip_query(url))


def percent_decode(component: Column) -> Column:
    """Decode percent escapes as UTF-8. Invalid bytes become U+FFFD; ``+`` and malformed escapes are preserved."""
    well_formed = F.regexp_replace(component, "%(?![0-9A-Fa-f]{2})", "%25")
    # Java emits a single U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    well_formed = F.regexp_replace(well_formed, "(?i)%ED(?=%[AB])", "%FF")
    return F.url_decode(F.replace(well_formed, F.lit("+"), F.lit("%2B")))


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url``, preserving case and percent escapes."""
    origin = F.regexp_extract(base_url, _ORIGIN_PATTERN, 0)
    directory = F.when((path(base_url) == "") & origin.contains("//"), "/").otherwise(
        F.regexp_extract(path(base_url), "(?s)\\A.*/", 0)
    )
    prefix = (
        F.when(
            href.startswith("//"),
            F.regexp_extract(base_url, rf"\A{_SCHEME_PATTERN}", 0),
        )
        .when(href.startswith("/"), origin)
        .when(href.rlike(rf"\A{_SCHEME_PATTERN}"), "")
        .otherwise(F.concat(origin, directory))
    )
    return (
        F.when(
            (href == "") | href.startswith("#"),
            F.concat(strip_fragment(base_url), href),
        )
        .when(href.startswith("?"), F.concat(strip_query(base_url), href))
        .otherwise(evaluate_once(F.concat(prefix, href), _remove_dot_segments))
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_segments = F.when(F.size(acc) == 1, F.array(F.lit(""))).otherwise(
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        )
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent_segments)
            .otherwise(F.array_append(acc, segment))
        )

    # A final dot segment refers to a directory, so the result needs a trailing slash.
    segments = F.split(F.regexp_replace(path(url), r"(?<![^/])(\.\.?)\z", "$1/"), "/")
    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    normalized_url = F.concat(
        F.regexp_extract(url, _ORIGIN_PATTERN, 0),
        normalized_path,
        F.regexp_extract(url, "(?s)[?#].*", 0),
    )
    return F.when(
        url.contains("/.") | url.contains(":.") | url.startswith("."), normalized_url
    ).otherwise(url)
