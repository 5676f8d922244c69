"""Classify captures and select the best attempt for each requested URL."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.crawl.marks import Marker, classify_html
from tallyloom.functions.text import null_to_empty
from tallyloom.operators.ranking import first_per_key, descending_key
from tallyloom.plans.sizing import repartition_if_small

LIST_KINDS = ("list_a", "list_b")

# HTTP statuses that the crawlers retry on, and their attempt limits per request kind.
RETRY_STATUSES = (400, 403, 404, 408, 429, 500, 502, 503, 504, 522, 524)
MAX_ATTEMPTS_BY_KIND = {"list_b": 100, "product_b": 101}
DEFAULT_MAX_ATTEMPTS = 15

# HTML markers for error pages, bot challenges and out-of-stock products. The misspelling matches the shops' markup.
STATE_MARKERS = {
    "error_page": [Marker("div", "data-qa-error-block"), Marker("uc-502-error-page")],
    "challenge": [Marker("script", "src", ends_with="/qauth_utm_v2.js")],
    "out_of_stock": [Marker("div", "data-qa", equals="out-of-stock-lable")],
}


def response_state() -> Column:
    """Classify a capture as ``retry_status``, ``failed`` or ``usable`` without parsing its HTML."""
    status = F.col("status")
    return (
        F.when(status.isin(*RETRY_STATUSES), "retry_status")
        .when(~status.between(200, 299) | (null_to_empty("html") == ""), "failed")
        .otherwise("usable")
    )


def classify_captures(captures: DataFrame) -> DataFrame:
    """Add a ``state`` column to the captures and drop their HTML.

    The state is ``response_state``, unless an otherwise usable response matches ``STATE_MARKERS`` and takes that label.
    """
    marker_state = classify_html(F.when(is_usable(), F.col("html")), STATE_MARKERS)
    responses = repartition_if_small(captures).withColumn("state", response_state())
    return responses.withColumn("state", F.coalesce(marker_state, "state")).drop("html")


def max_attempts_for_kind(overrides: Mapping[str, int] | None = None) -> Column:
    limits = {**MAX_ATTEMPTS_BY_KIND, **(overrides or {})}
    limit_cases = (
        F.when(F.col("kind") == kind, limit) for kind, limit in limits.items()
    )
    return F.coalesce(*limit_cases, F.lit(DEFAULT_MAX_ATTEMPTS))


def is_usable() -> Column:
    return F.col("state") == "usable"


def is_accepted() -> Column:
    """Return whether a classified capture is usable and within the crawler's attempt limit."""
    return is_usable() & (F.col("attempt") <= max_attempts_for_kind())


def select_best_attempts(captures: DataFrame) -> DataFrame:
    """Select one capture per run, kind and requested URL: the first accepted one, or the latest if none is accepted.

    If none is accepted, ``outcome`` is ``exhausted`` when the attempt limit was reached and ``open`` otherwise.
    """
    accepted = F.col("accepted")
    capture_id = F.col("capture_id")
    request_keys = ["run_id", "kind", "url"]
    attempts = classify_captures(captures).select(
        *request_keys, capture_id, "attempt", "state", is_accepted().alias("accepted")
    )
    sort_order = [
        ~accepted,
        F.when(accepted, capture_id).otherwise(descending_key(capture_id)),
    ]
    best_attempts = first_per_key(
        attempts,
        request_keys,
        sort_order,
        last_attempt=F.max("attempt"),
        tries=F.count("*"),
    )
    outcome = (
        F.when(accepted, "usable")
        .when(F.col("last_attempt") >= max_attempts_for_kind(), "exhausted")
        .otherwise("open")
    )
    return best_attempts.select(
        *request_keys, capture_id, "attempt", "state", outcome.alias("outcome"), "tries"
    )
