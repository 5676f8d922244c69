"""Schedule the requests needed to complete all open crawls, with per-site rate limiting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.crawl.links import build_frontier
from tallyloom.crawl.monitoring import MAX_PAGES_PER_MINUTE
from tallyloom.crawl.triage import max_attempts_for_kind
from tallyloom.functions.urls import extract_authority
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage
from tallyloom.sources.tables import write_table

DELAY_SECONDS = 60 // MAX_PAGES_PER_MINUTE


def schedule_requests(
    captures: DataFrame,
    delay_seconds: int = DELAY_SECONDS,
    max_attempts: Mapping[str, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split the crawl frontier of all runs into scheduled requests and skipped URLs.

    Both results include the shop's ``site``, ``tries_left`` and the ``decision``. ``max_attempts`` optionally sets the
    attempt limit per page kind. Links are untrusted input, so invalid URLs (``bad_address``) and off-site URLs
    (``foreign_host``) are skipped, as are those with no attempts left (``spent``). The rest form one queue per site
    across all runs, ordered by fewest tries, with a 1-based position (``turn``) and an offset from the start of
    the queue (``wait_seconds``).
    """
    host = _extract_host(extract_authority("url_key"))
    decision = (
        F.when(~F.col("url_key").rlike(r"\A(?i:https?):") | (host == ""), "bad_address")
        .when(_strip_www(host) != F.col("site"), "foreign_host")
        .when(F.col("tries_left") == 0, "spent")
        .otherwise("scheduled")
    )
    tries_left = F.greatest(
        max_attempts_for_kind(max_attempts) - F.col("tries"), F.lit(0)
    )
    frontier = build_frontier(captures).withColumns(
        {"site": _strip_www(_extract_host(F.col("shop"))), "tries_left": tries_left}
    )
    classified = stage(frontier.withColumn("decision", decision))
    is_scheduled = F.col("decision") == "scheduled"
    queued = with_row_number(
        classified.where(is_scheduled),
        ["site"],
        ["tries", "found_in", "url_key"],
        "turn",
    )
    return queued.withColumn(
        "wait_seconds", (F.col("turn") - 1) * delay_seconds
    ), classified.where(~is_scheduled)


def write_schedule(
    captures: DataFrame,
    output: str,
    delay_seconds: int = DELAY_SECONDS,
    max_attempts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Write the schedule and return the union of scheduled requests and skipped URLs.

    Requests go to ``<output>/requests/site=<site>`` in queue order, and skipped URLs to ``<output>/skipped``.
    """
    requests, skipped = schedule_requests(captures, delay_seconds, max_attempts)
    repartitioned = requests.repartitionByRange(
        num_shuffle_partitions(captures.sparkSession), "site", "turn"
    )
    repartitioned.sortWithinPartitions("site", "turn").write.parquet(
        f"{output}/requests", partitionBy="site"
    )
    return requests.unionByName(
        write_table(skipped, f"{output}/skipped"), allowMissingColumns=True
    )


def _extract_host(authority: Column) -> Column:
    return F.lower(
        F.regexp_replace(F.substring_index(authority, "@", -1), r":[0-9]*+\z", "")
    )


def _strip_www(host: Column) -> Column:
    return F.regexp_replace(host, r"\Awww\.", "")
