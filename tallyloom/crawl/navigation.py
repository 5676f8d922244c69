"""Reconstruct a crawl's navigation from its category links and pagination.

The functions take captures extracted with their state and at least the ``NAVIGATION_LAYOUTS`` fields, so a job
that also needs the products parses each page only once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.crawl.extraction import extract
from tallyloom.crawl.links import LINK_FIELDS, classify_link
from tallyloom.crawl.selectors import Fields
from tallyloom.crawl.triage import LIST_KINDS, is_accepted
from tallyloom.functions.urls import resolve_url
from tallyloom.operators.paths import compute_walks
from tallyloom.operators.ranking import first_per_key
from tallyloom.plans.branches import run_concurrently
from tallyloom.plans.staging import stage

NAVIGATION_LAYOUTS = dict.fromkeys(("start_a", *LIST_KINDS), LINK_FIELDS)


def extract_crawled_pages(
    captures: DataFrame, layouts: Mapping[str, Fields] | None = None
) -> DataFrame:
    """Extract the navigation fields and any additional ``layouts`` from accepted pages in one pass.

    For list pages, only the first next-page link is kept.
    """
    layouts = layouts or {}
    merged_layouts = {
        kind: {**NAVIGATION_LAYOUTS.get(kind, {}), **layouts.get(kind, {})}
        for kind in {**NAVIGATION_LAYOUTS, **layouts}
    }
    passthrough_columns = (
        "run_id",
        "url",
        "attempt",
        "state",
        "is_start",
        "categories",
        "page_limit",
    )
    next_link = F.slice(
        F.filter("page.links", lambda link: classify_link(link) == "next"), 1, 1
    )
    links = F.when(F.col("kind") == "start_a", F.col("page.links")).otherwise(next_link)
    pages = extract(captures, merged_layouts, *passthrough_columns, only=is_accepted())
    return pages.withColumn("page", F.col("page").withField("links", links))


def find_category_links(pages: DataFrame) -> DataFrame:
    """For each of a run's configured categories, find the first start page link whose text contains its name."""
    start_pages = pages.where((F.col("kind") == "start_a") & is_accepted())
    start_pages = start_pages.select(
        "run_id", "capture_id", "address", "categories", "page_limit", "page.links"
    )
    run_categories = first_per_key(start_pages, ["run_id"], ["capture_id"])
    run_categories = run_categories.withColumn(
        "category", F.explode(F.array_distinct(F.array_compact("categories")))
    )
    contains_category = F.transform(
        "links.text", lambda text: text.contains(F.col("category"))
    )
    matches = run_categories.withColumn(
        "pos", F.nullif(F.array_position(contains_category, True), F.lit(0)).cast("int")
    )
    matches = matches.withColumn("href", F.element_at("links.href", F.col("pos")))
    return matches.select(
        "run_id",
        "category",
        "pos",
        "href",
        resolve_url(F.col("address"), F.col("href")).alias("dst"),
        "page_limit",
    )


def follow_pagination(pages: DataFrame) -> DataFrame:
    """Follow next-page links from each category link or configured start URL, and number the list pages.

    Traversal stops at a missing page, a cycle or the page limit.
    ``pages`` is read several times, so it should be staged.
    """
    list_pages, seeds = run_concurrently(
        pages.sparkSession,
        lambda: stage(_get_list_pages(pages)),
        lambda: stage(_get_seed_urls(pages)),
    )
    walks = compute_walks(
        list_pages.dropna(subset=["next_url"])
        .select("run_id", "url", "next_url")
        .toDF("graph", "src", "dst"),
        seeds.toDF("graph", "seed", "limit"),
    )
    visited_pages = walks.toDF("run_id", "seed", "url", "hops").join(
        list_pages, ["run_id", "url"]
    )
    return visited_pages.select(
        "run_id", "seed", (F.col("hops") + 1).alias("page_no"), "url", "capture_id"
    )


def _get_list_pages(pages: DataFrame) -> DataFrame:
    """Return the first accepted capture per run and list page URL, with the ``next_url`` it links to."""
    list_pages = pages.where(
        F.col("kind").isin(*LIST_KINDS) & is_accepted()
    ).withColumn("href", F.get("page.links.href", 0))
    list_pages = list_pages.select(
        "run_id",
        "url",
        "capture_id",
        resolve_url(F.col("address"), F.col("href")).alias("next_url"),
    )
    return first_per_key(list_pages, ["run_id", "url"], ["capture_id"])


def _get_seed_urls(pages: DataFrame) -> DataFrame:
    """Return the pagination seed URLs. A category link inherits its start page's limit, even if it is also a start URL."""
    category_seeds = find_category_links(pages).select(
        "run_id", F.col("dst").alias("seed"), "page_limit"
    )
    configured_seeds = pages.where(
        (F.col("kind") == "list_b") & F.col("is_start")
    ).select("run_id", "url", F.lit(None))
    return (
        category_seeds.union(configured_seeds)
        .groupBy("run_id", "seed")
        .agg(F.max("page_limit").alias("page_limit"))
    )
