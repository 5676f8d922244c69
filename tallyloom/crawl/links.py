"""Build the link graph of captured pages and derive the crawl frontier, link depths and redirect targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.crawl.extraction import ANY_KIND, extract, extract_usable_hrefs
from tallyloom.crawl.selectors import all_text, attribute, descendant, each
from tallyloom.crawl.triage import LIST_KINDS, is_usable, classify_captures
from tallyloom.functions.urls import resolve_url, url_key, strip_fragment
from tallyloom.operators.paths import resolve_chain_ends, compute_shortest_distances
from tallyloom.operators.ranking import first_per_key
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage

# Attribute values that identify next-page links and product links in the two layouts.
NEXT_LINK_MARKERS = {
    "data-qa-pagination-item": "right",
    "id": "navigation_3_next_page test",
}
PRODUCT_LINK_MARKERS = {"data-qa": "product-name", "itemprop": "name"}

LINK_FIELDS = {
    "links": each(
        descendant("a", "href"),
        href=attribute("href"),
        text=all_text(),
        **{name: attribute(name) for name in NEXT_LINK_MARKERS | PRODUCT_LINK_MARKERS},
    )
}


def classify_link(link: Column) -> Column:
    """Classify a link as ``next``, ``product`` or ``other``."""

    def matches_any(markers: dict[str, str]) -> Column:
        return F.greatest(
            *(link[name].eqNullSafe(value) for name, value in markers.items())
        )

    return (
        F.when(matches_any(NEXT_LINK_MARKERS), "next")
        .when(matches_any(PRODUCT_LINK_MARKERS), "product")
        .otherwise("other")
    )


def explode_links(pages: DataFrame) -> DataFrame:
    """Explode pages extracted with ``LINK_FIELDS`` into one row per link, keeping the capture columns."""
    link = F.col("link")
    links = pages.select("*", F.posexplode("page.links").alias("index", "link")).drop(
        "page"
    )
    columns = {
        "pos": F.col("index") + 1,
        "href": link["href"],
        "dst": resolve_url(F.col("address"), link["href"]),
        "link_text": link["text"],
        "link_kind": classify_link(link),
    }
    return links.withColumns(columns).drop("index", "link")


def build_link_graph(captures: DataFrame) -> DataFrame:
    """Return every link in every capture, both as a raw href and resolved against the page URL."""
    links = explode_links(extract(captures, {ANY_KIND: LINK_FIELDS}))
    return links.select(
        "capture_id",
        "pos",
        F.col("address").alias("src"),
        "href",
        "dst",
        "link_text",
        "link_kind",
    )


def build_frontier(captures: DataFrame) -> DataFrame:
    """Return each run's next-page and product links that have no usable capture in that run yet.

    Links are deduplicated by run and ``url_key``, keeping the first occurrence. Each row has the ``shop``,
    ``kind`` and ``url`` to request, and the number of ``tries`` so far.
    """
    key_columns = ["run_id", "url_key"]
    list_pages = extract(
        captures,
        dict.fromkeys(LIST_KINDS, LINK_FIELDS),
        "run_id",
        "shop",
        "state",
        only=is_usable(),
    )
    product_kind = F.replace("kind", F.lit("list"), F.lit("product"))
    candidates = (
        explode_links(list_pages)
        .where(F.col("link_kind") != "other")
        .select(
            "run_id",
            url_key("dst").alias("url_key"),
            "link_kind",
            F.col("capture_id").alias("found_in"),
            "pos",
            "shop",
            F.when(F.col("link_kind") == "next", F.col("kind"))
            .otherwise(product_kind)
            .alias("kind"),
            F.col("dst").alias("url"),
        )
    )
    requested = classify_captures(captures).groupBy(
        "run_id", url_key("url").alias("url_key")
    )
    requested = requested.agg(
        F.count("*").alias("tries"), F.bool_or(is_usable()).alias("done")
    )
    joined = first_per_key(candidates, key_columns, ["found_in", "pos"]).join(
        requested, key_columns, "left"
    )
    return (
        joined.where(~F.col("done").eqNullSafe(True))
        .fillna({"tries": 0})
        .drop("pos", "done")
    )


def write_frontier(captures: DataFrame, path: str) -> DataFrame:
    """Write the crawl frontier partitioned by ``run_id``, and return it."""
    frontier = stage(build_frontier(captures))
    repartitioned = frontier.repartitionByRange(
        num_shuffle_partitions(captures.sparkSession), "run_id", "url_key"
    )
    repartitioned.write.parquet(path, partitionBy="run_id")
    return frontier


def compute_link_depths(captures: DataFrame) -> DataFrame:
    """Compute each URL's click depth from its run's start pages, or null if it is unreachable."""
    pages = extract_usable_hrefs(captures, "run_id", "url", "is_start")
    targets = F.transform(
        "hrefs", lambda href: strip_fragment(resolve_url(F.col("address"), href))
    )
    pages = stage(
        pages.select(
            F.col("run_id").alias("graph"),
            strip_fragment("url").alias("node"),
            "is_start",
            F.array_distinct(targets).alias("targets"),
        )
    )
    # Duplicate edges across versions of a page are harmless, so only deduplicating whole lists is worth a shuffle.
    adjacency_lists = pages.select(
        "graph", F.col("node").alias("src"), "targets"
    ).distinct()
    edges = adjacency_lists.select("graph", "src", F.explode("targets").alias("dst"))
    start_nodes = pages.where("is_start").select("graph", "node").distinct()
    depths = (
        pages.select("graph", "node")
        .distinct()
        .join(compute_shortest_distances(edges, start_nodes), ["graph", "node"], "left")
    )
    return depths.select("graph", "node", "hops").toDF("run_id", "address", "depth")


def resolve_redirects(captures: DataFrame) -> DataFrame:
    """Resolve redirect chains to their final targets, using each URL's latest known redirect across all runs."""
    latest_url = F.max_by("final_url", F.struct("captured_at", "capture_id"))
    redirects = (
        captures.dropna(subset=["final_url"])
        .groupBy(F.col("url").alias("src"))
        .agg(latest_url.alias("dst"))
    )
    return resolve_chain_ends(redirects.where(F.col("src") != F.col("dst"))).select(
        F.col("src").alias("url"),
        F.col("dst").alias("target"),
        F.col("hops").cast("int"),
        F.col("dst").isNull().alias("looped"),
    )
