"""Crawl jobs that run on a folder of input tables. Any output is written to new folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.crawl import links, monitoring, navigation
from tallyloom.crawl.schedule import write_schedule
from tallyloom.crawl.triage import select_best_attempts, classify_captures
from tallyloom.functions.text import sha256
from tallyloom.plans.staging import new_output_path, stage
from tallyloom.sources.tables import validate_table_schemas, read_table
from tallyloom.streaming.replay import drain_to_table, stream_table


def page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the captures schema and return each page's URL, size in bytes and hash."""
    validate_table_schemas(spark, folder, "captures")
    return _read_captures(spark, folder).select(
        "capture_id",
        "run_id",
        "kind",
        F.coalesce("final_url", "url").alias("address"),
        F.octet_length("html").cast("long").alias("body_bytes"),
        sha256("html").alias("body_sha256"),
    )


def page_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each capture as usable or by its failure reason."""
    return classify_captures(_read_captures(spark, folder)).select(
        "capture_id", "run_id", "kind", "state"
    )


def page_best_attempt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best capture for each requested URL and whether its retries were exhausted."""
    return select_best_attempts(_read_captures(spark, folder))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build the link graph of all captured pages."""
    return links.build_link_graph(_read_captures(spark, folder))


def category_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find the link to each configured category on each run's start page."""
    start_pages = _read_captures(spark, folder).where(F.col("kind") == "start_a")
    return navigation.find_category_links(
        navigation.extract_crawled_pages(start_pages)
    ).drop("page_limit")


def pagination_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each crawl's list pages with their page numbers."""
    return navigation.follow_pagination(
        stage(navigation.extract_crawled_pages(_read_captures(spark, folder)))
    )


def crawl_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's pending URLs as a work list so that the run can resume."""
    frontier = links.write_frontier(
        _read_captures(spark, folder), new_output_path(spark, "work-lists")
    )
    return frontier.select("run_id", "url_key", "link_kind", "found_in", "tries")


def crawl_request_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Write each pending URL with its position in its site's queue, or with the reason it is skipped."""
    schedule = write_schedule(
        _read_captures(spark, folder), new_output_path(spark, "schedule")
    )
    return schedule.select(
        "run_id",
        "url_key",
        "site",
        "tries",
        "tries_left",
        "decision",
        "turn",
        "wait_seconds",
    )


def crawl_link_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from its run's start pages."""
    return links.compute_link_depths(_read_captures(spark, folder))


def page_redirect_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve redirected URLs to their current final targets."""
    return links.resolve_redirects(_read_captures(spark, folder))


def crawl_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each shop's daily peak request rate with the limit of 30 pages per minute."""
    return monitoring.compute_request_rates(_read_captures(spark, folder))


def crawl_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally count usable, retried and challenged responses per shop and 10-minute window from the stream."""
    return drain_to_table(
        stream_table(spark, folder, "captures"), monitoring.CrawlHealth, "crawl-health"
    )


def _read_captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "captures")
