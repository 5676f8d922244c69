"""Request rate and response health metrics per shop."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.crawl.triage import is_usable, classify_captures
from tallyloom.functions.times import to_micros, utc_date
from tallyloom.sources.loads import LoadPartitionedTable

MAX_PAGES_PER_MINUTE = 30

_HEALTH_COUNT_COLUMNS = ["capture_count", "retries", "usable", "challenges"]


def compute_request_rates(
    captures: DataFrame,
    limit: int = MAX_PAGES_PER_MINUTE,
    span: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Compute, per shop and day, the peak capture count in a sliding ``span`` and the number of captures over ``limit``.

    Time is bucketed into periods of length ``span``. A capture's trailing window covers the start of its own
    period and the end of the previous one. Each timestamp is therefore emitted into two periods, and no window
    partition holds more than one period of one shop.
    """
    span_micros = to_micros(span)
    timestamps = captures.select("shop", F.unix_micros("captured_at").alias("at"))
    events = timestamps.selectExpr(
        "shop",
        f"stack(2, at, 1, 0, at + {span_micros}, 0, 1) AS (at, arriving, expiring)",
    )
    deltas = events.groupBy("shop", "at").agg(
        F.sum("arriving").alias("arriving"), F.sum("expiring").alias("expiring")
    )
    period_window = Window.partitionBy("shop", "period")
    load = F.sum("expiring").over(period_window) + F.sum(
        F.col("arriving") - F.col("expiring")
    ).over(period_window.orderBy("at"))
    loads = deltas.withColumn(
        "period", F.col("at") - F.pmod("at", F.lit(span_micros))
    ).withColumn("load", load)
    by_shop_day = loads.where(F.col("arriving") > 0).groupBy(
        "shop", utc_date(F.timestamp_micros("at")).alias("capture_date")
    )
    return by_shop_day.agg(
        F.sum("arriving").alias("capture_count"),
        F.max("load").alias("peak_load"),
        F.sum(F.when(F.col("load") > limit, F.col("arriving")).otherwise(0)).alias(
            "over_limit"
        ),
    )


def count_responses(captures: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Count total, retried, usable and challenged responses per shop and tumbling window."""
    return (
        classify_captures(captures)
        .groupBy("shop", F.window("captured_at", window)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("capture_count"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.count_if(is_usable()).alias("usable"),
            F.count_if(F.col("state") == "challenge").alias("challenges"),
        )
    )


class CrawlHealth:
    """Incrementally maintain ``count_responses`` over a stream, along with the share of usable responses.

    Each load appends its own partial counts, so late data is always counted and no streaming state accumulates.
    """

    def __init__(self, spark: SparkSession, path: str, window: str = "10 minutes"):
        counts_ddl = ", ".join(f"{name} bigint" for name in _HEALTH_COUNT_COLUMNS)
        self._counts = LoadPartitionedTable(
            spark, path, f"shop string, window_start timestamp, {counts_ddl}"
        )
        self._window = window

    def load(self, captures: DataFrame, load_id: str) -> None:
        self._counts.append(count_responses(captures, self._window), load_id)

    def read(self) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS)
        window_totals = (
            self._counts.read().groupBy("shop", "window_start").agg(*sum_exprs)
        )
        return window_totals.withColumn(
            "usable_share", F.col("usable") / F.col("capture_count")
        )
