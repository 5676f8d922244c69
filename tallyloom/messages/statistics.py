"""Approximate traffic statistics, computed in one pass with sketches so that only fixed-size summaries are shuffled."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import to_hex
from tallyloom.functions.times import utc_date
from tallyloom.messages.polls import filter_valid_messages, records
from tallyloom.operators.quantiles import approx_percentiles

# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def build_daily_key_sketches(polls: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the keys per topic and day. Stored sketches can be merged over any date range."""
    # The sketch ignores empty values, so hash the keys first to make sure an empty key is counted.
    sketch = F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_PRECISION)
    daily_groups = filter_valid_messages(polls, "topic", "msg_key").groupBy(
        "topic", utc_date("received_at").alias("receive_date")
    )
    return daily_groups.agg(F.count("*").alias("row_count"), sketch.alias("sketch"))


def estimate_distinct_keys(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate distinct keys per topic for each day in a range, plus a rollup of the whole range with a null date."""
    receive_date = F.col("receive_date")
    return (
        sketches.where(
            receive_date.between(first_day or receive_date, last_day or receive_date)
        )
        .groupingSets([["topic", "receive_date"], ["topic"]], "topic", "receive_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def compute_lag_quantiles(polls: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum lag from message time to receipt, in microseconds, per topic and day."""
    lag = (F.unix_micros("received_at") - F.unix_micros("msg_time")).alias("lag")
    record_lags = records(
        polls, utc_date("received_at").alias("receive_date"), lag
    ).dropna(subset=["lag"])
    return record_lags.groupBy("topic", "receive_date").agg(
        F.count("*").alias("record_count"),
        F.max("lag").alias("max_lag"),
        *approx_percentiles("lag", [50, 95, 99])
    )


def find_heavy_keys(polls: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every key with at least ``min_share`` of its topic's rows, and no key with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. The sketch is sized for
    an error of ``min_share / 8``, and the threshold is set halfway between the two bounds.
    """
    threshold = 0.75 * min_share
    top_keys = F.call_function(
        "approx_top_k",
        to_hex("msg_key"),
        F.lit(int(2 / min_share)),
        F.lit(int(28 / min_share)),
    )
    per_topic = filter_valid_messages(polls, "topic", "msg_key").groupBy("topic")
    per_topic = per_topic.agg(top_keys.alias("top"), F.count("*").alias("topic_rows"))
    key_counts = per_topic.select(
        "topic", F.inline("top").alias("key_hex", "estimated_rows"), "topic_rows"
    )
    return key_counts.where(F.col("estimated_rows") >= threshold * F.col("topic_rows"))
