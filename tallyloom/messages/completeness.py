"""Completeness checks for topics: missing offsets and records that block a consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import is_invalid_utf8
from tallyloom.messages.polls import (
    PARTITION_KEYS,
    RECORD_KEYS,
    filter_valid_messages,
    route,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key, with_row_number

_OFFSET_BLOCK_BITS = 12


def find_offset_gaps(polls: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the offsets received from each topic partition.

    Offsets are grouped into blocks of 4,096, so only the boundaries of contiguous ranges are sorted across
    blocks. The end of one range and the start of the next bound a gap, unless they are adjacent.
    """
    offsets = F.col("offsets")
    block_id = F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    blocks = filter_valid_messages(polls, *RECORD_KEYS).groupBy(
        *PARTITION_KEYS, block_id
    )
    blocks = blocks.agg(F.sort_array(F.collect_set("msg_offset")).alias("offsets"))
    starts = F.filter(
        offsets, lambda offset, i: ~F.get(offsets, i - 1).eqNullSafe(offset - 1)
    )
    ends = F.filter(
        offsets, lambda offset, i: ~(F.get(offsets, i + 1) - 1).eqNullSafe(offset)
    )
    ranges = blocks.select(
        *PARTITION_KEYS, F.inline(F.arrays_zip(starts, ends)).alias("start", "end")
    )
    boundaries = with_row_number(ranges, PARTITION_KEYS, ["start"], "n").selectExpr(
        *PARTITION_KEYS, "stack(2, n, end, n - 1, start) AS (gap_no, edge)"
    )
    gap_bounds = boundaries.groupBy(*PARTITION_KEYS, "gap_no").agg(
        F.min("edge").alias("before"), F.max("edge").alias("after")
    )
    return gap_bounds.where("after - before > 1").selectExpr(
        *PARTITION_KEYS,
        "before + 1 AS gap_start",
        "after - 1 AS gap_end",
        "after - before - 1 AS missing"
    )


def find_blocking_records(polls: DataFrame) -> DataFrame:
    """Return each partition's first poll result that would block a strict consumer: invalid UTF-8 or a fatal error.

    Includes the offset that the consumer would have committed and the number of records waiting behind it.
    """
    reason = (
        F.when(is_invalid_utf8(F.col("msg_value")), "bad_value")
        .when(is_invalid_utf8(F.col("msg_key")), "bad_key")
        .when(route() == "fatal", "fatal_error")
    )
    blocking_df = polls.select(*RECORD_KEYS, "poll_id", reason.alias("reason")).dropna(
        subset=[*PARTITION_KEYS, "reason"]
    )
    first_blocking_df = first_per_key(
        blocking_df.distinct(), PARTITION_KEYS, ["poll_id"], blocking_rows=F.count("*")
    )
    blocking_poll_ids = first_blocking_df.select(
        *PARTITION_KEYS, F.col("poll_id").alias("stop")
    )
    poll_id = F.col("poll_id")
    offset = F.col("msg_offset")
    backlog_stats = (
        join_lookup(
            filter_valid_messages(polls, *RECORD_KEYS),
            blocking_poll_ids,
            PARTITION_KEYS,
            "inner",
        )
        .groupBy(*PARTITION_KEYS)
        .agg(
            (F.max(F.when(poll_id < F.col("stop"), offset)) + 1).alias(
                "committed_offset"
            ),
            F.count_distinct(F.when(poll_id > F.col("stop"), offset)).alias("waiting"),
        )
    )
    report = first_blocking_df.join(backlog_stats, PARTITION_KEYS, "left").fillna(
        {"waiting": 0}
    )
    return report.select(
        *PARTITION_KEYS,
        "poll_id",
        "msg_offset",
        "reason",
        "committed_offset",
        "waiting",
        "blocking_rows"
    )
