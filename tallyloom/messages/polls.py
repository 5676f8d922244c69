"""Shared constants and helpers for the message jobs.

A *poll result* is a row of ``topic_messages``: a message or an error event. A *record* is one offset of
a topic partition, regardless of how many times it was delivered.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import first_per_key

OUTBOUND_TOPIC = "desk.ticket.outbound"
INBOUND_TOPIC = "desk.ticket.inbound"

PARTITION_KEYS = ["topic", "msg_partition"]
RECORD_KEYS = [*PARTITION_KEYS, "msg_offset"]

# Transient broker events, which resolve without any action from the consumer.
END_OF_PARTITION = "_PARTITION_EOF"
TRANSIENT_ERRORS = (END_OF_PARTITION, "UNKNOWN_TOPIC_OR_PART")


def route() -> Column:
    """Classify a poll result as ``ok``, ``transient`` or ``fatal`` by its error name, ignoring the error's flags."""
    is_transient = F.col("msg_error.name").isin(*TRANSIENT_ERRORS)
    return (
        F.when(F.col("msg_error").isNull(), "ok")
        .when(is_transient, "transient")
        .otherwise("fatal")
    )


def message_time() -> Column:
    return F.coalesce("msg_time", "received_at")


def filter_by_topics(polls: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter poll results to ``topics``, if any. Error events with no topic affect every subscriber and are kept."""
    return (
        polls.where(F.col("topic").isin(*topics) | F.col("topic").isNull())
        if topics
        else polls
    )


def filter_valid_messages(polls: DataFrame, *required_columns: str) -> DataFrame:
    """Drop error events and rows with a null in any of ``required_columns``."""
    valid_df = polls.where(F.col("msg_error").isNull())
    for column in required_columns:
        valid_df = valid_df.where(F.col(column).isNotNull())
    return valid_df


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the delivery with the smallest ``poll_id`` for each record."""
    return first_per_key(deliveries, RECORD_KEYS, ["poll_id"])


def records(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each record with ``columns`` from its first delivery. Other columns, such as the payload, are not shuffled."""
    return deduplicate_deliveries(
        filter_valid_messages(polls, *RECORD_KEYS).select(
            *RECORD_KEYS, "poll_id", *columns
        )
    )
