"""Match published tickets to their replies by message key."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import to_micros
from tallyloom.messages.polls import (
    INBOUND_TOPIC,
    OUTBOUND_TOPIC,
    RECORD_KEYS,
    deduplicate_deliveries,
    message_time,
    records,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_running_sums
from tallyloom.plans.staging import stage, stage_if_large
from tallyloom.sources.loads import LoadPartitionedTable, corrections, get_active_rows

REPLY_WINDOW = timedelta(hours=1)

_POSITION_COLUMNS = ["msg_partition", "msg_offset"]


def match_replies(
    tickets: DataFrame, replies: DataFrame, reply_window: timedelta = REPLY_WINDOW
) -> DataFrame:
    """Return each ticket's reply count and first reply time, matching on ``msg_key`` within ``reply_window``.

    Avoids joining tickets directly to replies, which would be quadratic for a hot key. Each ticket becomes a
    window-start and a window-end event on its key's timeline, and the running reply count is read at both.
    """
    start_event, reply_event, end_event = 0, 1, 2
    event_type = F.col("mark")
    ticket_events = tickets.select(
        "msg_key",
        "time",
        *_POSITION_COLUMNS,
        F.explode(F.lit([start_event, end_event])).alias("mark"),
    )
    timeline = ticket_events.union(
        replies.dropna(subset=["msg_key"]).select(
            "msg_key", "time", *_POSITION_COLUMNS, F.lit(reply_event)
        )
    )
    event_micros = F.unix_micros("time") + F.when(
        event_type == end_event, to_micros(reply_window)
    ).otherwise(0)
    timeline = with_running_sums(
        timeline,
        ["msg_key"],
        [event_micros, event_type, *_POSITION_COLUMNS],
        {"seen": (event_type == reply_event).cast("long")},
    )
    timeline = stage_if_large(timeline)
    ticket_windows = (
        timeline.where(event_type != reply_event)
        .groupBy(*_POSITION_COLUMNS, "msg_key", F.col("time").alias("sent_at"))
        .agg(
            (F.max("seen") - F.min("seen")).alias("reply_count"),
            (F.min("seen") + 1).alias("reply_no"),
        )
    )
    numbered_replies = timeline.where(event_type == reply_event).select(
        "msg_key", F.col("seen").alias("reply_no"), "time"
    )
    first_reply_at = F.when(F.col("reply_count") > 0, F.col("time")).alias(
        "first_reply_at"
    )
    matched = join_lookup(
        stage_if_large(ticket_windows), numbered_replies, ["msg_key", "reply_no"]
    )
    return matched.select(*_POSITION_COLUMNS, "sent_at", "reply_count", first_reply_at)


class TicketReplies:
    """Incrementally maintains ``match_replies`` over a stream. Each load recomputes only the affected keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ticket_topic: str = OUTBOUND_TOPIC,
        reply_topic: str = INBOUND_TOPIC,
        reply_window: timedelta = REPLY_WINDOW,
    ):
        seen_schema = "topic string, msg_partition int, msg_offset bigint, poll_id bigint, msg_key binary, time timestamp"
        matches_schema = """msg_partition int, msg_offset bigint, sent_at timestamp, reply_count bigint,
            first_reply_at timestamp, change bigint"""
        self._seen = LoadPartitionedTable(spark, f"{path}/seen", seen_schema)
        self._matches = LoadPartitionedTable(spark, f"{path}/tickets", matches_schema)
        self._ticket_topic = ticket_topic
        self._reply_topic = reply_topic
        self._within = reply_window

    def load(self, polls: DataFrame, load_id: str) -> None:
        topic, history = F.col("topic"), self._seen.read()
        relevant_polls = polls.where(topic.isin(self._ticket_topic, self._reply_topic))
        incoming = stage(
            records(relevant_polls, "msg_key", message_time().alias("time"))
        )
        # A late-arriving first delivery may have a different key from the one it replaces, so both keys are affected.
        versions = stage_if_large(
            incoming.unionByName(history.join(incoming, RECORD_KEYS, "left_semi"))
        )
        affected_keys = versions.select("msg_key").distinct()
        affected_history = history.join(
            join_lookup(history, affected_keys, ["msg_key"], "left_semi").select(
                *RECORD_KEYS
            ),
            RECORD_KEYS,
            "left_semi",
        )
        # Skip records whose first delivery has an unaffected key, because that key's other records were not read.
        current_records = stage_if_large(
            deduplicate_deliveries(versions.unionByName(affected_history))
        )
        current_records = stage(
            join_lookup(
                current_records,
                affected_keys,
                ["msg_key"],
                "left_semi",
                nulls_match=True,
            )
        )
        tickets = current_records.where(topic == self._ticket_topic)
        replies = current_records.where(topic == self._reply_topic)
        previous_matches = get_active_rows(
            self._matches.read().join(tickets, _POSITION_COLUMNS, "left_semi")
        )
        self._matches.append(
            corrections(
                previous_matches, match_replies(tickets, replies, self._within)
            ),
            load_id,
        )
        self._seen.append(incoming, load_id)

    def read(self) -> DataFrame:
        return get_active_rows(self._matches.read())
