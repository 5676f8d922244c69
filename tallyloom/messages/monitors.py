"""Consumer monitoring: progress per partition and errors grouped into incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.functions.times import to_micros, period_number, utc_date
from tallyloom.messages.polls import (
    END_OF_PARTITION,
    PARTITION_KEYS,
    filter_valid_messages,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage
from tallyloom.sources.loads import LoadPartitionedTable

BURST_GAP = timedelta(seconds=600)

_INCIDENT_KEYS = ["topic", "error_name"]
_SLOT_KEYS = ["slot", *_INCIDENT_KEYS]
_EVENT_COLUMNS = [*_SLOT_KEYS, "msg_partition", "poll_id", "received_at"]


def progress(polls: DataFrame) -> DataFrame:
    """Return the valid message count and the offset to commit for each partition, ignoring error events."""
    return (
        filter_valid_messages(polls, *PARTITION_KEYS)
        .groupBy(*PARTITION_KEYS)
        .agg(
            F.count("*").alias("good_messages"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.max("received_at").alias("last_received"),
        )
    )


def sessionize_errors(slot_stats: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge errors aggregated in time slots of length ``gap`` into incidents, split by inactivity longer than ``gap``.

    The window processes one row per slot (at most 144 a day by default), regardless of event volume.
    """
    window = Window.partitionBy(*_INCIDENT_KEYS).orderBy("slot")
    idle_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(window)
    )
    sessionized_df = slot_stats.withColumn(
        "begins", idle_micros > to_micros(gap)
    ).withColumn("burst", F.count_if("begins").over(window))
    bursts = sessionized_df.groupBy(*_INCIDENT_KEYS, "burst").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("event_count").alias("event_count"),
    )
    return bursts.drop("burst")


class ErrorBurstTable:
    """Incident table that is up to date after each load, including arbitrarily late events.

    A session window would send all events of an outage to one task. Events are instead pre-aggregated into time
    slots too short to span two incidents, and each load recomputes only the affected slots.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = BURST_GAP):
        incident_key_ddl = "topic string, error_name string"
        stats_ddl = "first_at timestamp, last_at timestamp, event_count bigint"
        event_ddl = f"slot bigint, {incident_key_ddl}, msg_partition int, poll_id bigint, received_at timestamp"
        self._events = LoadPartitionedTable(
            spark, f"{path}/events", f"{event_ddl}, day string", by="day"
        )
        self._slots = LoadPartitionedTable(
            spark, f"{path}/slots", f"slot bigint, {incident_key_ddl}, {stats_ddl}"
        )
        self._gap = gap

    def load(self, polls: DataFrame, load_id: str) -> None:
        error_name = F.col("msg_error.name")
        errors = polls.where(
            F.col("msg_error").isNotNull() & ~error_name.eqNullSafe(END_OF_PARTITION)
        )
        errors = errors.withColumns(
            {"error_name": error_name, "slot": period_number("received_at", self._gap)}
        )
        day = (
            utc_date(F.timestamp_micros(F.col("slot") * to_micros(self._gap)))
            .cast("string")
            .alias("day")
        )
        errors = stage(errors.select(*_EVENT_COLUMNS, day))
        self._events.append(errors, load_id)
        affected_events = join_lookup(
            self._events.read(errors),
            errors.select("slot").distinct(),
            ["slot"],
            "left_semi",
        )
        time_bounds = F.min("received_at").alias("first_at"), F.max(
            "received_at"
        ).alias("last_at")
        self._slots.append(
            affected_events.distinct()
            .groupBy(*_SLOT_KEYS)
            .agg(*time_bounds, F.count("*").alias("event_count")),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the incidents. Slots only gain events, so a slot's widest time range and highest count are current."""
        time_bounds = F.min("first_at").alias("first_at"), F.max("last_at").alias(
            "last_at"
        )
        slot_stats = (
            self._slots.read()
            .groupBy(*_SLOT_KEYS)
            .agg(*time_bounds, F.max("event_count").alias("event_count"))
        )
        return sessionize_errors(slot_stats, self._gap)
