"""Tables maintained incrementally from poll results.

Late rows must never be dropped, so there is no watermark. Per-record and per-key state is therefore kept
in stored tables rather than in streaming state, which would grow without bound. Each load appends its delta
and reads aggregate across loads, so load order does not matter.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.times import to_micros, period_start
from tallyloom.messages.polls import (
    PARTITION_KEYS,
    RECORD_KEYS,
    deduplicate_deliveries,
    message_time,
    filter_valid_messages,
    records,
)
from tallyloom.operators.ranking import first_per_key, descending_key
from tallyloom.plans.staging import stage
from tallyloom.sources.loads import LoadPartitionedTable

_KEY_COLUMNS = [*PARTITION_KEYS, "msg_key"]
_DELIVERY_KEY = [*RECORD_KEYS, "poll_id"]
_DELIVERY_SCHEMA = "topic string, msg_partition int, msg_offset bigint, poll_id bigint"
_CONTENT_COLUMNS = ["received_at", "msg_time", "msg_key", "msg_value", "headers"]
_HOURLY_KEY = ["topic", "hour_start"]
_TRAFFIC_METRICS = ["record_count", "value_bytes", "late_records"]


class CompactedRecords:
    """Deduplicated records, keeping the first delivery of each and a count of its ``deliveries``.

    Loads may overlap and arrive in any order: a receipts table tracks which deliveries are already loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"""{_DELIVERY_SCHEMA}, received_at timestamp, msg_time timestamp, msg_key binary, msg_value binary,
            headers array<struct<hdr_key: string, hdr_value: binary>>, deliveries bigint"""
        self._records = LoadPartitionedTable(
            spark, f"{path}/records", schema, by="topic"
        )
        self._receipts = LoadPartitionedTable(
            spark, f"{path}/receipts", _DELIVERY_SCHEMA, by="topic"
        )

    def load(self, polls: DataFrame, load_id: str) -> None:
        deliveries = filter_valid_messages(polls, *RECORD_KEYS).select(
            *_DELIVERY_KEY, *_CONTENT_COLUMNS, F.lit(1).alias("deliveries")
        )
        new_deliveries = deliveries.dropDuplicates(_DELIVERY_KEY).join(
            self._receipts.read(deliveries), _DELIVERY_KEY, "left_anti"
        )
        # Write receipts last, so that a load that fails between the two writes is completed on replay.
        self._records.append(self._once_each(new_deliveries), load_id)
        self._receipts.append(new_deliveries, load_id)

    def read(self) -> DataFrame:
        return self._once_each(self._records.read())

    @staticmethod
    def _once_each(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, RECORD_KEYS, ["poll_id"], deliveries=F.sum("deliveries")
        )


class LatestValues:
    """The latest value for each key in each partition.

    Deletes are stored as tombstones (null values), so an older, late-arriving update cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{_DELIVERY_SCHEMA}, msg_key binary, msg_time timestamp, msg_value binary"
        )
        self._updates = LoadPartitionedTable(spark, path, schema, by="topic")

    def load(self, polls: DataFrame, load_id: str) -> None:
        updates = filter_valid_messages(polls, *RECORD_KEYS, "msg_key").select(
            *_DELIVERY_KEY, "msg_key", "msg_time", "msg_value"
        )
        self._updates.append(self._latest(updates), load_id)

    def read(self) -> DataFrame:
        return self._latest(self._updates.read()).where(F.col("msg_value").isNotNull())

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return first_per_key(
            df, _KEY_COLUMNS, [descending_key("msg_offset"), "poll_id"]
        )


class HourlyTraffic:
    """Record, byte and late-record counts per topic and hour of message time, excluding redeliveries.

    Each load appends a delta that counts its new records. If a record's first delivery arrives late,
    the delta retracts the previously counted delivery and counts the first one instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after: timedelta = timedelta(seconds=600),
    ):
        metrics_schema = "hour_start timestamp, record_count bigint, value_bytes bigint, late_records bigint"
        self._counted = LoadPartitionedTable(
            spark,
            f"{path}/counted",
            f"{_DELIVERY_SCHEMA}, {metrics_schema}",
            by="topic",
        )
        self._hours = LoadPartitionedTable(
            spark, f"{path}/hours", f"topic string, {metrics_schema}"
        )
        self._late_after = late_after

    def load(self, polls: DataFrame, load_id: str) -> None:
        delay = F.unix_micros("received_at") - F.unix_micros(message_time())
        incoming = stage(
            records(
                polls,
                period_start(message_time(), timedelta(hours=1)).alias("hour_start"),
                F.lit(1).cast("long").alias("record_count"),
                F.coalesce(F.length("msg_value"), F.lit(0))
                .cast("long")
                .alias("value_bytes"),
                (delay > to_micros(self._late_after))
                .cast("long")
                .alias("late_records"),
            )
        )
        previous_records = deduplicate_deliveries(
            self._counted.read(incoming).join(incoming, RECORD_KEYS, "left_semi")
        )
        current_records = deduplicate_deliveries(incoming.unionByName(previous_records))
        retractions = previous_records.withColumns(
            {metric: -F.col(metric) for metric in _TRAFFIC_METRICS}
        )
        # Write the hourly deltas first, because they depend on the state of ``_counted`` before this load.
        self._hours.append(
            self._add_up(current_records.unionByName(retractions)), load_id
        )
        self._counted.append(incoming, load_id)

    def read(self) -> DataFrame:
        return self._add_up(self._hours.read()).where(F.col("record_count") > 0)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*_HOURLY_KEY).agg(
            *(F.sum(metric).alias(metric) for metric in _TRAFFIC_METRICS)
        )
