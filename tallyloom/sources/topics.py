"""Topic sources and sinks, backed by Kafka or by a Parquet folder when no broker is available.

The broker classes require the ``spark-sql-kafka-0-10`` package on Spark's classpath.
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import ERROR_TYPE

_CLOCK_SKEW_SECONDS = 600
_OFFSETS_PER_CORE_AND_BATCH = 250_000


class TopicSink(Protocol):
    def send(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        """Publish binary ``key, value`` rows and return the ``topic, key, value`` rows read back from the sink."""


@dataclass(frozen=True)
class ParquetTopicSink:
    """A Parquet table of ``topic, key, value`` with one subfolder per publication."""

    path: str

    def send(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        spark = messages.sparkSession
        records = messages.select(F.lit(topic).alias("topic"), "key", "value")
        published_folder = Folder(spark, self.path).publish(
            f"publication={publication_id}", records.write.parquet
        )
        return spark.read.schema(records.schema).parquet(published_folder.path)


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``options`` are passed to Spark's Kafka connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream the given topics (all by default) as poll results. A new checkpoint starts at the earliest offset.

        Unless the options set ``maxOffsetsPerTrigger``, the micro-batch size scales with the number of cores.
        """
        max_offsets = str(
            spark.sparkContext.defaultParallelism * _OFFSETS_PER_CORE_AND_BATCH
        )
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "(?!__).*"}
        )
        read_options = self._settings(
            startingOffsets="earliest",
            includeHeaders="true",
            maxOffsetsPerTrigger=max_offsets,
            **subscription,
        )
        return as_poll_results(spark.readStream.load(format="kafka", **read_options))

    def send(self, messages: DataFrame, topic: str, publication_id: str) -> DataFrame:
        """Publish with at-least-once delivery: a retried task resends its messages with the same keys."""
        start_timestamp_ms = int(time.time() - _CLOCK_SKEW_SECONDS) * 1000
        messages.select("key", "value").write.save(
            format="kafka", mode="append", **self._settings(topic=topic)
        )
        read_options = self._settings(
            subscribe=topic,
            startingTimestamp=str(start_timestamp_ms),
            startingOffsetsByTimestampStrategy="latest",
        )
        return messages.sparkSession.read.load(format="kafka", **read_options).select(
            "topic", "key", "value"
        )

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def as_poll_results(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``topic_messages`` schema.

    The source emits each offset once and raises errors instead of returning them, so the offset
    serves as ``poll_id`` within its partition, and error and latency are null.
    """
    headers = F.transform(
        "headers",
        lambda header: F.struct(
            header["key"].alias("hdr_key"), header["value"].alias("hdr_value")
        ),
    )
    return records.select(
        F.col("offset").alias("poll_id"),
        F.current_timestamp().alias("received_at"),
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        headers.alias("headers"),
        F.when(F.col("timestampType") >= 0, F.col("timestamp")).alias("msg_time"),
        # Timestamp type codes start at -1 (no timestamp) in Spark and at 0 in the table.
        (F.col("timestampType") + 1).alias("time_type"),
        F.lit(None).cast("double").alias("latency"),
        F.lit(None).cast(ERROR_TYPE).alias("msg_error"),
    )
