"""Run the message jobs on a folder of tables. Streams process all available data and write to new output folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import sha256, to_hex
from tallyloom.messages import completeness, monitors, statistics
from tallyloom.messages.archive import (
    EnvelopeArchive,
    RawArchive,
    PollRouter,
    archive_messages,
)
from tallyloom.messages.payloads import write_payload_fields
from tallyloom.messages.polls import PARTITION_KEYS, RECORD_KEYS
from tallyloom.messages.publish import publish, reconcile_deliveries
from tallyloom.messages.replay import replay_archive
from tallyloom.messages.replies import TicketReplies
from tallyloom.messages.tables import CompactedRecords, HourlyTraffic, LatestValues
from tallyloom.plans.staging import new_output_path
from tallyloom.sources.tables import read_table, write_table
from tallyloom.sources.topics import ParquetTopicSink
from tallyloom.streaming.replay import (
    drain_to_table,
    drain_aggregation,
    split_into_loads,
    stream_in_batches,
    stream_table,
)
from tallyloom.streaming.runner import RunMode


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every payload file under a new key and return the delivery report."""
    sink = ParquetTopicSink(new_output_path(spark, "topic"))
    return publish(
        read_table(spark, folder, "payload_files"),
        sink,
        new_output_path(spark, "deliveries"),
    )


def message_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check payload files for lost or duplicate deliveries, and write a resend list alongside the result."""
    return reconcile_deliveries(
        read_table(spark, folder, "payload_files"),
        _read_polls(spark, folder),
        new_output_path(spark, "check"),
    )


def message_archive_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Archive one micro-batch, resume to completion, restart once more, and return the archive totals."""
    output_path = new_output_path(spark, "archive")
    checkpoint_path = new_output_path(spark, "archive-position")
    stream = stream_in_batches(spark, folder, "topic_messages", 2)
    for run_mode in (RunMode.ONE_BATCH, RunMode.DRAINED, RunMode.DRAINED):
        archive = archive_messages(stream, output_path, checkpoint_path, until=run_mode)
    return archive.totals()


def message_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw bytes of every key and value, and return each entry's length and hash."""
    archived_df = drain_to_table(
        _stream_polls(spark, folder), RawArchive, "raw-archive"
    )
    return archived_df.withColumns(
        {"byte_count": F.length("bytes").cast("long"), "sha256": sha256("bytes")}
    ).drop("bytes")


def message_error_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid messages, transient errors and dead letters to separate partitions, and return each row's route."""
    error_cols = [
        F.col("msg_error.code").alias("error_code"),
        F.col("msg_error.name").alias("error_name"),
    ]
    return drain_to_table(_stream_polls(spark, folder), PollRouter, "routes").select(
        "poll_id", *RECORD_KEYS, *error_cols, "route"
    )


def message_archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the poll results as JSON, rebuild the records, and report which ones round-trip losslessly."""
    archive = EnvelopeArchive(spark, new_output_path(spark, "envelopes"))
    archive.load(_read_polls(spark, folder), "all")
    return replay_archive(archive, new_output_path(spark, "replay"))


def message_archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries into a deduplicated record table in two loads."""
    table = CompactedRecords(spark, new_output_path(spark, "records"))
    for batch_df, load_id in split_into_loads(_read_polls(spark, folder), "poll_id", 2):
        table.load(batch_df, load_id)
    payload_cols = [
        to_hex("msg_key").alias("key_hex"),
        sha256("msg_value").alias("value_sha256"),
    ]
    return table.read().select(
        *RECORD_KEYS, "poll_id", "received_at", *payload_cols, "deliveries"
    )


def message_payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Write one row per element and attribute of the XML payloads, quarantining unparsable payloads."""
    return write_payload_fields(
        _read_polls(spark, folder), new_output_path(spark, "payload-fields")
    ).drop("reason", "msg_value")


def message_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest value for each key after applying the stream's upserts and deletes."""
    key_hex = to_hex("msg_key").alias("key_hex")
    value_hash = sha256("msg_value").alias("value_sha256")
    latest_df = drain_to_table(
        _stream_polls(spark, folder), LatestValues, "latest-values"
    )
    return latest_df.select(
        *PARTITION_KEYS, key_hex, "msg_offset", "msg_time", value_hash
    )


def message_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count records and bytes per topic and hour, excluding redeliveries."""
    return drain_to_table(_stream_polls(spark, folder), HourlyTraffic, "hourly-traffic")


def message_reply_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each published ticket to the replies received within an hour."""
    return drain_to_table(_stream_polls(spark, folder), TicketReplies, "ticket-replies")


def message_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the running count of valid messages and the offset to commit for each partition."""
    return drain_aggregation(
        monitors.progress(_stream_polls(spark, folder)), "progress"
    )


def message_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Group error events into incidents, so that one outage raises one alert."""
    return drain_to_table(
        _stream_polls(spark, folder), monitors.ErrorBurstTable, "error-bursts"
    )


def message_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges missing from each partition."""
    return completeness.find_offset_gaps(_read_polls(spark, folder))


def message_blocking_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first message in each partition that would block a strict consumer, with the size of its backlog."""
    return completeness.find_blocking_records(_read_polls(spark, folder))


def message_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct keys per topic, daily and overall, from persisted daily sketches."""
    sketches = write_table(
        statistics.build_daily_key_sketches(_read_polls(spark, folder)),
        new_output_path(spark, "key-sketches"),
    )
    return statistics.estimate_distinct_keys(sketches)


def message_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median and tail consumer lag per topic and day."""
    return statistics.compute_lag_quantiles(_read_polls(spark, folder))


def message_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heavy-hitter keys of each topic."""
    return statistics.find_heavy_keys(_read_polls(spark, folder))


def _read_polls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _stream_polls(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "topic_messages")
