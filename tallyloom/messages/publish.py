"""Publish files as opaque messages and verify their delivery."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import sha256
from tallyloom.messages.polls import OUTBOUND_TOPIC, records
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage_if_large
from tallyloom.sources.tables import write_table
from tallyloom.sources.topics import TopicSink

MAX_MESSAGE_BYTES = 1_000_000


def publish(
    files: DataFrame,
    sink: TopicSink,
    report_path: str,
    topic: str = OUTBOUND_TOPIC,
    max_bytes: int = MAX_MESSAGE_BYTES,
    publication_id: str | None = None,
) -> DataFrame:
    """Publish each file under a unique key and write a delivery report to ``report_path``.

    ``files`` is the payload table or a directory loaded with ``read_file_tree``.
    The report describes each message as read back from the sink. Its ``outcome`` is ``sent``; ``too_large``
    or ``unreadable`` for a skipped file; or ``unconfirmed`` if the message is missing from the sink. Each run
    generates new keys; pass the ``publication_id`` of an interrupted run to reuse that run's keys.
    """
    publication_id = publication_id or uuid4().hex
    key = _message_key(publication_id).cast("binary")
    messages = files.select(
        "file_path", key.alias("key"), F.col("file_bytes").alias("value")
    )
    sent_df = sink.send(
        messages.where(F.length("value") <= max_bytes), topic, publication_id
    )
    confirmed_df = sent_df.groupBy("key").agg(
        F.first(_payload_digest("value")).alias("stored")
    )
    joined_df = messages.select(
        "file_path", "key", _payload_digest("value").alias("own")
    ).join(confirmed_df, "key", "left")
    payload_size = F.col("own.value_bytes")
    outcome = (
        F.when(payload_size.isNull(), "unreadable")
        .when(payload_size > max_bytes, "too_large")
        .when(F.col("stored").isNull(), "unconfirmed")
        .otherwise("sent")
    )
    report_df = joined_df.withColumn("digest", F.coalesce("stored", "own")).select(
        "file_path",
        F.lit(topic).alias("topic"),
        F.when(payload_size <= max_bytes, F.col("key").cast("string")).alias("msg_key"),
        "digest.*",
        outcome.alias("outcome"),
    )
    return write_table(report_df, report_path)


def _message_key(publication_id: str) -> Column:
    """Derive a version 4 UUID from the publication ID and file path, so retried tasks produce the same key."""
    digest = sha256(F.concat(F.lit(f"{publication_id}/"), "file_path"))
    variant = F.translate(F.substring(digest, 64, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.concat(variant, digest),
        "(.)(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "$2-$3-4$4-$1$5-$6",
    )


def _payload_digest(payload_col: str) -> Column:
    return F.struct(
        F.length(payload_col).cast("long").alias("value_bytes"),
        sha256(payload_col).alias("value_sha256"),
    )


def check_delivery(
    files: DataFrame, polls: DataFrame, topic: str = OUTBOUND_TOPIC
) -> DataFrame:
    """Compare the number of files with the number of records in ``topic`` for each distinct payload.

    Message keys are random, so the join key is the SHA-256 of the content.
    """
    file_hashes = stage_if_large(
        files.select("file_path", sha256("file_bytes").alias("content"))
    )
    received_counts = (
        records(
            polls.where(F.col("topic") == topic),
            "received_at",
            sha256("msg_value").alias("content"),
        )
        .groupBy("content")
        .agg(
            F.count("*").alias("delivered"),
            F.min("received_at").alias("first_received"),
        )
    )
    expected_counts = file_hashes.groupBy("content").agg(F.count("*").alias("copies"))
    counts_by_hash = expected_counts.join(received_counts, "content", "left").fillna(
        {"delivered": 0}
    )
    delivered = F.col("delivered")
    outcome = (
        F.when(delivered == 0, "lost")
        .when(delivered < F.col("copies"), "short")
        .when(delivered == F.col("copies"), "complete")
        .otherwise("repeated")
    )
    return join_lookup(file_hashes, counts_by_hash, ["content"]).select(
        "file_path", "copies", "delivered", "first_received", outcome.alias("outcome")
    )


def reconcile_deliveries(
    files: DataFrame, polls: DataFrame, output_path: str, topic: str = OUTBOUND_TOPIC
) -> DataFrame:
    """Write ``check_delivery`` to ``<output_path>/check`` and its ``lost`` and ``short`` rows to ``<output_path>/resend``."""
    report_df = write_table(check_delivery(files, polls, topic), f"{output_path}/check")
    write_table(
        report_df.where(F.col("outcome").isin("lost", "short")), f"{output_path}/resend"
    )
    return report_df
