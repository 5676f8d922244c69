"""Rebuild records from the JSON archive so that they can be republished."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import sha256, to_hex
from tallyloom.messages.archive import EnvelopeArchive
from tallyloom.messages.envelopes import payload_hash
from tallyloom.messages.polls import PARTITION_KEYS, RECORD_KEYS, records
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import stage
from tallyloom.sources.tables import write_table


def replay_archive(archive: EnvelopeArchive, output_path: str) -> DataFrame:
    """Rebuild each record from its envelope and report whether it matches the original bytes.

    Lossless records are written to ``<output_path>/records``, partitioned by topic partition, with files and
    rows in offset order. The rest must be recovered from the raw archive. Corrupt lines are written to
    ``<output_path>/quarantine``.
    """
    lines = stage(
        archive.read_lines().drop("headers", "latency", "timestamp", "file_name")
    )
    write_table(lines.select("unparsable").dropna(), f"{output_path}/quarantine")
    polls = lines.where(F.col("unparsable").isNull()).withColumnsRenamed(
        {"partition": "msg_partition", "offset": "msg_offset", "error": "msg_error"}
    )
    key = F.col("key").cast("binary")
    value = F.col("value").cast("binary")
    is_lossless = (
        payload_hash(key, value).eqNullSafe(F.col("payload_hash")).alias("lossless")
    )
    numbered_df = with_row_number(
        records(polls, key, value, is_lossless),
        PARTITION_KEYS,
        ["msg_offset"],
        "replay_no",
    )
    publishable_df = numbered_df.where("lossless").select(
        *RECORD_KEYS, "replay_no", "key", "value"
    )
    publishable_df.orderBy(*RECORD_KEYS).write.parquet(
        f"{output_path}/records", partitionBy=PARTITION_KEYS
    )
    return numbered_df.select(
        *RECORD_KEYS,
        "replay_no",
        to_hex("key").alias("key_hex"),
        sha256("value").alias("value_sha256"),
        "lossless",
    )
