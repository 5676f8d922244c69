"""Append-only sinks for poll results. Each writes a stream's micro-batches exactly once through ``load``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.text import UNLIMITED_STRING_OPTIONS
from tallyloom.messages.envelopes import (
    ENVELOPE_SCHEMA,
    RAW_SCHEMA,
    envelopes,
    raw_entries,
)
from tallyloom.messages.polls import PARTITION_KEYS, filter_by_topics, route
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import SCHEMAS
from tallyloom.streaming.runner import RunMode, run_micro_batches


class RawArchive:
    """Parquet archive of raw keys and values. Entry names are a column, so duplicates cannot overwrite each other."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def load(self, polls: DataFrame, load_id: str) -> None:
        self._folder.publish(f"load={load_id}", raw_entries(polls).write.parquet)

    def read(self) -> DataFrame:
        return (
            self._spark.read.schema(RAW_SCHEMA).parquet(self._folder.path).drop("load")
        )


class EnvelopeArchive:
    """UTF-8 JSON Lines archive of message envelopes, with null fields written explicitly."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def load(self, polls: DataFrame, load_id: str) -> None:
        self._folder.publish(
            f"load={load_id}",
            envelopes(polls).write.option("ignoreNullFields", False).json,
        )

    def read(self) -> DataFrame:
        """Read the envelopes with no string length limit. A corrupt line fails the job."""
        return self._parse(ENVELOPE_SCHEMA, mode="FAILFAST")

    def read_lines(self) -> DataFrame:
        """Read the envelopes, keeping each corrupt line as a row with its text in an extra ``unparsable`` column."""
        return self._parse(
            f"{ENVELOPE_SCHEMA}, unparsable string",
            columnNameOfCorruptRecord="unparsable",
        )

    def _parse(self, schema: str, **options: str) -> DataFrame:
        return (
            self._spark.read.schema(schema)
            .options(**UNLIMITED_STRING_OPTIONS, **options)
            .json(self._folder.path)
            .drop("load")
        )


class MessageArchive:
    """Combined raw and envelope archives, stored at ``<path>/raw`` and ``<path>/envelopes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.raw = RawArchive(spark, f"{path}/raw")
        self.envelopes = EnvelopeArchive(spark, f"{path}/envelopes")

    def load(self, polls: DataFrame, load_id: str) -> None:
        self.raw.load(polls, load_id)
        self.envelopes.load(polls, load_id)

    def totals(self) -> DataFrame:
        """Return the archive totals and the next offset to consume for each topic partition."""
        envelopes_df = self.envelopes.read().withColumnRenamed(
            "partition", "msg_partition"
        )
        envelope_totals = envelopes_df.groupBy(
            F.struct(*PARTITION_KEYS).alias("place")
        ).agg(
            F.count("*").alias("envelopes"),
            F.count_distinct("poll_id").alias("polls"),
            F.count("error").alias("error_events"),
            (F.max(F.when(F.col("error").isNull(), F.col("offset"))) + 1).alias(
                "next_offset"
            ),
        )
        raw_totals = self.raw.read().groupBy(F.struct(*PARTITION_KEYS).alias("place"))
        raw_totals = raw_totals.agg(
            F.count("*").alias("raw_entries"),
            F.sum(F.length("bytes")).alias("raw_bytes"),
        )
        joined_df = envelope_totals.join(raw_totals, "place", "left").fillna(
            0, ["raw_entries", "raw_bytes"]
        )
        return joined_df.select(
            "place.*",
            "envelopes",
            "polls",
            "error_events",
            "raw_entries",
            "raw_bytes",
            "next_offset",
        )


def archive_messages(
    source: DataFrame,
    output_path: str,
    checkpoint_path: str,
    topics: Sequence[str] | None = None,
    until: RunMode = RunMode.DRAINED,
) -> MessageArchive:
    """Archive a stream of poll results, resuming from a checkpoint that advances only after both archives are written."""
    archive = MessageArchive(source.sparkSession, output_path)
    run_micro_batches(
        filter_by_topics(source, topics), checkpoint_path, archive.load, until
    )
    return archive


class FatalBrokerError(RuntimeError):
    """Raised when the consumer receives a non-transient broker error."""


class PollRouter:
    """Store full poll results partitioned by route. The ``fatal`` partition holds the dead letters.

    With ``fail_on_fatal``, a load containing a dead letter is written and then fails the stream. Every restart
    fails again until an operator has investigated and run the job once without the option.
    """

    def __init__(self, spark: SparkSession, path: str, fail_on_fatal: bool = False):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._fail_on_fatal = fail_on_fatal

    def load(self, polls: DataFrame, load_id: str) -> None:
        writer = polls.withColumn("route", route()).write.partitionBy("route")
        load_dir = self._folder.publish(f"load={load_id}", writer.parquet)
        if (
            self._fail_on_fatal
            and (dead_letter_dir := load_dir / "route=fatal").exists()
        ):
            raise FatalBrokerError(
                f"Fatal broker errors are stored in {dead_letter_dir.path}"
            )

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['topic_messages']}, route string"
        return self._spark.read.schema(schema).parquet(self._folder.path).drop("load")
