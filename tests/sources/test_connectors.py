"""Tests for how jobs call Spark's Kafka and JDBC connectors, using mocked readers and writers."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyloom.ledger.backfill import run_backfill
from tallyloom.ledger.sql import FILLED_POSTINGS
from tallyloom.messages.publish import publish
from tallyloom.sources.tables import SchemaError, read_table
from tallyloom.sources.topics import KafkaBroker
from tests.support import assert_matches_sql, utc_datetime, make_df, collect_sorted

BOOTSTRAP_SERVERS = "broker.example:9092"


def test_subscribe_starts_at_earliest_offset_and_returns_poll_results(
    spark, monkeypatch
):
    schema = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        timestampType int, headers array<struct<key: string, value: binary>>"""
    sent_at = utc_datetime("2023-01-01")
    captured_options = {}

    def fake_load(reader, **options):
        captured_options.update(options)
        no_timestamp_record = {"timestampType": -1, "timestamp": sent_at}
        return make_df(
            spark,
            schema,
            [(b"k", None, "a", 1, 5, sent_at, 1, [("h", b"v")]), no_timestamp_record],
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    polls_df = KafkaBroker(BOOTSTRAP_SERVERS, {"maxOffsetsPerTrigger": "9"}).subscribe(
        spark, ["a", "b"]
    )
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "9",
    }
    assert polls_df.dtypes == make_df(spark, "topic_messages", []).dtypes
    assert collect_sorted(polls_df, "time_type", "msg_time", "headers.hdr_key") == [
        (0, None, None),
        (2, sent_at, ("h",)),
    ]


def test_kafka_publish_confirms_delivery_despite_unrelated_and_duplicate_messages(
    spark, monkeypatch, tmp_path
):
    messages_by_topic = {"t": [(b"another key", b"x")]}

    def fake_save(writer, **options):
        messages_by_topic[options["topic"]] += collect_sorted(writer._df) * 2

    def fake_load(reader, **options):
        return make_df(
            spark,
            "key binary, value binary, topic string",
            messages_by_topic[options["subscribe"]],
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    files_df = make_df(spark, "file_path string, file_bytes binary", [("a", b"12")])
    report_df = publish(
        files_df, KafkaBroker(BOOTSTRAP_SERVERS), f"{tmp_path}/report", "t"
    )
    assert collect_sorted(report_df, "file_path", "value_bytes", "outcome") == [
        ("a", 2, "sent")
    ]


def test_subscribe_sets_max_offsets_per_trigger_by_default(spark, monkeypatch):
    def fake_load(reader, **options):
        raise LookupError(options["maxOffsetsPerTrigger"])

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    with pytest.raises(LookupError, match=r"^\d+$"):
        KafkaBroker(BOOTSTRAP_SERVERS).subscribe(spark)


@pytest.fixture
def database_types(spark, small_data_dir, monkeypatch):
    """Mock JDBC reads of the sample ledger and return the mutable type overrides, keyed by column name or Spark type."""
    type_overrides = {"bigint": "decimal(17, 0)", "int": "decimal(1, 0)"}

    def fake_load(reader, query=None, dbtable=None, **options):
        assert options["fetchsize"] == "7"
        df = read_table(spark, small_data_dir, dbtable or query.split()[-1])
        bounds_df = df.agg(F.min(df.columns[0]), F.max(df.columns[0]))
        if query and "MIN(" in query:
            return bounds_df
        if dbtable:
            assert options["partitionColumn"] == df.columns[0]
            assert (options["lowerBound"], options["upperBound"]) == tuple(
                bounds_df.first()
            )
        return df.select(
            *(
                F.col(c)
                .cast(type_overrides.get(c, type_overrides.get(t, t)))
                .alias(c.upper())
                for c, t in df.dtypes
            )
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    return type_overrides


def test_jdbc_read_is_partitioned_by_key_range_and_cast_to_declared_schema(
    spark, small_data_dir, database_types, tmp_path
):
    backfilled_df = run_backfill(
        spark, "jdbc:example:ledger", str(tmp_path), jdbc_options={"fetchsize": "7"}
    ).postings
    assert backfilled_df.dtypes == make_df(spark, "postings", []).dtypes
    assert_matches_sql(backfilled_df, FILLED_POSTINGS, small_data_dir)


def test_jdbc_column_type_mismatch_fails_before_any_write(
    spark, database_types, tmp_path
):
    database_types["acc_number"] = "decimal(26, 0)"
    with pytest.raises(SchemaError, match="accounts.acc_number is decimal"):
        run_backfill(
            spark,
            "jdbc:example:ledger",
            f"{tmp_path}/out",
            jdbc_options={"fetchsize": "7"},
        )
    assert not (tmp_path / "out").exists()
