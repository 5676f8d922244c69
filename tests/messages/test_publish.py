from hashlib import sha256
from uuid import UUID

import pyarrow.parquet as pq

from tallyloom.messages.polls import OUTBOUND_TOPIC
from tallyloom.messages.publish import publish, reconcile_deliveries
from tallyloom.messages.queries import message_publish
from tallyloom.sources.tables import read_table
from tallyloom.sources.topics import ParquetTopicSink
from tests.support import assert_same_rows, make_df, collect_sorted

FILES_SCHEMA = "file_path string, file_bytes binary"


def test_reports_every_file_and_assigns_unique_uuid4_keys(spark, data_dir):
    report_df = message_publish(spark, data_dir)
    expected = [
        (
            path,
            OUTBOUND_TOPIC,
            len(data),
            sha256(data).hexdigest(),
            "sent" if len(data) <= 10**6 else "too_large",
        )
        for path, _, data in map(
            dict.values, pq.read_table(f"{data_dir}/payload_files.parquet").to_pylist()
        )
    ]
    assert_same_rows(report_df.drop("msg_key"), expected)
    keys = [row.msg_key for row in report_df.where("outcome = 'sent'").collect()]
    assert len(set(keys)) == len(keys) and all(
        key == str(UUID(key, version=4)) for key in keys
    )


def test_failed_files_do_not_block_valid_files(spark, tmp_path):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [
            ("empty", b""),
            ("a", b"\xff12"),
            ("b", b"\xff12"),
            ("big", b"1234"),
            ("gone", None),
        ],
    )
    report_df = publish(
        files_df,
        ParquetTopicSink(f"{tmp_path}/sink"),
        f"{tmp_path}/report",
        "t",
        max_bytes=3,
    )
    rejected_df = report_df.where("outcome <> 'sent'")
    assert collect_sorted(rejected_df, "file_path", "outcome", "msg_key") == [
        ("big", "too_large", None),
        ("gone", "unreadable", None),
    ]
    sent_df = report_df.where("outcome = 'sent'").join(files_df, "file_path")
    sent_df = sent_df.selectExpr("topic", "binary(msg_key)", "file_bytes")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sink").drop("publication"), sent_df.collect()
    )


def test_generates_new_keys_unless_publication_id_is_reused(spark, tmp_path):
    files_df = make_df(spark, FILES_SCHEMA, [("a", b"1")])
    sink = ParquetTopicSink(f"{tmp_path}/sink")
    publication_ids = [None, None, "again", "again"]
    keys = [
        publish(files_df, sink, f"{tmp_path}/{i}", publication_id=pub_id)
        .first()
        .msg_key
        for i, pub_id in enumerate(publication_ids)
    ]
    assert len(set(keys)) == 3 == spark.read.parquet(sink.path).count()


def test_message_missing_from_sink_is_unconfirmed(spark, tmp_path):
    class DroppingSink:
        def send(self, messages, topic, publication_id):
            return messages.limit(0)

    report_df = publish(
        make_df(spark, FILES_SCHEMA, [("a", b"1")]),
        DroppingSink(),
        f"{tmp_path}/report",
    )
    assert collect_sorted(report_df, "outcome") == [("unconfirmed",)]


def test_lost_and_underdelivered_files_are_listed_for_resend(
    spark, odd_messages, tmp_path
):
    files_df, polls_df = (
        read_table(spark, odd_messages, name)
        for name in ("payload_files", "topic_messages")
    )
    reconcile_deliveries(files_df, polls_df, str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/resend").groupBy("outcome").count()
    ) == [("lost", 1), ("short", 31)]
