"""Tests for streaming jobs with out-of-order rows across micro-batches and simulated mid-run crashes."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.functions.text import sha256, to_hex
from tallyloom.messages import monitors, sql
from tallyloom.messages.archive import (
    EnvelopeArchive,
    MessageArchive,
    PollRouter,
    archive_messages,
)
from tallyloom.messages.polls import OUTBOUND_TOPIC
from tallyloom.messages.replay import replay_archive
from tallyloom.messages.replies import TicketReplies
from tallyloom.messages.tables import CompactedRecords, HourlyTraffic, LatestValues
from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import read_table
from tallyloom.streaming.replay import stream_table
from tallyloom.streaming.runner import RunMode, run_aggregation, run_micro_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_datetime,
    connect_duckdb,
    append_stream_file,
    make_df,
    collect_sorted,
    shuffled_loads,
)


@pytest.fixture
def stream(spark, odd_messages, tmp_path):
    for batch in shuffled_loads(
        pq.read_table(f"{odd_messages}/topic_messages.parquet"), 3
    ):
        append_stream_file(tmp_path, "topic_messages", batch)
    return stream_table(spark, str(tmp_path), "topic_messages", files_per_batch=1)


def assert_table_matches(df, statement, data_dir):
    if "msg_key" in df.columns:
        df = df.withColumns(
            {"key_hex": to_hex("msg_key"), "value_sha256": sha256("msg_value")}
        )
    columns = [
        column[0] for column in connect_duckdb(data_dir).execute(statement).description
    ]
    assert_matches_sql(df.select(*columns), statement, data_dir)


@pytest.mark.parametrize(
    ("open_table", "statement", "fatal_write"),
    [
        (CompactedRecords, sql.COMPACTED_RECORDS, 4),
        (LatestValues, sql.LATEST_VALUES, 2),
        (HourlyTraffic, sql.HOURLY_TRAFFIC, 4),
        (TicketReplies, sql.TICKET_REPLIES, 4),
        (monitors.ErrorBurstTable, sql.ERROR_BURSTS, 6),
    ],
    ids=["compacted", "latest", "hourly", "replies", "bursts"],
)
def test_tables_recover_from_crash_and_reload_idempotently(
    spark,
    stream,
    odd_messages,
    tmp_path,
    crash_before_write,
    open_table,
    statement,
    fatal_write,
    any_size,
):
    def run_stream():
        table = open_table(spark, f"{tmp_path}/table")
        run_micro_batches(stream, f"{tmp_path}/checkpoint", table.load)
        return table

    crash_before_write(fatal_write)
    with pytest.raises(StreamingQueryException, match="killed for the test"):
        run_stream()
    table = run_stream()
    assert_table_matches(table.read(), statement, odd_messages)
    table.load(read_table(spark, odd_messages, "topic_messages"), "everything-again")
    assert_table_matches(table.read(), statement, odd_messages)


def test_aggregation_state_recovers_from_crash_after_write(
    stream, odd_messages, tmp_path, monkeypatch
):
    original_publish = Folder.publish
    publish_results = []

    def crash_after_second_publish(folder, name, write):
        publish_results.append(original_publish(folder, name, write))
        if len(publish_results) == 2:
            raise OSError("killed for the test")

    monkeypatch.setattr(Folder, "publish", crash_after_second_publish)
    args = monitors.progress(stream), f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    with pytest.raises(StreamingQueryException, match="killed for the test"):
        run_aggregation(*args)
    assert_matches_sql(run_aggregation(*args), sql.PROGRESS, odd_messages)


def test_all_partition_offsets_are_published_per_batch_and_never_decrease(
    spark, tmp_path
):
    def run_and_collect_offsets(*partition_offsets):
        polls = [
            {"topic": "t", "msg_partition": partition, "msg_offset": offset}
            for partition, offset in partition_offsets
        ]
        if polls:
            append_stream_file(tmp_path, "topic_messages", polls)
        progress_df = monitors.progress(
            stream_table(spark, str(tmp_path), "topic_messages")
        )
        result = run_aggregation(
            progress_df, f"{tmp_path}/positions", f"{tmp_path}/checkpoint"
        )
        return collect_sorted(result, "msg_partition", "good_messages", "next_offset")

    assert run_and_collect_offsets() == []
    assert run_and_collect_offsets((0, 7), (1, 3)) == [(0, 1, 8), (1, 1, 4)]
    assert (
        run_and_collect_offsets((0, 2))
        == run_and_collect_offsets()
        == [(0, 2, 8), (1, 1, 4)]
    )
    assert [
        len(pq.read_table(snapshot_dir))
        for snapshot_dir in sorted(tmp_path.glob("positions/0*"))
    ] == [2, 2]


def test_archive_resumes_after_stop_and_crash(
    spark, stream, odd_messages, tmp_path, crash_before_write
):
    output_dir = f"{tmp_path}/archive"
    checkpoint_dir = f"{tmp_path}/checkpoint"
    archive_messages(stream, output_dir, checkpoint_dir, until=RunMode.ONE_BATCH)
    assert len(list(tmp_path.glob("archive/*/load=*"))) == 2

    crash_before_write(2)
    with pytest.raises(StreamingQueryException, match="killed for the test"):
        archive_messages(stream, output_dir, checkpoint_dir)
    assert len(list(tmp_path.glob("archive/raw/load=*"))) == 2
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) == 1

    for run_mode in (RunMode.DRAINED, RunMode.DRAINED, RunMode.ONE_BATCH):
        archive_messages(stream, output_dir, checkpoint_dir, until=run_mode)
        assert_matches_sql(
            MessageArchive(spark, output_dir).totals(), sql.ARCHIVE_TOTALS, odd_messages
        )


def test_batches_from_different_checkpoints_do_not_collide(stream, tmp_path):
    for topic in (OUTBOUND_TOPIC, "other"):
        archive = archive_messages(
            stream, f"{tmp_path}/archive", f"{tmp_path}/{topic}", topics=[topic]
        )
    assert collect_sorted(archive.totals().select("topic").distinct()) == [
        (None,),
        (OUTBOUND_TOPIC,),
        ("other",),
    ]


def test_envelope_preserves_nulls_error_fields_and_cyrillic(spark, tmp_path):
    poll = {
        "poll_id": 1,
        "received_at": utc_datetime("2022-11-03 04:05:06.000007"),
        "msg_value": "Да".encode(),
        "msg_error": {},
    }
    MessageArchive(spark, str(tmp_path)).load(
        make_df(spark, "topic_messages", [poll]), "only"
    )
    envelope_json = "".join(
        part.read_text(encoding="utf-8")
        for part in tmp_path.glob("envelopes/load=only/*.json")
    )
    assert '"value":"Да"' in envelope_json
    expected = {
        **dict.fromkeys(["headers", "key", "latency", "offset", "partition", "topic"]),
        "error": dict.fromkeys(
            ["code", "fatal", "name", "retriable", "str", "txn_requires_abort"]
        ),
        "timestamp": {"type": None, "millis": None},
        "file_name": "message-2022-03-11-040506.000007.json",
    }
    assert {name: json.loads(envelope_json)[name] for name in expected} == expected


def test_fail_on_fatal_stops_stream_after_persisting_error(
    spark, stream, odd_messages, tmp_path
):
    strict_router = PollRouter(spark, f"{tmp_path}/routed", fail_on_fatal=True)
    with pytest.raises(StreamingQueryException, match="FatalBrokerError"):
        run_micro_batches(stream, f"{tmp_path}/checkpoint", strict_router.load)
    assert not strict_router.read().where("route = 'fatal'").isEmpty()
    run_micro_batches(
        stream, f"{tmp_path}/checkpoint", PollRouter(spark, f"{tmp_path}/routed").load
    )
    assert_same_rows(
        strict_router.read().drop("route"),
        read_table(spark, odd_messages, "topic_messages").collect(),
    )


def test_replay_quarantines_corrupt_lines_and_writes_lossless_records_in_offset_order(
    spark, odd_messages, tmp_path, as_if_large
):
    archive = EnvelopeArchive(spark, f"{tmp_path}/envelopes")
    archive.load(read_table(spark, odd_messages, "topic_messages"), "all")
    # Synthetic corrupt JSON lines.
    corrupt_lines = [
        '{"topic": "other", "partition": 0, "offset": 1, "val',
        '{"topic": "other", "offset": "x"}',
        "[1]",
    ]
    (tmp_path / "envelopes/load=all/broken.json").write_text("\n".join(corrupt_lines))
    report_df = replay_archive(archive, f"{tmp_path}/replay")
    assert_matches_sql(report_df, sql.REPLAYED_RECORDS, odd_messages)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/replay/quarantine"), zip(corrupt_lines)
    )
    files = sorted(
        tmp_path.glob(
            f"replay/records/topic={OUTBOUND_TOPIC}/msg_partition=0/*.parquet"
        )
    )
    lossless_df = report_df.where(
        f"topic = '{OUTBOUND_TOPIC}' AND msg_partition = 0 AND lossless"
    )
    written_offsets = [
        offset
        for file in files
        for offset in pq.ParquetFile(file).read()["msg_offset"].to_pylist()
    ]
    assert len(files) > 1 and list(zip(written_offsets)) == collect_sorted(
        lossless_df, "msg_offset"
    )
