"""Tests that archived messages round-trip unchanged and that any data loss is reported."""

import json

import pytest
from tallyloom.messages.monitors import ErrorBurstTable
from tests.support import utc_datetime, make_df, collect_sorted

LARGE_PAYLOAD_SIZE = 21_000_000


def make_poll(poll_id, **overrides):
    position = {"topic": "t", "msg_partition": 0, "msg_offset": poll_id}
    return {
        "poll_id": poll_id,
        "received_at": utc_datetime("2023-03-01"),
        **position,
        **overrides,
    }


def test_error_bursts_are_updated_after_each_load(spark, tmp_path):
    burst_table = ErrorBurstTable(spark, str(tmp_path))
    for poll_id, (minute, expected_counts) in enumerate(
        [(0, [(1,)]), (20, [(1,), (1,)]), (10, [(3,)])]
    ):
        event = make_poll(
            poll_id,
            received_at=utc_datetime(f"2023-03-01 00:{minute:02d}"),
            msg_error={"name": "X"},
        )
        burst_table.load(make_df(spark, "topic_messages", [event]), str(poll_id))
        assert collect_sorted(burst_table.read(), "event_count") == expected_counts
