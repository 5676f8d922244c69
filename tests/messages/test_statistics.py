from collections import Counter
from datetime import date

import pytest

from tallyloom.messages import queries, sql
from tallyloom.messages.statistics import (
    build_daily_key_sketches,
    estimate_distinct_keys,
    find_heavy_keys,
)
from tests.support import (
    assert_quantiles,
    utc_datetime,
    make_df,
    collect_sorted,
    fetch_sql_rows,
)


@pytest.fixture(params=["data_dir", "odd_messages"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:3]: row[3] for row in fetch_sql_rows(sql.DISTINCT_KEYS, folder)
    }
    estimates = {
        row[:3]: row[3]
        for row in queries.message_distinct_keys(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, 0.05)


def test_daily_sketches_merge_over_date_range(spark):
    keys_by_day = {"01": [b"", b"a"], "02": [b"", b"b", b"b"], "03": [b"c"]}
    polls = [
        {
            "topic": "t",
            "received_at": utc_datetime(f"2023-03-{day} 23:59"),
            "msg_key": k,
        }
        for day in keys_by_day
        for k in keys_by_day[day]
    ]
    estimates_df = estimate_distinct_keys(
        build_daily_key_sketches(make_df(spark, "topic_messages", polls)),
        last_day=date(2023, 3, 2),
    )
    assert collect_sorted(estimates_df)[0] == ("t", None, 5, 3)


def test_lag_quantiles(spark, folder):
    lags_by_group = {row[:2]: row[2] for row in fetch_sql_rows(sql.DAILY_LAGS, folder)}
    result = queries.message_lag_quantiles(spark, folder)
    assert_quantiles(result, lags_by_group)
    assert {row[:2]: row[2:4] for row in result.collect()} == {
        key: (len(lags), max(lags)) for key, lags in lags_by_group.items()
    }


def assert_heavy_keys(result, exact_counts):
    topic_totals = Counter()
    for (topic, _), count in exact_counts.items():
        topic_totals[topic] += count
    reported = {(row.topic, row.key_hex): row for row in result.collect()}
    assert {
        key
        for key, count in exact_counts.items()
        if count >= topic_totals[key[0]] / 100
    } <= set(reported)
    for key, row in reported.items():
        assert row.topic_rows == topic_totals[row.topic]
        assert (
            abs(row.estimated_rows - exact_counts[key])
            <= row.topic_rows / 200
            <= exact_counts[key]
        )


def test_heavy_keys(spark, folder):
    exact_counts = {row[:2]: row[2] for row in fetch_sql_rows(sql.ROWS_PER_KEY, folder)}
    assert_heavy_keys(queries.message_heavy_keys(spark, folder), exact_counts)


def test_heavy_keys_at_thresholds_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "binary(CASE WHEN id % 100 = 0 THEN '' WHEN id % 202 = 1 THEN 'light' ELSE string(id) END) AS msg_key"
    polls_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "'t' AS topic", key_expr, "NULL AS msg_error"
    )
    assert_heavy_keys(
        find_heavy_keys(polls_df),
        Counter(("t", row.msg_key.hex()) for row in polls_df.collect()),
    )
