"""Reference DuckDB SQL for the message queries. The tests compare each query's output against its reference."""

_RECORDS_CTE = """
records AS (
    SELECT *, coalesce(msg_time, received_at) AS happened_at FROM topic_messages
    WHERE msg_error IS NULL AND topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY poll_id) = 1
)"""

_FILE_NAME_EXPR = (
    "strftime(make_timestamp(epoch_us(received_at)), 'message-%Y-%d-%m-%H%M%S.%f')"
)
_ROUTE_EXPR = """CASE WHEN msg_error IS NULL THEN 'ok'
    WHEN msg_error.name IN ('_PARTITION_EOF', 'UNKNOWN_TOPIC_OR_PART') THEN 'transient' ELSE 'fatal' END"""
_INVALID_UTF8_KEY = "(msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL)"
_INVALID_UTF8_VALUE = "(msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL)"
_KEYED_MESSAGES = "topic_messages WHERE msg_error IS NULL AND topic IS NOT NULL AND msg_key IS NOT NULL"
_RECEIVE_DATE_EXPR = "make_timestamp(epoch_us(received_at))::DATE AS receive_date"

DELIVERY_CHECK = f"""
WITH {_RECORDS_CTE},
received AS (
    SELECT msg_value AS file_bytes, count(*) AS n, min(received_at) AS first_received
    FROM records WHERE topic = 'desk.ticket.outbound' GROUP BY msg_value
)
SELECT file_path, count(*) OVER (PARTITION BY file_bytes) AS copies, coalesce(n, 0) AS delivered, first_received,
    CASE WHEN n IS NULL THEN 'lost' WHEN n < copies THEN 'short' WHEN n = copies THEN 'complete' ELSE 'repeated'
    END AS outcome
FROM payload_files LEFT JOIN received USING (file_bytes)
"""

ENVELOPES = f"""
SELECT poll_id, {_FILE_NAME_EXPR} || '.json' AS file_name, topic, msg_partition, msg_offset,
    try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text,
    CASE WHEN headers IS NOT NULL THEN
        coalesce(array_to_string([concat(h.hdr_key, '=', try(decode(h.hdr_value))) FOR h IN headers], ';'), '')
    END AS headers_text,
    latency, time_type, floor(epoch_us(msg_time) / 1000)::BIGINT AS time_millis,
    msg_error.code AS error_code, msg_error.name AS error_name,
    {_INVALID_UTF8_KEY} OR {_INVALID_UTF8_VALUE} OR coalesce(
        list_bool_or([h.hdr_value IS NOT NULL AND try(decode(h.hdr_value)) IS NULL FOR h IN headers]), false
    ) AS bad_utf8
FROM topic_messages
"""

ARCHIVE_TOTALS = """
SELECT topic, msg_partition, count(*) AS envelopes, count(DISTINCT poll_id) AS polls,
    count(msg_error) AS error_events, count(msg_key) + count(msg_value) AS raw_entries,
    sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0))::BIGINT AS raw_bytes,
    max(msg_offset) FILTER (msg_error IS NULL) + 1 AS next_offset
FROM topic_messages GROUP BY topic, msg_partition
"""

RAW_ENTRIES = f"""
WITH sides AS (
    SELECT *, 'key' AS side, msg_key AS payload FROM topic_messages
    UNION ALL SELECT *, 'value', msg_value FROM topic_messages
)
SELECT poll_id, topic, msg_partition, msg_offset, side, {_FILE_NAME_EXPR} || '-' || side || '.bin' AS file_name,
    octet_length(payload) AS byte_count, sha256(payload) AS sha256
FROM sides WHERE payload IS NOT NULL
"""

ROUTED_POLLS = f"""
SELECT poll_id, topic, msg_partition, msg_offset, msg_error.code AS error_code, msg_error.name AS error_name,
    {_ROUTE_EXPR} AS route
FROM topic_messages
"""

REPLAYED_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT topic, msg_partition, msg_offset,
    row_number() OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS replay_no,
    CASE WHEN NOT {_INVALID_UTF8_KEY} THEN lower(hex(msg_key)) END AS key_hex,
    CASE WHEN NOT {_INVALID_UTF8_VALUE} THEN sha256(msg_value) END AS value_sha256,
    NOT ({_INVALID_UTF8_KEY} OR {_INVALID_UTF8_VALUE}) AS lossless
FROM records
"""

COMPACTED_RECORDS = f"""
WITH {_RECORDS_CTE}
SELECT topic, msg_partition, msg_offset, poll_id, received_at, lower(hex(msg_key)) AS key_hex,
    sha256(msg_value) AS value_sha256, deliveries
FROM records JOIN (
    SELECT topic, msg_partition, msg_offset, count(DISTINCT poll_id) AS deliveries
    FROM topic_messages WHERE msg_error IS NULL GROUP BY ALL
) USING (topic, msg_partition, msg_offset)
"""

LATEST_VALUES = """
WITH winners AS (
    SELECT * FROM topic_messages
    WHERE msg_error IS NULL AND topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
        AND msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_key ORDER BY msg_offset DESC, poll_id) = 1
)
SELECT topic, msg_partition, lower(hex(msg_key)) AS key_hex, msg_offset, msg_time, sha256(msg_value) AS value_sha256
FROM winners WHERE msg_value IS NOT NULL
"""

HOURLY_TRAFFIC = f"""
WITH {_RECORDS_CTE}
SELECT topic, to_timestamp(floor(epoch_us(happened_at) / 3600000000) * 3600) AS hour_start,
    count(*) AS record_count, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(happened_at) > 600000000) AS late_records
FROM records GROUP BY ALL
"""

TICKET_REPLIES = f"""
WITH {_RECORDS_CTE}
SELECT t.msg_partition, t.msg_offset, t.happened_at AS sent_at, count(r.poll_id) AS reply_count,
    min(r.happened_at) AS first_reply_at
FROM (FROM records WHERE topic = 'desk.ticket.outbound') t
LEFT JOIN (FROM records WHERE topic = 'desk.ticket.inbound') r
    ON r.msg_key = t.msg_key AND epoch_us(r.happened_at) - epoch_us(t.happened_at) BETWEEN 0 AND 3600000000
GROUP BY ALL
"""

PROGRESS = """
SELECT topic, msg_partition, count(*) AS good_messages, max(msg_offset) + 1 AS next_offset,
    max(received_at) AS last_received
FROM topic_messages WHERE msg_error IS NULL AND topic IS NOT NULL AND msg_partition IS NOT NULL GROUP BY ALL
"""

ERROR_BURSTS = """
WITH errors AS (
    SELECT DISTINCT poll_id, topic, msg_error.name AS error_name, received_at FROM topic_messages
    WHERE msg_error IS NOT NULL AND msg_error.name IS DISTINCT FROM '_PARTITION_EOF'
),
paused AS (
    SELECT *, epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY topic, error_name ORDER BY received_at) AS pause
    FROM errors
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY topic, error_name ORDER BY received_at) AS burst
    FROM paused
)
SELECT topic, error_name, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS event_count
FROM numbered GROUP BY topic, error_name, burst
"""

OFFSET_GAPS = f"""
WITH {_RECORDS_CTE}
SELECT topic, msg_partition, msg_offset + 1 AS gap_start,
    lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - 1 AS gap_end,
    gap_end - msg_offset AS missing
FROM records QUALIFY missing > 0
"""

BLOCKING_RECORDS = f"""
WITH judged AS (
    SELECT DISTINCT topic, msg_partition, poll_id, msg_offset, msg_error IS NULL AS good,
        CASE WHEN {_INVALID_UTF8_VALUE} THEN 'bad_value' WHEN {_INVALID_UTF8_KEY} THEN 'bad_key'
            WHEN {_ROUTE_EXPR} = 'fatal' THEN 'fatal_error' END AS why
    FROM topic_messages WHERE topic IS NOT NULL AND msg_partition IS NOT NULL
),
stopped AS (
    SELECT *, min(poll_id) FILTER (why IS NOT NULL) OVER (PARTITION BY topic, msg_partition) AS stop FROM judged
)
SELECT topic, msg_partition, stop AS poll_id, max(s.msg_offset) FILTER (s.poll_id = stop) AS msg_offset,
    max(why) FILTER (s.poll_id = stop) AS reason,
    max(s.msg_offset) FILTER (good AND s.poll_id < stop) + 1 AS committed_offset,
    count(DISTINCT s.msg_offset) FILTER (good AND s.poll_id > stop) AS waiting, count(why) AS blocking_rows
FROM stopped s WHERE stop IS NOT NULL GROUP BY topic, msg_partition, stop
"""

# Exact baselines for the sketch-based estimates.

DISTINCT_KEYS = f"""
SELECT topic, {_RECEIVE_DATE_EXPR}, count(*) AS row_count, count(DISTINCT msg_key) AS distinct_keys
FROM {_KEYED_MESSAGES} GROUP BY topic, ROLLUP (receive_date)
"""

DAILY_LAGS = f"""
WITH {_RECORDS_CTE}
SELECT topic, {_RECEIVE_DATE_EXPR}, list(epoch_us(received_at) - epoch_us(msg_time)) AS lags
FROM records WHERE msg_time IS NOT NULL GROUP BY ALL
"""

ROWS_PER_KEY = f"SELECT topic, lower(hex(msg_key)) AS key_hex, count(*) AS row_count FROM {_KEYED_MESSAGES} GROUP BY ALL"
