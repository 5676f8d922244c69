import random
from datetime import timedelta

import pytest

from tallyloom.messages.polls import INBOUND_TOPIC, OUTBOUND_TOPIC
from tests.support import utc_datetime, write_tables

# Synthetic payloads; some are intentionally invalid UTF-8.
PAYLOADS = [
    None,
    b"",
    b"a",
    "Заявка 🛠".encode(),
    b'\xef\xbb\xbfx\r\n\0\x1f"\\',
    b"\xff",
    b"\xed\xa0\x80",
]


@pytest.fixture(scope="session")
def odd_messages(tmp_path_factory) -> str:
    """Write edge-case poll results with frequent collisions, conflicting redeliveries and boundary timestamps."""
    rng = random.Random(10)

    def random_timestamp():
        return utc_datetime("2023-02-28 23:00:00") + timedelta(
            minutes=10 * rng.randrange(24), microseconds=rng.randrange(2)
        )

    errors = [
        {},
        *(
            {"name": name, "code": 1}
            for name in ("_PARTITION_EOF", "UNKNOWN_TOPIC_OR_PART", "X")
        ),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "received_at": random_timestamp(),
            "topic": rng.choice([OUTBOUND_TOPIC, INBOUND_TOPIC] * 4 + ["other", None]),
            "msg_partition": rng.choice([0, 0, 0, 1, None]),
            "msg_offset": rng.choice([None, 2**40, *range(4_080, 4_110)]),
            "msg_key": rng.choice(PAYLOADS),
            "msg_value": rng.choice(PAYLOADS),
            "headers": rng.choice(
                [
                    None,
                    [],
                    [None, ("h", rng.choice(PAYLOADS)), ("h", b"2"), (None, b"3")],
                ]
            ),
            "msg_time": rng.choice(
                [
                    None,
                    random_timestamp(),
                    random_timestamp(),
                    utc_datetime("1969-12-31 23:59:59.999999"),
                ]
            ),
            "time_type": rng.choice([None, 0, 1]),
            "latency": rng.choice([None, 0.1, float("nan"), float("inf")]),
            "msg_error": rng.choice([None] * 12 + errors),
        }
        for poll_id in range(400)
    ]
    files = [
        (f"day/{i}", random_timestamp(), content)
        for i, content in enumerate([*PAYLOADS[1:], b"never sent", *[b"a"] * 30])
    ]
    return write_tables(
        tmp_path_factory.mktemp("messages"),
        topic_messages=polls + polls[::7],
        payload_files=files,
    )
