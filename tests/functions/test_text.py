import random
from datetime import timedelta

from pyspark.sql import functions as F

from tallyloom.functions import text, times
from tests.support import assert_same_rows, utc_datetime, make_df, collect_sorted


def test_whitespace_handling_matches_python(spark):
    characters = [
        chr(code)
        for code in [
            *range(0x100),
            0x1680,
            0x180E,
            *range(0x2000, 0x2070),
            0x3000,
            0xFEFF,
        ]
    ]
    texts = [f"{c}{c}a{c} {c}b{c}" for c in characters] + ["", " \n"]
    result = make_df(spark, "t string", zip(texts)).select(
        "t", text.strip("t"), text.normalize_whitespace("t")
    )
    assert_same_rows(result, [(t, t.strip(), " ".join(t.split())) for t in texts])


def test_utf8_is_decoded_strictly(spark):
    # Synthetic byte strings, most of them deliberately invalid UTF-8.
    rng = random.Random(1)
    fragments = [
        b"",
        b"a",
        b"\0",
        b"\xd0",
        b"\xb0",
        b"\xef\xbb\xbf",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
    ]
    payloads = [
        b"".join(rng.choices([*fragments, "🛠".encode(), "�".encode()], k=3))
        for _ in range(400)
    ]

    def decode_or_none(payload):
        try:
            return payload.decode()
        except UnicodeDecodeError:
            return None

    df = make_df(spark, "b binary", zip([*payloads, None]))
    payload_col = F.col("b")
    expected = [
        (payload, decode_or_none(payload), decode_or_none(payload) is None)
        for payload in payloads
    ] + [(None, None, False)]
    assert_same_rows(
        df.select(
            payload_col,
            text.decode_utf8(payload_col),
            text.is_invalid_utf8(payload_col),
        ),
        expected,
    )


def test_words_ignores_case_punctuation_and_duplicates(spark):
    names_df = make_df(spark, "t string", [('Лак "ЛЮКС", лак_2л & 🛠',), (None,)])
    assert collect_sorted(names_df.select(text.words("t"))) == [
        ((),),
        (("лак", "люкс", "2л"),),
    ]


def test_datetime_functions_use_utc(spark):
    # The second timestamp falls in the daylight saving time gap of the session time zone.
    timestamps = [
        utc_datetime("1969-12-31 23:59:59.999999"),
        utc_datetime("2023-10-01 02:30:00"),
        utc_datetime("2022-11-03 04:05:06.000007"),
    ]
    hour_start = times.period_start("t", timedelta(hours=1))
    df = make_df(spark, "t timestamp", zip(timestamps))
    result = df.select(
        times.utc_date("t"),
        times.format_utc_time("t"),
        times.format_utc_timestamp("t"),
        hour_start,
    )
    expected = [
        (
            ts.date(),
            f"{ts:%H%M%S.%f}",
            str(ts)[:-6],
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts in timestamps
    ]
    assert_same_rows(result, expected)
