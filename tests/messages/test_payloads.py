"""Tests for XML payload parsing. Inline payloads are synthetic, and some are intentionally malformed."""

from collections import Counter
from xml.etree import ElementTree

import pytest

from tallyloom.messages import queries
from tallyloom.messages.payloads import parse_payload, write_payload_fields
from tests.support import assert_same_rows, make_df, collect_sorted, fetch_sql_rows

FIRST_DELIVERIES_SQL = """
SELECT topic, msg_partition, msg_offset, msg_value FROM topic_messages
WHERE msg_error IS NULL AND topic IS NOT NULL AND msg_partition IS NOT NULL AND msg_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset ORDER BY poll_id) = 1
"""


def reference_fields(payload):
    def walk(element, path):
        yield "parsed", path, "".join(
            filter(None, [element.text, *(child.tail for child in element)])
        )
        yield from (
            ("parsed", f"{path}/@{name}", value) for name, value in element.items()
        )
        for index, child in enumerate(element):
            occurrence = [sibling.tag for sibling in element[: index + 1]].count(
                child.tag
            )
            yield from walk(child, f"{path}/{child.tag}[{occurrence}]")

    if not payload:
        return [("empty", "", None)]
    try:
        text = payload.decode(
            "utf-16" if payload[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig"
        )
        # Mask ":" and "xmlns" during parsing so that ElementTree does not resolve namespaces.
        masked = text.replace(":", "Ω").replace("xmlns", "Ψ").replace("\0", "\1")
        root = ElementTree.fromstring(masked.replace("<!DOCTYPE", "<!"))
    except UnicodeDecodeError:
        return [("undecodable", "", None)]
    except ElementTree.ParseError:
        return [("not_xml", "", None)]
    return [
        [part.replace("Ω", ":").replace("Ψ", "xmlns") for part in row]
        for row in walk(root, f"/{root.tag}[1]")
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16-le", "utf-16-be"])
def test_extracts_every_element_and_attribute_as_a_field(encoding):
    document = """\ufeff<?xml version="1.0" encoding="windows-1251"?>
<t xmlns:x="u" no="1\t2&#9;"> a<n>Да</n><!-- c -->
<x:n/><n><n k='&lt;'/></n>\r\n<![CDATA[<b>]]>&amp;<?p i?></t>"""
    assert {
        path: value for _, path, value, *_ in parse_payload(document.encode(encoding))
    } == {
        "/t[1]": " a\n\n<b>&",
        "/t[1]/@xmlns:x": "u",
        "/t[1]/@no": "1 2\t",
        "/t[1]/n[1]": "Да",
        "/t[1]/x:n[1]": "",
        "/t[1]/n[2]": "",
        "/t[1]/n[2]/n[1]": "",
        "/t[1]/n[2]/n[1]/@k": "<",
    }


@pytest.mark.parametrize(
    ("state", "payloads"),
    [
        ("empty", [None, b""]),
        (
            "undecodable",
            [b"<a>\xff</a>", b"\xff\xfe<", b"\xfe\xff\xd8\x00\x00a", b"\xed\xa0\x80"],
        ),
        (
            "not_xml",
            [
                b"\xef\xbb\xbf",
                b" ",
                b"<a>",
                b"<a/><b/>",
                b"<a>&x;</a>",
                b"<a>\x01</a>",
                b"<a b='' b=''/>",
            ],
        ),
        (
            "not_xml",
            [
                "<a/>".encode("utf-16-le"),
                "\ufeff\ufeff<a/>".encode(),
                b"<?xml version='2.0'?><a/>",
            ],
        ),
        (
            "not_xml",
            [
                b"<!DOCTYPE a><a/>",
                b"<!DOCTYPE a [<!ENTITY x SYSTEM 'file:///made-up'>]><a>&x;</a>",
            ],
        ),
        ("parsed", [b"<a><![CDATA[<!DOCTYPE a>]]></a>"]),
    ],
)
def test_classifies_payloads_by_parse_state(state, payloads):
    assert [row[0] for payload in payloads for row in parse_payload(payload)] == [
        state
    ] * len(payloads)


def test_fully_parses_deep_and_wide_payloads_and_quarantines_malformed_ones(
    spark, tmp_path
):
    payloads = [
        b"<a>" * 3_000 + b"</a>" * 3_000,
        b"<a>" + b"<b/>" * 60_000 + b"</a>",
        b"<a>",
        b"\xff",
        None,
    ]
    topic_partition = {"topic": "t", "msg_partition": 0}
    polls = [
        topic_partition | {"poll_id": i, "msg_offset": i, "msg_value": payload}
        for i, payload in enumerate(payloads)
    ]
    polls += [
        polls[1],
        polls[2] | {"poll_id": 9, "msg_value": b"<a/>"},
        polls[0] | {"msg_offset": 7, "msg_error": {}},
    ]
    fields_df = write_payload_fields(
        make_df(spark, "topic_messages", polls), f"{tmp_path}/fields"
    )
    expected_counts = {
        (0, "parsed"): 3_000,
        (1, "parsed"): 60_001,
        (2, "not_xml"): 1,
        (3, "undecodable"): 1,
        (4, "empty"): 1,
    }
    assert Counter(collect_sorted(fields_df, "msg_offset", "state")) == expected_counts
    quarantined_df = spark.read.parquet(f"{tmp_path}/fields/state=not_xml")
    assert collect_sorted(quarantined_df, "reason", "msg_value") == [
        ("no element found: line 1, column 3", b"<a>")
    ]


def test_query_matches_reference_parser_on_sample_payloads(spark, data_dir):
    records = fetch_sql_rows(FIRST_DELIVERIES_SQL, data_dir)
    expected = [
        (*record_key, *row)
        for *record_key, payload in records
        for row in reference_fields(payload)
    ]
    assert_same_rows(queries.message_payload_fields(spark, data_dir), expected)
