"""Flatten XML message payloads into a table of fields.

Spark's XML functions require a schema or extract one path at a time, and they trim or convert values. Payloads have no
common schema, so each is parsed once with Expat, and every element and attribute becomes a row.
"""

import codecs
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.messages.polls import RECORD_KEYS, records
from tallyloom.plans.sizing import repartition_if_small

_FIELDS_SCHEMA = """topic string, msg_partition int, msg_offset bigint, state string, field_path string, field_value string,
    reason string, msg_value binary"""
_BYTES_PER_BATCH = 8_000_000
_BYTES_PER_ROW = 200
_XML_VERSION_PATTERN = re.compile(r"1\.[0-9]+")


class _Element(NamedTuple):
    depth: int
    step: str
    attributes: dict[str, str]
    texts: list[str]


def write_payload_fields(polls: DataFrame, output_path: str) -> DataFrame:
    """Write and return ``extract_payload_fields`` output, partitioned by state to quarantine unparsable payloads."""
    fields = extract_payload_fields(polls)
    fields.write.partitionBy("state").parquet(output_path)
    return (
        polls.sparkSession.read.schema(fields.schema)
        .parquet(output_path)
        .select(*fields.columns)
    )


def extract_payload_fields(polls: DataFrame) -> DataFrame:
    """Return one row per XML element and attribute in each record's first delivery, with ``state`` set to ``parsed``.

    ``field_path`` looks like ``/ticket[1]/note[2]`` or ``/ticket[1]/@no``, and ``field_value`` is the attribute value
    or the element's direct text, untrimmed. A record that cannot be parsed yields one row with an empty path and the
    state ``empty``, ``undecodable`` or ``not_xml``. The last two include a ``reason`` and the raw ``msg_value``.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_FIELDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for *record_key, payload in zip(
                *(batch[name].to_pylist() for name in RECORD_KEYS), batch["msg_value"]
            ):
                for row in parse_payload(payload.as_py()):
                    rows.append((*record_key, *row))
                    if (
                        buffered_bytes := buffered_bytes
                        + _BYTES_PER_ROW
                        + sum(map(len, filter(None, row)))
                    ) > _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, arrow_type)
                        )
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    return repartition_if_small(records(polls, "msg_value")).mapInArrow(
        parse_batches, _FIELDS_SCHEMA
    )


def parse_payload(payload: bytes | None) -> Iterator[tuple]:
    """Yield the (state, path, value, reason, raw bytes) rows for one payload.

    The payload is decoded as UTF-16 if it starts with a UTF-16 BOM, otherwise as UTF-8. Its declared encoding is ignored.
    """
    if not payload:
        yield "empty", "", None, None, None
        return
    try:
        is_utf16 = payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
        elements = _parse_elements(
            payload.decode("utf-16" if is_utf16 else "utf-8-sig")
        )
    except UnicodeDecodeError as error:
        yield "undecodable", "", None, f"{error.encoding}: {error.reason}", payload
    except expat.ExpatError as error:
        yield "not_xml", "", None, str(error), payload
    else:
        path_segments = []
        for element in elements:
            path_segments[element.depth :] = [element.step]
            yield "parsed", (path := "".join(path_segments)), "".join(
                element.texts
            ), None, None
            yield from (
                ("parsed", f"{path}/@{name}", value, None, None)
                for name, value in element.attributes.items()
            )


def _parse_elements(document: str) -> list[_Element]:
    """Return all elements in document order. DOCTYPEs are rejected, so no entity is ever defined, expanded or fetched."""
    elements = []
    element_stack = []
    sibling_counts = [Counter()]

    def start_element(name: str, attributes: dict[str, str]) -> None:
        sibling_counts[-1][name] += 1
        elements.append(
            _Element(
                len(element_stack),
                f"/{name}[{sibling_counts[-1][name]}]",
                attributes,
                [],
            )
        )
        element_stack.append(elements[-1])
        sibling_counts.append(Counter())

    def end_element(name: str) -> None:
        element_stack.pop()
        sibling_counts.pop()

    def check_version(version: str, *_: object) -> None:
        if not _XML_VERSION_PATTERN.fullmatch(version):
            raise expat.ExpatError(f"XML version {version}")

    def reject_doctype(*_: object) -> None:
        raise expat.ExpatError("has a DOCTYPE")

    # Expat would treat a null character or a leading BOM as a hint to use another encoding.
    if "\0" in document or document.startswith("\ufeff"):
        raise expat.ExpatError("holds a null character or a second byte order mark")
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = start_element, end_element
    parser.CharacterDataHandler = lambda text: element_stack[-1].texts.append(text)
    parser.XmlDeclHandler, parser.StartDoctypeDeclHandler = (
        check_version,
        reject_doctype,
    )
    parser.Parse(document.encode(), True)
    return elements
