"""Streaming parsers for JSON array and indexed CSV files, where each file has its own schema.

Spark's built-in sources require one schema for all files, lose field order, and cannot report which file is truncated.
These parsers run inside tasks and hold one record at a time. They raise ``ValueError`` on the first parse error.
"""

import csv
import json
import re
from collections.abc import Iterator
from itertools import compress
from typing import TextIO

Record = list[tuple[str, str | None]]

_READ_CHUNK_CHARS = 1 << 20
# Apart from strings, a truncated JSON token is at most this long, e.g. a partial escaped surrogate pair.
_MAX_TOKEN_LENGTH = 12
_WHITESPACE = re.compile(r"[ \t\r\n]*")


def iter_json_records(file: TextIO) -> Iterator[Record]:
    """Yield the objects of a JSON array. Nulls, strings and number literals are kept; other values become JSON text."""
    reader = _BufferedJsonReader(file)
    reader.take("[")
    while reader.peek() != "]":
        if reader.peek() != "{":
            raise ValueError("an item is not an object" if reader.peek() else "cut off")
        yield [(name, _as_text(value)) for name, value in reader.value().items()]
        if reader.peek() != "]":
            reader.take(",")
    reader.take("]")
    if reader.peek():
        raise ValueError("text follows the array")


def iter_csv_records(file: TextIO, ignored_col: str | None = None) -> Iterator[Record]:
    """Yield each row's non-empty cells as ``(column, value)`` pairs, skipping the unnamed index and ``ignored_col``."""
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(_iter_complete_lines(file), strict=True)
    try:
        index_col, *columns = next(reader, None) or [None]
        if index_col != "":
            raise ValueError("no header that begins with an unnamed index")
        for row in reader:
            if len(row) != len(columns) + 1:
                raise ValueError(
                    f"line {reader.line_num} has {len(row)} cells under {len(columns) + 1} headings"
                )
            yield [
                (name, cell)
                for name, cell in compress(zip(columns, row[1:]), row[1:])
                if name != ignored_col
            ]
    except csv.Error as error:
        raise ValueError(f"line {reader.line_num}: {error}") from error


class _BufferedJsonReader:
    """An incremental JSON reader that buffers only as much of the file as it needs to decode the next value."""

    def __init__(self, file: TextIO):
        self._file, self._text, self._at = file, "", 0
        self._decode = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=str
        ).raw_decode

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._text, self._at).end()
            if self._at < len(self._text) or not self._read_on():
                return self._text[self._at : self._at + 1]

    def take(self, expected: str) -> None:
        if (actual := self.peek()) != expected:
            raise ValueError(
                f"{actual!r} where {expected!r} belongs" if actual else "cut off"
            )
        self._at += 1

    def value(self) -> dict:
        while True:
            try:
                value, self._at = self._decode(self._text, self._at)
                return value
            except json.JSONDecodeError as error:
                if error.pos < len(
                    self._text
                ) - _MAX_TOKEN_LENGTH and not error.msg.startswith(
                    "Unterminated string"
                ):
                    raise ValueError(error.msg) from error
                if not self._read_on():
                    raise ValueError("cut off") from error

    def _read_on(self) -> bool:
        remaining = self._text[self._at :]
        chunk = self._file.read(max(_READ_CHUNK_CHARS, len(remaining)))
        self._text, self._at = remaining + chunk, 0
        return bool(chunk)


def _as_text(value: object) -> str | None:
    return (
        value
        if isinstance(value, str | None)
        else json.dumps(value, ensure_ascii=False)
    )


def _iter_complete_lines(file: TextIO) -> Iterator[str]:
    for line in file:
        if not line.endswith(("\n", "\r")):
            raise ValueError("cut off")
        yield line
