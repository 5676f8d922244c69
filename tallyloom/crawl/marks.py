"""Labelling pages by the elements that they hold, such as a shop's error block or its product heading.

Only the parsed tree decides. A native search goes first and spares the parser the pages that cannot hold a mark
however it is spelled, which are nearly all of them when the marks are those of failures.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from html import unescape
from html.entities import html5
from operator import or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.crawl.tree import Page

# Unicode's control characters and noncharacters. A reference to one may be dropped when it is decoded.
_NON_PRINTABLE_CODE_POINTS = (
    *range(0x00, 0x20),
    *range(0x7F, 0xA0),
    *range(0xFDD0, 0xFDF0),
    *(plane * 0x10000 + last for plane in range(17) for last in (0xFFFE, 0xFFFF)),
)


class Marker(NamedTuple):
    """An element: its ``tag``, and maybe an ``attribute`` that ``equals`` or ``ends_with`` an ASCII text."""

    tag: str
    attribute: str | None = None
    equals: str | None = None
    ends_with: str = ""

    def is_in(self, page: Page) -> bool:
        elements = page.by_tag[self.tag]
        if self.attribute is None:
            return bool(elements)
        text = self.equals or self.ends_with
        elements = [
            element
            for element in elements
            if text in element.source or "&" in element.source
        ]
        values = (
            element.attributes[self.attribute]
            for element in elements
            if self.attribute in element.attributes
        )
        return any(
            self.equals in (None, value) and value.endswith(self.ends_with)
            for value in values
        )


MarkersByLabel = Mapping[str, Sequence[Marker]]


def classify_page(page: Page, labels: MarkersByLabel) -> str | None:
    """The first of the ``labels`` that has one of its marks in the page."""
    return next(
        (
            label
            for label, marks in labels.items()
            if any(mark.is_in(page) for mark in marks)
        ),
        None,
    )


def classify_html(html: Column, labels: MarkersByLabel) -> Column:
    """``label_of`` each page, and null for null HTML. Only pages that pass ``may_be_marked`` leave the JVM."""

    @F.arrow_udf("string")
    def label_pages(pages: pa.Array) -> pa.Array:
        found = [
            classify_page(Page(page.as_py()), labels) if page.is_valid else None
            for page in pages
        ]
        return pa.array(found, pa.string())

    return label_pages(F.when(may_contain_marker(html, labels), html))


def may_contain_marker(html: Column, labels: MarkersByLabel) -> Column:
    """True for every page whose tree holds a mark, and for some others. It takes linear time.

    A name stands in the page as it is, but for its case. A value stands there as it is, or else
    with a character reference in it, and that reference gives characters of the value or none at all.
    """
    marks = [mark for own in labels.values() for mark in own]
    values = [value for mark in marks if (value := mark.equals or mark.ends_with)]
    names = [
        mark.attribute or mark.tag
        for mark in marks
        if not (mark.equals or mark.ends_with)
    ]
    searches = [
        *map(html.contains, values),
        *(html.rlike(_case_insensitive_pattern(name)) for name in names),
    ]
    return reduce(
        or_,
        (
            [*searches, html.rlike(_char_reference_pattern(values))]
            if values
            else searches
        ),
    )


def _case_insensitive_pattern(name: str) -> str:
    """The pattern of a name. It begins at a hyphen if there is one, which is found without folding any case."""
    head, hyphen, tail = name.partition("-")
    return rf"-(?iu)\Q{tail}\E(?<=\Q{name}\E)" if hyphen else rf"(?iu)\Q{head}\E"


def _char_reference_pattern(values: Sequence[str]) -> str:
    """The pattern of the character references whose meaning is part of one of the values."""

    def fits(reference: str) -> bool:
        return any(unescape(reference) in value for value in values)

    numbers = [
        number
        for number in sorted({*map(ord, "".join(values)), *_NON_PRINTABLE_CODE_POINTS})
        if fits(f"&#{number};")
    ]
    decimal, hexadecimal = (
        "|".join(format(number, base) for number in numbers) for base in "dx"
    )
    named = "".join(f"|{re.escape(name)}" for name in html5 if fits(f"&{name}"))
    return f"&(?:#0*+(?:{decimal})(?![0-9])|(?i:#x0*+(?:{hexadecimal})(?![0-9a-f])){named})"
