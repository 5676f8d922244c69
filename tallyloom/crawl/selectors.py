"""Selector DSL for page layouts: steps select elements, and fields extract values from them.

Fields only extract raw strings. Defaults, conditional logic and cleaning are left to Spark expressions.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping, Sequence
from operator import attrgetter
from typing import NamedTuple

from tallyloom.crawl.tree import Element, Page, MemoCache, attributes_in

# A step takes and returns distinct elements in document order, and mutates neither list.
Step = Callable[[Page, list[Element]], list[Element]]


class Field(NamedTuple):
    """A Spark data type and a function that reads a value of that type relative to an element."""

    kind: str
    read: Callable[[Page, Element], object]


Fields = Mapping[str, Field]

_get_element_number = attrgetter("number")


def descendant(tag: str, attribute: str | None = None, pattern: str = ".*") -> Step:
    """Select descendants by ``tag`` (``*`` for any) and, optionally, an ``attribute`` that fully matches ``pattern``."""
    fullmatch = re.compile(pattern, re.DOTALL).fullmatch

    def has_match(source: str) -> bool:
        value = (
            attributes_in(source).get(attribute)
            if attribute in source.lower()
            else None
        )
        return value is not None and fullmatch(value) is not None

    match_cache = MemoCache(has_match)

    def step(page: Page, elements: list[Element]) -> list[Element]:
        descendants = candidates = page.elements if tag == "*" else page.by_tag[tag]
        if tag == "*" or not elements or elements[0] is not page.root:
            descendants, stop = [], 0
            for element in elements:
                start = bisect_right(
                    candidates, element.number, stop, key=_get_element_number
                )
                stop = bisect_left(
                    candidates, element.end, start, key=_get_element_number
                )
                descendants += candidates[start:stop]
        return (
            descendants
            if attribute is None
            else [node for node in descendants if match_cache[node.source]]
        )

    return step


def child(tag: str, nth: int | None = None) -> Step:
    """Select children with the given ``tag``, or only the ``nth`` such child (1-based)."""
    return _make_step(
        lambda page, element: _find_siblings(
            page, element.number + 1, element.end, tag, nth
        )
    )


def following_sibling(tag: str, nth: int) -> Step:
    """Select the ``nth`` following sibling with the given ``tag``."""
    return _make_step(
        lambda page, element: _find_siblings(
            page, element.end, element.parent.end, tag, nth
        )
    )


def parent(page: Page, elements: list[Element]) -> list[Element]:
    return sorted(
        {element.parent for element in elements if element.parent},
        key=_get_element_number,
    )


def self_or_below(page: Page, elements: list[Element]) -> list[Element]:
    return sorted(
        {
            node
            for element in elements
            for node in page.elements[element.number : element.end]
        },
        key=_get_element_number,
    )


def first(page: Page, elements: list[Element]) -> list[Element]:
    return elements[:1]


def attribute(name: str, *steps: Step) -> Field:
    """Extract the attribute value from the first match that has it, or null if none does."""

    def read(page: Page, matches: list[Element]) -> str | None:
        for element in matches:
            if name in element.attributes:
                return element.attributes[name]
        return None

    return _make_field("string", steps, read)


def visible_text(*steps: Step) -> Field:
    """Extract the text of the first match, excluding scripts and styles, or null if nothing matches."""

    def read(page: Page, matches: list[Element]) -> str | None:
        if not matches:
            return None
        nodes = page.texts[matches[0].text_start : matches[0].text_end]
        return "".join(
            [text for text, owner in nodes if owner.tag not in ("script", "style")]
        )

    return _make_field("string", steps, read)


def all_text(*steps: Step) -> Field:
    """Concatenate the text of all matches and their descendants."""
    return _make_field(
        "string",
        steps,
        lambda page, matches: "".join(
            [text for text, _ in _collect_text_nodes(page, matches)]
        ),
    )


def own_text(*steps: Step) -> Field:
    """Concatenate the text directly inside the matches, excluding the text of their children."""
    return _make_field(
        "string",
        steps,
        lambda page, matches: "".join(
            t for t, owner in _collect_text_nodes(page, matches) if owner in matches
        ),
    )


def text_nodes(*steps: Step) -> Field:
    return _make_field(
        "array<string>",
        steps,
        lambda page, matches: [text for text, _ in _collect_text_nodes(page, matches)],
    )


def start_tag(*steps: Step) -> Field:
    """Extract the tag name and attributes of the first match."""
    kind = (
        "struct<name: string, attributes: array<struct<name: string, value: string>>>"
    )
    return _make_field(
        kind,
        steps,
        lambda _, matches: (
            (matches[0].tag, list(matches[0].attributes.items())) if matches else None
        ),
    )


def record(fields: Fields) -> Field:
    """Combine several fields read from the same element into a struct."""
    readers = [field.read for field in fields.values()]
    kind = ", ".join(f"`{name}`: {field.kind}" for name, field in fields.items())
    return Field(
        f"struct<{kind}>",
        lambda page, element: tuple([read(page, element) for read in readers]),
    )


def each(*steps: Step, **fields: Field) -> Field:
    """Extract an array with one struct of ``fields`` per match."""
    kind, read = record(fields)
    return _make_field(
        f"array<{kind}>",
        steps,
        lambda page, matches: [read(page, element) for element in matches],
    )


def one(*steps: Step, **fields: Field) -> Field:
    """Extract a struct of ``fields`` from the first match, or null if nothing matches."""
    kind, read = record(fields)
    return _make_field(
        kind, steps, lambda page, matches: read(page, matches[0]) if matches else None
    )


def _make_field(
    kind: str,
    steps: Sequence[Step],
    extract_value: Callable[[Page, list[Element]], object],
) -> Field:
    def read(page: Page, element: Element) -> object:
        matches = [element]
        for step in steps:
            if not (matches := step(page, matches)):
                break
        return extract_value(page, matches)

    return Field(kind, read)


def _make_step(select: Callable[[Page, Element], list[Element]]) -> Step:
    def step(page: Page, elements: list[Element]) -> list[Element]:
        if len(elements) == 1:
            return select(page, elements[0])
        return sorted(
            {node for element in elements for node in select(page, element)},
            key=_get_element_number,
        )

    return step


def _find_siblings(
    page: Page, number: int, end: int, tag: str, nth: int | None
) -> list[Element]:
    siblings = []
    while number < end:
        element = page.elements[number]
        if element.tag == tag:
            siblings.append(element)
        number = element.end
    return siblings[nth - 1 : nth] if nth else siblings


def _collect_text_nodes(
    page: Page, elements: list[Element]
) -> list[tuple[str, Element]]:
    """Return the text nodes under the elements, without duplicates even when matches are nested."""
    if len(elements) == 1:
        return page.texts[elements[0].text_start : elements[0].text_end]
    nodes, offset = [], 0
    for element in elements:
        nodes += page.texts[max(offset, element.text_start) : element.text_end]
        offset = max(offset, element.text_end)
    return nodes
