"""Parse an HTML page into an element tree. Spark's ``xpath`` functions need well-formed XML, which web pages are not."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from html import unescape
from html.entities import html5

# From the HTML standard: void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = "address article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section"
_IMPLIED_END_TAGS = {
    **dict.fromkeys([*_BLOCK_TAGS.split(), "table", "ul"], {"p"}),
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    "li": {"p", "li"},
    "option": {"option"},
}
# Scope boundaries: the search for an element to close implicitly stops at these tags and skips all others.
_STRUCTURAL_TAGS = frozenset(
    [
        *_IMPLIED_END_TAGS,
        *"body button caption fieldset html object select tbody template".split(),
        "",
    ]
)
# Foreign elements contain XML, where ``<tag/>`` is self-closing. Raw text elements contain text up to their end tag.
_FOREIGN_TAGS = frozenset(["svg", "math"])
_RAW_TEXT_TAGS = ("script", "style", "title", "textarea")

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_TEXT_PATTERN = r"([^<]*+(?:<(?![a-z/!?])[^<]*+)*+)"
# A quote only opens a value after ``=``; an unclosed quote extends to the end of the page.
_ATTRIBUTE_VALUE_PATTERN = r"""=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_END_TAG_PATTERN = rf"</([a-z][^\s/>]*+)(?:>|(?:[^>=]++|{_ATTRIBUTE_VALUE_PATTERN})*+>)"
_TAG_ATTRIBUTES_PATTERN = rf"[^>=]*+(?:{_ATTRIBUTE_VALUE_PATTERN}[^>=]*+)*+"
_START_TAG_PATTERN = rf"<([a-z][^\s/>]*+)({_TAG_ATTRIBUTES_PATTERN})>"
_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
_TRUNCATED_PATTERN = r"<.*|\Z"
_TOKEN_RE = re.compile(
    f"{_TEXT_PATTERN}(?:{_END_TAG_PATTERN}|{_START_TAG_PATTERN}|{_COMMENT_PATTERN}|{_TRUNCATED_PATTERN})",
    _REGEX_FLAGS,
)
_RAW_TEXT_RE_BY_TAG = {
    tag: re.compile(rf"(?:[^<]++|<(?!/{tag}[\s/>]))*+", _REGEX_FLAGS)
    for tag in _RAW_TEXT_TAGS
}
# Consume all tokens up to the next link or raw text start tag in a single match.
_LINK_OR_RAW_TAG_PATTERN = rf"(?:a|{'|'.join(_RAW_TEXT_TAGS)})(?![^\s/>])"
_SKIPPED_MARKUP_PATTERN = rf"<(?:/|(?!{_LINK_OR_RAW_TAG_PATTERN}))[a-z][^\s/>]*+{_TAG_ATTRIBUTES_PATTERN}>|<(?![a-z/!?])|{_COMMENT_PATTERN}"
_NEXT_LINK_OR_RAW_TAG_RE = re.compile(
    rf"[^<]*+(?:(?:{_SKIPPED_MARKUP_PATTERN})[^<]*+)*+<({_LINK_OR_RAW_TAG_PATTERN})({_TAG_ATTRIBUTES_PATTERN})>",
    _REGEX_FLAGS,
)
_SELF_CLOSING_RE = re.compile(
    rf"(?:[^>=]*+{_ATTRIBUTE_VALUE_PATTERN})*+[^>=]++(?<=/)", _REGEX_FLAGS
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _REGEX_FLAGS
)
# In attribute values, a name followed by ``=`` is not an entity; otherwise ``?a=1&copy=2`` would decode to a copyright sign.
_ENTITY_RE = re.compile(r"&(?:#[a-z0-9]+;?|([a-z0-9]++(?:;|(?!=))))", _REGEX_FLAGS)
# Out-of-range code points decode to U+FFFD, but Python raises on numbers with thousands of digits, so truncate them first.
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_CHARS = 32_768


def _decode(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _decode_entity(entity: re.Match) -> str:
    return html5.get(entity[1], entity[0]) if entity[1] else _decode(entity[0])


def attributes_in(raw_attributes: str) -> dict[str, str]:
    """Parse the attributes that follow the name in a start tag. For duplicate names, keep the first value."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(
        raw_attributes
    ):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            name.lower(),
            _ENTITY_RE.sub(_decode_entity, value) if "&" in value else value,
        )
    return attributes


class MemoCache(dict):
    """Memoize ``compute`` for recent strings, since a shop's pages repeat tags. Unlike ``lru_cache``, it can be serialized to executors."""

    def __init__(self, compute: Callable[[str], object]):
        self._compute, self._characters = compute, 0

    def __missing__(self, text: str) -> object:
        if self._characters > _MAX_CACHED_CHARS:
            self.clear()
            self._characters = 0
        self._characters += len(text)
        self[text] = result = self._compute(text)
        return result


class Element:
    """An HTML element, spanning the descendants indexed between ``number`` and ``end`` (both exclusive) and a range of text nodes.

    ``block`` is the tag of the nearest structural ancestor, including the element itself. ``source`` is the raw attribute text.
    """

    __slots__ = "tag source parent block is_foreign number end text_start text_end _attributes".split()

    def __init__(
        self,
        tag: str,
        raw_attributes: str,
        parent: Element | None,
        number: int,
        text_start: int,
    ):
        self.tag = tag
        self.source = raw_attributes
        self.parent = parent
        self.block = tag if tag in _STRUCTURAL_TAGS else parent.block
        self.is_foreign = (
            tag in _FOREIGN_TAGS or parent is not None and parent.is_foreign
        )
        self.number = number
        self.end = number + 1
        self._attributes = None
        self.text_start = self.text_end = text_start

    @property
    def attributes(self) -> dict[str, str]:
        if self._attributes is None:
            self._attributes = attributes_in(self.source)
        return self._attributes


class Page:
    """A parsed page: elements and ``(text, parent)`` nodes in document order. Unclosed elements end with their parent."""

    def __init__(self, html: str):
        self.root = current = Element("", "", None, 0, 0)
        self.elements = elements = [current]
        self.texts = texts = []
        self.by_tag = by_tag = defaultdict(list)
        open_count = defaultdict(int)

        def close_through(tag: str, element: Element) -> Element:
            while True:
                element.end, element.text_end = len(elements), len(texts)
                open_count[element.tag] -= 1
                if element.tag == tag:
                    return element.parent
                element = element.parent

        tokens = _TOKEN_RE.finditer(html)
        while token := next(tokens, None):
            text, end_tag, tag, raw_attributes = token.groups()
            if text:
                texts.append((_decode(text) if "&" in text else text, current))
            if end_tag == current.tag:
                current.end, current.text_end = len(elements), len(texts)
                open_count[end_tag] -= 1
                current = current.parent
            elif tag:
                if (tag := tag.lower()) in _IMPLIED_END_TAGS:
                    while current.block in _IMPLIED_END_TAGS[tag]:
                        current = close_through(current.block, current)
                elif (
                    tag == "a"
                    and open_count[tag]
                    and _is_in_inline_scope(by_tag[tag][-1], current)
                ):
                    current = close_through(tag, current)
                element = Element(
                    tag, raw_attributes, current, len(elements), len(texts)
                )
                elements.append(element)
                by_tag[tag].append(element)
                if (
                    tag in _VOID_TAGS
                    or element.is_foreign
                    and _SELF_CLOSING_RE.fullmatch(raw_attributes)
                ):
                    continue
                current = element
                open_count[tag] += 1
                if tag in _RAW_TEXT_RE_BY_TAG and (
                    raw_text := _RAW_TEXT_RE_BY_TAG[tag].match(html, token.end())[0]
                ):
                    texts.append(
                        (
                            (
                                raw_text
                                if tag in ("script", "style")
                                else _decode(raw_text)
                            ),
                            element,
                        )
                    )
                    tokens = _TOKEN_RE.finditer(html, token.end() + len(raw_text))
            elif end_tag and open_count[end_tag := end_tag.lower()]:
                current = close_through(end_tag, current)
        close_through("", current)


def extract_hrefs(html: str) -> list[str]:
    """Return the ``href`` of each link that ``Page`` would find, usually without building the tree."""
    link_attributes, position = [], 0
    while token := _NEXT_LINK_OR_RAW_TAG_RE.match(html, position):
        tag, raw_attributes, position = token[1].lower(), token[2], token.end()
        if tag == "a":
            link_attributes.append(raw_attributes)
        elif _SELF_CLOSING_RE.fullmatch(raw_attributes):
            # Fall back to a full parse: only the tree shows whether ``<title/>`` is self-closing or starts raw text.
            link_attributes = [link.source for link in Page(html).by_tag["a"]]
            break
        else:
            position = _RAW_TEXT_RE_BY_TAG[tag].match(html, position).end()
    return [
        href
        for raw_attributes in link_attributes
        if (href := attributes_in(raw_attributes).get("href")) is not None
    ]


def _is_in_inline_scope(outer: Element, element: Element) -> bool:
    """Return whether ``element`` is ``outer``, or a descendant of it with no structural element in between."""
    while element.number > outer.number and element.tag not in _STRUCTURAL_TAGS:
        element = element.parent
    return element is outer
