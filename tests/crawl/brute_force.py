"""Row-by-row reference implementations of the crawl jobs, using ``html.parser`` and sharing no code with the jobs."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cached_property
from html.parser import HTMLParser
from itertools import count
from urllib.parse import unquote, urljoin, urlsplit

import pyarrow.parquet as pq


class Node:
    def __init__(
        self,
        tag: str | None,
        attributes: dict,
        parent: "Node | None",
        text: str | None = None,
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.text = text
        self.children = []
        if parent:
            parent.children.append(self)

    def descendants(self) -> Iterator["Node"]:
        for child in self.children:
            yield child
            yield from child.descendants()

    def ancestors(self) -> Iterator["Node"]:
        if self.parent:
            yield self.parent
            yield from self.parent.ancestors()

    def all(
        self,
        tag: str,
        attr: str | None = None,
        matcher: str | Callable[[str], bool] | None = None,
    ) -> list["Node"]:
        def matches(node: Node) -> bool:
            value = node.attributes.get(attr)
            return (
                not attr
                or value is not None
                and (
                    not matcher
                    or (matcher(value) if callable(matcher) else value == matcher)
                )
            )

        return [
            node
            for node in self.descendants()
            if node.tag and tag in ("*", node.tag) and matches(node)
        ]

    def kids(self, tag: str) -> list["Node"]:
        return [child for child in self.children if child.tag == tag]


def texts_under(root: Node, nodes: list[Node]) -> list[str]:
    return [
        node.text
        for node in root.descendants()
        if node.text and set(node.ancestors()) & set(nodes)
    ]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("#page", {}, None)

    def handle_starttag(self, tag, attrs):
        if tag == self.current.tag and tag in ("li", "p"):
            self.current = self.current.parent
        node = Node(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        if tag not in ("br", "img", "meta", "input", "link", "hr"):
            self.current = node

    def handle_endtag(self, tag):
        open_nodes = [
            node
            for node in (self.current, *self.current.ancestors())
            if node.tag == tag
        ]
        self.current = open_nodes[0].parent if open_nodes else self.current

    def handle_data(self, data):
        Node(None, {}, self.current, data)


class Capture:
    def __init__(self, row: dict):
        vars(self).update(row)
        self.address = self.url if self.final_url is None else self.final_url

    @cached_property
    def root(self) -> Node:
        builder = _TreeBuilder()
        builder.feed(self.html or "")
        builder.close()
        return builder.root

    @cached_property
    def state(self) -> str:
        if self.status in (400, 403, 404, 408, 429, 500, 502, 503, 504, 522, 524):
            return "retry_status"
        if not self.html or self.status is not None and self.status // 100 != 2:
            return "failed"
        if self.root.all("div", "data-qa-error-block") or self.root.all(
            "uc-502-error-page"
        ):
            return "error_page"
        if self.root.all("script", "src", lambda src: src.endswith("/qauth_utm_v2.js")):
            return "challenge"
        return (
            "out_of_stock"
            if self.root.all("div", "data-qa", "out-of-stock-lable")
            else "usable"
        )

    @property
    def accepted(self) -> bool:
        return self.state == "usable" and self.attempt <= {
            "list_b": 100,
            "product_b": 101,
        }.get(self.kind, 15)

    @cached_property
    def links(self) -> list[tuple]:
        """Return a ``(pos, href, dst, text, kind)`` tuple for each link."""
        links = []
        for pos, link in enumerate(self.root.all("a", "href"), 1):
            get_attr = link.attributes.get
            kind = (
                "product"
                if get_attr("data-qa") == "product-name"
                or get_attr("itemprop") == "name"
                else "other"
            )
            if (
                get_attr("data-qa-pagination-item") == "right"
                or get_attr("id") == "navigation_3_next_page test"
            ):
                kind = "next"
            links.append(
                (
                    pos,
                    get_attr("href"),
                    urljoin(self.address, get_attr("href")),
                    "".join(texts_under(link, [link])),
                    kind,
                )
            )
        return links


def load_captures(folder: str) -> list[Capture]:
    return [
        Capture(row)
        for row in pq.read_table(f"{folder}/captures.parquet")
        .sort_by("capture_id")
        .to_pylist()
    ]


def group_by_run(captures: list[Capture]) -> dict[str, list[Capture]]:
    runs = defaultdict(list)
    for capture in captures:
        runs[capture.run_id].append(capture)
    return runs


def url_key(url: str) -> str:
    base, _, query = url.partition("#")[0].partition("?")
    return f"{base}?{'&'.join(sorted(query.split('&')))}" if query else base


def find_start_page(run: list[Capture]) -> Capture | None:
    return next(
        (capture for capture in run if capture.kind == "start_a" and capture.accepted),
        None,
    )


def category_links(run: list[Capture]) -> dict[str, tuple]:
    start_page = find_start_page(run)
    categories = {
        name
        for name in (start_page and start_page.categories or [])
        if name is not None
    }
    return {
        name: next(
            (link[:3] for link in start_page.links if name in link[3]), (None,) * 3
        )
        for name in categories
    }


def pagination_walks(run: list[Capture]) -> dict[str, list[Capture]]:
    page_limits = {
        capture.url: None
        for capture in run
        if capture.kind == "list_b" and capture.is_start
    }
    page_limits |= {
        dst: find_start_page(run).page_limit
        for _, _, dst in category_links(run).values()
        if dst is not None
    }
    pages_by_url = {
        capture.url: capture
        for capture in reversed(run)
        if capture.kind[:4] == "list" and capture.accepted
    }
    pages_by_seed = {}
    for seed, limit in page_limits.items():
        visited, page = pages_by_seed.setdefault(seed, []), pages_by_url.get(seed)
        while page and page not in visited and (limit is None or len(visited) < limit):
            visited.append(page)
            page = pages_by_url.get(
                next((link[2] for link in page.links if link[4] == "next"), None)
            )
    return pages_by_seed


def crawl_depths(run: list[Capture]) -> dict[str, int | None]:
    def strip_fragment(url: str) -> str:
        return url.partition("#")[0]

    depths, level_urls = {}, {
        strip_fragment(capture.url) for capture in run if capture.is_start
    }
    for depth in count():
        if not level_urls:
            return {
                strip_fragment(capture.url): depths.get(strip_fragment(capture.url))
                for capture in run
            }
        depths |= dict.fromkeys(level_urls, depth)
        sources = [
            capture
            for capture in run
            if strip_fragment(capture.url) in level_urls and capture.state == "usable"
        ]
        level_urls = {
            strip_fragment(link[2]) for capture in sources for link in capture.links
        } - set(depths)


def frontier(run: list[Capture]) -> dict[str, tuple]:
    pending = {}
    for capture in run:
        if capture.kind[:4] == "list" and capture.state == "usable":
            for _, _, dst, _, kind in capture.links:
                attempt_states = [
                    other.state for other in run if url_key(other.url) == url_key(dst)
                ]
                if kind != "other" and "usable" not in attempt_states:
                    pending.setdefault(
                        url_key(dst), (kind, capture.capture_id, len(attempt_states))
                    )
    return pending


def page_path(url: str) -> tuple[str, str, str]:
    parts = urlsplit(url)
    *folders, stem = [
        segment for segment in unquote(parts.path).split("/") if segment
    ] or [""]
    stem += "".join(
        f"_{unquote(part)}"
        for part in (parts.query.replace("&", "_"), parts.fragment)
        if part
    )
    return unquote(parts.netloc), "/".join(folders), stem or "_"


def file_names(run: list[Capture]) -> dict[int, tuple[str, str]]:
    used_paths, paths_by_id = set(), {}
    for capture in run:
        if capture.html is not None:
            host, folder, stem = page_path(capture.address)
            base = f"{folder}/{stem}" if folder else stem
            candidates = (
                (host, f"{base}-{n}.html" if n else f"{base}.html") for n in count()
            )
            used_paths.add(
                path := next(
                    candidate for candidate in candidates if candidate not in used_paths
                )
            )
            paths_by_id[capture.capture_id] = path
    return paths_by_id
