"""Plain Python, page-by-page reference implementation of extraction and export. Shares no code with the jobs."""

from collections.abc import Iterator
from itertools import count
from urllib.parse import urljoin

from tests.crawl.brute_force import (
    Capture,
    Node,
    file_names,
    texts_under,
    url_key,
    pagination_walks,
)

_PRICE_BLOCKS = ("product-primary-price", "product-old-new-price")


def find_all(nodes: list[Node], *selector) -> list[Node]:
    return list(dict.fromkeys(match for node in nodes for match in node.all(*selector)))


def nth_children(
    nodes: list[Node], tag: str, position: int | None = None
) -> list[Node]:
    return [
        child
        for node in nodes
        for child in (
            node.kids(tag)[position - 1 : position] if position else node.kids(tag)
        )
    ]


def visible_text(nodes: list[Node]) -> str | None:
    if not nodes:
        return None
    texts = (
        node.text
        for node in nodes[0].descendants()
        if node.text and node.parent.tag not in ("script", "style")
    )
    return " ".join("".join(texts).split())


def first_attribute(nodes: list[Node], name: str) -> str | None:
    return next(
        (node.attributes[name] for node in nodes if name in node.attributes), None
    )


def number(text: str | None) -> tuple[bool, float]:
    try:
        value = float(text.replace(",", "."))
    except (AttributeError, ValueError):
        value = 0.0
    return (True, 0.0) if value != value else (False, value)


def with_unique_names(pairs: list[tuple[str, str | None]]) -> dict:
    record = {}
    for name, value in pairs:
        record[
            next(
                candidate
                for n in count()
                if (candidate := f"{name}_{n}" if n else name) not in record
            )
        ] = value
    return record


def parse_cards_a(page: Capture) -> list[dict]:
    cards = []
    for link in page.root.all("a", "data-qa", "product-name"):
        href = link.attributes.get("href")
        price_block = find_all(
            list(link.ancestors())[1:2], "div", "data-qa", _PRICE_BLOCKS.__contains__
        )[:1]
        prices = [
            visible_text(
                nth_children(nth_children(price_block, "div", row), "span", cell)
            )
            for row in (2, 3)
            for cell in (1, 2)
        ]
        if first_attribute(price_block, "data-qa") == "product-primary-price":
            prices = [
                visible_text(nth_children(price_block, "p", 1)),
                visible_text(nth_children(price_block, "p", 2)),
                "",
                "",
            ]
        cards.append(
            {
                "list_url": page.address,
                "list_title": visible_text(page.root.all("h1", "data-qa-title")),
                "list_city": visible_text(
                    page.root.all("button", "data-qa", "header-regions-button")
                ),
                "prod_dom_url": href,
                "prod_abs_url": None if href is None else urljoin(page.address, href),
                "prod_list_name": visible_text([link]),
                "prod_list_sku": visible_text(
                    link.parent.all("span", "data-qa-product-article")
                ),
                **{
                    f"prod_list_{name}": v
                    for name, v in zip(
                        ("price", "unit", "old_price", "old_unit"), prices
                    )
                },
            }
        )
    return cards


def parse_details_a(page: Capture) -> tuple[dict, bool]:
    breadcrumbs = [
        visible_text([node])
        for node in page.root.all("span", "data-testid", "breadcrumbItemName")
    ]
    title = page.root.all("div", "data-testid", "product-title_mf-pdp")[:1]
    sku = page.root.all("meta", "itemprop", "sku")
    fields = {
        "city": visible_text(
            page.root.all("button", "data-qa", "header-regions-button")
        ),
        "breadcrumbs": " > ".join(breadcrumbs),
        "last_breadcrumb": breadcrumbs[-1] if breadcrumbs else None,
        "sku_text": visible_text(
            nth_children(nth_children(nth_children(title, "div"), "div"), "span")
        ),
        "sku": first_attribute(sku[:1], "content"),
        "name": visible_text(find_all(find_all(title, "h1"), "span")),
        "availability": visible_text(
            page.root.all("div", "data-testid", "availability_mf-pdp")
        ),
    }
    return fields, not sku or any(
        fields[name] is None for name in ("city", "sku_text", "name", "availability")
    )


def parse_prices_a(page: Capture) -> tuple[dict, bool]:
    field_names = "price_view fract_view currency_view unit_view price_new unit_new price_old unit_old price priceCurrency"
    regular_price, values, container = (
        page.root.all("showcase-price-view", "slot", "primary-price"),
        [None] * 8,
        [],
    )
    if regular_price:
        slots = ("price", "fract", "currency", "unit")
        values = [
            visible_text(regular_price[0].all("span", "slot", slot)) or ""
            for slot in slots
        ] + [""] * 4
        container = [regular_price[0].parent]
    elif discount_markers := page.root.all("div", "data-qa", "oph-price"):
        siblings = discount_markers[0].parent.kids("div")
        next_siblings = siblings[siblings.index(discount_markers[0]) + 1 :]
        values = [""] * 4 + [
            visible_text(nth_children(next_siblings[row : row + 1], "span", cell))
            for row in (0, 1)
            for cell in (1, 2)
        ]
        container = list(discount_markers[0].ancestors())[1:2]
    meta_tags = [
        find_all(nth_children(container, "div"), "meta", "itemprop", name)[:1]
        for name in ("price", "priceCurrency")
    ]
    failed = None in values or [] in meta_tags
    values += [first_attribute(meta, "content") for meta in meta_tags]
    return {
        name: None if failed else value
        for name, value in zip(field_names.split(), values)
    }, failed


def parse_specs_a(page: Capture) -> list[tuple]:
    return [
        (visible_text(row.all("dt")), visible_text(row.all("dd")))
        for spec_list in page.root.all("dl")
        for row in spec_list.all("div")
    ]


def _parse_city_b(page: Capture) -> str:
    return "".join(
        texts_under(
            page.root,
            page.root.all("a", "class", lambda classes: "city" in classes)[:1],
        )
    )


def parse_cards_b(page: Capture) -> list[tuple[str | None, dict, list[tuple], str]]:
    """Return the URL, fixed fields, small-print attributes and stock status of each product card."""
    cards = []
    for card in page.root.all(
        "article", "itemtype", lambda item_type: item_type.endswith("/Product")
    ):

        def get_text(nodes: list[Node], card: Node = card) -> str:
            return "".join(texts_under(card, nodes))

        links = card.all("a", "itemprop", "name")
        price_list = card.all("span", "class", "price-list")
        fields = {
            "list_url": page.address,
            "list_title": "".join(texts_under(page.root, page.root.all("h1"))),
            "list_city": _parse_city_b(page),
            "list_name": get_text(links),
            "list_price_text": get_text(
                find_all(price_list, "span", "data-repid_price")
            ),
            "list_price_attr": first_attribute(
                find_all(price_list, "span"), "data-repid_price"
            ),
            "list_price_hidden": get_text(
                find_all(price_list, "span", "itemprop", "price")
            ),
            "list_price_older": get_text(card.all("span", "class", "price-older")),
            "list_discount": get_text(card.all("div", "class", "b_discount_amount")),
            "list_meas": get_text(card.all("span", "class", "measure")),
        }
        top_texts = [
            get_text([node])
            for node in find_all(
                card.all("div", "itemprop", "description"), "small", "class", "sku"
            )
        ]
        bottom_texts = [
            get_text([node])
            for node in find_all(
                card.all("div", "class", "small-bottom"), "small", "class", "sku"
            )
        ]
        pairs = [
            (text if ":" in text else f"sku_top_{i}:{text}").split(":", 1)
            for i, text in enumerate(top_texts, 1)
        ]
        pairs += [
            ({1: "country", 2: "weight"}.get(i, f"sku_bottom_{i}"), text)
            for i, text in enumerate(bottom_texts, 1)
        ]
        href = first_attribute(links, "href")
        cards.append(
            (
                None if href is None else urljoin(page.address, href),
                fields,
                [(f"list_{label.strip()}", value.strip()) for label, value in pairs],
                get_text(card.all("span", "class", lambda classes: "stock" in classes)),
            )
        )
    return cards


def parse_details_b(page: Capture) -> dict:
    root = page.root
    breadcrumb_lists = root.all(
        "ul", "itemtype", lambda item_type: item_type.endswith("/BreadcrumbList")
    )
    breadcrumbs = texts_under(
        root, find_all(find_all(breadcrumb_lists, "li"), "span", "itemprop", "name")
    )
    price_nodes = root.all("div", "id", "mnogo_prd_price")

    def get_price_block_text(class_name: str) -> str:
        return "".join(
            texts_under(
                root,
                find_all(
                    [node.parent for node in price_nodes],
                    "div",
                    "class",
                    lambda classes: class_name in classes,
                ),
            )
        )

    return {
        "city": _parse_city_b(page),
        "breadcrumbs": " > ".join(breadcrumbs),
        "last_breadcrumb": next(iter(breadcrumbs[-2:]), None),
        "name": "".join(texts_under(root, root.all("h2", "itemprop", "name"))),
        "price": first_attribute(price_nodes, "data-repid_price"),
        "price_text": "".join(
            node.text
            for node in root.descendants()
            if node.text and node.parent in price_nodes
        ),
        "price_old": get_price_block_text("price-old"),
        "price_discount": get_price_block_text("b_discount_amount"),
        "meas": "".join(texts_under(root, root.all("*", "class", "pack"))),
    }


def parse_attributes_b(page: Capture) -> list[tuple]:
    root = page.root
    overview = page.root.all("div", "id", "overview")

    def get_span_text(row: Node, class_name: str) -> str:
        return "".join(
            texts_under(
                row,
                row.all("span", "class", lambda classes: class_name in classes.split()),
            )
        ).strip()

    param_rows = find_all(
        overview, "div", "class", lambda classes: "wrap-param" in classes
    )
    first_paragraphs = [
        p for p in find_all(overview, "p") if p.parent.kids("p")[0] is p
    ]
    spec_rows = nth_children(root.all("section", "id", "product-technicals"), "div")
    return [
        *(
            (
                f"Описание {get_span_text(row, 'param').rstrip(':').strip()}",
                get_span_text(row, "value"),
            )
            for row in param_rows
        ),
        ("Описание топ", " ".join(texts_under(root, first_paragraphs))),
        (
            "Описание текст",
            "".join(
                texts_under(
                    root, find_all(root.all("section", "id", "product-desc"), "p")
                )
            ),
        ),
        *(
            tuple(
                "".join(texts_under(row, nth_children([row], "span", cell)))
                for cell in (1, 2)
            )
            for row in spec_rows
        ),
    ]


def cards_by_product(captures: list[Capture]) -> dict[tuple, list[tuple]]:
    cards_by_key = {}
    for page in captures:
        for pos, (url, fields, *_) in enumerate(
            parse_cards_b(page) if page.kind == "list_b" else [], 1
        ):
            if url is not None:
                cards_by_key.setdefault((page.run_id, url_key(url)), []).append(
                    (page.capture_id, pos, url, fields)
                )
    return cards_by_key


def enriched_cards(captures: list[Capture]) -> Iterator[tuple]:
    product_pages = {
        (p.run_id, url_key(p.url)): p
        for p in reversed(captures)
        if p.kind == "product_b" and p.accepted
    }
    for key, [(capture_id, _, _, card), *_] in cards_by_product(captures).items():
        if page := product_pages.get(key):
            details = parse_details_b(page)
            card_values = (capture_id, card["list_name"], card["list_price_attr"])
            yield *key, *card_values, page.capture_id, details["name"], details["price"]


def _reachable_pages(run_captures: list[Capture], kind: str) -> list[Capture]:
    reachable = {
        page for walk in pagination_walks(run_captures).values() for page in walk
    }
    return [page for page in run_captures if page.kind == kind and page in reachable]


def records_a(run_captures: list[Capture]) -> list[dict]:
    """Return the layout A records of one run in crawl order."""
    file_names_by_id = file_names(run_captures)
    products = {}
    for page in run_captures:
        if page.kind == "product_a" and page.accepted:
            (details, details_failed), (prices, prices_failed), specs = (
                parse_details_a(page),
                parse_prices_a(page),
                parse_specs_a(page),
            )
            if not (
                details_failed or prices_failed or any(None in spec for spec in specs)
            ):
                page_fields = {
                    "url": page.address,
                    "filename": file_names_by_id[page.capture_id][1],
                    **details,
                    **prices,
                }
                products.setdefault(
                    page.url, with_unique_names([*page_fields.items(), *specs])
                )
    cards = [
        card
        for page in _reachable_pages(run_captures, "list_a")
        for card in parse_cards_a(page)
        if None not in card.values()
    ]
    return [card | products.get(card["prod_abs_url"], {}) for card in cards]


def sorted_records_a(run_captures: list[Capture]) -> list[dict]:
    return sorted(
        records_a(run_captures),
        key=lambda r: (
            r["prod_list_sku"],
            r["prod_list_name"],
            number(r["prod_list_price"]),
            r["prod_dom_url"],
        ),
    )


def records_b(run_captures: list[Capture]) -> list[dict]:
    """Return the layout B records of one run in crawl order."""
    file_names_by_id = file_names(run_captures)
    cards = {}
    records = {}
    for page in _reachable_pages(run_captures, "list_b"):
        for url, fields, card_attributes, stock in parse_cards_b(page):
            if url is not None:
                cards.setdefault(
                    url_key(url),
                    [*fields.items(), *card_attributes, ("list_instock", stock)],
                )
    for page in run_captures:
        if (
            page.kind == "product_b"
            and page.accepted
            and (key := url_key(page.url)) in cards
        ):
            page_fields = {
                "url": page.address,
                "filename": file_names_by_id[page.capture_id][1],
                **parse_details_b(page),
            }
            records.setdefault(
                key,
                with_unique_names(
                    [*cards[key], *page_fields.items(), *parse_attributes_b(page)]
                ),
            )
    return list(records.values())


def sorted_records_b(run_captures: list[Capture]) -> list[dict]:
    def sort_key(record: dict) -> tuple:
        text_keys = [
            record.get(name) or "" for name in ("Артикул", "Код товара", "name")
        ]
        return *text_keys, number(record["price"]), record["url"]

    return sorted(records_b(run_captures), key=sort_key)


def cells(run_id: str, records: list[dict]) -> list[tuple]:
    columns = list(dict.fromkeys(name for record in records for name in record))
    return [
        (run_id, row_index, columns.index(name), name, value)
        for row_index, record in enumerate(records)
        for name, value in record.items()
        if value
    ]
