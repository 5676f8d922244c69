"""Small synthetic crawls with deliberately malformed or misleading markup."""

from datetime import timedelta

from tests.support import utc_datetime

HOST = "https://shop.example"

SELF_CLOSING_ICONS = '<svg><title/><path d="M0"/></svg><svg><svg></svg><STYLE type="text/css" /></svg><math><script/></math>'
UNCLOSED_SPECS = (
    "<div><dt><span>Colour<dd><b>white</div><div><dt><i><b>Size<dd><p><em>large</div>"
)

_CITY_A = '<button data-qa="header-regions-button">\n Town&nbsp;</button>'
_DECOY_MARKUP = """<!-- <div data-qa-error-block><a href="/no">no</a> -->
    <script>document.write('<div data-qa="out-of-stock-lable"><a href="/no">no</a>')</script>"""
_REGULAR_PRICE = '<div data-qa="product-primary-price"><p>{}<p>per can</div>'
_DISCOUNTED_PRICE = """<div data-qa="product-old-new-price"><div>-20%</div><div><span>1 200</span><span>per can</span></div>
    <div><span>1 500</span><span>per can</span></div></div>"""
_OFFER = '<div><meta itemprop="price" content=" 12.5"/><META ITEMPROP=priceCurrency content=RUB></div>'
_PRICE_VIEW = '<div><showcase-price-view slot="primary-price"><span slot="price">12</span></showcase-price-view>{}</div>'
_MARKDOWN_PRICE = """<div><div><div data-qa="oph-price"></div><hr><div><span>10</span><span>per can</span></div>
    <div><span>12</span><span>per can</span></div></div>{}</div>"""


def make_capture(kind: str, path: str, html: str | None, **changes: object) -> dict:
    defaults = {
        "run_id": f"run-{kind[-1]}",
        "shop": "shop.example",
        "attempt": 1,
        "status": 200,
        "is_start": False,
    }
    return {**defaults, "kind": kind, "url": HOST + path, "html": html, **changes}


def with_ids_and_timestamps(captures: list[dict]) -> list[dict]:
    """Add sequential capture IDs and timestamps that include ties and cross midnight."""
    start = utc_datetime("2023-03-01 23:59:30")
    return [
        {
            "capture_id": i,
            "captured_at": start + timedelta(seconds=i // 20 * 30),
            **capture,
        }
        for i, capture in enumerate(captures)
    ]


def list_a(*cards: tuple[str | None, str, str], next_page: str | None = None) -> str:
    html = f"{_DECOY_MARKUP}<H1 data-qa-title>Paint<style>h1{{}}</style></H1>{_CITY_A}"
    for href, sku, price_html in cards:
        link = f'<a data-qa="product-name"{f" href={href}" if href else ""}> White\n"1,2"</a>'
        html += f"<div><div>{link}<span data-qa-product-article>{sku}</span></div>{price_html}</div>"
    return html + (
        f'<a data-qa-pagination-item="right" href="{next_page}">next</a>'
        if next_page
        else ""
    )


def product_a(
    prices: str = _PRICE_VIEW.format(_OFFER),
    specs: str = "",
    sku: str = "1",
    stock: str = "availability",
) -> str:
    return f"""<span data-testid="breadcrumbItemName">Home</span><span data-testid="breadcrumbItemName"> </span>
        {_CITY_A}<meta itemprop="sku" {f'content="{sku}"' if sku else ""}>
        <div data-testid="product-title_mf-pdp"><div><div><span>Art. {sku}</span></div></div>
        <h1><span>Wh<script>x()</script>ite</span></h1></div>
        <div data-testid="{stock}_mf-pdp">In stock: {sku}</div>{prices}<dl>{specs}</dl>"""


def list_b(*hrefs: str | None, next_page: str | None = None) -> str:
    html = (
        '<h1>Pa</h1><h1>int </h1><a class="top-city">Town</a><a class="city">Other</a>'
    )
    for href in hrefs:
        html += f"""<article itemtype="http://schema.example/Product"><a itemprop="name">New: </a>
            <a itemprop="name" {f'href="{href}"' if href else ""}>White</a>
            <span class="price-list">
            <span data-repid_price="12.5">12,5 <span data-repid_price="9">r.</span></span></span>
            <div itemprop="description"><small class="sku">Code: A:1</small><small class="sku">new</small>
            <small class="sku">instock&nbsp;:</small></div>
            <div class="small-bottom"><small class="sku">Finland</small><small class="sku"></small>
            <small class="sku">box</small></div><span class="in-stock">yes</span></article>"""
    return html + (
        f'<a id="navigation_3_next_page test" href="{next_page}">next</a>'
        if next_page
        else ""
    )


def product_b(
    price: str = "12.5",
    article: str = " A1",
    trail: tuple[str, ...] = ("Home", "Paint", "White"),
) -> str:
    breadcrumbs = "".join(
        f'<li><span itemprop="name">{crumb}</span>' for crumb in trail
    )
    return f"""<ul itemtype="http://schema.example/BreadcrumbList">{breadcrumbs}</ul><h2 itemprop="name">White</h2>
        <div><div id="mnogo_prd_price" data-repid_price="{price}">12,5<b>r.</b> <!-- x --> !</div>
        <div class="price-old">15</div></div><i class="pack">per <i class="pack">can</i></i>
        <div id="overview"><div class="wrap-param"><span class="x param">Brand : ::</span><span class="params">no</span>
        <span class="value"> X </span></div><p>One<b>two</b></p><p>no</p><div><p>three</p></div></div>
        <section id="product-desc"><p>A,\r\n"B"<p>1 < 2</section>
        <section id="product-technicals"><div><span>Артикул</span><span>{article}</span></div>
        <div><span>name</span></div><div></div><div><span>NAME</span><span>cut sho"""


def edge_case_captures() -> list[dict]:
    attr_names = ["a", "a", "name", "list_title", "", "prod_list_sku"]
    specs = "".join(
        f"<div><dt>{name}</dt><dd>{i}</dd></div>" for i, name in enumerate(attr_names)
    )
    nested_specs = f"<dl>{specs}</dl>".replace("5", "8")
    first_page_cards = [
        ("/p/1", "9", _REGULAR_PRICE.format("12,5")),
        ("/p/2", "10", _DISCOUNTED_PRICE),
        (None, "3", _REGULAR_PRICE.format(1)),
    ]
    duplicate_cards = [
        ("/p/1", "9", _REGULAR_PRICE.format(price)) for price in ("NaN", "2", "12.5")
    ]
    broken_cards = [
        ("/p/3", "4", _REGULAR_PRICE.format(1)),
        ("../p/4", "5", _REGULAR_PRICE.format(1)),
        ("/p/5", "6", ""),
    ]
    menu_html = '<a name=top>Paint</a><a href="/paint/"><b>Paint</b> &amp; glue</a><a href="/gone/">Tools</a>'
    start_fields = {
        "is_start": True,
        "categories": ["Paint", "Paint", "& glue", "paint", "Tools", "", None],
    }
    layout_a = [
        make_capture("start_a", "/", "<uc-app><UC-502-error-page>", **start_fields),
        make_capture("start_a", "/", menu_html, attempt=2, **start_fields),
        make_capture(
            "list_a", "/paint/", list_a(*first_page_cards, next_page="?page=2")
        ),
        make_capture(
            "list_a", "/paint/?page=2", list_a(*duplicate_cards, next_page="?page=3")
        ),
        make_capture(
            "list_a", "/paint/?page=3", list_a(*broken_cards, next_page="?page=2")
        ),
        make_capture(
            "list_a", "/orphan/", list_a(*first_page_cards, next_page="/never/")
        ),
        make_capture("product_a", "/p/1", product_a(specs="<div><dt>alone</dt></div>")),
        make_capture(
            "product_a",
            "/p/1",
            product_a(specs=specs),
            attempt=2,
            status=None,
            final_url=f"{HOST}/p/1-1",
        ),
        make_capture(
            "product_a",
            "/p/2",
            product_a(_MARKDOWN_PRICE.format(_OFFER), nested_specs, sku=""),
        ),
        make_capture(
            "product_a", "/p/3", '<div data-qa="out-of-stock-lable">', attempt=15
        ),
        make_capture("product_a", "/p/3", product_a(), attempt=16),
        make_capture("product_a", "/p/4", product_a(prices=_PRICE_VIEW.format(""))),
        make_capture("product_a", "/p/5", None, status=None),
    ]
    layout_b = [
        make_capture("list_b", "/c/", "<DIV data-qa-error-block>", is_start=True),
        make_capture(
            "list_b",
            "/c/",
            list_b(
                "/p?b=2&amp;a=1#x",
                "/p?a=1&b=2",
                None,
                "//shop.example/a+b%20c",
                next_page="2",
            ),
        ),
        make_capture(
            "list_b",
            "/c/2",
            list_b("/late", "/q", "/r", "/s", next_page="3"),
            final_url=f"{HOST}/d/2",
        ),
        make_capture(
            "product_b", "/p?a=1&b=2", '<script src="/x/qauth_utm_v2.js"></script>'
        ),
        make_capture("product_b", "/p?a=1&b=2#y", product_b(), attempt=101),
        make_capture("product_b", "/a+b%20c", product_b("NaN", trail=("Only",))),
        make_capture("product_b", "/late", product_b(), attempt=102),
        make_capture("product_b", "/q", "<p>nothing but text", final_url=f"{HOST}/r"),
        make_capture(
            "product_b", "/r", product_b("2", trail=()), final_url=f"{HOST}/q"
        ),
        make_capture(
            "product_b", "/s", product_b(), status=301, final_url=f"{HOST}/c/2"
        ),
        make_capture("product_b", "/s", "", status=503),
    ]
    page_limited = [
        {**capture, "run_id": f"limit-{limit}", "page_limit": limit}
        for limit in (0, 2)
        for capture in layout_a
    ]
    return with_ids_and_timestamps(layout_a + layout_b + page_limited)
