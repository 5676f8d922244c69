from tallyloom.catalog.assembly import CrawlA, filter_runs_with_kinds
from tallyloom.crawl import selectors
from tallyloom.crawl.tree import Page, MemoCache, attributes_in
from tallyloom.sources.tables import read_table
from tests.support import collect_sorted, write_tables


def test_layout_pages_are_selected_without_a_shuffle(large_spark, tmp_path):
    run_kinds = [
        ("a", "product_a"),
        ("a", "list_b"),
        ("a", None),
        ("b", "list_b"),
        (None, "list_a"),
    ]
    folder = write_tables(
        tmp_path,
        captures=[(n, run, "shop", kind) for n, (run, kind) in enumerate(run_kinds)],
    )
    filtered_df = filter_runs_with_kinds(
        read_table(large_spark, folder, "captures"), CrawlA.kinds
    )
    assert collect_sorted(filtered_df, "capture_id") == [(0,), (1,), (2,)]
    plan = filtered_df._jdf.queryExecution().optimizedPlan()
    assert (
        plan.nodeName() == "Union" and "Join" not in plan.children().last().toString()
    )


def test_tag_attributes_are_parsed_once_across_pages(monkeypatch):
    calls = []
    monkeypatch.setattr(
        selectors,
        "attributes_in",
        lambda source: calls.append(source) or attributes_in(source),
    )
    step = selectors.descendant("p", "class", "price")
    pages = [Page(f"<p CLASS=price>{n}<p id={n}>") for n in range(50)]
    assert [len(step(page, [page.root])) for page in pages] == [1] * 50 and calls == [
        " CLASS=price"
    ]


def test_memo_cache_size_is_bounded():
    cache = MemoCache(len)
    assert (
        all(cache[f"{number:1000}"] == 1000 for number in range(1000))
        and len(cache) < 50
    )
