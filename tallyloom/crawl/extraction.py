"""Extract raw string fields from captured HTML pages."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyloom.crawl.marks import MarkersByLabel, classify_page, may_contain_marker
from tallyloom.crawl.selectors import Field, Fields, record
from tallyloom.crawl.tree import Page, extract_hrefs
from tallyloom.crawl.triage import STATE_MARKERS, is_usable, response_state
from tallyloom.plans.sizing import limit_arrow_batches, repartition_if_small

ANY_KIND = "*"

# As Python objects, the values extracted from a page can use many times more memory than its HTML.
_MAX_HTML_BYTES_PER_BATCH = 512 * 1024


def extract(
    captures: DataFrame,
    layouts: Mapping[str, Fields],
    *keep_columns: str,
    only: Column | None = None,
) -> DataFrame:
    """Extract the fields that ``layouts`` defines for each capture's kind, skipping unlisted kinds.

    Returns ``capture_id``, ``kind``, ``address`` (after redirects), ``keep_columns`` (which may include the
    triage ``state``) and a ``page`` struct in which the fields of other kinds are null. ``keep_columns`` is
    needed because Spark cannot prune columns through ``mapInArrow``.

    Each page is parsed once, in the stage that scans it, so downstream shuffles carry no HTML. The state is
    derived from the same parse tree as the fields. Null HTML is treated as an empty page. ``page`` is null for
    captures that fail the ``only`` predicate, which may require a usable state. Pages already extracted with
    a superset of these fields are not parsed again.
    """
    pages = (
        captures
        if ANY_KIND in layouts
        else captures.where(F.col("kind").isin(*layouts))
    )
    if "page" in pages.columns:
        return pages.select("capture_id", "kind", "address", *keep_columns, "page")
    readers, page_type = _build_page_readers(layouts)
    arrow_type = to_arrow_type(page_type)

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, state_labels = [], []
            for kind, is_suspect, html in zip(
                batch["kind"].to_pylist(), batch["suspect"].to_pylist(), batch["html"]
            ):
                page = Page(html.as_py() or "")
                values.append((readers.get(kind) or readers[ANY_KIND])(page, page.root))
                state_labels.append(
                    classify_page(page, STATE_MARKERS) if is_suspect else None
                )
            parsed_batch = batch.drop_columns(["suspect", "html"]).append_column(
                "page", pa.array(values, arrow_type)
            )
            yield parsed_batch.append_column(
                "mark", pa.array(state_labels, pa.string())
            )

    should_extract = F.lit(True) if only is None else only
    has_state = "state" in keep_columns
    may_have_marker = (
        is_usable() & may_contain_marker(F.col("html"), STATE_MARKERS)
        if has_state
        else F.lit(False)
    )
    pages = repartition_if_small(pages).withColumns(
        {"address": F.coalesce("final_url", "url"), "state": response_state()}
    )
    html = F.when(should_extract | F.col("suspect"), F.col("html")).alias("html")
    pages = pages.withColumn("suspect", may_have_marker).select(
        "capture_id", "kind", "address", *keep_columns, "suspect", html
    )
    schema = (
        StructType([*pages.drop("suspect", "html").schema])
        .add("page", page_type)
        .add("mark", "string")
    )
    pages = _map_pages(pages, parse_pages, schema)
    if has_state:
        pages = pages.withColumn("state", F.coalesce("mark", "state"))
    return pages.withColumn("page", F.when(should_extract, F.col("page"))).drop("mark")


def classify_and_extract(
    pages: DataFrame, markers_by_kind: MarkersByLabel, layouts: Mapping[str, Fields]
) -> DataFrame:
    """Add a ``kind`` inferred from the markers in ``html`` and a ``page`` struct like the one ``extract`` returns.

    Both come from the same parse tree and are null for pages that match no marker.
    """
    readers, page_type = _build_page_readers(layouts)
    arrow_type = to_arrow_type(page_type)

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, values = [], []
            for html in batch["html"]:
                page = Page(html.as_py() or "")
                labels.append(kind := classify_page(page, markers_by_kind))
                values.append(readers[kind](page, page.root) if kind else None)
            labeled_batch = batch.append_column("kind", pa.array(labels, pa.string()))
            yield labeled_batch.append_column("page", pa.array(values, arrow_type))

    return _map_pages(
        pages,
        parse_pages,
        StructType([*pages.schema]).add("kind", "string").add("page", page_type),
    )


def extract_usable_hrefs(captures: DataFrame, *keep_columns: str) -> DataFrame:
    """Return each capture's ``address``, ``keep_columns`` and distinct link ``hrefs`` (null for unusable captures).

    Unlike ``extract``, this builds a parse tree only for pages that may contain a state marker.
    """

    def parse_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hrefs = []
            for is_suspect, html in zip(
                batch["suspect"].to_pylist(), batch["html"].to_pylist()
            ):
                is_unusable = (
                    html is None
                    or is_suspect
                    and classify_page(Page(html), STATE_MARKERS)
                )
                hrefs.append(
                    None if is_unusable else [*dict.fromkeys(extract_hrefs(html))]
                )
            yield batch.drop_columns(["suspect", "html"]).append_column(
                "hrefs", pa.array(hrefs, pa.list_(pa.string()))
            )

    html = F.when(response_state() == "usable", F.col("html")).alias("html")
    pages = repartition_if_small(captures).select(
        F.coalesce("final_url", "url").alias("address"), *keep_columns, html
    )
    schema = StructType(
        [*pages.drop("html").schema, *StructType.fromDDL("hrefs array<string>")]
    )
    return _map_pages(
        pages.withColumn("suspect", may_contain_marker(F.col("html"), STATE_MARKERS)),
        parse_links,
        schema,
    )


def _build_page_readers(
    layouts: Mapping[str, Fields],
) -> tuple[dict[str, Callable], StructType]:
    """Return a reader function per page kind and their shared output schema, which has the fields of all kinds."""
    all_fields = {
        name: field for layout in layouts.values() for name, field in layout.items()
    }
    null_fields = {
        name: Field(field.kind, lambda page, element: None)
        for name, field in all_fields.items()
    }
    readers = {
        kind: record({**null_fields, **layout}).read for kind, layout in layouts.items()
    }
    return readers, StructType.fromDDL(record(all_fields).kind)


def _map_pages(pages: DataFrame, parse_fn: Callable, schema: StructType) -> DataFrame:
    """Run ``mapInArrow`` on size-limited batches to bound worker memory for HTML and extracted values."""
    limit_arrow_batches(pages.sparkSession)
    return pages.mapInArrow(lambda batches: parse_fn(_split_batches(batches)), schema)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices within the ``html`` byte limit. An oversized page gets its own slice."""
    for batch in batches:
        start = slice_bytes = 0
        for row_index, html_bytes in enumerate(
            pc.binary_length(batch["html"]).fill_null(0).to_pylist()
        ):
            if slice_bytes and slice_bytes + html_bytes > _MAX_HTML_BYTES_PER_BATCH:
                yield batch.slice(start, row_index - start)
                start, slice_bytes = row_index, 0
            slice_bytes += html_bytes
        yield batch.slice(start)
