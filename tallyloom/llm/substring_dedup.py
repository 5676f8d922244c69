"""Exact substring deduplication with a partitioned suffix array.

Corpus suffixes are grouped by the anchor of their leading bytes (see ``anchors``), which co-locates equal
substrings. Each group, identified by the ``share`` column, gets its own suffix array (see ``suffix_array``):

1. Count anchors without shuffling any text. A substring with a unique anchor cannot be a duplicate.
2. Extract the remaining substrings as fragments. Deduplicate identical fragments, keeping the earliest.
3. Split groups that are too large for one suffix array on progressively more substring bytes, until all fit.
4. Find the first occurrence of each substring. Equal substrings are adjacent in their group's suffix array.
5. Remove the substrings from step 2 that are not first occurrences.

The texts are shuffled once, into buckets that are used by both step 2 and step 5.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.anchors import (
    Fragments,
    get_anchor_window_size,
    split_into_fragments,
)
from tallyloom.llm.batches import (
    flatten_bytes,
    get_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    rebatch_by_group,
)
from tallyloom.llm.buckets import BucketedRows
from tallyloom.llm.columns import (
    ROW_KEY_TYPE,
    pack_columns,
    row_key,
    unpack_columns,
    text_or_empty,
)
from tallyloom.llm.scratch import stage_and_release
from tallyloom.llm.suffix_array import build_suffix_arrays
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.sizing import num_shuffle_partitions

_FRAGMENTS_SCHEMA = (
    f"share bigint, lead int, data binary, key {ROW_KEY_TYPE}, start int"
)
_SPLIT_FACTOR = 8
_SORT_BATCH_BYTES = 1 << 20
_SIZE_CLASSES = 512 * 4 ** np.arange(10)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 100,
    max_group_bytes: int = 8192,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Remove every UTF-8 substring of ``length`` bytes that also starts earlier in the same or a smaller ``doc_id``.

    Substrings never cross documents, may overlap, and are matched against the original input. The result is exact:
    hashes only decide where bytes are compared. ``max_group_bytes`` caps one suffix array and only affects performance.

    Returns every row with the columns in ``carry`` (default: all), ``n_bytes``, ``removed`` (the maximal spans as
    start and exclusive end) and ``kept`` (the remaining bytes, where a removal may have split a multi-byte character).

    Null text is treated as empty, and long text is not truncated. Duplicate rows count as one document and get the
    same result. Different texts with the same id are ordered by hash, and null ids sort last. Existing columns with
    an output name are overwritten. Empty input returns an empty DataFrame.
    """
    if length < 1 or max_group_bytes < 1:
        raise ValueError("length and share_bytes must be positive")
    keyed = docs.select(
        pack_columns(docs, carry),
        row_key("doc_id", text_or_empty()),
        text_or_empty().cast("binary").alias("data"),
    )
    candidates = stage_and_release(_find_candidate_spans(keyed.drop("row"), length))
    texts = BucketedRows(keyed, "key")
    fragments = (
        texts.representatives(candidates)
        .drop("row")
        .mapInArrow(partial(_extract_fragments, length), _FRAGMENTS_SCHEMA)
    )
    groups = _split_oversized_groups(fragments, length, max_group_bytes)
    groups = groups.repartition(
        num_shuffle_partitions(docs.sparkSession), "share"
    ).sortWithinPartitions("share", "key", "start")
    first_occurrences = groups.mapInArrow(
        partial(_find_first_occurrence_spans, length),
        f"key {ROW_KEY_TYPE}, start int, stop int",
    )
    removals = stage_and_release(
        _compute_removal_spans(candidates, first_occurrences, length)
    )

    with_removals = texts.left_join(removals).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return unpack_columns(
        with_removals,
        n_bytes=F.octet_length("data").cast("long"),
        removed=F.col("removed"),
        kept=F.arrow_udf(_remove_spans, "binary")("data", "removed"),
    )


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``starts`` and ``stops`` for the spans of substrings whose anchors occur more than once."""
    schema = "anchor bigint, recurs boolean, nameless boolean, id bigint, version bigint, start int, stop int"
    anchors = texts.mapInArrow(partial(_emit_anchors, length), schema)
    counted = anchors.withColumn(
        "holders", F.count("*").over(Window.partitionBy("anchor"))
    )
    repeated = counted.where(F.col("recurs") | (F.col("holders") > 1))
    by_doc = repeated.groupBy(F.struct("nameless", "id", "version").alias("key"))
    starts = F.collect_set("start")
    stops = F.collect_set("stop")
    # Merge adjacent spans by dropping boundaries that are both a stop and a start.
    return by_doc.agg(
        F.sort_array(F.array_except(starts, stops)).alias("starts"),
        F.sort_array(F.array_except(stops, starts)).alias("stops"),
    )


def _emit_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments without their bytes. To avoid skew, only one row per batch is keyed by a given anchor.

    The anchor's other fragments are known to repeat. They are merged where adjacent and get salted shuffle keys.
    """
    for batch in batches:
        blocks = list(
            split_into_fragments(
                flatten_bytes(batch["data"]), get_offsets(batch["data"]), length
            )
        )
        if not any(len(block.text) for block in blocks):
            continue
        doc_index, start, substring_counts, _, anchor = Fragments(
            *map(np.concatenate, zip(*blocks))
        )
        blocks.clear()
        _, first_indices, anchor_counts = np.unique(
            anchor, return_index=True, return_counts=True
        )
        is_first = np.zeros(len(anchor), bool)
        is_repeated = np.ones(len(anchor), bool)
        is_first[first_indices], is_repeated[first_indices] = True, anchor_counts > 1
        run_starts = find_run_starts(doc_index, is_first, np.cumsum(is_first))
        stops = start[run_starts] + np.add.reduceat(substring_counts, run_starts)
        for chunk in np.array_split(
            np.arange(len(run_starts)), len(run_starts) // 2**16 + 1
        ):
            rows = run_starts[chunk]
            keys = batch["key"].take(doc_index[rows])
            yield pa.record_batch(
                {
                    "anchor": np.where(
                        is_first[rows],
                        anchor[rows],
                        keys.field("version").to_numpy() + rows,
                    ),
                    "recurs": is_repeated[rows],
                    **{name: keys.field(name) for name in keys.type.names},
                    "start": start[rows].astype(np.int32),
                    "stop": stops[chunk].astype(np.int32),
                }
            )


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments of the candidate spans, including their bytes."""
    for batch in filter(len, batches):
        doc_indices, data = get_parent_indices(
            get_offsets(batch["starts"])
        ), flatten_bytes(batch["data"])
        starts, stops = (
            batch[name].flatten().to_numpy() for name in ("starts", "stops")
        )
        byte_starts, sizes = (
            get_offsets(batch["data"])[doc_indices] + starts,
            stops - starts + length - 1,
        )
        span_bytes = np.concatenate(
            [data[begin : begin + size] for begin, size in zip(byte_starts, sizes)]
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        for (
            span_index,
            start,
            substring_counts,
            anchor_offset,
            anchor,
        ) in split_into_fragments(span_bytes, offsets, length):
            widths = substring_counts + length - 1
            yield pa.record_batch(
                {
                    "share": anchor,
                    "lead": anchor_offset.astype(np.int32),
                    "data": _to_binary_array(
                        span_bytes[concat_ranges(offsets[span_index] + start, widths)],
                        widths,
                    ),
                    "key": batch["key"].take(doc_indices[span_index]),
                    "start": (starts[span_index] + start).astype(np.int32),
                }
            )


def _split_oversized_groups(
    fragments: DataFrame, length: int, max_bytes: int
) -> DataFrame:
    """Deduplicate fragments and split groups larger than ``max_bytes``, down to one substring per group if needed."""
    completed_dfs = []
    band_width = get_anchor_window_size(length)
    while True:
        distinct = fragments.groupBy("share", "lead", "data").agg(
            F.min(F.struct("key", "start")).alias("earliest")
        )
        distinct = distinct.select("share", "lead", "data", "earliest.*")
        if band_width == 1:
            break
        distinct = stage_and_release(distinct)
        sizes = distinct.groupBy("share").agg(
            F.sum(F.octet_length("data")).alias("bytes")
        )
        oversized = stage_and_release(
            sizes.where(F.col("bytes") > max_bytes).drop("bytes")
        )
        if oversized.isEmpty():
            break
        completed_dfs.append(join_lookup(distinct, oversized, ["share"], "left_anti"))
        band_width = max(band_width // _SPLIT_FACTOR, 1)
        fragments = _split_fragments_by_band(
            join_lookup(distinct, oversized, ["share"], "left_semi"), length, band_width
        )
    return reduce(DataFrame.unionByName, completed_dfs, distinct).drop("lead")


def _split_fragments_by_band(
    fragments: DataFrame, length: int, band_width: int
) -> DataFrame:
    """Split fragments into bands of ``band_width`` by the offset from each substring's start to its anchor.

    Equal substrings have equal offsets. A band's substrings share all but ``band_width - 1`` bytes, which form its group key.
    """
    anchor_offset = F.col("lead")
    min_offset = F.col("lead") - F.octet_length("data") + length
    banded = fragments.withColumn(
        "band",
        F.explode(
            F.sequence(
                min_offset - min_offset % band_width, anchor_offset, F.lit(band_width)
            )
        ),
    )
    band_min = F.greatest("band", min_offset)
    band_max = F.least(F.col("band") + band_width - 1, anchor_offset)
    common_bytes = F.col("data").substr(
        anchor_offset - F.col("band") + 1, F.lit(length - band_width + 1)
    )
    return banded.select(
        F.xxhash64("band", common_bytes).alias("share"),
        band_max.alias("lead"),
        F.col("data")
        .substr(anchor_offset - band_max + 1, band_max - band_min + length)
        .alias("data"),
        "key",
        (F.col("start") + anchor_offset - band_max).alias("start"),
    )


def _find_first_occurrence_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of substrings that have no earlier occurrence.

    Substrings within a fragment have different anchor offsets and are therefore distinct, so single-fragment
    groups need no sorting. Groups that are sorted together take as many steps as the largest of them,
    so they are buffered and batched by size class.
    """
    buffers: dict[int, list[pa.RecordBatch]] = defaultdict(list)
    for batch, bounds in rebatch_by_group(batches, ["share"]):
        group_sizes = np.diff(bounds)
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        singletons = batch.filter(is_singleton)
        yield _to_span_batch(
            singletons, 0, np.diff(get_offsets(singletons["data"])) - length + 1
        )
        size_classes = np.repeat(
            _SIZE_CLASSES.searchsorted(np.diff(get_offsets(batch["data"])[bounds])),
            group_sizes,
        )
        for size_class in np.unique(size_classes[~is_singleton]).tolist():
            buffers[size_class].append(
                batch.filter(~is_singleton & (size_classes == size_class))
            )
            if (
                sum(part["data"].nbytes for part in buffers[size_class])
                >= _SORT_BATCH_BYTES
            ):
                yield _select_first_occurrences(
                    pa.concat_batches(buffers.pop(size_class)), length
                )
    for parts in buffers.values():
        yield _select_first_occurrences(pa.concat_batches(parts), length)


def _select_first_occurrences(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return first-occurrence spans. Each group's fragments are in corpus order, so the smallest position is the earliest."""
    data = flatten_bytes(fragments["data"])
    offsets = get_offsets(fragments["data"])
    order = build_suffix_arrays(
        data,
        np.append(offsets[find_run_starts(fragments["share"].to_numpy())], len(data)),
    )
    is_substring_start = np.zeros(len(data), bool)
    is_substring_start[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = (
        True
    )
    order = order[is_substring_start[order]]
    substrings = sliding_window_view(data, length)[order].view(f"S{length}").ravel()
    earliest = np.sort(np.minimum.reduceat(order, find_run_starts(substrings)))
    fragment_indices = offsets.searchsorted(earliest, "right") - 1
    runs = find_run_starts(fragment_indices, earliest - np.arange(len(earliest)))
    relative_starts = earliest[runs] - offsets[fragment_indices[runs]]
    return _to_span_batch(
        fragments.drop_columns("data").take(fragment_indices[runs]),
        relative_starts,
        np.diff(runs, append=len(earliest)),
    )


def _to_span_batch(
    fragments: pa.RecordBatch,
    relative_starts: np.ndarray | int,
    substring_counts: np.ndarray,
) -> pa.RecordBatch:
    start = fragments["start"].to_numpy() + relative_starts
    bounds = {
        "start": start.astype(np.int32),
        "stop": (start + substring_counts).astype(np.int32),
    }
    return pa.record_batch({"key": fragments["key"], **bounds})


def _compute_removal_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return each document's maximal byte spans covered by candidate substrings that are not first occurrences."""

    def to_deltas(spans: DataFrame, sign: int) -> DataFrame:
        return spans.select(
            "key",
            F.stack(F.lit(2), "start", F.lit(sign), "stop", F.lit(-sign)).alias(
                "at", "step"
            ),
        )

    def collect_positions(step: int, shift: int) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("step") == step, F.col("at") + shift))
        )

    spans = candidates.select(
        "key", F.inline(F.arrays_zip("starts", "stops")).alias("start", "stop")
    )
    net_deltas = (
        to_deltas(spans, 1)
        .union(to_deltas(first_occurrences, -1))
        .groupBy("key", "at")
        .agg(F.sum("step").alias("step"))
    )
    covered = net_deltas.where(F.col("step") != 0).groupBy("key")
    covered = covered.agg(
        collect_positions(1, 0).alias("starts"),
        collect_positions(-1, length - 1).alias("ends"),
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return covered.select(
        "key", F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("removed")
    )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    offsets = get_offsets(texts)
    doc_indices = get_parent_indices(get_offsets(removed))
    starts, ends = (
        offsets[doc_indices] + bound.to_numpy() for bound in removed.flatten().flatten()
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_counts = np.bincount(doc_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return _to_binary_array(
        flatten_bytes(texts)[keep_mask], np.diff(offsets) - removed_counts
    )


def _to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
