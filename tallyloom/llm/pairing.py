"""Shared similarity join pipeline: cluster rows from their sketches without materializing a row per pair.

1. Each row is sketched, and exact duplicates are collapsed into one node.
2. Each node is assigned to one cell (bucket) in each of several hash tables. Large cells are split into blocks of
   bounded size, and each pair of blocks forms a tile, so no task holds an entire cell. If the caller can identify
   *families* with no links between them, nodes in hot cells are compared only within their family.
3. Each tile screens its pairs by their sketches. A pair is handled by the first table in which it shares a cell.
4. Only nodes in a remaining candidate pair are joined to their full value, and the tile verifies those pairs exactly.
5. Each tile emits per-node link counts and a spanning forest, whose connected components are the clusters.

Joins on a cell or a duplicate group have a staged table on the other side, so AQE can split skewed partitions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.batches import flatten_bytes, get_offsets, rebatch_by_group
from tallyloom.llm.columns import (
    ROW_KEY_TYPE,
    pack_columns,
    row_key,
    unique_row_id,
    unpack_columns,
)
from tallyloom.llm.scratch import stage_and_release
from tallyloom.operators.components import find_connected_components
from tallyloom.plans.sizing import num_shuffle_partitions
from tallyloom.plans.staging import stage

DEFAULT_BLOCK_NODES = 1024

_BYTES_PER_NODE = 4096
_HOT_CELL_BLOCK_FRACTION = 0.25
_CELL_KEYS = ["table", "cell"]
_TILE_KEYS = [*_CELL_KEYS, "low", "high"]
_CANDIDATE_PAIRS_SCHEMA = f"table int, cell bigint, low int, high int, key {ROW_KEY_TYPE}, copies bigint, place int, partners binary"
_LINKS_SCHEMA = f"key {ROW_KEY_TYPE}, root {ROW_KEY_TYPE}, links bigint"


class Sketch(NamedTuple):
    """Summary of a value: ``digest`` identifies duplicates, ``code`` screens pairs, ``size`` is the value's byte size."""

    digest: bytes
    code: bytes
    size: int


class SimilarityMeasure(Protocol):
    """Interface that a similarity measure implements for the pipeline. Its methods run on executors."""

    def sketch(self, values: pa.Array) -> list[Sketch | None]:
        """Return a sketch for each value, or None for a value that cannot match anything."""

    def cells(self, codes: pa.Array) -> pa.ListArray:
        """Return each code's cell in each of the first N hash tables. Codes in one cell must have the same length."""

    def screen(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray, table: int
    ) -> np.ndarray:
        """Filter the ``pairs`` mask (left by right) to possible matches that did not collide in an earlier table."""

    def verify(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether ``values[left[i]]`` matches ``values[right[i]]`` for each ``i``."""


# Maps ``node, value`` rows to ``node, family`` rows, covering at least every node that matches another input node.
FamilyAssigner = Callable[[DataFrame], DataFrame]


def cluster_by_similarity(
    rows: DataFrame,
    id_col: str,
    value: Column,
    measure: SimilarityMeasure,
    block_nodes: int = DEFAULT_BLOCK_NODES,
    assign_families: FamilyAssigner | None = None,
) -> DataFrame:
    """Cluster similar rows and return each row's ``key`` (see ``row_key``), ``n_links``, ``class_id`` and ``kept``.

    ``class_id`` is the smallest id in the row's connected component. ``kept`` is true for exactly one row per cluster.
    """

    @F.arrow_udf("digest binary, code binary, size bigint")
    def compute_sketches(values: pa.Array) -> pa.Array:
        sketch_type = pa.struct(
            {"digest": pa.binary(), "code": pa.binary(), "size": pa.int64()}
        )
        return pa.array(
            [sketch or (None, None, None) for sketch in measure.sketch(values)],
            sketch_type,
        )

    keyed = rows.select(row_key(id_col, value), value.alias("value"))
    sketches = stage(
        keyed.select("key", compute_sketches("value").alias("sketch")).select(
            "key", "sketch.*", unique_row_id()
        )
    )
    nodes = sketches.where(F.col("digest").isNotNull()).groupBy("digest")
    nodes = nodes.agg(
        F.min(F.struct("key", "serial", "code", "size")).alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = stage_and_release(
        nodes.select("digest", "first.*", "copies").withColumnRenamed("serial", "node")
    )

    entries = _assign_cells(nodes, measure)
    cells = stage_and_release(
        _count_nodes_and_blocks(entries, _CELL_KEYS, block_nodes).where(
            F.col("nodes") > 1
        )
    )
    hot_cells = cells.where(F.col("nodes") > block_nodes * _HOT_CELL_BLOCK_FRACTION)
    if assign_families and not hot_cells.isEmpty():
        hot_nodes = stage_and_release(
            nodes.join(
                entries.join(stage(hot_cells), _CELL_KEYS, "left_semi"),
                "node",
                "left_semi",
            )
        )
        families = assign_families(
            keyed.join(hot_nodes, "key")
            .select("node", "value")
            .dropDuplicates(["node"])
        )
        hot_nodes = stage_and_release(hot_nodes.join(families, "node", "left"))
        split_entries, cells = _split_cells_by_family(
            _assign_cells(hot_nodes, measure, "family"), cells, block_nodes
        )
        entries = entries.unionByName(split_entries)
    tiles = _repartition_by_tile(_tiles(nodes, entries, cells), "block", "key")
    candidates = stage_and_release(
        tiles.mapInArrow(
            partial(_screen_candidate_pairs, measure), _CANDIDATE_PAIRS_SCHEMA
        )
    )
    with_values = _repartition_by_tile(
        candidates.join(keyed.dropDuplicates(["key"]), "key"), "place"
    )
    return _assign_clusters(
        sketches,
        nodes,
        stage_and_release(
            with_values.mapInArrow(
                partial(_verify_candidate_pairs, measure), _LINKS_SCHEMA
            )
        ),
    )


def select_representatives(
    rows: DataFrame, id_col: str, value: Column, clusters: DataFrame
) -> DataFrame:
    """Return the one row per cluster that ``cluster_by_similarity`` marks as ``kept``, with its original columns."""
    keyed = rows.select(row_key(id_col, value), pack_columns(rows)).dropDuplicates(
        ["key"]
    )
    return unpack_columns(keyed.join(clusters.where("kept"), "key", "left_semi"))


def _assign_cells(
    nodes: DataFrame, measure: SimilarityMeasure, *carry: str
) -> DataFrame:
    """Return each node's cell in each table. The result is large but cheap, so it is recomputed rather than staged."""
    load = F.greatest(F.col("size") / _BYTES_PER_NODE, F.lit(1.0)).alias("load")

    @F.arrow_udf("array<bigint>")
    def compute_cells(codes: pa.Array) -> pa.Array:
        return measure.cells(codes)

    return nodes.select(
        "node", *carry, load, F.posexplode(compute_cells("code")).alias(*_CELL_KEYS)
    )


def _count_nodes_and_blocks(
    entries: DataFrame, keys: list[str], block_nodes: int
) -> DataFrame:
    """Group by ``keys`` and count each group's ``nodes`` and the ``blocks`` needed to hold them."""
    num_blocks = F.least(
        F.ceil(F.sum(F.col("load").cast("decimal(16, 2)")) / block_nodes), F.count("*")
    ).cast("int")
    return entries.groupBy(*keys).agg(
        num_blocks.alias("blocks"), F.count("*").alias("nodes")
    )


def _split_cells_by_family(
    hot_entries: DataFrame, cells: DataFrame, block_nodes: int
) -> tuple[DataFrame, DataFrame]:
    """Split each of the ``cells`` that contains only ``hot_entries`` into one cell per family.

    Returns the entries for the new cells, and all cells. A cell containing any other node is not hot and is not split.
    """
    subcell_id = F.xxhash64("cell", "family")
    subcells = stage_and_release(
        _count_nodes_and_blocks(hot_entries, [*_CELL_KEYS, "family"], block_nodes)
    )
    cells = stage_and_release(
        cells.join(
            subcells.groupBy(*_CELL_KEYS).agg(F.sum("nodes").alias("inside")),
            _CELL_KEYS,
            "left",
        )
    )
    is_split = F.col("inside").eqNullSafe(F.col("nodes"))
    subcells = subcells.where(F.col("family").isNotNull() & (F.col("nodes") > 1))
    subcells = (
        subcells.join(cells.where(is_split), _CELL_KEYS, "left_semi")
        .withColumn("cell", subcell_id)
        .drop("family")
    )
    entries = (
        hot_entries.where(F.col("family").isNotNull())
        .withColumn("cell", subcell_id)
        .drop("family")
    )
    return entries, cells.where(~is_split).drop("inside").unionByName(subcells)


def _tiles(nodes: DataFrame, entries: DataFrame, cells: DataFrame) -> DataFrame:
    """Replicate each node and its code to every tile it belongs to in ``cells``."""
    members = entries.drop("load").join(cells, _CELL_KEYS).join(nodes, "node")
    members = members.withColumn("block", F.pmod(F.hash("key"), "blocks"))
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return tiled.select(*_TILE_KEYS, "block", "key", "copies", "code")


def _repartition_by_tile(members: DataFrame, *order: str) -> DataFrame:
    """Repartition and sort by tile. Tiles are small but CPU-heavy, so the partition count is fixed, not size-based."""
    return members.repartition(
        num_shuffle_partitions(members.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, *order)


def _screen_candidate_pairs(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a candidate pair with its position in the tile (``place``) and a ``partners`` bitmap."""
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        table, low, high, block = (
            batch[name].to_numpy() for name in ("table", "low", "high", "block")
        )
        data = flatten_bytes(batch["code"])
        offsets = get_offsets(batch["code"])
        row_indices = []
        positions = []
        partner_bitmaps = []
        for start, end in pairwise(bounds.tolist()):
            codes = data[offsets[start] : offsets[end]].reshape(end - start, -1)
            if low[start] == high[start]:
                left = right = slice(None)
                pair_mask = np.less.outer(*[np.arange(len(codes))] * 2)
            else:
                split = np.searchsorted(block[start:end], high[start])
                left, right = slice(split), slice(split, None)
                pair_mask = np.ones((split, len(codes) - split), bool)
            if (
                pair_mask.size
                and (
                    pair_mask := measure.screen(
                        codes[left], codes[right], pair_mask, table[start]
                    )
                ).any()
            ):
                adjacency = np.zeros((len(codes), len(codes)), bool)
                adjacency[left, right] = pair_mask
                candidate_positions = np.flatnonzero(
                    adjacency.any(axis=0) | adjacency.any(axis=1)
                )
                row_indices.extend(start + candidate_positions)
                positions.extend(candidate_positions)
                partner_bitmaps.extend(
                    map(bytes, np.packbits(adjacency[candidate_positions], axis=1))
                )
        if row_indices:
            candidates = batch.select([*_TILE_KEYS, "key", "copies"]).take(row_indices)
            candidates = candidates.append_column(
                "place", pa.array(positions, pa.int32())
            )
            yield candidates.append_column(
                "partners", pa.array(partner_bitmaps, pa.binary())
            )


def _verify_candidate_pairs(
    measure: SimilarityMeasure, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each matched node with its number of matching rows and the smallest key of its component in the tile."""
    for batch, bounds in rebatch_by_group(batches, _TILE_KEYS):
        keys, positions, copies = (
            batch["key"],
            batch["place"].to_numpy(),
            batch["copies"].to_numpy(),
        )
        data = flatten_bytes(batch["partners"])
        offsets = get_offsets(batch["partners"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.zeros(len(batch), np.int64)
        for start, end in pairwise(bounds.tolist()):
            adjacency = np.unpackbits(
                data[offsets[start] : offsets[end]].reshape(end - start, -1), axis=1
            )
            left, right = adjacency[:, positions[start:end]].nonzero()
            is_match = measure.verify(batch["value"][start:end], left, right)
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, start + left, copies[start + right])
            np.add.at(link_counts, start + right, copies[start + left])
            roots[start:end] = start + _find_component_roots(end - start, left, right)
        sorted_indices = pc.sort_indices(
            keys, [(name, "ascending") for name in keys.type.names]
        ).to_numpy()
        min_rank = np.full(len(batch), len(batch))
        np.minimum.at(min_rank, roots[sorted_indices], np.arange(len(batch)))
        result = pa.record_batch(
            {
                "key": keys,
                "root": keys.take(sorted_indices[min_rank[roots]]),
                "links": link_counts,
            }
        )
        yield result.filter(link_counts > 0)


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in each vertex's connected component, for a small in-memory graph."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_clusters(
    sketches: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    node_attrs = nodes.select(
        "key", "digest", "node", (F.col("copies") - 1).alias("links")
    )
    for extra_attrs in (
        links.drop("root"),
        find_connected_components(links, "key", ["root"]),
    ):
        node_attrs = node_attrs.unionByName(extra_attrs, allowMissingColumns=True)
    linked_nodes = node_attrs.groupBy("key").agg(
        F.sum("links").alias("links"),
        *(F.max(name).alias(name) for name in ("digest", "node", "group_id")),
    )
    linked_nodes = stage_and_release(
        linked_nodes.where(F.col("links") > 0).withColumnRenamed("key", "first")
    )
    return (
        sketches.select("key", "serial", "digest")
        .join(linked_nodes, "digest", "left")
        .select(
            "key",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("group_id", "first", "key").id.alias("class_id"),
            (
                F.col("group_id").isNull()
                & (F.coalesce("node", "serial") == F.col("serial"))
            ).alias("kept"),
        )
    )
