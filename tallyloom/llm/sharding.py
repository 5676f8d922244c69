"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node clockwise from the hash of its
key, and overflows to the following nodes until it reaches a shard with capacity. All rows on the arc between
two nodes probe the same sequence, so overflow is computed from per-arc counts rather than individual rows.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    array_literal,
    count_at_most,
    pack_columns,
    unique_row_id,
    unpack_columns,
)
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import stage


class _SlotRange(NamedTuple):
    """Consecutive rows on the ring, starting at ``rank``, assigned to a shard's slots starting at ``slot``."""

    rank: int
    shard: int
    slot: int
    home: int


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the (position, shard) of every virtual node, clockwise. Adding a shard does not move existing nodes."""
    return sorted(
        (
            int.from_bytes(
                blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(), signed=True
            ),
            shard,
        )
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard``, its contiguous zero-based ``slot`` there, and its ``home_shard`` before overflow.

    Without ``slack``, shard row counts differ by at most one. With it, a shard holds up to
    ``1 + slack`` times the mean, and fewer rows are reassigned when shards or rows are added.

    Null keys are hashed like any other. Rows with equal keys, including duplicate rows, get distinct slots and
    overflow normally. Existing columns with an output name are overwritten. Empty input returns an empty DataFrame.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    positions, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes))
    hashed = df.select(
        pack_columns(df), F.xxhash64(key).alias("position"), unique_row_id()
    )
    arc = count_at_most(positions, "bigint", F.col("position"))
    tiebreaker = F.xxhash64(F.col("row").cast("string"))
    staged = stage(hashed.withColumns({"arc": arc, "tie": tiebreaker}))
    arc_counts = dict(staged.groupBy("arc").count().collect())
    slot_ranges = _allocate_slot_ranges(
        arc_counts,
        node_shards,
        _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )

    ranked = with_row_number(staged, [], ["position", "tie", "serial"], "rank", start=0)
    with_range = ranked.withColumn(
        "stretch",
        count_at_most([s.rank for s in slot_ranges], "bigint", F.col("rank")) - 1,
    )

    def lookup_by_range(values: Sequence[int], element_type: str) -> Column:
        return F.get(array_literal(values, element_type), F.col("stretch"))

    return unpack_columns(
        with_range,
        shard=lookup_by_range([s.shard for s in slot_ranges], "int"),
        slot=F.col("rank")
        + lookup_by_range([s.slot - s.rank for s in slot_ranges], "bigint"),
        home_shard=lookup_by_range([s.home for s in slot_ranges], "int"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order. A shard may span many tasks."""
    ordered = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_slot_ranges(
    arc_counts: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> list[_SlotRange]:
    """Allocate slots in rounds: every arc tries its own node first, then its overflow tries each following node."""
    queue, rank = deque(), 0
    for arc, count in sorted(arc_counts.items()):
        queue.append((arc, rank, count, node_shards[arc % len(node_shards)]))
        rank += count
    loads, slot_ranges = [0] * len(capacities), []
    while queue:
        node, rank, count, home_shard = queue.popleft()
        shard = node_shards[node % len(node_shards)]
        if allocated := min(count, capacities[shard] - loads[shard]):
            slot_ranges.append(_SlotRange(rank, shard, loads[shard], home_shard))
            loads[shard] += allocated
        if allocated < count:
            queue.append((node + 1, rank + allocated, count - allocated, home_shard))
    return sorted(slot_ranges)
