"""Joins that handle skewed keys.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which
rules out the common case of a side that was just aggregated on the join key. These joins do not rely on AQE.
"""

from collections.abc import Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.branches import run_concurrently
from tallyloom.plans.sizing import (
    is_small,
    rows_per_task,
    num_shuffle_partitions,
    target_partition_rows,
    will_be_broadcast,
)
from tallyloom.plans.staging import stage

# Caps the broadcast size. Any key beyond this limit has under 0.01 percent of the rows and is joined unsalted.
_MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100
# An output pair is much cheaper than a shuffled row, so a tile may hold this factor squared times a task's rows.
_TILE_SIDE_FACTOR = 4


class HotKeys(NamedTuple):
    """A hash expression over the key columns, and a table of salt counts (``_pieces``) per hot key hash."""

    key: Column
    pieces: DataFrame


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. Supports inner, left, left semi and left anti joins.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise hot keys are salted: their rows are spread
    across several tasks and their lookup rows are replicated to each. Detecting hot keys takes an extra scan of
    the key columns of ``rows``, so ``rows`` should be a scan or a staged result.
    """
    keys = list(keys)
    if nulls_match:
        key_struct = F.struct(*keys).alias("_keys")
        rows = rows.select("*", key_struct)
        lookup = lookup.select("*", key_struct).drop(*keys)
        return join_lookup(rows, lookup, ["_keys"], how).drop("_keys")
    hot_keys = (
        None
        if is_small(rows) or will_be_broadcast(lookup)
        else find_hot_keys(rows, keys, target_partition_rows(rows))
    )
    if hot_keys is None:
        return rows.join(lookup, keys, how)
    # Salt by source partition ID, which unlike a random salt stays the same when a task is retried.
    salted_rows = with_salt_count(rows, hot_keys).withColumn(
        "_piece", F.spark_partition_id() % F.col("_pieces")
    )
    replicated_lookup = with_salt_count(lookup, hot_keys).withColumn(
        "_piece", _explode_salts()
    )
    return (
        salted_rows.drop("_pieces")
        .join(replicated_lookup.drop("_pieces"), [*keys, "_piece"], how)
        .drop("_piece")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join on keys that are skewed on both sides, distributing the row pairs across tasks in tiles.

    Each side of a hot key is salted by a hash of its ID column and replicated once per salt of the
    other side. There is no limit on the number of hot keys.
    """
    tile_side_rows = _TILE_SIDE_FACTOR * isqrt(rows_per_task(left.sparkSession))

    def find_all_hot_keys(rows: DataFrame) -> HotKeys | None:
        key_hash, salt_counts = _estimate_salt_counts(rows, keys, tile_side_rows)
        return (
            None
            if (salt_counts := stage(salt_counts)).isEmpty()
            else HotKeys(key_hash, salt_counts)
        )

    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: find_all_hot_keys(left),
        lambda: find_all_hot_keys(right),
    )
    if left_hot_keys is None and right_hot_keys is None:
        return left.join(right, list(keys))

    def join_salt_counts(rows: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
        if hot_keys is None:
            return with_salt_count(rows, None)
        joined = join_lookup(
            rows.withColumn("_hot", hot_keys.key),
            hot_keys.pieces.toDF("_hot", "_cuts"),
            ["_hot"],
        )
        return joined.select(
            *rows.columns, F.coalesce("_cuts", F.lit(1)).alias("_pieces")
        )

    def assign_tiles(
        rows: DataFrame,
        id_col: str,
        own_hot_keys: HotKeys | None,
        other_hot_keys: HotKeys | None,
    ) -> DataFrame:
        salted_rows = (
            join_salt_counts(rows, own_hot_keys)
            .withColumn("_own", F.pmod(F.hash(id_col), "_pieces"))
            .drop("_pieces")
        )
        return (
            join_salt_counts(salted_rows, other_hot_keys)
            .withColumn("_other", _explode_salts())
            .drop("_pieces")
        )

    # Tiles have small input but large output, so fix the partition count to stop AQE coalescing them by input size.
    tile_keys = [*keys, "_own", "_other"]
    num_partitions = num_shuffle_partitions(left.sparkSession)
    left_tiles = assign_tiles(left, left_id, left_hot_keys, right_hot_keys)
    right_tiles = assign_tiles(right, right_id, right_hot_keys, left_hot_keys).toDF(
        *right.columns, "_other", "_own"
    )
    return (
        left_tiles.repartition(num_partitions, *tile_keys)
        .join(right_tiles.repartition(num_partitions, *tile_keys), tile_keys)
        .drop("_own", "_other")
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> HotKeys | None:
    """Return the keys with more than ``rows_per_salt`` rows and their salt counts, or None if there are none.

    Row counts are estimated from a sample. The estimates only affect partitioning, never the result.
    """
    key_hash, salt_counts = _estimate_salt_counts(rows, keys, rows_per_salt)
    top_keys = salt_counts.orderBy(F.desc("_pieces")).limit(_MAX_HOT_KEYS).toArrow()
    return (
        HotKeys(key_hash, rows.sparkSession.createDataFrame(top_keys))
        if len(top_keys)
        else None
    )


def with_salt_count(rows: DataFrame, hot_keys: HotKeys | None) -> DataFrame:
    """Add each row's salt count from ``hot_keys`` as ``_pieces``, defaulting to 1. Requires no shuffle."""
    if hot_keys is None:
        return rows.withColumn("_pieces", F.lit(1))
    joined = rows.select("*", hot_keys.key).join(
        F.broadcast(hot_keys.pieces), "_key", "left"
    )
    return joined.select(
        *rows.columns, F.coalesce("_pieces", F.lit(1)).alias("_pieces")
    )


def _estimate_salt_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> HotKeys:
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_salt)
    salt_count = F.ceil(F.count("*") / (sample_fraction * rows_per_salt)).cast("int")
    key_hash = F.xxhash64(
        *(F.col(name).cast(dtype) for name, dtype in rows.select(*keys).dtypes)
    ).alias("_key")
    salt_counts = (
        rows.select(key_hash)
        .sample(sample_fraction, seed=0)
        .groupBy("_key")
        .agg(salt_count.alias("_pieces"))
    )
    return HotKeys(key_hash, salt_counts.where(F.col("_pieces") > 1))


def _explode_salts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
