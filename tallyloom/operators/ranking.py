"""Skew-tolerant ranking and running sums within groups.

A window function processes each group in a single task. These operators range-partition the sorted rows so
that a large group spans many tasks, and exchange only one subtotal per group and partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.plans.staging import stage, stage_if_large

Order = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, plus any named aggregates.

    An aggregate replaces the column of the same name. Rows are partially aggregated before the shuffle.
    """
    value_cols = [
        column
        for column in df.columns
        if column not in keys and column not in aggregates
    ]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    aggregated = df.groupBy(*keys).agg(
        first_row, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated.select(*keys, "_first.*", *aggregates)


def descending_key(column: Column | str) -> Column:
    """Return a sort key that reverses the order of an integer column. Unlike negation, it cannot overflow."""
    return F.bitwise_not(column)


def range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort, adding the partition ID ``_slice`` and a ``_position`` consecutive within it.

    Range boundaries are sampled, so the result is staged to give all consumers the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add a per-key row number as ``output_col``, beginning at ``start``. ``order_by`` must not have ties."""
    partitioned = _range_partition_by_key(df, keys, order_by)
    sizes = partitioned.groupBy("_group", "_slice").agg(
        F.min("_position").alias("first"), F.count("*").alias("size")
    )
    offset = (
        F.coalesce(_sum_preceding_partitions("size"), F.lit(0)) - F.col("first") + start
    )
    offsets = stage_if_large(sizes.select("_group", "_slice", offset.alias("_shift")))
    joined = partitioned.join(offsets, ["_group", "_slice"])
    return joined.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each task before the shuffle, so a plain
    window is safe under skew. Larger limits fall back to range-partitioned row numbering.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, keys, order_by, rank_col)
    return ranked.where(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Order, sums: Mapping[str, Column]
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each non-null expression in ``sums``."""
    partitioned = _range_partition_by_key(df, keys, order_by)
    subtotals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )
    offsets = subtotals.select(
        "_group",
        "_slice",
        *(_sum_preceding_partitions(name).alias(f"_{name}") for name in sums),
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition remains.
    offsets = F.broadcast(offsets.dropna(subset=[f"_{name}" for name in sums]))
    window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, ["_group", "_slice"], "left").select(
        *df.columns,
        *(
            (F.sum(expr).over(window) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
            for name, expr in sums.items()
        ),
    )


def _range_partition_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    if not keys:
        return range_partition_and_sort(df.withColumn("_group", F.lit(0)), order_by)
    # Wrapping the keys in a struct makes joins on them null-safe.
    return range_partition_and_sort(df, [*keys, *order_by]).withColumn(
        "_group", F.struct(*keys)
    )


def _sum_preceding_partitions(subtotal_col: str) -> Column:
    window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.sum(subtotal_col).over(window)
