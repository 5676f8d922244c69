"""Size estimates and checks that do not trigger a Spark job."""

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.tallyloom.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 1_000
_STORED_BYTES_PER_ROW = 32
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_SIZE = "4m"


def rows_per_task(spark: SparkSession) -> int:
    """Return the number of narrow rows above which a single key or group is always split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the approximate Parquet size of ``rows_per_task`` rows."""
    return rows_per_task(spark) * _STORED_BYTES_PER_ROW


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count. Passing it explicitly stops AQE coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df``. Spark reports an unknown size as a very large value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input is within the broadcast threshold, in which case key skew is not a concern."""
    return estimate_input_bytes(df) <= max(
        0, df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the broadcast join threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def target_partition_rows(df: DataFrame) -> int:
    """Return the approximate target row count per shuffle partition, capped at ``rows_per_task``."""
    spark = df.sparkSession
    avg_partition_rows = (
        estimate_input_bytes(df)
        // _STORED_BYTES_PER_ROW
        // num_shuffle_partitions(spark)
    )
    return min(rows_per_task(spark), max(avg_partition_rows, _MIN_ROWS_PER_TASK))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to provide one file split per core.

    Intended for expensive per-row work. Larger inputs are returned unchanged, without a shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or estimate_input_bytes(df) > num_cores * bytes_per_task(spark):
        return df
    return df.repartition(num_cores)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a size.

    A worker holds one batch while receiving the next, and each can be up to 64 MB by default. The setting is
    session-scoped and read at execution time, so it is not restored afterwards. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, _DEFAULT_ARROW_BATCH_SIZE)
