"""Bucket wide rows so they are shuffled once and can then be joined to any number of narrow lookup tables."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import releasing_shuffles
from tallyloom.operators.joins import find_hot_keys, with_salt_count
from tallyloom.plans.sizing import (
    is_small,
    num_shuffle_partitions,
    target_partition_rows,
)
from tallyloom.plans.staging import new_scratch_path


class BucketedRows:
    """Stores ``rows`` in a scratch table bucketed by ``key``, so that joins shuffle only the lookup side.

    Hot keys are salted across several buckets, and their lookup rows are replicated for each salt value.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._place = [key, "_piece"]
        self._hot = (
            None
            if is_small(rows)
            else find_hot_keys(rows, [key], target_partition_rows(rows))
        )
        salted_df = with_salt_count(rows, self._hot).withColumn(
            "_piece", F.spark_partition_id() % F.col("_pieces")
        )
        self._table = _write_bucketed(salted_df.drop("_pieces"), self._place)

    def left_join(self, lookup_df: DataFrame) -> DataFrame:
        """Left join the bucketed rows to ``lookup_df`` on the key."""
        return self._join(lookup_df, "left").drop("_piece")

    def representatives(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join to ``lookup_df`` and keep one row per key. A hot key keeps one row per salt value."""
        return self._join(lookup_df, "inner").dropDuplicates(self._place).drop("_piece")

    def _join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        salt_values = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        replicated_df = (
            with_salt_count(lookup_df, self._hot)
            .withColumn("_piece", salt_values)
            .drop("_pieces")
        )
        # Use a sort-merge join: the lookup can grow with the input, so it must never be broadcast.
        return self._table.join(replicated_df.hint("merge"), self._place, how)


def _write_bucketed(rows: DataFrame, bucket_columns: list[str]) -> DataFrame:
    """Write ``rows`` as a bucketed table and return a DataFrame that reads it.

    Spark tracks bucketing only through the catalog. The catalog entry is dropped immediately, but the files and the
    returned plan remain valid.
    """
    spark = rows.sparkSession
    table_name = f"tallyloom_buckets_{uuid4().hex}"
    num_buckets = min(
        num_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    writer = rows.repartition(num_buckets, *bucket_columns).write.bucketBy(
        num_buckets, *bucket_columns
    )
    with releasing_shuffles(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "buckets"),
            compression="zstd",
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
