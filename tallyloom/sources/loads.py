"""Append-only Parquet tables for incremental jobs, with one partition per load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.sources.folders import Folder
from tallyloom.sources.tables import empty_table


class LoadPartitionedTable:
    """An append-only table partitioned by ``load=<id>`` and optionally subpartitioned by the string column ``by``.

    The data is plain partitioned Parquet, so jobs that need one row per key must aggregate on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: str | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._by = by
        self._schema = StructType.fromDDL(schema)

    def append(self, df: DataFrame, load_id: str) -> None:
        """Atomically append ``df``. The write is skipped if ``load_id`` already exists."""
        df = df.select(*self._schema.names)
        writer = (
            df.hint("rebalance", self._by).write.partitionBy(self._by)
            if self._by
            else df.write
        )
        self._folder.publish(f"load={load_id}", writer.parquet)

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read all loads, optionally pruned to the partitions whose ``by`` value appears in ``filter_df``."""
        if not self._folder.names():
            return empty_table(self._spark, self._schema)
        df = (
            self._spark.read.schema(self._schema)
            .parquet(self._folder.path)
            .select(*self._schema.names)
        )
        if self._by:
            df = df.fillna({self._by: ""})
        if filter_df is None:
            return df
        # Collects only one value per partition that appending filter_df would write.
        partition_values = [
            value for (value,) in filter_df.select(self._by).distinct().collect()
        ]
        return df.where(F.col(self._by).isin(partition_values))


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changelog from ``before`` to ``after``, with a ``change`` of 1 for inserts and -1 for retractions."""
    changes = after.withColumn("change", F.lit(1)).unionByName(
        before.withColumn("change", F.lit(-1))
    )
    return _sum_changes(changes).where(F.col("change") != 0)


def get_active_rows(changelog: DataFrame) -> DataFrame:
    """Return the rows in a stored ``corrections`` changelog that have not been retracted."""
    return _sum_changes(changelog).where(F.col("change") > 0).drop("change")


def _sum_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*changes.drop("change").columns).agg(
        F.sum("change").alias("change")
    )
