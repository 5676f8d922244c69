"""Staging helpers that clean up shuffle files in jobs with several large steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.staging import stage

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_and_release(df: DataFrame) -> DataFrame:
    """Stage ``df`` and have Spark delete its upstream shuffle files immediately instead of at garbage collection.

    Those files are never read again, so peak disk usage is that of the largest step rather than the sum of all steps.
    """
    with releasing_shuffles(df.sparkSession):
        return stage(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so Spark deletes each write's shuffle files when the write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
