from pyspark.sql import functions as F

from tallyloom.llm.buckets import BucketedRows
from tests.support import assert_same_rows

ROWS, HOT_ROWS = 900, 300


def bucketed(spark):
    """Build skewed bucketed rows: a third have the hot key 0, and one has a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id"))
    return BucketedRows(
        spark.range(ROWS, numPartitions=6).withColumn("key", key), "key"
    )


def names(spark):
    return spark.createDataFrame(
        [(0, "hot"), (2, "single"), (-1, "absent")], "key bigint, name string"
    )


def test_left_join_keeps_all_rows_and_spreads_hot_key_across_partitions(large_spark):
    bucketed_rows = bucketed(large_spark)
    lookup_df = names(large_spark)
    joined_df = bucketed_rows.left_join(lookup_df)
    expected = [
        (row_id, "hot" if row_id % 3 == 0 else {2: "single"}.get(row_id))
        for row_id in range(ROWS)
    ]
    assert_same_rows(joined_df.select("id", "name"), expected)
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 0")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < HOT_ROWS
    representative_names = [
        row.name for row in bucketed_rows.representatives(lookup_df).collect()
    ]
    assert (
        set(representative_names) == {"hot", "single"}
        and representative_names.count("single") == 1
        and len(representative_names) <= 7
    )


def test_shuffles_only_lookup_and_leaves_no_catalog_tables(spark, capsys):
    bucketed_rows = bucketed(spark)
    for joined_df in (
        bucketed_rows.left_join(names(spark)),
        bucketed_rows.representatives(names(spark)),
    ):
        joined_df.explain()
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert spark.catalog.listTables(pattern="tallyloom_buckets_*") == []
