import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyloom.plans.staging import (
    restage,
    new_scratch_path,
    scratch_scope,
    stage,
    stage_and_aggregate,
)
from tallyloom.sources.folders import Folder
from tallyloom.sources.loads import LoadPartitionedTable, corrections, get_active_rows
from tests.support import make_df, collect_sorted

SCHEMA = "key int, amount bigint"


def sum_by_key(df):
    return df.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        raise OSError("lost")

    folder = Folder(spark, tmp_path)
    with pytest.raises(OSError):
        folder.publish("load=1", write_then_fail)
    assert folder.names() == []
    folder.publish("load=1", spark.range(3).write.parquet)
    folder.publish("load=1", write_then_fail)
    assert spark.read.parquet(folder.path).count() == 3


def test_append_is_idempotent_per_load(spark, tmp_path):
    expected = Counter()
    assert LoadPartitionedTable(spark, tmp_path, SCHEMA).read().isEmpty()
    for load_index, keys in enumerate(
        [range(3_000), [1, 1, None], [None, 5_000], [], range(9_000), [2]]
    ):
        for _ in range(2):
            table = LoadPartitionedTable(spark, tmp_path, SCHEMA)
            table.append(
                make_df(spark, SCHEMA, [(key, 1) for key in keys]), f"load.{load_index}"
            )
        expected.update(keys)
        assert dict(collect_sorted(sum_by_key(table.read()))) == expected


def test_read_prunes_partitions_not_affected_by_load(spark, tmp_path):
    schema = "shop string, amount bigint"
    table = LoadPartitionedTable(spark, tmp_path, schema, by="shop")
    table.append(
        make_df(spark, schema, [("007", 1), ("", 2), ("a/b=c", 3), ("other", 4)]),
        "first",
    )
    table.append(make_df(spark, schema, []), "second")
    assert collect_sorted(table.read()) == [
        ("", 2),
        ("007", 1),
        ("a/b=c", 3),
        ("other", 4),
    ]
    for file in tmp_path.glob("load=first/shop=other/*.parquet"):
        file.write_bytes(b"damaged for the test")
    incoming_df = make_df(spark, schema, [("007", 0), ("", 0), ("new", 0)])
    assert collect_sorted(table.read(incoming_df)) == [("", 2), ("007", 1)]


def test_corrections_contain_only_changed_rows_and_sum_to_latest_version(spark):
    versions = [
        make_df(spark, SCHEMA, rows)
        for rows in ([], [(1, None), (2, 5)], [(1, None), (2, 6)], [(2, 5)])
    ]
    first_delta, second_delta, third_delta = map(corrections, versions, versions[1:])
    assert collect_sorted(second_delta) == [(2, 5, -1), (2, 6, 1)]
    assert collect_sorted(
        get_active_rows(third_delta.union(first_delta).union(second_delta))
    ) == [(2, 5)]


def test_stage_and_aggregate_returns_rows_and_aggregate(spark, any_size):
    for df, expected_total in [
        (spark.range(4), 6),
        (spark.range(4).where("id < 0").distinct(), None),
    ]:
        staged_df, total = stage_and_aggregate(df, F.sum("id"))
        assert (collect_sorted(staged_df), total) == (
            collect_sorted(df),
            expected_total,
        )


def test_restage_deletes_previous_staged_files(spark):
    previous_df = stage(spark.range(3))
    previous_file = previous_df.inputFiles()[0].removeprefix("file://")
    assert restage(
        previous_df.where("id > 0"), previous_df
    ).count() == 2 and not os.path.exists(previous_file)


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir or "/")
    unscoped_df = stage(spark.range(2))
    with scratch_scope(spark):
        scoped_file = stage(spark.range(1)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(scoped_file)
    assert not os.path.exists(scoped_file)
    assert unscoped_df.count() == 2


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
