import pytest
from pyspark.sql import functions as F

from tallyloom.operators import joins
from tallyloom.operators.joins import (
    find_hot_keys,
    tiled_join,
    join_lookup,
    with_salt_count,
)
from tests.support import assert_same_rows, collect_sorted


def largest_partition_fraction(df):
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [row["count"] for row in partition_counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def facts(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 7 = 0 THEN NULL ELSE id END AS key"
    )
    return spark.range(0, 1_200, 1, 60).selectExpr("id", key_expr)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(600).selectExpr("int(nullif(id, 0)) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how, as_if_large):
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], how),
        facts.join(lookup, "key", how).collect(),
    )


def test_nulls_match_option_performs_null_safe_join(facts, lookup, any_size):
    expected = facts.join(
        lookup, facts["key"].eqNullSafe(lookup["key"]), "left"
    ).select("id", facts["key"], "value")
    assert_same_rows(
        join_lookup(facts, lookup, ["key"], nulls_match=True), expected.collect()
    )


def test_salting_spreads_hot_key_across_partitions(facts, lookup, as_if_large):
    assert largest_partition_fraction(facts.join(lookup, "key", "left")) > 0.5
    assert largest_partition_fraction(join_lookup(facts, lookup, ["key"])) < 0.25


def test_only_keys_above_row_threshold_are_salted(facts):
    assert find_hot_keys(facts, ["key"], 5_000) is None
    salted_df = with_salt_count(facts, find_hot_keys(facts, ["key"], 100)).where(
        "_pieces > 1"
    )
    assert collect_sorted(salted_df.drop("id").distinct()) == [(7, 6)]


def test_tiled_join_emits_each_pair_once_and_balances_partitions(
    facts, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_HOT_KEYS", 0)
    left_df = facts.where("id < 400")
    right_df = facts.where("id > 900").toDF("other", "key")
    joined_df = tiled_join(left_df, right_df, ["key"], "id", "other")
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    assert largest_partition_fraction(joined_df) < 0.25
