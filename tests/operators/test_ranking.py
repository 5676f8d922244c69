import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators.ranking import (
    first_per_key,
    descending_key,
    with_row_number,
    with_running_sums,
    range_partition_and_sort,
    top_n_per_key,
)
from tests.support import assert_same_rows, make_df, collect_sorted


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, "", f"k{i % 40}"]),
            rng.choice([None, 1, 2, i]),
            i,
        )
        for i in range(900)
    ]
    return make_df(spark, "key string, value int, id bigint", rows)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, keys, any_size):
    order_by = [F.desc_nulls_first("value"), F.col("id")]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    )
    assert_same_rows(
        with_row_number(skewed, keys, order_by, "n", start=0), expected.collect()
    )


def test_running_sums_match_window_function(skewed, any_size):
    sum_exprs = {"a": F.col("id") % 3 - 1, "b": F.lit(1)}
    window = Window.partitionBy("key").orderBy("value", "id")
    expected = skewed.withColumns(
        {name: F.sum(expr).over(window) for name, expr in sum_exprs.items()}
    )
    assert_same_rows(
        with_running_sums(skewed, ["key"], ["value", "id"], sum_exprs),
        expected.collect(),
    )


def test_hot_key_is_spread_across_range_partitions(skewed, as_if_large):
    partition_sizes = [
        row["count"]
        for row in range_partition_and_sort(skewed, ["key", "id"])
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 900 / 5


@pytest.mark.parametrize("limit", [3, 5_000])
def test_top_n_per_key_matches_window_function(skewed, limit):
    ranked_df = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        top_n_per_key(skewed, ["key"], ["id"], limit, "n"),
        ranked_df.where(F.col("n") <= limit).collect(),
    )


def test_empty_input_returns_empty_output(skewed):
    assert with_row_number(skewed.limit(0), ["key"], ["id"], "n").isEmpty()
    assert with_running_sums(
        skewed.limit(0), ["key"], ["id"], {"n": F.lit(1)}
    ).isEmpty()


def test_first_per_key_preserves_nulls_in_selected_row_and_handles_bigint_limits(spark):
    df = make_df(
        spark,
        "key int, n bigint, note string",
        [(1, -(2**63), "low"), (1, 2**63 - 1, None), (None, 0, "x")],
    )
    result = first_per_key(df, ["key"], [descending_key("n")], size=F.count("*"))
    assert collect_sorted(result) == [(None, 0, "x", 1), (1, 2**63 - 1, None, 2)]
