from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, sql
from tallyloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    null_last,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, collect_sorted


def redistributed_targets(sizes):
    weights = {
        source: i % 3 + 1 for i, source in enumerate(sorted(sizes, key=null_last))
    }
    capped = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if s not in capped and weight * size_per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return {
                source: capped.get(source, weight * size_per_weight)
                for source, weight in weights.items()
            }
        capped |= over_cap


def test_query_approximates_targets_and_is_deterministic(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir)
    assert_matches_sql(
        mixed.select("doc_id", "size", "source_size", "target"),
        sql.SOURCE_TARGETS,
        data_dir,
    )
    for _, target, source_size, sampled_size in (
        mixed.groupBy("source", "target", "source_size").sum("taken").collect()
    ):
        assert abs(sampled_size - target) < 0.03 * source_size
    assert collect_sorted(mixed) == collect_sorted(queries.source_mix(spark, data_dir))


def test_excess_over_cap_is_redistributed_with_edge_cases_and_skewed_source(
    large_spark,
):
    rows = [
        *((doc_id, text, "odd") for doc_id, text in edge_case_documents()),
        *((i, random_text(100 + i, i), "hot") for i in range(200)),
        *[(500, random_text(70, "repeated"), "repeats")] * 300,
        (600, random_text(10, 1), "Tiny"),
        (601, random_text(6000, 2), None),
        (602, None, "é"),
    ]
    docs = with_conflicting_columns(documents(large_spark, rows, ", source string"))
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]))
    sizes = Counter()
    sampled_sizes = Counter()
    plan_rows = plan.select("source", "size", "target", "copies").collect()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for source, size, _, copies in plan_rows:
        sampled_sizes[source] += size * copies
    targets = redistributed_targets(sizes)

    assert len(plan_rows) == len(rows) and {
        row.source: row.target for row in plan_rows
    } == pytest.approx(targets)
    assert all(0 <= row.copies <= 3 for row in plan_rows)
    assert (sampled_sizes["Tiny"], sampled_sizes[None], sampled_sizes["é"]) == (
        30,
        18_000,
        0,
    )
    assert abs(sampled_sizes["repeats"] - targets["repeats"]) <= 35 and sampled_sizes[
        "hot"
    ] == pytest.approx(targets["hot"], rel=0.02)
    assert_conflicting_columns_preserved(plan, "size", "copies")


def test_sample_size_is_fixed_and_probability_is_proportional_to_size(spark):
    size = F.when(F.col("id") % 2 == 0, 1030).otherwise(1210).alias("words")
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("only").alias("source"), size
    )
    weights = make_df(spark, "source string, weight double", [("only", 1.0)])
    first, second = (
        dict(
            collect_sorted(
                plan_mix(docs, weights, F.col("words"), share=0.5, seed=seed)
                .groupBy("size")
                .sum("copies")
            )
        )
        for seed in (1, 2)
    )
    assert first != second and sum(first.values()) == sum(second.values())
    assert first[1210] / first[1030] == pytest.approx(1210 / 1030, rel=0.04)


def test_mix_upsamples_rows_and_excludes_unweighted_sources(spark):
    rows = [
        (1, "a b", "small"),
        (2, "c d", "small"),
        (3, random_text(8, 3), "unweighted"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, ", source string"))
    mixed = mix_sources(
        docs, make_df(spark, "source string, weight int", [("small", 5), ("absent", 1)])
    )
    assert mixed.columns == docs.columns
    assert (
        collect_sorted(mixed, "doc_id", "size")
        == [(1, "theirs")] * 3 + [(2, "theirs")] * 3
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], ", source string")
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
