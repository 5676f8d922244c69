from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import exact_dedup, queries, sql
from tallyloom.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_sorted


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(queries.exact_copies(spark, data_dir), sql.COPY_GROUPS, data_dir)


@pytest.mark.parametrize("keep, choose", [("smallest", min), ("largest", max)])
def test_duplicate_groups_stay_intact_across_range_boundaries(
    large_spark, keep, choose
):
    shared_prefix = random_text(500, "alike")
    rows = [
        *edge_case_documents(),
        *((i, "Hot TEXT" if i % 2 else "hot text") for i in range(-30, 60)),
        *((100 + i, f"{shared_prefix} {i % 7}") for i in range(40)),
        *enumerate(["Éa", "éa", "ÉA", "k", "K", "a ", "a", "a\x00"], 200),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    keep_ids = {
        digest: choose(doc_id for doc_id in ids if doc_id is not None)
        for digest, ids in groups.items()
    }

    marked = mark_exact_duplicates(
        with_conflicting_columns(documents(large_spark, rows)), keep
    )
    expected = [
        (doc_id, keep_ids[digest], len(ids), digest)
        for digest, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(
        marked.select("doc_id", "keep_id", "group_size", "text_sha256"), expected
    )
    assert_same_rows(
        marked.where("kept").select("text_sha256", "doc_id"), keep_ids.items()
    )
    assert_conflicting_columns_preserved(marked, "kept")


def test_skewed_group_is_spread_across_sort_tasks(spark, monkeypatch):
    staged, original_stage = [], exact_dedup.stage
    monkeypatch.setattr(
        exact_dedup, "stage", lambda df: staged.append(original_stage(df)) or staged[-1]
    )
    marked = mark_exact_duplicates(
        spark.range(8000).select(
            F.col("id").alias("doc_id"), F.lit("same").alias("text")
        )
    )
    counts = marked.groupBy("keep_id", "group_size", "kept").count()
    assert collect_sorted(counts) == [(0, 8000, False, 7999), (0, 8000, True, 1)]
    assert (
        max(size for _, size in collect_sorted(staged[0].groupBy("range").count()))
        < 1500
    )


def test_drop_preserves_columns_and_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a"), (None, "a"), (2, "b"), (2, "b"), (1, "B")])
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text", "kept") == [
        (None, "a", "theirs"),
        (1, "B", "theirs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
