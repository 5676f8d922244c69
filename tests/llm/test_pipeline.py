from collections import Counter

import pytest

import corpus_pipeline
from tallyloom.llm.tables import SCHEMAS, read_corpus
from tallyloom.plans.staging import stage
from tests.llm.corpus import (
    edge_case_documents,
    store,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    """Return each stage's output for the sample documents, with edge-case rows and conflicting columns added."""
    edge_cases_df = make_df(spark, SCHEMAS["documents"], edge_case_documents())
    docs = with_conflicting_columns(
        read_corpus(spark, data_dir).unionByName(edge_cases_df)
    )
    results = {"input": docs}
    for name, apply_stage in corpus_pipeline.STAGES:
        results[name] = docs = stage(apply_stage(spark, docs, data_dir))
    return results


def test_all_stages_except_last_preserve_input_schema(outputs):
    *document_dfs, chunks = outputs.values()
    assert all(docs.dtypes == outputs["input"].dtypes for docs in document_dfs)
    assert "ids" in chunks.columns


def test_quality_filter_drops_bad_documents_and_keeps_good_ones(outputs, data_dir):
    kept_ids = {doc_id for (doc_id,) in collect_sorted(outputs["quality"], "doc_id")}
    labels = read_stored_rows(data_dir, "labels", "doc_id", "quality")
    good_ids, bad_ids = (
        {doc_id for doc_id, label in labels if label == target_label}
        for target_label in (1, 0)
    )
    assert len(good_ids & kept_ids) >= 0.97 * len(good_ids) and len(
        bad_ids & kept_ids
    ) <= 0.2 * len(bad_ids)


def test_exact_dedup_keeps_one_row_per_distinct_text(outputs):
    before, after = (
        [
            (text or "").encode().lower()
            for (text,) in collect_sorted(outputs[name], "text")
        ]
        for name in ("quality", "exact_dedup")
    )
    assert len(after) < len(before) and sorted(after) == sorted(set(before))


def test_near_dedup_keeps_first_document_per_cluster(outputs):
    clusters = brute_force_clusters(
        collect_sorted(outputs["exact_dedup"], "doc_id", "text")
    )
    representatives = [
        (doc_id,) for doc_id, _, cluster_id in clusters if doc_id == cluster_id
    ]
    assert (
        len(representatives) < len(clusters)
        and collect_sorted(outputs["near_dedup"], "doc_id") == representatives
    )


def test_every_mixed_row_is_packed_including_upsampled_copies(outputs):
    assert {
        copies
        for (copies,) in collect_sorted(
            outputs["mix"].groupBy("doc_id", "text").count(), "count"
        )
    } >= {1, 2}
    assert collect_sorted(
        outputs["pack"].where("start = 0"), "doc_id"
    ) == collect_sorted(outputs["mix"], "doc_id")


@pytest.fixture(scope="module")
def on_odd_rows(spark, data_dir):
    """Return a function that runs the named stage on only the edge-case rows (null source, conflicting columns)."""
    docs = stage(
        with_conflicting_columns(
            make_df(spark, SCHEMAS["documents"], edge_case_documents())
        )
    )
    return lambda name: stage(dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir))


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality", []),
        ("exact_dedup", [0, 4, 8, 9]),
        ("near_dedup", [4, 8]),
        ("mix", []),
    ],
)
def test_each_stage_drops_only_expected_edge_case_rows(on_odd_rows, name, dropped):
    """Edge-case rows are unlabeled, so the quality filter rejects none; with one source, the mix emits each row once."""
    result = on_odd_rows(name)
    expected = [row for i, row in enumerate(edge_case_documents()) if i not in dropped]
    assert Counter(collect_sorted(result, "doc_id", "text")) == Counter(
        expected
    ) and set(collect_sorted(result, "key")) == {("theirs",)}


def test_edge_case_rows_are_packed_without_truncation(on_odd_rows):
    chunks = on_odd_rows("pack")
    first_chunks = collect_sorted(chunks.where("start = 0"), "doc_id", "doc_tokens")
    assert Counter(doc_id for doc_id, _ in first_chunks) == Counter(
        doc_id for doc_id, _ in edge_case_documents()
    )
    assert {(9001, 1), (9002, 1), (None, 1)} <= set(first_chunks)
    assert sum(length for (length,) in collect_sorted(chunks, "length")) == sum(
        num_tokens for _, num_tokens in first_chunks
    )


def test_pipeline_packs_one_document_per_duplicate_group(spark, tmp_path):
    store(make_df(spark, SCHEMAS["labels"], []), tmp_path, "labels")
    long_text = edge_case_documents()[-1][1]
    docs = make_df(
        spark,
        SCHEMAS["documents"],
        [(1, "Same"), (2, "sAME"), (3, long_text), (4, f"{long_text} more"), (5, None)],
    )
    chunks = corpus_pipeline.run(spark, store(docs, tmp_path, "documents"))
    assert collect_sorted(chunks.where("start = 0"), "doc_id") == [(2,), (3,), (5,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels"):
        make_df(spark, SCHEMAS[name], []).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
