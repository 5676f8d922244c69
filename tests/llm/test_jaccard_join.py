from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.jaccard_join import (
    ShingleSimilarity,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.corpus import (
    documents,
    connected_components,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


def brute_force_clusters(rows):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return connected_components([doc_id for doc_id, _ in rows], edges)


def replace_words(text, *positions):
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        read_stored_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_copies(spark, data_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_tiled_join_finds_all_pairs_in_large_cluster_chain_and_edge_cases(large_spark):
    base_text = random_text(90, "group")
    chain_words = random_text(400, "chain").split()
    threshold_words = random_text(104, "tie").split()
    texts = [
        *(replace_words(base_text, i % 90, i * 7 % 200) for i in range(120)),
        *[base_text, base_text.upper(), base_text.replace(" ", "\n ")] * 5,
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(threshold_words[:num_words]) for num_words in (104, 84, 83)),
        *(
            "two words",
            "Two  words",
            "two words more",
            replace_words(random_text(30_000, "long"), 5),
        ),
    ]
    rows = [*edge_case_documents(), *zip(range(len(texts), 0, -1), texts)]
    clusters = cluster_by_jaccard(
        with_conflicting_columns(documents(large_spark, rows)), block_nodes=24
    )
    expected = brute_force_clusters(rows)
    assert_same_rows(clusters.drop("kept"), expected)
    representatives = [
        (doc_id,) for doc_id, _, cluster_id in expected if doc_id == cluster_id
    ]
    representatives.remove((9005,))
    assert_same_rows(clusters.where("kept").select("doc_id"), representatives)


def make_templated_texts(count, num_unique_words):
    template = random_text(100 - num_unique_words, "template")
    return [
        f"{template} {random_text(num_unique_words, seed)}" for seed in range(count)
    ]


@pytest.mark.parametrize("own_words", [30, 15])
def test_candidate_pairs_scale_linearly_for_templated_near_duplicates(
    spark, pairs_in_cells, own_words
):
    for count in (500, 2_000):
        rows = list(
            enumerate(
                variant
                for text in make_templated_texts(count, own_words)
                for variant in (text, f"{text} more")
            )
        )
        clusters = cluster_by_jaccard(documents(spark, rows), block_nodes=128)
        assert_same_rows(
            clusters.drop("kept"),
            [(doc_id, 1, doc_id - doc_id % 2) for doc_id, _ in rows],
        )
    assert pairs_in_cells[1] < 5 * pairs_in_cells[0] and pairs_in_cells[1] < 2_000 * 40


def test_near_duplicates_injected_among_templated_texts_match_brute_force(spark):
    texts = make_templated_texts(250, 30)
    template = random_text(70, "template")
    injected = [replace_words(text, i, 99) for i, text in enumerate(texts[:100])] + [
        template,
        f"{template} more",
    ]
    injected += [
        " ".join(text.split()[:num_words])
        for text in texts[100:104]
        for num_words in (76, 80, 81, 86, 87, 92)
    ]
    rows = list(enumerate(injected + texts))
    assert_same_rows(
        cluster_by_jaccard(documents(spark, rows), block_nodes=128).drop("kept"),
        brute_force_clusters(rows),
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert ShingleSimilarity().posterior(22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-6
    )


@pytest.mark.parametrize("shared_words, survivors", [(84, 200), (44, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    metric = ShingleSimilarity()
    texts = [random_text(104, seed) for seed in range(200)]
    left, right = (
        np.array(
            [
                np.frombuffer(sketch.code, np.uint8)
                for sketch in metric.sketch(pa.array(side))
            ]
        )
        for side in (texts, [" ".join(text.split()[:shared_words]) for text in texts])
    )
    assert metric.screen(left, right, np.eye(200, dtype=bool), 0).sum() == survivors


def test_drop_keeps_one_row_per_cluster(spark):
    text = random_text(200, 0)
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (3, text),
                (1, replace_words(text, 9)),
                (1, replace_words(text, 9)),
                (2, None),
                (4, "x"),
            ],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted(
        deduplicated, "doc_id"
    ) == [(1,), (2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []
