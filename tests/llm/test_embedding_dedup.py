from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import queries
from tallyloom.llm.embedding_dedup import CosineSimilarity, cluster_by_embedding
from tests.llm.corpus import (
    connected_components,
    store,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_clusters(rows):
    edges = []
    for dimension in {len(vector) for _, vector in rows if vector}:
        indices = [
            i
            for i, (_, vector) in enumerate(rows)
            if vector and len(vector) == dimension
        ]
        vectors = np.array([rows[i][1] for i in indices], np.float64).astype(
            np.longdouble
        )
        with np.errstate(invalid="ignore"):
            dot_products = vectors @ vectors.T
            cosines = (
                dot_products
                / np.sqrt(np.outer(dot_products.diagonal(), dot_products.diagonal()))
            ).astype(np.float64)
        edges += [
            (indices[a], indices[b])
            for a, b in zip(*np.triu(cosines >= 0.9, 1).nonzero())
        ]
    return connected_components([vec_id for vec_id, _ in rows], edges)


def make_pairs_with_cosine(cosine, count, seed, dimension=64):
    bases = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((count, dimension, 2))
    )[0]
    return bases[:, :, 0], bases @ [cosine, np.sqrt(1 - cosine**2)]


def meetings(own, other):
    num_tables = min(len(own), len(other))
    return np.sum(
        own.values.to_numpy()[:num_tables] == other.values.to_numpy()[:num_tables]
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force_clusters(
        read_stored_rows(data_dir, "embeddings", "vec_id", "embedding")
    )
    expected_with_kept = [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, degree, cluster_id in expected
    ]
    assert_same_rows(queries.embedding_near_copies(spark, data_dir), expected_with_kept)


@pytest.mark.parametrize("cosine", [0.0, 0.9, 1.0])
def test_estimates_are_unbiased_and_match_reported_stddev(cosine):
    metric = CosineSimilarity(1)
    estimates, stddevs = map(
        np.diagonal,
        metric.estimate(*map(metric.encode, make_pairs_with_cosine(cosine, 2000, 0))),
    )
    assert estimates.mean() == pytest.approx(cosine, abs=0.005)
    if cosine == metric.threshold:
        assert estimates.std() == pytest.approx(stddevs.mean(), rel=0.07)


def test_bounds_prune_dissimilar_pairs_before_exact_check():
    metric = CosineSimilarity(1)
    diagonal_mask = lambda: np.eye(1000, dtype=bool)
    assert (
        metric.screen(
            *map(metric.encode, make_pairs_with_cosine(0.9, 1000, 1)),
            diagonal_mask(),
            0,
        ).sum()
        == 1000
    )
    assert (
        metric.screen(
            *map(metric.encode, make_pairs_with_cosine(0.4, 1000, 2)),
            diagonal_mask(),
            0,
        ).sum()
        == 0
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark, pairs_in_cells):
    vectors = np.concatenate(
        [
            *make_pairs_with_cosine(0.9001, 2000, 3),
            *make_pairs_with_cosine(0.8999, 2000, 4),
        ]
    )
    clusters = cluster_by_embedding(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), block_nodes=512
    )
    degrees = collect_sorted(clusters, "vec_id", "n_links")
    assert sum(count for _, count in degrees[:4000]) >= 0.99 * 4000
    assert not any(count for _, count in degrees[4000:])
    assert pairs_in_cells[0] < 8000 * 7999 / 4


def test_query_finds_injected_pairs_and_transitive_chains(spark, tmp_path):
    base, orthogonal = make_pairs_with_cosine(0.0, 100, 6)
    chains = [
        base * np.cos(angle) + orthogonal * np.sin(angle)
        for angle in (0.0, 0.2, 0.4, 0.6, 1.06)
    ]
    rows = list(
        enumerate(
            np.vstack(
                [*chains, base[:20], *make_pairs_with_cosine(0.89, 100, 7)]
            ).tolist()
        )
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force_clusters(rows)]
    assert {degree for _, degree, _, _ in expected} == {0, 2, 3, 4}
    input_dir = store(make_df(spark, VECTORS_SCHEMA, rows), tmp_path, "embeddings")
    assert_same_rows(queries.embedding_near_copies(spark, input_dir), expected)


def test_anisotropic_vectors_need_few_exact_checks(spark, pairs_in_cells):
    rng, num_pairs = np.random.default_rng(8), 2_000
    vectors = 3**0.5 + rng.standard_normal((18_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    # Offset half of the neighbors towards the mean, where the residuals of a matching pair are furthest apart.
    orthogonal = 3**0.5 + 0.2 * rng.standard_normal((num_pairs, 64)) * rng.choice(
        [1, 50], (num_pairs, 1)
    )
    orthogonal -= vectors[:num_pairs] * (orthogonal * vectors[:num_pairs]).sum(
        axis=1, keepdims=True
    )
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbors = 0.9001 * vectors[:num_pairs] + (1 - 0.9001**2) ** 0.5 * orthogonal
    assert (vectors[:500] @ vectors[500:1_000].T).mean() == pytest.approx(
        0.75, abs=0.01
    )

    metric = CosineSimilarity(10**7, mean=vectors.mean(axis=0))
    codes = metric.encode(vectors[:num_pairs])
    neighbor_codes = metric.encode(neighbors)
    assert (
        metric.screen(
            codes[:1_000], codes[1_000:], np.ones((1_000, 1_000), bool), 0
        ).mean()
        < 0.05
    )
    assert (
        metric.screen(codes, neighbor_codes, np.eye(num_pairs, dtype=bool), 0).sum()
        == num_pairs
    )
    buckets, neighbor_buckets = (
        metric.cells(pa.array(map(bytes, side[:500])))
        for side in (codes, neighbor_codes)
    )
    assert (
        np.count_nonzero(list(map(meetings, buckets, neighbor_buckets))) >= 0.99 * 500
    )
    assert np.mean(list(map(meetings, buckets, buckets[1:]))) < 1

    far_from_mean = np.flatnonzero(neighbors.sum(axis=1) < 0.85 * 8)
    rows = enumerate(np.vstack([neighbors[far_from_mean], vectors]).tolist())
    degrees = collect_sorted(
        cluster_by_embedding(make_df(spark, VECTORS_SCHEMA, rows)), "vec_id", "n_links"
    )
    assert (
        sum(count > 0 for _, count in degrees[: len(far_from_mean)])
        >= 0.99 * len(far_from_mean)
        > 500
    )
    assert pairs_in_cells[0] <= len(degrees) * (len(degrees) - 1) / 2


def test_large_cluster_and_edge_case_vectors_match_brute_force(large_spark):
    rng = np.random.default_rng(5)
    centroid = rng.standard_normal(64)
    vectors = [
        *(centroid + 0.1 * rng.standard_normal((150, 64))).tolist(),
        *[centroid.tolist()] * 30,
        *rng.standard_normal((50, 64)).tolist(),
        *[None, [], [0.0] * 3, [1.0, None, 1.0], [1.0, nan, 1.0], [1.0, inf, 1.0]] * 2,
        *(
            [3.0, 1.0, 0.0],
            [3.0, 0.0, 1.0],
            [-3.0, -1.0, 0.0],
            [1e-200, 1e-200],
            [1e200, 1e200],
            [2.0],
            [5.0],
            [-1.0],
        ),
    ]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[200]), (None, None)]
    clusters = cluster_by_embedding(
        with_conflicting_columns(make_df(large_spark, VECTORS_SCHEMA, rows)),
        block_nodes=40,
    )
    assert_same_rows(clusters.drop("kept"), brute_force_clusters(rows))


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_embedding(make_df(spark, VECTORS_SCHEMA, [])).collect() == []
