"""Tests for embedding whitening. Inline vectors are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.whitening import fit_whitening, whiten_embeddings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def make_vectors_df(spark, values, element_type="double"):
    return make_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(values)
    )


def collect_whitened_matrix(df):
    return np.array(
        [row.whitened for row in sorted(df.select("vec_id", "whitened").collect())]
    )


def test_covariance_of_large_integers_is_exact_regardless_of_partitioning(spark):
    # Sums of squares in the high-variance dimensions overflow 64 bits and dwarf the low-variance dimensions' covariance.
    rng = np.random.default_rng(1)
    values = rng.integers(0, 2, (9_000, 4)) * [2**26 - 1, 2**26 - 1, 1, 3] + [
        10**15,
        -(10**12),
        0,
        100_000,
    ]
    exact_values = values.astype(object)
    centred = exact_values * len(values) - exact_values.sum(axis=0)
    for num_partitions in (1, 7):
        model = fit_whitening(
            make_vectors_df(spark, values.tolist(), "bigint").repartition(
                num_partitions
            )
        )
        assert (model.count, model.totals) == (
            len(values),
            exact_values.sum(axis=0).tolist(),
        )
        assert np.array_equal(
            np.ldexp(model.covariance, 2 * model.exponent),
            centred.T @ centred / len(values) ** 3,
        )


@pytest.mark.parametrize("scale", [1e-200, 1.0, 1e200])
def test_whitening_matches_numpy_eigendecomposition_at_any_scale(spark, scale):
    rng = np.random.default_rng(2)
    values = rng.standard_normal((700, 6)) @ rng.standard_normal((6, 6)) + 1_000
    centred = values - values.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(values))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-4:-1]
    model = fit_whitening(
        vectors_df := make_vectors_df(spark, (values * scale).tolist())
    )
    actual = collect_whitened_matrix(whiten_embeddings(vectors_df, 3, model))
    assert np.allclose(actual * np.sign(actual[0] * expected[0]), expected, atol=1e-6)
    assert np.allclose(model.explained, eigenvalues[::-1] / eigenvalues.sum())


def test_invalid_vectors_are_excluded_from_fit_and_return_null(spark):
    invalid = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    valid = [[2.0, 0.0], [-2.0, 0.0], [0.0, 1.0], [0.0, -1.0]] + [[0.0, 0.0]] * 4
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, valid + invalid)
    ).withColumn("Whitened", F.lit("stale"))
    result = whiten_embeddings(
        vectors_df.withColumn("vec_id", F.nullif("vec_id", F.lit(0)))
    )
    assert_conflicting_columns_preserved(result)
    expected = [(2, 0), (-2, 0), (0, 2), (0, -2), *[(0, 0)] * 4, *[None] * len(invalid)]
    assert [
        whitened for _, whitened in collect_sorted(result, "vec_id", "whitened")
    ] == expected


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], []),
        ([None], [None]),
        ([[1e308, 5.0]] * 2, [(0, 0)] * 2),
        ([[1.0, 2.0, 7.0], [3.0, 6.0, 7.0]], [(-1, 0, 0), (1, 0, 0)]),
    ],
    ids=["no rows", "no vector", "one point", "one line"],
)
def test_zero_variance_components_return_zero(spark, values, expected):
    assert collect_sorted(
        whiten_embeddings(make_vectors_df(spark, values), 5), "vec_id", "whitened"
    ) == list(enumerate(expected))


def test_repeated_eigenvalues_yield_identity_covariance(spark):
    actual = collect_whitened_matrix(
        whiten_embeddings(
            make_vectors_df(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
        )
    )
    assert np.allclose(actual.T @ actual / 6, np.eye(3))


def test_query_whitens_all_sample_vectors(spark, data_dir):
    actual = collect_whitened_matrix(queries.whitened_embeddings(spark, data_dir))
    assert len(actual) == len(
        read_stored_rows(data_dir, "embeddings", "vec_id")
    ) and np.allclose(actual.mean(axis=0), 0, atol=1e-7)
    assert np.allclose(
        actual.T @ actual / len(actual), np.eye(actual.shape[1]), atol=1e-6
    )
