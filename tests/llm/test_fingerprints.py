"""All texts in these tests are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import fingerprints, queries
from tallyloom.llm.fingerprints import (
    WeightedMinHashSampler,
    fingerprint_documents,
    estimate_similarity,
    split_term_hashes,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    random_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(left.lower().split())
    right_counts = Counter(right.lower().split())
    return (
        (left_counts & right_counts).total() / (left_counts | right_counts).total()
        if left_counts or right_counts
        else 1.0
    )


def reference_samples(
    sampler: WeightedMinHashSampler, text: str
) -> list[tuple[str, int]]:
    """Return the (word, level) pair of each weighted MinHash sample, computed one term at a time."""
    counts = Counter(text.lower().split())
    samples = []
    terms, _, _ = sampler.weighted_terms(pa.array(list(counts)))
    for sample_index in range(sampler.samples):
        candidates = []
        for (word, weight), r, c, b in zip(
            counts.items(), *sampler.draws(split_term_hashes(terms), sample_index)
        ):
            level = math.floor(math.log(weight) / r + b)
            candidates.append(
                (c / (math.exp(r * (level - b)) * math.exp(r)), word, level)
            )
        samples.append(min(candidates)[1:])
    return samples


def estimate_similarities(spark, pairs, sampler=WeightedMinHashSampler()):
    pairs_df = make_df(
        spark, "n int, a string, b string", [(i, *pair) for i, pair in enumerate(pairs)]
    )
    similarity = estimate_similarity(
        sampler.fingerprint(F.col("a")), sampler.fingerprint(F.col("b"))
    )
    return [value for _, value in collect_sorted(pairs_df.select("n", similarity))]


def test_estimated_similarity_matches_reference_sampler(spark):
    rng = random.Random(1)
    words = random_text(12, "few").split()
    sampler = WeightedMinHashSampler(samples=32)
    pairs = [
        [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in "ab"]
        for _ in range(40)
    ]
    expected = [
        np.mean(
            [
                a == b
                for a, b in zip(*(reference_samples(sampler, text) for text in pair))
            ]
        )
        for pair in pairs
    ]
    assert estimate_similarities(spark, pairs, sampler) == expected


def test_draws_are_independent_gamma_and_uniform_variates():
    draws = np.array(
        WeightedMinHashSampler().draws(
            split_term_hashes(np.arange(200_000, dtype=np.uint64)), 3
        ),
        float,
    )
    assert np.allclose(draws.mean(axis=1), [2, 2, 1 / 2], rtol=0.01)
    assert np.allclose(np.cov(draws), np.diag([2, 2, 1 / 12]), rtol=0.02, atol=0.015)


@pytest.mark.parametrize("scale", [0.001, 1, 1e6])
def test_collision_rate_matches_generalised_jaccard_at_any_weight_scale(scale):
    weights = np.random.default_rng(2).exponential(scale, (6, 20))
    num_samples = 5_000
    terms = np.tile(np.arange(1, 21, dtype=np.uint64) << 40, len(weights))
    signatures = WeightedMinHashSampler(num_samples).signatures(
        terms, weights.ravel(), np.arange(len(weights) + 1) * 20
    )
    for row_weights, signature in zip(weights, signatures):
        exact = (
            np.minimum(weights[0], row_weights).sum()
            / np.maximum(weights[0], row_weights).sum()
        )
        assert (
            abs(np.mean(signatures[0] == signature) - exact)
            < 4 * 0.5 / num_samples**0.5
        )


def test_similarity_uses_term_frequency_and_ignores_case_and_whitespace(spark):
    text = random_text(200, "text")
    long_text = random_text(60_000, "long")
    pairs = [
        (text, f"  {text.upper()}\n"),
        (text, f"{text} {text}"),
        (long_text, f"{long_text} {random_text(60_000, 'tail')}"),
    ]
    pairs += [(text, "something else"), (None, " \n"), ("", text)]
    same, doubled, extended, *rest = estimate_similarities(
        spark, pairs, WeightedMinHashSampler(samples=512)
    )
    assert (
        (same, rest) == (1, [0, 1, 0])
        and abs(doubled - 0.5) < 0.08
        and abs(extended - 0.5) < 0.08
    )


def test_trailing_whitespace_is_excluded_from_last_term():
    sampler = WeightedMinHashSampler()
    for length in range(1, 300):
        # Leave invalid UTF-8 bytes in the memory that Arrow reuses for its next allocation.
        pa.array([b"\xff" * (length + 40)])
        with_space, without_space = (
            sampler.weighted_terms(pa.array(["x" * length + suffix]))[0]
            for suffix in (" ", "")
        )
        assert with_space.tolist() == without_space.tolist()


def test_ngram_terms_are_sensitive_to_word_order(spark):
    words = random_text(100, "order").split()
    pair = " ".join(words), " ".join(reversed(words))
    assert [
        estimate_similarities(spark, [pair], WeightedMinHashSampler(words=ngram_size))
        for ngram_size in (1, 5)
    ] == [[1], [0]]


def test_edge_case_fingerprints_are_independent_of_batching(spark, monkeypatch):
    sampler = WeightedMinHashSampler()

    def fingerprint_one(text):
        return (
            sampler.signatures(*sampler.weighted_terms(pa.array([text or ""])))
            .astype(">u4")
            .tobytes()
            .hex()
        )

    monkeypatch.setattr(fingerprints, "_PORTION_BYTES", 500)
    docs = (
        with_conflicting_columns(documents(spark, edge_case_documents()))
        .withColumn("Fingerprint", F.lit("stale"))
        .coalesce(1)
    )
    result = fingerprint_documents(docs)
    assert_conflicting_columns_preserved(result)
    assert Counter(collect_sorted(result, "doc_id", "fingerprint")) == Counter(
        (i, fingerprint_one(t)) for i, t in edge_case_documents()
    )
    assert (
        fingerprint_one(None) == "0" * 1024
        and fingerprint_documents(docs.limit(0)).isEmpty()
    )


def test_query_distinguishes_sample_texts_without_shuffle(
    spark, small_data_dir, capsys
):
    result = queries.text_fingerprints(spark, small_data_dir)
    fingerprint_by_id = dict(collect_sorted(result))
    texts = read_stored_rows(small_data_dir, "documents", "doc_id", "text")
    for (left_id, left_text), (right_id, right_text) in zip(
        texts := sorted(texts, key=lambda row: row[1]), texts[1:]
    ):
        assert (
            left_text != right_text
            or fingerprint_by_id[left_id] == fingerprint_by_id[right_id]
        )
        assert (
            generalised_jaccard(left_text, right_text) > 0.9
            or fingerprint_by_id[left_id] != fingerprint_by_id[right_id]
        )
    result.explain()
    assert "Exchange" not in capsys.readouterr().out
