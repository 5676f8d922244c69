"""Compare end-to-end query results row by row with plain Python reference implementations."""

import math
import struct
from bisect import bisect_right
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyloom.llm import queries
from tallyloom.llm.columns import text_or_empty
from tallyloom.llm.quality import FourierFeatures
from tallyloom.llm.sharding import build_hash_ring
from tallyloom.llm.sql import SOURCE_TARGETS
from tallyloom.llm.tables import read_corpus
from tallyloom.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import documents, random_text, store, read_stored_rows
from tests.support import assert_same_rows, collect_sorted, fetch_sql_rows


def spark_xxhash64(formats: str, *values: float) -> int:
    """Compute Spark's signed ``xxhash64`` of values packed with the given ``struct`` formats."""
    seed = 42
    for fmt, value in zip(formats, values):
        seed = xxh64_intdigest(struct.pack(f"<{fmt}", value + 0), seed)
    return seed - (seed >> 63 << 64)


def test_ring_shards_match_bounded_load_consistent_hashing(spark, data_dir):
    positions, owners = zip(*build_hash_ring(40, 256))
    hashed_ids = sorted(
        (spark_xxhash64("q", doc_id), doc_id)
        for (doc_id,) in read_stored_rows(data_dir, "documents", "doc_id")
    )
    queue = [
        (doc_id, bisect_right(positions, position)) for position, doc_id in hashed_ids
    ]
    shards = defaultdict(list)
    for doc_id, ring_index in queue:
        shard = owners[ring_index % len(owners)]
        if len(shards[shard]) < len(hashed_ids) // 40 + (shard < len(hashed_ids) % 40):
            shards[shard].append(doc_id)
        else:
            queue.append((doc_id, ring_index + 1))
    expected = [
        (doc_id, shard, slot)
        for shard, ids in shards.items()
        for slot, doc_id in enumerate(ids)
    ]
    assert_same_rows(
        queries.ring_shards(spark, data_dir).select("doc_id", "shard", "slot"), expected
    )


def test_source_mix_samples_lowest_pareto_ranks(spark, data_dir):
    source_by_doc = dict(read_stored_rows(data_dir, "documents", "doc_id", "source"))
    strata_by_source = defaultdict(dict)
    copies = {}
    for doc_id, size, source_size, target in fetch_sql_rows(SOURCE_TARGETS, data_dir):
        copies[doc_id], fraction = divmod(target / source_size, 1)
        stratum = math.floor(math.log(size) / math.log(2) * 4)
        strata_by_source[source_by_doc[doc_id], fraction].setdefault(stratum, {})[
            doc_id
        ] = size
    for (_, fraction), strata in strata_by_source.items():
        word_budget = 0.0
        for _, sizes in sorted(strata.items(), reverse=True):
            total_words, ranks = sum(sizes.values()), {}
            words_per_draw = sum(size**2 for size in sizes.values()) / total_words
            word_budget = word_budget + fraction * total_words
            num_draws = min(
                max(math.floor(word_budget / words_per_draw + 0.5), 0), len(sizes)
            )
            word_budget -= min(num_draws * words_per_draw, total_words)
            for doc_id, size in sizes.items() if num_draws else ():
                uniform = (
                    (spark_xxhash64("iqq", 0, doc_id, size) % 2**64 >> 12) + 0.5
                ) / 2**52
                inclusion_prob = num_draws * size / total_words
                ranks[doc_id] = (
                    uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob
                )
            for doc_id in sorted(ranks, key=ranks.get)[:num_draws]:
                copies[doc_id] += 1
    assert_same_rows(
        queries.source_mix(spark, data_dir).select("doc_id", "copies"), copies.items()
    )


def test_quality_scores_match_local_ridge_and_isotonic_regression(spark, data_dir):
    stats_rows = sorted(
        read_corpus(spark, data_dir)
        .select("doc_id", compute_text_statistics(text_or_empty()))
        .collect()
    )
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    points = np.array([row[1] for row in stats_rows])
    train_indices = [
        i
        for i, (doc_id, _) in enumerate(stats_rows)
        if doc_id in labels and crc32(str(doc_id).encode()) % 5
    ]
    y = np.array([labels[stats_rows[i].doc_id] for i in train_indices])
    folds = np.array(
        [
            spark_xxhash64("f" * len(point), *point) % 4
            for point in points[train_indices]
        ]
    )
    stddevs = np.maximum(points[train_indices].std(axis=0).round(6), 0.05)
    fourier = FourierFeatures.draw(stddevs * len(stddevs) ** 0.5, 256, 0)
    features = np.column_stack(
        [
            np.cos(points @ fourier.frequencies + fourier.phases) / 128**0.5,
            np.ones(len(points)),
        ]
    )

    def fit_ridge(mask):
        z = features[train_indices][mask]
        return np.linalg.solve(z.T @ z + np.diag([0.1] * 256 + [1e-6]), z.T @ y[mask])

    out_of_fold_preds = (
        features[train_indices]
        * np.array([fit_ridge(folds != fold) for fold in range(4)])[folds]
    ).sum(axis=1)
    knots = np.unique(
        binned_preds := np.round(out_of_fold_preds.clip(-1, 2) * 200) / 200
    )
    means = {
        (a, b): y[(a <= binned_preds) & (binned_preds <= b)].mean()
        for a in knots
        for b in knots[knots >= a]
    }
    isotonic_curve = [
        max(
            min(means[a, b] for b in knots[knots >= knot]) for a in knots[knots <= knot]
        )
        for knot in knots
    ]
    scores = [
        score
        for _, score in collect_sorted(
            queries.quality_scores(spark, data_dir), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        np.interp(features @ fit_ridge(folds >= 0), knots, isotonic_curve), abs=1e-6
    )


def test_exact_duplicates_are_grouped_by_content_hash(spark, tmp_path):
    # Synthetic texts. Duplicate matching is case-insensitive for ASCII letters only.
    texts = [
        transform(random_text(9, seed))
        for seed in range(40)
        for transform in (str, str.upper, str.title, "{} ".format)
    ]
    rows = list(enumerate([*texts, *texts[:9], None, ""]))
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    expected = [
        (i, ids[-1], len(ids), i == ids[-1], digest)
        for digest, ids in ids_by_digest.items()
        for i in ids
    ]
    assert_same_rows(
        queries.exact_copies(
            spark, store(documents(spark, rows), tmp_path, "documents")
        ),
        expected,
    )
