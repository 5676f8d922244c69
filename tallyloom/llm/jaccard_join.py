"""A Jaccard self-join on word n-grams with Bayesian pruning (Satuluri and Parthasarathy, VLDB 2012).

Documents that collide in any MinHash LSH band become candidate pairs. Their MinHash values are then compared
incrementally, and after each step a pair is pruned if the posterior probability that its similarity reaches the
threshold is below a tolerance. The remaining pairs are verified against their full n-gram sets.

Templated pages collide in many bands without being similar. In these oversized buckets, prefix filtering limits the
candidates to documents connected through their rarest n-grams, with no loss of recall (see ``assign_prefix_families``).
"""

from functools import partial
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyloom.llm.batches import (
    flatten_bytes,
    hash_shingles,
    hash_words,
    get_offsets,
    iter_chunk_slices,
    find_run_starts,
    splitmix64,
)
from tallyloom.llm.columns import text_or_empty
from tallyloom.llm.pairing import (
    DEFAULT_BLOCK_NODES,
    Sketch,
    select_representatives,
    cluster_by_similarity,
)
from tallyloom.llm.prefix_families import assign_prefix_families
from tallyloom.llm.scratch import stage_and_release

_VALUES_PER_BAND = 5
_VALUES_PER_STEP = 32
_PORTION_BYTES = 1 << 18
_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 2048
_SPARSE_PAIRS_PER_TEXT = 4


class ShingleSimilarity:
    """Jaccard similarity over shingles of ``words`` consecutive words, lower-cased and split on whitespace.

    ``tolerance`` bounds both the probability that a pair at ``threshold`` collides in no band, and the posterior
    probability at which a candidate is pruned. Shingles are represented by 64-bit hashes.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        words: int = 5,
        tolerance: float = 3e-6,
        seed: int = 0,
    ):
        if not (0.5 <= threshold < 1 and 0 < tolerance < 1 and words > 0):
            raise ValueError(
                "threshold must lie in [0.5, 1), tolerance in (0, 1), and words must be positive"
            )
        self.threshold, self.words = threshold, words
        self.values = _VALUES_PER_BAND * ceil(
            log(tolerance) / log(1 - threshold**_VALUES_PER_BAND)
        )
        self._multipliers = np.random.default_rng(seed).integers(
            0, 2**32, self.values, np.uint32
        ) | np.uint32(1)
        self._least_matches = {
            num_hashes: next(
                matches
                for matches in range(num_hashes + 1)
                if self.posterior(matches, num_hashes) >= tolerance
            )
            for num_hashes in range(
                _VALUES_PER_STEP,
                min(self.values, 8 * _VALUES_PER_STEP) + 1,
                _VALUES_PER_STEP,
            )
        }

    def posterior(self, matches: int, num_hashes: int) -> float:
        """Return P(similarity >= threshold | ``matches`` of ``num_hashes`` values agree) under a uniform prior.

        This is the tail of a beta distribution, written as a binomial sum. Only one byte of each MinHash value is
        stored; the resulting accidental matches can only make pruning more conservative.
        """
        trials, t = num_hashes + 1, self.threshold
        return sum(
            comb(trials, k) * t**k * (1 - t) ** (trials - k) for k in range(matches + 1)
        )

    def sketch(self, values: pa.Array) -> list[Sketch | None]:
        sizes = np.diff(byte_offsets := get_offsets(values))
        sketches: list[Sketch | None] = [None] * len(values)
        for chunk in iter_chunk_slices(byte_offsets, _PORTION_BYTES):
            shingles, offsets = self._shingles(values[chunk])
            non_empty = np.flatnonzero(np.diff(offsets))
            for idx, code in zip(
                non_empty, self._min_hashes(shingles, offsets[non_empty])
            ):
                digest = xxh3_128_digest(shingles[offsets[idx] : offsets[idx + 1]])
                sketches[chunk.start + idx] = Sketch(
                    digest, code.tobytes(), sizes[chunk.start + idx]
                )
        return sketches

    def cells(self, codes: pa.Array) -> pa.ListArray:
        bands = _pack_bands(flatten_bytes(codes).reshape(-1, self.values))
        return pa.ListArray.from_arrays(
            np.arange(len(bands) + 1) * bands.shape[1], bands.ravel()
        )

    def screen(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray, table: int
    ) -> np.ndarray:
        for left_band, right_band in zip(
            _pack_bands(left).T[:table], _pack_bands(right).T
        ):
            pairs &= left_band[:, None] != right_band
            if not pairs.any():
                return pairs
        candidates = np.flatnonzero(pairs)
        passed = np.zeros(pairs.shape, bool)
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            passed[
                self._prune(
                    left,
                    right,
                    *np.divmod(
                        candidates[start : start + _PAIR_BATCH_SIZE], len(right)
                    ),
                )
            ] = True
        return passed

    def verify(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = self.sets(values)
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _compute_intersection_sizes(sets, left, right)
        return overlaps / (sizes[left] + sizes[right] - overlaps) >= self.threshold

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text."""
        shingles, offsets = self._shingles(texts)
        return [
            hashes[find_run_starts(hashes)]
            for hashes in map(np.sort, np.split(shingles, offsets[1:-1]))
        ]

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(*hash_words(texts), self.words)

    def _min_hashes(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        low_bits = shingles.astype(np.uint32)
        minima = np.array(
            [
                np.minimum.reduceat(low_bits * multiplier, starts)
                for multiplier in self._multipliers
            ]
        )
        return splitmix64(minima.T.astype(np.uint64)).astype(np.uint8)

    def _prune(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        matches = np.zeros(len(left_idx), np.int64)
        for num_hashes, min_matches in self._least_matches.items():
            step = slice(num_hashes - _VALUES_PER_STEP, num_hashes)
            matches += np.bitwise_count(
                (left[left_idx, step] == right[right_idx, step]).view(np.uint64)
            ).sum(axis=1, dtype=int)
            passed = matches >= min_matches
            left_idx = left_idx[passed]
            right_idx = right_idx[passed]
            matches = matches[passed]
        return left_idx, right_idx


def cluster_by_jaccard(
    docs: DataFrame,
    measure: ShingleSimilarity | None = None,
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Cluster documents whose ``text`` similarity reaches the threshold of ``measure`` (default 0.8, five-word shingles).

    Returns one row per input row with ``doc_id``; ``n_links``, the number of other rows it matches directly;
    ``class_id``, the smallest id in its connected component; and ``kept``, true for exactly one row per cluster.

    The threshold is inclusive. A text shorter than the shingle size forms a single shingle, a null text or one with
    no words matches nothing, and long texts are compared in full. Duplicate rows match each other. Null ids sort
    last. Other columns are ignored. Empty input produces empty output.
    """
    clusters = _cluster_documents(docs, measure or ShingleSimilarity(), block_nodes)
    return clusters.select(
        F.col("key.id").alias("doc_id"), "n_links", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, measure: ShingleSimilarity | None = None
) -> DataFrame:
    """Return the rows kept by ``cluster_by_jaccard``, with their original columns."""
    clusters = _cluster_documents(
        docs, measure or ShingleSimilarity(), DEFAULT_BLOCK_NODES
    )
    return select_representatives(docs, "doc_id", text_or_empty(), clusters)


def _cluster_documents(
    docs: DataFrame, measure: ShingleSimilarity, block_nodes: int
) -> DataFrame:
    return cluster_by_similarity(
        docs,
        "doc_id",
        text_or_empty(),
        measure,
        block_nodes,
        partial(_assign_families, measure),
    )


def _assign_families(measure: ShingleSimilarity, texts: DataFrame) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def extract_shingles(values: pa.Array) -> pa.Array:
        sets = (
            hashes
            for chunk in iter_chunk_slices(get_offsets(values), _PORTION_BYTES)
            for hashes in measure.sets(values[chunk])
        )
        return pa.array(
            [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
        )

    sets = stage_and_release(
        texts.select("node", extract_shingles("value").alias("shingles"))
    )
    return assign_prefix_families(sets, measure.threshold)


def _pack_bands(codes: np.ndarray) -> np.ndarray:
    """Pack the MinHash values of each band into a single integer."""
    return codes.reshape(len(codes), -1, _VALUES_PER_BAND) @ (
        256 ** np.arange(_VALUES_PER_BAND)
    )


def _compute_intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, computed directly for few pairs or else by multiplying incidence matrices."""
    if len(left) <= _SPARSE_PAIRS_PER_TEXT * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ]
        )
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(find_run_starts(shingles[order]), append=len(order))
    doc_indices = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    ends = np.cumsum(doc_freqs)
    rows = slice(left.max() + 1)
    columns = slice(right.min(), len(sets))
    overlaps = np.zeros((rows.stop, len(sets) - columns.start))
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        freqs = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(sets), len(freqs)), np.float32)
        incidence[
            doc_indices[ends[start] - freqs[0] :][: freqs.sum()],
            np.repeat(np.arange(len(freqs)), freqs),
        ] = 1
        overlaps += incidence[rows] @ incidence[columns].T
    return overlaps[left, right - columns.start]
