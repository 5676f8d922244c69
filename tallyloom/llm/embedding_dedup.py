"""Near-duplicate detection for embeddings, using binary quantisation with error bounds (Gao and Long, SIGMOD 2024).

A unit vector x is randomly rotated and quantised to its sign bits, which are stored with a correction factor: the
inner product of x with the quantised unit vector. Dividing the quantised vector by that factor gives x plus an error
that is orthogonal to x, has a uniformly random direction and has a known norm. Each vector gets two such codes from
independent rotations, so the first code of one vector and the second code of another give an unbiased estimate of
their cosine similarity. A pair is verified exactly only if its upper confidence bound reaches the threshold.

Real embeddings share a dominant direction, and sign bits that mostly encode it do not discriminate between vectors.
The codes therefore quantise the *residual* from a centre near the mean. Centring preserves distances, so the cosine
of two vectors can be recovered from the cosine of their residuals, with the residual norms as extra correction factors.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from math import acos, ceil, comb, cos, pi, radians, sin, tan

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallyloom.llm.batches import flatten_bytes, get_offsets, concat_ranges
from tallyloom.llm.pairing import DEFAULT_BLOCK_NODES, Sketch, cluster_by_similarity

_MIN_CODE_BITS = 256
_MAX_CELL_BITS = 40
_MAX_HASH_TABLES = 2**14
_VECTOR_BATCH_SIZE = 2048
_TABLE_BATCH_SIZE = 16
_NORM_STEPS = 64
# The centre stays far enough inside the unit sphere that the angle between a matching pair's residuals is at most this.
_MAX_ANGLE = radians(80)
_HEADER_DTYPE = np.dtype([("dimension", "<i4"), ("factors", "<f4", 2), ("norm", "<f4")])
_BINOMIALS = np.array(
    [comb(2 * _MIN_CODE_BITS, n) for n in range(2 * _MIN_CODE_BITS + 1)], float
)


class CosineSimilarity:
    """Cosine similarity measure for ``num_vectors`` vectors whose mean after L2 normalisation is ``mean``.

    A cell is an LSH bucket of vectors that agree on a sample of sign bits. The number of bits is capped at the point
    where a cell holds about ``cell_size`` vectors. Each vector is added to enough hash tables to collide with any
    neighbour at ``threshold`` with probability ``recall``; closer pairs are more likely to collide. The mean therefore
    only affects performance. Confidence bounds are ``deviations`` standard deviations from the estimate.
    """

    def __init__(
        self,
        num_vectors: int,
        threshold: float = 0.9,
        recall: float = 0.999,
        deviations: float = 5.0,
        cell_size: int = 512,
        seed: int = 0,
        mean: Sequence[float] = (),
    ):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        self.threshold = threshold
        self.deviations = deviations
        self._seed = seed
        half_angle = acos(threshold) / 2
        mean_norm = min(float(np.linalg.norm(mean)), 1.0)
        centre_norm = max(
            min(
                mean_norm, cos(half_angle) - sin(half_angle) / tan(_MAX_ANGLE / 2), 0.9
            ),
            0.0,
        )
        self._centre = np.array(mean) * (centre_norm / (mean_norm or 1))

        self._norms = np.linspace(1 - centre_norm, 1 + centre_norm, _NORM_STEPS)
        rms_norm = (1 - 2 * centre_norm * mean_norm + centre_norm**2) ** 0.5
        match_cosine, *cosines = (
            _min_residual_cosine(norm, centre_norm, threshold)
            for norm in (rms_norm, *self._norms)
        )
        random_cosine = ((mean_norm - centre_norm) / rms_norm) ** 2
        self.cell_bits = _choose_cell_bits(
            num_vectors / cell_size, random_cosine, match_cosine, min(cosines), recall
        )
        self._tables = np.array(
            [
                _count_required_tables(cosine, self.cell_bits, recall)
                for cosine in cosines
            ]
        )
        self._uncentred_tables = _count_required_tables(
            threshold, self.cell_bits, recall
        )
        choice = np.random.default_rng(seed).choice
        tables = range(max(*self._tables, self._uncentred_tables))
        self._sampled_bits = np.array(
            [choice(2 * _MIN_CODE_BITS, self.cell_bits, False) for _ in tables],
            np.int16,
        )
        self._rotations: dict[int, np.ndarray] = {}

    def sketch(self, values: pa.Array) -> list[Sketch | None]:
        sketches: list[Sketch | None] = [None] * len(values)
        for indices in _batch_indices_by_length(values):
            vectors = _to_matrix(values.take(indices))
            is_valid = _is_valid_vector(vectors)
            for idx, vector, code in zip(
                indices[is_valid], vectors[is_valid], self.encode(vectors[is_valid])
            ):
                sketches[idx] = Sketch(
                    xxh3_128_digest(vector), code.tobytes(), vector.nbytes
                )
        return sketches

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes: its dimension, its correction factors and both sets of sign bits."""
        residuals = _l2_normalize(vectors) - (
            self._centre if vectors.shape[1] == len(self._centre) else 0
        )
        norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        rotated = residuals / norms @ self._rotation_pair(vectors.shape[1])
        header = np.zeros((len(vectors), 1), _HEADER_DTYPE)
        header["dimension"], header["norm"] = vectors.shape[1], norms
        header["factors"][:, 0] = np.abs(rotated).sum(axis=2).T / np.sqrt(
            rotated.shape[2]
        )
        return np.hstack([header.view(np.uint8), *np.packbits(rotated > 0, axis=2)])

    def estimate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased cosine estimates for all pairs of codes, and their standard deviations at the threshold."""
        left_dirs, left_norms, left_var = self._decode(left, 0)
        right_dirs, right_norms, right_var = self._decode(right, 1)
        scale = np.outer(left_norms, right_norms)
        offset = (1 - left_norms**2 / 2)[:, None] - right_norms**2 / 2
        squared_cosines = np.minimum(((self.threshold - offset) / scale) ** 2, 1)
        linear_var = (1 - squared_cosines) * (left_var[:, None] + right_var)
        cross_var = np.outer(left_var, right_var) * np.maximum(
            left_dirs.shape[1] - 2 + squared_cosines, 0
        )
        return offset + scale * (left_dirs @ right_dirs.T), scale * np.sqrt(
            linear_var + cross_var
        )

    def cells(self, codes: pa.Array) -> pa.ListArray:
        cells: list[np.ndarray | None] = [None] * len(codes)
        for indices in _batch_indices_by_length(codes):
            header, bits = _unpack_codes(
                flatten_bytes(codes.take(indices)).reshape(len(indices), -1)
            )
            tables_by_norm = self._tables[self._norms[1:].searchsorted(header["norm"])]
            counts = np.where(
                header["dimension"] == len(self._centre),
                tables_by_norm,
                self._uncentred_tables,
            )
            row_indices = np.repeat(np.arange(len(indices)), counts)
            tables = concat_ranges(np.zeros_like(counts), counts)
            cell_ids = header["dimension"].astype(np.int64)[row_indices]
            for bit_positions in self._sampled_bits.T:
                cell_ids = cell_ids << 1 | bits[row_indices, bit_positions[tables]]
            for idx, row_cells in zip(indices, np.split(cell_ids, counts.cumsum())):
                cells[idx] = row_cells
        return pa.array(cells, pa.list_(pa.int64()))

    def screen(
        self, left: np.ndarray, right: np.ndarray, pairs: np.ndarray, table: int
    ) -> np.ndarray:
        cosines, stddev = self.estimate(left, right)
        pairs &= (
            cosines + self.deviations * stddev
            >= self.threshold - np.finfo(np.float16).eps
        )
        (rows, columns), sign_bits = pairs.nonzero(), (
            _unpack_codes(left)[1],
            _unpack_codes(right)[1],
        )
        for start in range(0, table, _TABLE_BATCH_SIZE):
            if not len(rows):
                break
            bit_positions = self._sampled_bits[
                start : min(start + _TABLE_BATCH_SIZE, table)
            ]
            left_ids, right_ids = (
                bits[:, bit_positions] @ (1 << np.arange(self.cell_bits))
                for bits in sign_bits
            )
            for left_cells, right_cells in zip(left_ids.T, right_ids.T):
                no_collision = left_cells[rows] != right_cells[columns]
                rows = rows[no_collision]
                columns = columns[no_collision]
        is_first_collision = np.zeros_like(pairs)
        is_first_collision[rows, columns] = True
        return is_first_collision

    def verify(
        self, values: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors = _rescale(_to_matrix(values))
        right_start = right.min()
        squared_norms = (vectors * vectors).sum(axis=1)
        dot_products = (vectors[: left.max() + 1] @ vectors[right_start:].T)[
            left, right - right_start
        ]
        return (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= self.threshold
        )

    def _rotation_pair(self, dimension: int) -> np.ndarray:
        """Return two random isometries, each equivalent to zero-padding to one axis per code bit and then rotating."""
        if dimension not in self._rotations:
            num_bits = max(_MIN_CODE_BITS, 64 * ceil(dimension / 64))
            q, r = np.linalg.qr(
                np.random.default_rng([self._seed, dimension]).standard_normal(
                    (2, num_bits, dimension)
                )
            )
            self._rotations[dimension] = (
                q * np.sign(np.linalg.diagonal(r))[:, None, :]
            ).mT
        return self._rotations[dimension]

    def _decode(
        self, codes: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Decode one of the two codes into bias-corrected directions, residual norms and error variances."""
        header, bits = _unpack_codes(codes)
        signs = np.hsplit(bits, 2)[side].astype(np.float32) * 2 - 1
        factors = header["factors"][:, side]
        inverse_rotation = self._rotation_pair(int(header["dimension"][0]))[
            side
        ].T.astype(np.float32)
        directions = (
            signs @ inverse_rotation / (factors[:, None] * len(inverse_rotation) ** 0.5)
        )
        return (
            directions,
            header["norm"],
            (1 / factors**2 - 1) / (len(inverse_rotation) - 1),
        )


def cluster_by_embedding(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    block_nodes: int = DEFAULT_BLOCK_NODES,
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, in double precision, is at least ``threshold``.

    Pairs below the threshold never match, and a pair exactly at it is found with probability ``recall``. Returns one
    row per input row with ``vec_id``; ``n_links``, the number of other rows it matches directly; ``class_id``, the
    smallest id in its connected component; and ``kept``, true for exactly one row per cluster.

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, match nothing. Vectors of
    different dimensions never match. Duplicate rows match each other. Null ids sort last. Other columns are
    ignored. Empty input produces empty output.
    """
    count, mean = _compute_mean_direction(vectors)
    measure = CosineSimilarity(
        count, threshold, recall, cell_size=ceil(block_nodes / 2), mean=mean
    )
    clusters = cluster_by_similarity(
        vectors, "vec_id", F.col("embedding"), measure, block_nodes
    )
    return clusters.select(
        F.col("key.id").alias("vec_id"), "n_links", "class_id", "kept"
    )


def _compute_mean_direction(vectors: DataFrame) -> tuple[int, list[float]]:
    """Return the count and mean direction of valid vectors of the most common dimension, rounded for reproducibility."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values in (batch["embedding"] for batch in batches):
            for matrix in (
                _to_matrix(values.take(indices))
                for indices in _batch_indices_by_length(values)
            ):
                count, dimension = (
                    matrix := _l2_normalize(matrix[_is_valid_vector(matrix)])
                ).shape
                yield pa.record_batch(
                    {
                        "length": [dimension],
                        "count": [count],
                        "sums": [matrix.sum(axis=0)],
                    }
                )

    sums = vectors.select("embedding").mapInArrow(
        compute_partial_sums, "length bigint, count bigint, sums array<double>"
    )
    by_axis = (
        sums.where(F.col("count") > 0)
        .select("*", F.posexplode("sums"))
        .groupBy("length", "pos")
    )
    by_axis = by_axis.agg(
        F.sum("count").alias("vectors"),
        F.round(F.sum("col") / F.sum("count"), 4).alias("mean"),
    )
    means = by_axis.groupBy("vectors", "length").agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    )
    count, _, mean = means.orderBy(F.desc("vectors"), "length").first() or (0, 0, [])
    return count, mean


def _min_residual_cosine(norm: float, centre_norm: float, threshold: float) -> float:
    """Return the minimum cosine between a residual with this ``norm`` and the residual of any matching vector."""
    if not centre_norm:
        return threshold
    polar_angle = acos(
        np.clip((1 + centre_norm**2 - norm**2) / (2 * centre_norm), -1, 1)
    )
    min_squared_norm = (
        1
        + centre_norm**2
        - 2 * centre_norm * cos(max(polar_angle - acos(threshold), 0))
    )
    excess = norm**2 - 2 * (1 - threshold)
    neighbour_norm = max(excess, min_squared_norm) ** 0.5
    return max(
        (excess + neighbour_norm**2) / (2 * norm * neighbour_norm), cos(_MAX_ANGLE)
    )


def _choose_cell_bits(
    num_cells: float,
    random_cosine: float,
    match_cosine: float,
    min_cosine: float,
    recall: float,
) -> int:
    """Choose the number of hash bits with the lowest cost, up to the number that yields ``num_cells`` cells.

    The cosines are between residuals: of a typical unrelated pair, a typical match and the worst-case match. For each
    table, a vector is shuffled once and compared with the rest of its cell; the cost model weights both equally for a
    cell of the target size. For small inputs zero bits is cheapest: a single table that screens every pair once.
    """
    costs = []
    while (bits := len(costs)) <= _MAX_CELL_BITS and _count_required_tables(
        min_cosine, bits, recall
    ) <= _MAX_HASH_TABLES:
        load_factor = num_cells * _bit_collision_probability(random_cosine) ** bits
        costs.append(
            _count_required_tables(match_cosine, bits, recall) * (1 + load_factor)
        )
        if load_factor <= 1:
            break
    return costs.index(min(costs))


def _count_required_tables(cosine: float, cell_bits: int, recall: float) -> int:
    """Return the number of hash tables needed for a pair at ``cosine`` to collide with probability ``recall``.

    All tables sample the same stored bits, so the probability is averaged over the number of those bits that match.
    """
    matches = np.arange(len(_BINOMIALS))
    num_bits = len(_BINOMIALS) - 1
    draws = np.arange(cell_bits)
    pmf = (
        _BINOMIALS
        * _bit_collision_probability(cosine) ** matches
        * (1 - _bit_collision_probability(cosine)) ** (num_bits - matches)
    )
    miss_probability = 1 - ((matches[:, None] - draws) / (num_bits - draws)).prod(
        axis=1
    )
    return bisect_left(
        range(2**40),
        True,
        key=lambda num_tables: pmf @ miss_probability**num_tables <= 1 - recall,
    )


def _bit_collision_probability(cosine: float) -> float:
    """Return the probability that two residuals agree on a sign bit."""
    return 1 - acos(min(cosine, 1.0)) / pi


def _unpack_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split equal-length codes into headers and sign bits."""
    headers, signs = np.hsplit(codes, [_HEADER_DTYPE.itemsize])
    return headers.copy().view(_HEADER_DTYPE)[:, 0], np.unpackbits(signs, axis=1)


def _batch_indices_by_length(values: pa.Array) -> Iterator[np.ndarray]:
    """Yield the indices of non-empty values in small batches, grouped by value length."""
    lengths = np.diff(get_offsets(values))
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        yield from np.array_split(indices, ceil(len(indices) / _VECTOR_BATCH_SIZE))


def _is_valid_vector(vectors: np.ndarray) -> np.ndarray:
    return np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix. Null components become NaN."""
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors := _rescale(vectors)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless, so that squaring does not overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
