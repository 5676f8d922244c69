"""PCA whitening of embeddings, using a covariance matrix accumulated in exact integer arithmetic.

By the polarisation identity, cov(x, y) = (var(x + y) - var(x) - var(y)) / 2, so the only second moments that tasks
aggregate are sums of squares: of each centred dimension and of each pairwise sum. In floating point, that difference
would suffer catastrophic cancellation. Values are therefore quantized to integers and summed exactly, which also makes
the fit independent of partitioning. Only the final covariance is rounded, once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import pack_columns, unpack_columns

# The widest dimension spans at most 2**26 quantization steps, so a squared pairwise sum is at worst just above 2**54.
# The sum of _ROW_BATCH_SIZE such values still fits in a signed 64-bit integer.
_GRID_BITS = 26
_ROW_BATCH_SIZE = 256
_PARTIAL_SUMS_SCHEMA = "slot bigint, high bigint, low bigint"


@dataclass(frozen=True)
class WhiteningModel:
    """Principal axes fitted on ``count`` vectors. Values are in units of the quantization step, ``2**exponent``.

    ``sums`` holds the per-dimension sums and ``covariance`` the population covariance. The columns of ``axes`` are its
    unit eigenvectors in descending eigenvalue order, each with its largest-magnitude entry positive. ``variances``
    holds the eigenvalues, with those within rounding error set to 0.
    """

    count: int
    exponent: int
    sums: tuple[int, ...]
    covariance: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @property
    def totals(self) -> list[Fraction]:
        """Per-dimension sums in the original units."""
        return [total * Fraction(2) ** self.exponent for total in self.sums]

    @property
    def explained(self) -> list[float]:
        """Explained variance ratio of each component, or zeros if the total variance is 0."""
        return (self.variances / (np.trace(self.covariance) or 1)).tolist()

    def accepts(self, vector: Column) -> Column:
        """Return whether a vector is valid and matches the model's dimensionality."""
        return is_valid_vector(vector) & (F.size(vector) == len(self.sums))

    def whiten(self, vector: Column, num_components: int | None = None) -> Column:
        """Project a vector onto the top ``num_components`` (default: all), centred and scaled to unit variance.

        Zero-variance components are 0. Returns null for a vector that the model does not accept.
        """
        std_devs = np.sqrt(self.variances[:num_components])
        projection = self.axes[:, :num_components] / np.where(
            std_devs > 0, std_devs, np.inf
        )
        # Subtract the integer part of the mean first, which is exact however far the vectors are from zero.
        mean_integer = np.array([total // self.count for total in self.sums], float)
        mean_fraction = np.array(
            [total % self.count / self.count for total in self.sums]
        )
        exponent = self.exponent

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            offsets = (
                np.cumsum([0, *vectors.is_valid().to_pylist()]) * projection.shape[1]
            )
            centred = (
                np.ldexp(_to_matrix(vectors, len(mean_integer)), -exponent)
                - mean_integer
                - mean_fraction
            )
            return pa.ListArray.from_arrays(
                offsets, (centred @ projection).ravel(), mask=vectors.is_null()
            )

        return project(F.when(self.accepts(vector), vector.cast("array<double>")))


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers. The result is never null."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & (F.size(vector) > 0),
        F.lit(False),
    )


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a model on the valid vectors of the most common length, breaking ties by the greatest length.

    Scans the input twice. Shuffled and collected data grows only with the square of that length. Quantization error
    is at most 2**-26 of the widest dimension's range; integers are preserved if that range is under 2**26.
    """
    valid_df = vectors.select(
        F.col(column).cast("array<double>").alias("vector")
    ).where(is_valid_vector(F.col("vector")))
    count, mins, means, maxs = _compute_dimension_stats(valid_df)
    if not count:
        return WhiteningModel(0, 0, (), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    half_range = (maxs / 2 - mins / 2).max()
    max_abs = np.abs([mins, maxs]).max()
    exponent = int(np.frexp(half_range or max_abs)[1]) + 1 - _GRID_BITS
    centre = np.rint(np.ldexp(np.clip(np.nan_to_num(means), mins, maxs), -exponent))
    training_df = valid_df.where(F.size("vector") == len(centre))
    partial_sums = training_df.mapInArrow(
        partial(_compute_partial_sums, centre, exponent), _PARTIAL_SUMS_SCHEMA
    )
    centred_sums, sums_of_squares = _merge_partial_sums(partial_sums, len(centre))

    # The centre is the mean rounded to the nearest step. Correct for the residual to get count**2 times each variance.
    pairwise_sums = np.add.outer(centred_sums, centred_sums) - np.diag(centred_sums)
    scaled_variances = count * sums_of_squares - pairwise_sums * pairwise_sums
    diagonal = scaled_variances.diagonal()
    scaled_covariance = np.where(
        np.eye(len(centre), dtype=bool),
        2 * scaled_variances,
        scaled_variances - np.add.outer(diagonal, diagonal),
    )
    covariance = (scaled_covariance / (2 * count**2)).astype(float)
    sums = tuple(
        int(centre_value) * count + centred_sum
        for centre_value, centred_sum in zip(centre, centred_sums)
    )
    return WhiteningModel(
        count, exponent, sums, covariance, *_compute_principal_axes(covariance)
    )


def whiten_embeddings(
    vectors: DataFrame,
    num_components: int | None = None,
    model: WhiteningModel | None = None,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return every row with the ``carry`` columns (default: all) and its whitened ``embedding`` as ``whitened``.

    The output has ``num_components`` uncorrelated components with zero mean and unit variance, ordered by original
    variance. A model is fitted on the input unless ``model`` is given, e.g. when adding rows to an existing index.

    Vectors that are null or empty, contain a null or non-finite value, or differ from the most common length are
    excluded from the fit and yield null. Rows are not deduplicated. Zero-variance directions yield 0; directions with
    equal variance get an arbitrary orthogonal basis, shared by all rows. IDs are not read, and an existing ``whitened``
    column is replaced. Empty input gives empty output.
    """
    whitened = (model or fit_whitening(vectors)).whiten(
        F.col("embedding"), num_components
    )
    return unpack_columns(
        vectors.select(pack_columns(vectors, carry), "embedding"), whitened=whitened
    )


def _compute_dimension_stats(
    vectors: DataFrame,
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the count and the per-dimension min, mean and max of the vectors of the most common length."""
    exploded_df = vectors.select(
        F.size("vector").alias("length"),
        F.posexplode("vector").alias("dimension", "value"),
    )
    stats_col = F.array(F.min("value"), F.avg("value"), F.max("value")).alias("extent")
    stats_by_dimension = exploded_df.groupBy("length", "dimension").agg(
        F.count("*").alias("vectors"), stats_col
    )
    sorted_stats = F.sort_array(F.collect_list(F.struct("dimension", "extent")))[
        "extent"
    ]
    stats_by_length = stats_by_dimension.groupBy("vectors", "length").agg(sorted_stats)
    count, _, stats = stats_by_length.orderBy(
        F.desc("vectors"), F.desc("length")
    ).first() or (0, 0, [])
    return count, *np.reshape(stats, (-1, 3)).T


def _compute_partial_sums(
    centre: np.ndarray, exponent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sums as high and low words: the centred dimensions, then the upper triangle of squares."""
    num_slots = len(centre) * (len(centre) + 3) // 2
    high = np.zeros(num_slots, np.int64)
    low = np.zeros(num_slots, np.int64)
    has_rows = False
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            vectors = _to_matrix(
                batch["vector"][start : start + _ROW_BATCH_SIZE], len(centre)
            )
            centred = np.ascontiguousarray(
                (np.rint(np.ldexp(vectors, -exponent)) - centre).T, np.int64
            )
            batch_sums = [centred.sum(axis=1)]
            for dimension, values in enumerate(centred):
                pairwise_sums = centred[dimension:] + values
                pairwise_sums[0] = values
                batch_sums.append(np.einsum("ij,ij->i", pairwise_sums, pairwise_sums))
            overflow, low = np.divmod(low + np.concatenate(batch_sums), 2**32)
            high, has_rows = high + overflow, True
    if has_rows:
        yield pa.record_batch({"slot": np.arange(num_slots), "high": high, "low": low})


def _merge_partial_sums(
    partial_sums: DataFrame, num_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centred per-dimension sums and the symmetric sum-of-squares matrix as arbitrary-precision integers."""
    total = F.sum(F.col("high").cast("decimal(19, 0)") * 2**32 + F.col("low")).alias(
        "total"
    )
    totals = (
        partial_sums.groupBy("slot")
        .agg(total)
        .toArrow()
        .sort_by("slot")["total"]
        .to_pylist()
    )
    centred_sums, upper_triangle = np.split(
        np.array([int(value) for value in totals], object), [num_dims]
    )
    sums_of_squares, (rows, columns) = np.empty(
        (num_dims, num_dims), object
    ), np.triu_indices(num_dims)
    sums_of_squares[rows, columns] = sums_of_squares[columns, rows] = upper_triangle
    return centred_sums, sums_of_squares


def _compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances = eigenvalues[::-1]
    axes = eigenvectors[:, ::-1]
    tolerance = variances[0] * len(variances) * np.finfo(float).eps
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return np.where(variances > tolerance, variances, 0.0), axes * signs


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, num_dims)
    )
