"""Quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel, so the model is linear
and each partition can accumulate its own normal equations. The sums are tracked per fold, which gives every labelled
row an out-of-fold score. Isotonic regression then calibrates those scores to probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import pack_columns, unpack_columns, text_or_empty
from tallyloom.llm.id_filter import prefilter_by_ids
from tallyloom.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import stage

_NUM_FOLDS = 4
_CALIBRATION_BINS = 200
# Standard deviation floor, so a statistic that is nearly constant in training cannot dominate when it does vary.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel. The last feature is a constant intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), num_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        inputs = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.cos(inputs @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` and a monotonic calibration curve from ridge scores (``knots``) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given the output of ``compute_text_statistics``."""

        @F.arrow_udf("double")
        def predict_probability(inputs: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(inputs) @ self.weights, self.knots, self.probabilities
                ).clip(0, 1)
            )

        return predict_probability(statistics)


def score_quality(
    docs: DataFrame, labels: DataFrame, carry: Sequence[str] | None = None
) -> DataFrame:
    """Train on all ``labels`` (doc_id, quality 0 or 1) and add a ``score`` to each row based only on its ``text``.

    Returns every row with the columns in ``carry`` (all by default). Null text is scored as empty, and long text is
    not truncated. Identical texts get identical scores. Null labels and ids are ignored in training; multiple labels
    for an id are averaged and applied to each row with that id. With no labels, every score is 0.5. An existing
    ``score`` column is overwritten. Empty input returns an empty result.
    """
    doc_stats = stage(
        docs.select(
            pack_columns(docs, carry),
            "doc_id",
            compute_text_statistics(text_or_empty()).alias("statistics"),
        )
    )
    model = fit_quality_model(
        _join_labels(doc_stats.select("doc_id", "statistics"), labels)
    )
    return unpack_columns(doc_stats, score=model.score(F.col("statistics")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_score: float) -> DataFrame:
    """Return the rows that ``score_quality`` scores at least ``min_score``, with their original columns.

    Statistics are computed on the labelled texts for training and then on all texts for filtering, which avoids
    staging a copy of the corpus. No text is shuffled: only the statistics are joined to the labels.
    """
    examples = prefilter_by_ids(docs.select("doc_id", "text"), labels, "doc_id")
    example_stats = stage(
        examples.select(
            "doc_id", compute_text_statistics(text_or_empty()).alias("statistics")
        )
    )
    model = fit_quality_model(_join_labels(example_stats, labels))
    return docs.where(
        model.score(compute_text_statistics(text_or_empty())) >= min_score
    )


def fit_quality_model(
    examples: DataFrame,
    num_features: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on every row of ``examples`` (statistics, label). Only fixed-size aggregates are collected to the driver.

    The kernel width is ``bandwidth`` times the typical distance of a standardised example from the mean.
    """
    # Duplicate texts hash to the same fold, which prevents leakage between folds.
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_NUM_FOLDS)).alias("fold")
    examples = stage(examples.select("statistics", F.col("label").cast("double"), fold))
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    stddevs = np.array(
        [max(round(stddev or 0.0, 6), _MIN_SPREAD) for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(
        stddevs * bandwidth * np.sqrt(len(stddevs)), num_features, seed
    )

    fold_equations = _build_normal_equations(examples, feature_map)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_equations]
    )
    return QualityModel(
        feature_map,
        _solve_ridge(total, ridge),
        *_fit_calibration_curve(examples, feature_map, out_of_fold_weights)
    )


def fit_isotonic_regression(
    sums: Sequence[float], counts: Sequence[float]
) -> np.ndarray:
    """Return the non-decreasing sequence closest to the means ``sums / counts``, using pool adjacent violators."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.repeat(
        [total / count for total, count, _ in pools],
        [int(pool_size) for *_, pool_size in pools],
    )


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each id's mean label. Staging gives the labels a known size, so Spark can plan whether to shuffle ``df``."""
    mean_labels = stage(
        labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    return join_lookup(df, mean_labels, ["doc_id"], "inner")


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold, where Z holds the features and y the labels."""
    dim = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_NUM_FOLDS, dim, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            for fold in range(_NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :dim].T @ fold_rows
        if sums.any():
            matrix_rows = pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, dim + 1), sums.ravel()
            )
            yield pa.record_batch(
                {"line": np.arange(len(matrix_rows)), "sums": matrix_rows}
            )

    partial_sums = examples.mapInArrow(sum_partition, "line bigint, sums array<double>")
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums")))).alias(
        "sums"
    )
    matrix_rows = partial_sums.groupBy("line").agg(vector_sum).toArrow()
    matrices = np.zeros((_NUM_FOLDS * dim, dim + 1))
    matrices[matrix_rows["line"].to_numpy()] = (
        matrix_rows["sums"].combine_chunks().flatten().to_numpy().reshape(-1, dim + 1)
    )
    return matrices.reshape(_NUM_FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    """Solve for the ridge weights. The intercept is penalised just enough to stay solvable with no examples."""
    penalties = np.append(np.full(len(equations) - 1, ridge), 1e-6)
    return np.linalg.solve(equations[:, :-1] + np.diag(penalties), equations[:, -1])


def _fit_calibration_curve(
    examples: DataFrame, feature_map: FourierFeatures, out_of_fold_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Fit an isotonic calibration curve on all examples, pre-aggregated into narrow bins of out-of-fold score."""

    @F.arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            (feature_map(statistics) * out_of_fold_weights[folds.to_numpy()])
            .sum(axis=1)
            .clip(-1, 2)
        )

    score_bin = (
        F.round(out_of_fold_score("statistics", "fold") * _CALIBRATION_BINS)
        / _CALIBRATION_BINS
    ).alias("step")
    bins = (
        examples.select(score_bin, "label")
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    knots, sums, counts = zip(*sorted(bins) or [(0.0, 0.5, 1)])
    return np.array(knots), fit_isotonic_regression(sums, counts)
