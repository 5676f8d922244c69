"""Approximate quantiles from bounded-size sketches that are partially aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERCENTILE_ACCURACY = 2_000


def approx_percentiles(
    column: Column | str, percentiles: Sequence[int]
) -> list[Column]:
    """Return aggregates named ``p50``, ``p95``, etc. Each is an input value with a rank error of at most 0.05 percent.

    The aggregates share one sketch, which Spark computes only once.
    """
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _PERCENTILE_ACCURACY
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
