"""An exact Jaccard similarity join.

Candidate pairs are sets that share a *signature*, generated so that every similar pair has one in common.
The signature scheme that matches a pair depends on the size of its larger set.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import tiled_join, join_lookup
from tallyloom.plans.staging import stage, stage_if_large

# Sets of at least this size would generate too many token pairs, and their single tokens are selective enough.
_VERY_LONG_SET_SIZE = 50


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all unique pairs of distinct sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` must have a numeric ``set_id``, a sorted and deduplicated ``tokens`` array, and no duplicate sets.
    Returns ``large_id, small_id, similarity``.
    """
    if not Fraction(1, 2) <= threshold < 1:
        raise ValueError("The threshold must be at least 1/2 and below 1.")
    sets = sets.select("set_id", "tokens", F.size("tokens").alias("size"))
    signatures = stage(
        _short_set_signatures(sets, threshold).unionByName(
            _long_set_signatures(sets, threshold)
        )
    )
    large_df, small_df = (
        signatures.where(f"as_{side}").selectExpr(
            "signature", f"set_id AS {side}_id", f"size AS {side}_size"
        )
        for side in ("large", "small")
    )
    candidates = (
        tiled_join(large_df, small_df, ["signature"], "large_id", "small_id")
        .where(
            "large_size > small_size OR large_size = small_size AND large_id > small_id"
        )
        .where(F.col("small_size") >= _min_overlap(F.col("large_size"), threshold))
        .drop("signature")
        .distinct()
    )
    for side in ("large", "small"):
        tokens = sets.selectExpr(f"set_id AS {side}_id", f"tokens AS {side}")
        candidates = join_lookup(
            stage_if_large(candidates), tokens, [f"{side}_id"], "inner"
        )
    overlap = F.size(F.array_intersect("large", "small"))
    union_size = F.col("large_size") + F.col("small_size") - overlap
    matches = candidates.where(overlap >= _min_overlap(union_size, threshold))
    return matches.select(
        "large_id", "small_id", (overlap / union_size).alias("similarity")
    )


def _short_set_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate signatures for short sets by hashing the full set and each subset with one token removed.

    Similar short sets share all their tokens or all but one, so the signature can be the intersection itself.
    Frequent tokens then produce no false candidates: sets with the same signature are a match.
    """
    size = F.col("size")
    removed_token = F.col("left_out")
    short_sets = sets.where(size < _min_long_set_size(threshold))
    variants = short_sets.withColumn(
        "left_out", F.explode(_append_null(F.col("tokens")))
    )
    return _select_signatures(
        variants,
        F.xxhash64(F.coalesce(F.array_remove("tokens", removed_token), "tokens")),
        as_large=removed_token.isNotNull()
        & (size - 1 >= _min_overlap(size, threshold)),
        as_small=removed_token.isNull()
        | (size - 1 >= _min_overlap(size + 1, threshold)),
    )


def _long_set_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate signatures for long sets using prefix filtering.

    With tokens sorted by ascending frequency, similar sets share a token in their prefixes (Xiao et al.,
    WWW 2008). With a prefix one token longer they share two (Wang et al., SIGMOD 2012), and hashing token
    pairs keeps the buckets small even when no single token is rare.
    """
    size = F.col("size")
    position = F.col("place")
    paired_token = F.col("partner")
    long_sets = sets.where(size >= ceil(threshold * _min_long_set_size(threshold)))
    set_tokens = long_sets.select("set_id", "size", F.explode("tokens").alias("token"))
    with_counts = join_lookup(
        set_tokens, set_tokens.groupBy("token").count(), ["token"], "inner"
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ]
    prefixes = with_counts.groupBy("set_id", "size").agg(
        F.slice(tokens_by_frequency, 1, _max_missing_tokens(threshold) + 2).alias(
            "prefix"
        )
    )
    preceding_tokens = F.slice(
        "prefix", 1, F.when(size < _VERY_LONG_SET_SIZE, position).otherwise(0)
    )
    variants = prefixes.select("*", F.posexplode("prefix").alias("place", "token"))
    variants = variants.withColumn("partner", F.explode(_append_null(preceding_tokens)))
    is_pair = paired_token.isNotNull()
    num_skipped = position - is_pair.cast("int")
    return _select_signatures(
        variants,
        F.xxhash64(paired_token, "token"),
        as_large=(num_skipped <= _max_missing_tokens(threshold))
        & (size >= _min_long_set_size(threshold))
        & (is_pair | (size >= _VERY_LONG_SET_SIZE)),
        as_small=(num_skipped <= _max_missing_tokens(2 * threshold / (1 + threshold)))
        & (is_pair | (size >= ceil(threshold * _VERY_LONG_SET_SIZE))),
    )


def _select_signatures(
    variants: DataFrame, signature: Column, as_large: Column, as_small: Column
) -> DataFrame:
    side_flags = as_large.alias("as_large"), as_small.alias("as_small")
    return variants.select(
        "set_id", "size", signature.alias("signature"), *side_flags
    ).where("as_large OR as_small")


def _min_long_set_size(threshold: Fraction) -> int:
    """Return the smallest size at which a set can have two tokens that a similar set lacks."""
    return ceil(2 / (1 - threshold))


def _max_missing_tokens(ratio: Fraction) -> Column:
    """Return how many of a set's tokens can go unmatched while the overlap is still at least ``ratio`` of its size."""
    return F.col("size") - _min_overlap(F.col("size"), ratio)


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Compute ``ceil(size * ratio)`` using integer arithmetic only."""
    return F.call_function(
        "div", size * ratio.numerator + ratio.denominator - 1, F.lit(ratio.denominator)
    ).cast("int")


def _append_null(tokens: Column) -> Column:
    return F.array_append(tokens, F.lit(None).cast("string"))
