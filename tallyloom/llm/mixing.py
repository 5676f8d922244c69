"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source whose target is 2.4 times its size contributes two guaranteed copies of every document, plus a sample for
the remaining 0.4. The sample is stratified by document size. Each stratum's sample size is fixed in advance,
which keeps the sampled word count close to the target even when document sizes are skewed. Within a stratum, a
document's inclusion probability p is proportional to its size, and the sample consists of the smallest values of
(u / (1 - u)) / (p / (1 - p)), where u is a uniform variate derived from a hash of the document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    pack_columns,
    unique_row_id,
    unpack_columns,
    text_or_empty,
    word_count,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import with_row_number
from tallyloom.plans.staging import stage

_STRATA_PER_DOUBLING = 4
_STRATUM_KEYS = ["source", "size_class"]


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weight_cycle``, round-robin over the sorted sources (nulls last)."""
    order = [F.col("source").isNull(), F.col("source")]
    sources = with_row_number(
        stage(docs.select("source").distinct()), [], order, "turn", start=0
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (F.col("turn") % len(weight_cycle)).cast("int"),
    )
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    The budget is ``share`` times the total ``size`` (by default the word count of ``text``), split across sources by
    ``weights`` (source, weight). Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed by weight. Returns every row with ``size``, ``source_size``, ``target`` and ``copies``.

    Null is treated as a regular source; sources without a positive weight contribute nothing. Null or empty text
    has size 0 and gets only the guaranteed copies. Documents are never truncated, regardless of length.
    Duplicate rows are counted and sampled individually, and ids may be null. The result is deterministic for a given
    input and ``seed``. Input columns that share a name with an output column are overwritten. Empty input returns
    an empty result.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    sized_docs = docs.select(
        pack_columns(docs), "doc_id", "source", size.alias("size"), unique_row_id()
    )
    size_class = F.coalesce(F.floor(F.log2("size") * _STRATA_PER_DOUBLING), F.lit(-1))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    sized_docs = stage(
        sized_docs.withColumns({"size_class": size_class, "uniform": uniform}).drop(
            "doc_id"
        )
    )

    strata = stage(
        _allocate_stratum_draws(
            _allocate_targets(
                _aggregate_sources(sized_docs, weights), share, max_copies
            )
        )
    )
    sampled_strata = strata.where(F.col("draws") > 0).select(
        *_STRATUM_KEYS, "draws", "words"
    )
    candidates = join_lookup(
        sized_docs.drop("row"), sampled_strata, _STRATUM_KEYS, "inner", nulls_match=True
    )
    candidates = candidates.select(*_STRATUM_KEYS, "draws", _odds_ratio(), "serial")
    ranked = with_row_number(candidates, _STRATUM_KEYS, ["ratio", "serial"], "rank")
    cutoffs = ranked.where(F.col("rank") == F.col("draws")).select(
        *_STRATUM_KEYS, F.struct("ratio", "serial").alias("last_drawn")
    )
    strata = stage(join_lookup(strata, cutoffs, _STRATUM_KEYS, nulls_match=True))

    is_sampled = F.coalesce(
        F.struct(_odds_ratio(), "serial") <= F.col("last_drawn"), F.lit(False)
    )
    return unpack_columns(
        join_lookup(sized_docs, strata, _STRATUM_KEYS, "inner", nulls_match=True),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=(F.col("certain") + is_sampled.cast("int")).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix defined by ``plan_mix``: one row per copy, shuffled to spread out copies and sources."""
    packed = docs.select(
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
        pack_columns(docs),
    )
    planned = plan_mix(packed, weights, F.col("size"), share, max_copies, seed).where(
        F.col("copies") > 0
    )
    replicated = planned.select(
        "*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )
    keyed = replicated.select(
        "row", F.xxhash64(F.lit(seed), "doc_id", "row.text", "copy").alias("place")
    )
    return unpack_columns(
        keyed.hint("rebalance", "place").sortWithinPartitions("place")
    )


def _aggregate_sources(sized_docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its size, weight and strata (at most about 250 for 64-bit sizes)."""
    strata = sized_docs.groupBy(*_STRATUM_KEYS).agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum(F.pow("size", 2)).alias("squares"),
    )
    strata_list = F.collect_list(
        F.struct("size_class", "documents", "words", "squares")
    )
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(strata_list, asc=False).alias("strata"),
    )
    weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = sources.join(
        weights, F.col("source").eqNullSafe(F.col("weighted")), "left"
    ).drop("weighted")
    return stage(
        weighted_sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )


def _allocate_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _allocate_stratum_draws(sources: DataFrame) -> DataFrame:
    """Return one row per stratum with its sample size. Rounding error carries over to the next smaller size class."""
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    fraction = rate - F.floor(rate)

    def allocate_draws(acc: Column, stratum: Column) -> Column:
        target_words = acc.owed + fraction * stratum.words
        words_per_draw = F.try_divide(stratum.squares, stratum.words)
        num_draws = F.least(
            F.greatest(F.round(target_words / words_per_draw), F.lit(0.0)),
            stratum.documents,
        ).cast("long")
        expected_words = F.least(num_draws * words_per_draw, stratum.words)
        return F.struct(
            (target_words - expected_words).alias("owed"),
            F.array_append(acc.draws, num_draws).alias("draws"),
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("draws")
    )
    allocated = sources.withColumns(
        {
            "certain": F.floor(rate),
            "draws": F.aggregate("strata", initial, allocate_draws).draws,
        }
    )
    strata = allocated.select(
        "source",
        "source_size",
        "target",
        "certain",
        F.inline(F.arrays_zip("strata", "draws")),
    )
    return strata.select("*", "strata.size_class", "strata.words").drop("strata")


def _odds_ratio() -> Column:
    """Return random odds divided by inclusion odds: null if there are no draws, at most 0 if inclusion is certain."""
    inclusion_prob = F.try_divide(
        F.col("draws") * F.col("size").cast("double"), "words"
    )
    return (
        F.col("uniform")
        / (1 - F.col("uniform"))
        * F.try_divide(1 - inclusion_prob, inclusion_prob)
    ).alias("ratio")
