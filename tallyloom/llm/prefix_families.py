"""Separate superficially similar sets using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Sort shingles by ascending document frequency. Two sets with Jaccard similarity ``t`` share at least a fraction ``t``
of the larger set and ``2t / (1 + t)`` of the smaller. Their first common shingle therefore appears early in both: in
the *prefix* of the larger set and the shorter *head* of the smaller. A page's distinctive content is rarer than its
boilerplate, so it fills the head first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.scratch import stage_and_release
from tallyloom.operators.components import find_connected_components
from tallyloom.operators.joins import join_lookup

# Prevents floating-point error from rounding a product such as 0.8 * 15 up past its exact value.
_ROUNDING_TOLERANCE = 1e-6


def assign_prefix_families(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Group staged ``node, shingles`` rows into families such that no similar pair spans two families.

    Returns ``node, family``. Nodes that provably have no similar node are omitted. Nodes are grouped through
    aggregations rather than pairwise comparisons, so the cost is linear in the number of shingles.
    """
    prefixes = stage_and_release(_get_shared_prefix_shingles(shingle_sets, threshold))
    heads = prefixes.groupBy("shingle").agg(
        F.min(F.when(F.col("in_head"), F.col("node"))).alias("head"),
        _document_frequency(),
    )
    heads = heads.where(F.col("head").isNotNull() & (F.col("holders") > 1)).drop(
        "holders"
    )
    node_heads = (
        join_lookup(prefixes, heads, ["shingle"], "inner")
        .groupBy("node")
        .agg(F.collect_set("head").alias("heads"))
    )
    # Near-duplicates usually share their minimum head, which leaves little or no work for connected components.
    node_heads = stage_and_release(node_heads.withColumn("label", F.array_min("heads")))
    components = find_connected_components(
        node_heads.select("label", F.explode("heads").alias("head")), "label", ["head"]
    )
    return join_lookup(node_heads, components, ["label"]).select(
        "node", F.coalesce("group_id", "label").alias("family")
    )


def _get_shared_prefix_shingles(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each prefix ``shingle`` of a ``node`` that also occurs in another node, with an ``in_head`` flag."""

    def prefix_length(min_overlap: float) -> Column:
        return (
            F.size("shared")
            - F.ceil(F.col("size") * min_overlap - _ROUNDING_TOLERANCE)
            + 1
        ).cast("int")

    exploded = shingle_sets.withColumn("size", F.size("shingles")).select(
        "node", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        exploded.groupBy("shingle")
        .agg(_document_frequency())
        .where(F.col("holders") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ].alias("shared")
    shared_by_node = (
        join_lookup(exploded, shared_counts, ["shingle"], "inner")
        .groupBy("node", "size")
        .agg(sorted_shingles)
    )
    prefixes = shared_by_node.select(
        "node",
        prefix_length(2 * threshold / (1 + threshold)).alias("head_size"),
        F.slice("shared", 1, F.greatest(prefix_length(threshold), F.lit(0))).alias(
            "prefix"
        ),
    )
    ranked = prefixes.select(
        "node", "head_size", F.posexplode("prefix").alias("rank", "shingle")
    )
    return ranked.select(
        "node", "shingle", (F.col("rank") < F.col("head_size")).alias("in_head")
    )


def _document_frequency() -> Column:
    return F.count("*").alias("holders")
