"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.plans.staging import restage, stage, stage_if_large


def find_connected_components(
    memberships: DataFrame, member_col: str, keys: Sequence[str]
) -> DataFrame:
    """Group members that share a key, directly or transitively.

    Returns ``member_col`` and ``group_id``, the smallest member of the component, for every member except
    that smallest one. Members that share a key are linked only to the smallest of them, never pairwise, so
    the edge count stays linear. The number of iterations is logarithmic in a component's diameter.
    """
    memberships = stage_if_large(memberships.select(member_col, *keys))
    min_members = memberships.groupBy(*keys).agg(F.min(member_col).alias("low"))
    links = join_lookup(memberships, min_members, keys, "inner").select(
        F.col(member_col).alias("high"), "low"
    )
    links = stage(links.where(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            links = restage(step(links), links)
    return links.select(F.col("high").alias(member_col), F.col("low").alias("group_id"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's low endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = links.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_lookup(
        links.withColumnRenamed("low", "node"), min_neighbours, ["node"]
    )
    return joined.select("high", F.coalesce("smallest", "node").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_lookup(links, min_neighbours, ["high"], "inner")
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has degree one."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
