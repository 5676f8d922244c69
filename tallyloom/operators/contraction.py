"""Distance-preserving contraction of deep, sparse graphs (Geisberger, Sanders, Schultes and Delling, WEA 2008).

Each low-degree node is removed, and every path through it is replaced by a shortcut edge of the same length.
Non-adjacent nodes can be removed together, so chains, ladders and trees shrink by a constant fraction per pass.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.plans.sizing import rows_per_task
from tallyloom.plans.staging import restage, stage

_NODE = ["graph", "node"]
_FROM = ["graph", "src"]
_TO = ["graph", "dst"]
# A node is contractible if its in-degree and the net number of edges added by removing it are within these limits.
_MAX_IN_DEGREE = 8
_MAX_ADDED_EDGES = 24
_MIN_CONTRACTIBLE_FRACTION = 1 / 8


class Contraction(NamedTuple):
    """The remaining ``core`` edges, and the incoming edges of the nodes ``removed`` in each pass."""

    core: DataFrame
    removed: list[DataFrame]

    def expand(self, distances: DataFrame) -> DataFrame:
        """Propagate the core's ``graph, node, hops`` distances to the removed nodes, in reverse order of removal."""
        distances = stage(distances)
        for edges in reversed(self.removed):
            candidates = join_lookup(
                edges, distances.withColumnRenamed("node", "src"), _FROM, "inner"
            )
            min_distances = (
                candidates.groupBy(*_TO)
                .agg(F.min(F.col("hops") + F.col("length")))
                .toDF(*_NODE, "hops")
            )
            distances = restage(distances.unionByName(min_distances), distances)
        return distances


def contract(edges: DataFrame, pinned: DataFrame) -> Contraction:
    """Contract each graph in ``graph, src, dst, length`` until it fits in one task or few nodes are contractible.

    Nodes in ``pinned`` (``graph, node``) are never removed. The expected number of passes is logarithmic in graph size.
    """
    edges = stage(edges.where(F.col("src") != F.col("dst")))
    removed = []
    while not (contractible_nodes := _find_contractible_nodes(edges, pinned)).isEmpty():
        selected_nodes = restage(
            _select_independent_set(contractible_nodes, edges, seed=len(removed)),
            contractible_nodes,
        )
        flagged_edges = join_lookup(
            edges, selected_nodes.toDF(*_FROM).withColumn("leaves", F.lit(True)), _FROM
        )
        flagged_edges = restage(
            join_lookup(
                flagged_edges,
                selected_nodes.toDF(*_TO).withColumn("enters", F.lit(True)),
                _TO,
            ),
            edges,
        )
        removed.append(flagged_edges.where("enters").select(*_FROM, "dst", "length"))
        incoming_edges = removed[-1].toDF("graph", "origin", "src", "so_far")
        two_edge_paths = join_lookup(
            flagged_edges.where("leaves"), incoming_edges, _FROM, "inner"
        ).where(F.col("origin") != F.col("dst"))
        shortcuts = two_edge_paths.select(
            "graph", "origin", "dst", F.col("so_far") + F.col("length")
        )
        unchanged_edges = flagged_edges.where(
            "enters IS NULL AND leaves IS NULL"
        ).select(*_FROM, "dst", "length")
        edges = stage(
            unchanged_edges.union(shortcuts)
            .groupBy(*_FROM, "dst")
            .agg(F.min("length").alias("length"))
        )
    return Contraction(edges, removed)


def _find_contractible_nodes(edges: DataFrame, pinned: DataFrame) -> DataFrame:
    """Stage and return the contractible nodes of graphs that exceed one task and would shrink in another pass."""
    node_roles = edges.selectExpr(
        "graph", "stack(2, src, 'out', dst, 'in') AS (node, role)"
    )
    node_roles = node_roles.union(pinned.select(*_NODE, F.lit("pinned")))
    in_degree, out_degree, pin_count = (
        F.count_if(F.col("role") == role) for role in ("in", "out", "pinned")
    )
    is_contractible = (
        (pin_count == 0)
        & (in_degree <= _MAX_IN_DEGREE)
        & (in_degree * out_degree - in_degree - out_degree <= _MAX_ADDED_EDGES)
    )
    nodes = stage(
        node_roles.groupBy(*_NODE).agg(
            out_degree.alias("outs"), is_contractible.alias("thin")
        )
    )
    is_large = F.sum("outs") > rows_per_task(edges.sparkSession)
    will_shrink = F.count_if("thin") >= F.count("*") * _MIN_CONTRACTIBLE_FRACTION
    active_graphs = (
        nodes.groupBy("graph")
        .agg((is_large & will_shrink).alias("goes_on"))
        .where("goes_on")
        .select("graph")
    )
    return restage(
        join_lookup(
            nodes.where("thin").select(*_NODE), active_graphs, ["graph"], "left_semi"
        ),
        nodes,
    )


def _select_independent_set(nodes: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``nodes`` that hash lower than all their neighbours in ``nodes``. Deterministic across task retries."""
    induced_edges = join_lookup(edges, nodes.toDF(*_FROM), _FROM, "left_semi")
    induced_edges = join_lookup(induced_edges, nodes.toDF(*_TO), _TO, "left_semi")
    priorities = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("src", "dst")
    )
    return nodes.join(
        induced_edges.select(
            "graph", F.greatest(*priorities).node.alias("node")
        ).distinct(),
        _NODE,
        "left_anti",
    )
