"""Graph traversal to any depth without running one Spark job per hop."""

import heapq
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.contraction import contract
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import first_per_key, range_partition_and_sort
from tallyloom.plans.sizing import rows_per_task
from tallyloom.plans.staging import restage, new_scratch_path, stage
from tallyloom.sources.tables import write_table

_VISIT_KEY = ["graph", "seed", "node"]
_NODE_KEY = ["graph", "node"]
_PASSES_BEFORE_CONTRACTING = 6


def compute_walks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Walk from every seed along each node's single outgoing link, across many independent graphs.

    ``links`` has ``graph, src, dst`` and ``seeds`` has ``graph, seed, limit``, all strings except ``limit``. A walk
    ends at a node with no outgoing link, before revisiting a node, or after ``limit`` nodes if that is not null.
    Returns ``graph, seed, node, hops``. Both inputs are read more than once.

    A graph whose walks are guaranteed to fit in one task is traversed within that task. Larger graphs use pointer
    doubling, where the number of passes is logarithmic in the length of the longest walk.
    """
    seeds = seeds.where(
        F.col("seed").isNotNull() & F.coalesce(F.col("limit") > 0, F.lit(True))
    )
    links_and_seeds = links.select("graph", F.lit(False).alias("is_seed")).union(
        seeds.select("graph", F.lit(True))
    )
    max_visits = F.greatest(F.count_if("is_seed"), F.lit(1)) * (
        F.count_if(~F.col("is_seed")) + 1
    )
    graph_sizes = links_and_seeds.groupBy("graph").agg(max_visits.alias("visits"))
    large_graphs = graph_sizes.where(
        F.col("visits") > rows_per_task(links.sparkSession)
    ).select("graph")
    if large_graphs.isEmpty():
        return _compute_walks_locally(links, seeds)
    large_graphs = stage(large_graphs)
    small_inputs, large_inputs = (
        [join_lookup(df, large_graphs, ["graph"], how) for df in (links, seeds)]
        for how in ("anti", "semi")
    )
    return _compute_walks_locally(*small_inputs).unionByName(
        _compute_walks_by_doubling(*large_inputs)
    )


def _compute_walks_locally(links: DataFrame, seeds: DataFrame) -> DataFrame:
    def walk_graph(graph_seeds: pa.Table, graph_links: pa.Table) -> pa.Table:
        successors = dict(
            zip(graph_links["src"].to_pylist(), graph_links["dst"].to_pylist())
        )
        visits = []
        for graph, seed, limit in zip(
            *graph_seeds.select(["graph", "seed", "limit"]).to_pydict().values()
        ):
            node, visited = seed, set()
            while node is not None and node not in visited and len(visited) != limit:
                visits.append((graph, seed, node, len(visited)))
                visited.add(node)
                node = successors.get(node)
        visit_type = pa.struct(
            {**dict.fromkeys(_VISIT_KEY, graph_seeds["seed"].type), "hops": pa.int32()}
        )
        return pa.Table.from_struct_array(pa.array(visits, visit_type))

    # Re-alias with toDF to avoid ambiguous columns when both sides of the cogroup derive from the same table.
    cogrouped = seeds.groupBy("graph").cogroup(
        links.toDF(*links.columns).groupBy("graph")
    )
    return cogrouped.applyInArrow(
        walk_graph, "graph string, seed string, node string, hops int"
    )


def _compute_walks_by_doubling(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Compute walks by pointer doubling: jumping ``stride`` hops from the first ``stride`` nodes gives the next ``stride``."""
    visits = new_visits = stage(
        seeds.select(
            "graph",
            "seed",
            F.col("seed").alias("node"),
            F.lit(0).alias("hops"),
            "limit",
        )
    )
    jumps = stage(links.select("graph", F.col("src").alias("node"), "dst"))
    stride = 1
    while not (
        active_walks := new_visits.where(F.col("hops") == stride - 1).select(
            "graph", "seed"
        )
    ).isEmpty():
        if stride > 1:
            doubled_jumps = join_lookup(
                jumps.toDF("graph", "src", "node"), jumps, ["graph", "node"], "inner"
            )
            jumps = restage(
                doubled_jumps.select("graph", F.col("src").alias("node"), "dst"), jumps
            )
        active_visits = join_lookup(
            visits, active_walks, ["graph", "seed"], "left_semi"
        )
        within_limit = active_visits.where(
            F.coalesce(F.col("hops") + stride < F.col("limit"), F.lit(True))
        )
        candidates = join_lookup(
            within_limit, jumps, ["graph", "node"], "inner"
        ).groupBy("graph", "seed", "dst", "limit")
        candidates = candidates.agg(
            (F.min("hops") + stride).alias("hops")
        ).withColumnRenamed("dst", "node")
        new_visits = stage(candidates.join(active_visits, _VISIT_KEY, "left_anti"))
        visits = visits.unionByName(new_visits)
        stride = 2 * stride
    return visits.drop("limit")


def compute_shortest_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute each node's shortest distance from the nearest start node, across many independent graphs.

    ``edges`` has ``graph, src, dst`` and ``start_nodes`` has ``graph, node``, all strings. Returns
    ``graph, node, hops`` for every reachable node.

    A graph that fits in one task takes one pass. A larger graph is partitioned into blocks and takes one pass per
    block crossing. Linked addresses mostly sort into the same block, so a few passes are usually enough. Otherwise
    the unsettled subgraph is contracted, which handles long chains of unrelated addresses in a logarithmic number
    of passes. Only a core that is both dense and deep still has to be searched block by block.
    """
    blocks = _partition_edges(
        edges.select("graph", "src", "dst", F.lit(1).alias("length"))
    )
    distances, frontier = _search_blocks(
        blocks, start_nodes.withColumn("hops", F.lit(0)), _PASSES_BEFORE_CONTRACTING
    )
    if frontier is None:
        return distances
    distances = stage(distances)
    frontier = stage(_min_hops_per_node(frontier))
    # ``horizon`` is a lower bound on the length of any undiscovered path, so prune edges into nodes already within it.
    lower_bounds = stage(
        frontier.groupBy("graph").agg((F.min("hops") + 1).alias("horizon"))
    )
    settled_nodes = join_lookup(distances, lower_bounds, ["graph"], "inner").where(
        F.col("hops") <= F.col("horizon")
    )
    active_edges = join_lookup(
        blocks.drop("block"), lower_bounds, ["graph"], "left_semi"
    )
    remaining_edges = join_lookup(
        active_edges,
        settled_nodes.selectExpr("graph", "node AS dst"),
        ["graph", "dst"],
        "left_anti",
    )
    contraction = contract(remaining_edges, frontier)
    core_distances, _ = _search_blocks(_partition_edges(contraction.core), frontier)
    return _min_hops_per_node(distances.unionByName(contraction.expand(core_distances)))


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy(*_NODE_KEY).agg(F.min("hops").alias("hops"))


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Sort the edges and assign each a ``block`` of bounded size per graph. A small graph stays in a single block."""
    block_size = rows_per_task(edges.sparkSession)
    block = F.call_function("div", F.col("_position"), F.lit(block_size)).alias("block")
    partitioned_edges = range_partition_and_sort(edges, ["graph", "src", "dst"]).select(
        *edges.columns, block
    )
    is_split_small_graph = (F.min("block") < F.max("block")) & (
        F.count("*") <= block_size
    )
    block_overrides = (
        partitioned_edges.groupBy("graph")
        .agg(F.when(is_split_small_graph, F.min("block")).alias("home"))
        .dropna(subset=["home"])
    )
    # Safe to broadcast: at most one graph spans each block boundary.
    joined = partitioned_edges.join(
        F.broadcast(stage(block_overrides)), "graph", "left"
    )
    return joined.select(*edges.columns, F.coalesce("home", "block").alias("block"))


def _search_blocks(
    blocks: DataFrame, start_nodes: DataFrame, max_passes: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the distances found within ``max_passes`` and the remaining frontier, or None for an empty frontier.

    Each pass fully searches the blocks on the frontier and writes only the nodes whose distance improved.
    """
    spark = blocks.sparkSession
    node_blocks = stage(
        blocks.select("graph", F.col("src").alias("node"), "block").distinct()
    )
    improved = start_nodes.selectExpr(*_NODE_KEY, "hops", "-1L AS via")
    path = new_scratch_path(spark, "reached")
    for pass_index in count():
        updates = write_table(improved, f"{path}/pass={pass_index}")
        distances = spark.read.schema(improved.schema).parquet(path)
        frontier = updates.join(node_blocks, _NODE_KEY).where(
            F.col("block") != F.col("via")
        )
        if frontier.isEmpty():
            return _min_hops_per_node(distances), None
        if pass_index == max_passes:
            return _min_hops_per_node(distances), frontier
        # After the first pass only graphs spanning a block boundary remain, so this broadcasts at most two rows per block.
        active_blocks = F.broadcast(frontier.select("graph", "block").distinct())
        active_edges = (
            blocks.join(active_blocks, ["graph", "block"], "left_semi")
            if pass_index
            else blocks
        )
        cogrouped = frontier.groupBy("graph", "block").cogroup(
            active_edges.toDF(*active_edges.columns).groupBy("graph", "block")
        )
        candidates = cogrouped.applyInArrow(
            _search_block, "graph string, node string, hops int, via bigint"
        )
        candidates = first_per_key(candidates, _NODE_KEY, ["hops", "via"]).alias("new")
        distances = distances.alias("old")
        is_not_shorter = F.expr(
            "new.graph = old.graph AND new.node = old.node AND new.hops >= old.hops"
        )
        improved = candidates.join(distances, is_not_shorter, "left_anti")


def _search_block(
    key: tuple[pa.Scalar, ...], entries: pa.Table, edges: pa.Table
) -> pa.Table:
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        *(edges[name].to_numpy().tolist() for name in ("src", "dst", "length"))
    ):
        adjacency[src].append((dst, length))
    heap = sorted(zip(entries["hops"].to_pylist(), entries["node"].to_pylist()))
    distances = {}
    tentative_distances = {}
    while heap:
        hops, node = heapq.heappop(heap)
        if node not in distances:
            distances[node] = hops
            for neighbour, length in adjacency[node]:
                if neighbour not in distances and (
                    neighbour not in tentative_distances
                    or hops + length < tentative_distances[neighbour]
                ):
                    tentative_distances[neighbour] = hops + length
                    heapq.heappush(heap, (hops + length, neighbour))
    graph, block = key
    return pa.table(
        {
            "graph": pa.repeat(graph, len(distances)),
            "node": pa.array(distances.keys(), graph.type),
            "hops": pa.array(distances.values(), pa.int32()),
            "via": pa.repeat(block, len(distances)),
        }
    )


def resolve_chain_ends(links: DataFrame, length: Column | None = None) -> DataFrame:
    """Resolve each chain of ``src, dst`` links to its terminal node, given at most one link per ``src``.

    Returns ``src, dst, hops``, with null ``dst`` and ``hops`` for a chain that enters a cycle. Each pass doubles
    the distance covered. If a pass resolves no chain, only cycles remain, because any longer terminating chain
    would contain a shorter one that resolves in that pass. Each link counts as ``length`` hops, one by default.
    """
    hops = (F.lit(1) if length is None else length).cast("long").alias("hops")
    chains = stage(links.select("src", "dst", hops, F.lit(False).alias("ended")))
    while True:
        successors = chains.selectExpr(
            "src AS dst", "dst AS next_dst", "hops AS next_hops", "ended AS next_ended"
        )
        has_ended = F.coalesce("next_ended", F.lit(True))
        extended_chains = join_lookup(
            chains.where(~F.col("ended")), successors, ["dst"]
        ).select(
            "src",
            F.coalesce("next_dst", "dst").alias("dst"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            has_ended.alias("ended"),
            has_ended.alias("just_ended"),
        )
        chains = restage(
            extended_chains.unionByName(
                chains.where("ended").withColumn("just_ended", F.lit(False))
            ),
            chains,
        )
        made_progress, all_ended = chains.agg(
            F.bool_or("just_ended"), F.bool_and("ended")
        ).first()
        if all_ended or not made_progress:
            return chains.select(
                "src",
                *(
                    F.when(F.col("ended"), F.col(name)).alias(name)
                    for name in ("dst", "hops")
                ),
            )
