import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyloom.operators import paths
from tallyloom.operators.components import find_connected_components
from tallyloom.operators.paths import (
    resolve_chain_ends,
    compute_shortest_distances,
    compute_walks,
)
from tallyloom.plans.sizing import ROWS_PER_TASK
from tests.support import assert_same_rows, make_df

EDGES = "graph string, src string, dst string"
STARTS = "graph string, node string"
SEEDS_SCHEMA = "graph string, seed string, limit int"


def bfs_distances(neighbours, start_nodes):
    distances, frontier, hops = {}, set(start_nodes), 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - set(distances), hops + 1
    return distances


def test_connected_components_with_long_chain_hub_and_random_edges(spark, any_size):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    member_keys = [
        (member, f"link{i + step}") for i, member in enumerate(chain) for step in (0, 1)
    ]
    member_keys += [(member, "hub") for member in range(100, 300)] * 2
    member_keys += [
        (rng.randrange(295, 500), f"k{rng.randrange(200)}") for _ in range(200)
    ]
    neighbours = defaultdict(set)
    for member, key in member_keys:
        neighbours[member].add(key)
        neighbours[key].add(member)
    component_ids = {
        member: min(set(bfs_distances(neighbours, [member])) & set(range(500)))
        for member, _ in member_keys
    }
    components_df = find_connected_components(
        make_df(spark, "member bigint, key string", member_keys), "member", ["key"]
    )
    assert_same_rows(
        components_df, [pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_shortest_distances_match_bfs_on_random_graphs(spark, any_size):
    rng = random.Random(7)
    edges = [
        (graph, str(rng.randrange(25)), str(rng.randrange(28)))
        for graph in "ab"
        for _ in range(70)
    ]
    starts_by_graph = {"a": ["0", "1"], "b": ["3"], "without edges": ["0"]}
    expected = []
    for graph, nodes in starts_by_graph.items():
        neighbours = defaultdict(set)
        for _, src, dst in filter(lambda edge, graph=graph: edge[0] == graph, edges):
            neighbours[src].add(dst)
        expected += [
            (graph, *node_distance)
            for node_distance in bfs_distances(neighbours, nodes).items()
        ]
    starts_df = make_df(
        spark,
        STARTS,
        [(graph, node) for graph, nodes in starts_by_graph.items() for node in nodes],
    )
    assert_same_rows(
        compute_shortest_distances(make_df(spark, EDGES, edges), starts_df), expected
    )


def test_walks_stop_at_dead_ends_cycles_and_limits(spark, any_size):
    rng = random.Random(8)
    successors = {("big", str(node)): str(rng.randrange(33)) for node in range(30)} | {
        ("tiny", "0"): "0"
    }
    seeds = [
        ("big", str(node), rng.choice([None, None, -1, 0, 1, 2, 5]))
        for node in range(33)
    ]
    seeds += [("tiny", "0", None), ("tiny", None, None), ("without links", "0", 3)]
    expected = []
    for graph, seed, limit in seeds:
        path = [seed]
        while path[-1] is not None and path[-1] not in path[:-1]:
            path.append(successors.get((graph, path[-1])))
        expected += [
            (graph, seed, node, hops)
            for hops, node in enumerate(path[:-1])
            if limit is None or hops < limit
        ]
    edges_df = make_df(spark, EDGES, [(*src, dst) for src, dst in successors.items()])
    assert_same_rows(
        compute_walks(edges_df, make_df(spark, SEEDS_SCHEMA, seeds)), expected
    )


@pytest.mark.parametrize(("limit", "most_passes"), [(None, 11), (4, 3)])
def test_walks_over_random_node_ids_take_bounded_passes(
    large_spark, monkeypatch, limit, most_passes
):
    pages = list(map(hex, random.Random(9).sample(range(10**9), 2_000)))
    restage_calls = []
    original_restage = paths.restage
    monkeypatch.setattr(
        paths,
        "restage",
        lambda *args: restage_calls.append(1) or original_restage(*args),
    )
    edges_df = make_df(large_spark, EDGES, [("g", *link) for link in pairwise(pages)])
    walks_df = compute_walks(
        edges_df, make_df(large_spark, SEEDS_SCHEMA, [("g", pages[0], limit)])
    )
    assert_same_rows(
        walks_df,
        [("g", pages[0], page, hops) for hops, page in enumerate(pages[:limit])],
    )
    assert len(restage_calls) < most_passes


def test_shortest_distances_on_large_cycle_spanning_multiple_blocks(spark):
    num_nodes = 5_000
    edges_df = make_df(
        spark,
        EDGES,
        [("g", f"?page={i}", f"?page={(i + 1) % num_nodes}") for i in range(num_nodes)],
    )
    spark.conf.set(ROWS_PER_TASK, 2_000)
    try:
        distances_df = compute_shortest_distances(
            edges_df, make_df(spark, STARTS, [("g", "?page=0")])
        )
    finally:
        spark.conf.unset(ROWS_PER_TASK)
    assert_same_rows(distances_df, [("g", f"?page={i}", i) for i in range(num_nodes)])


def make_shop_links(num_pages, seed):
    """Return the start page and links of a shop site with random page IDs.

    Each listing page links to its neighbours, the start page and a product page that links back.
    """
    page_ids = list(map(hex, random.Random(seed).sample(range(10**9), 2 * num_pages)))
    listings = page_ids[:num_pages]
    products = page_ids[num_pages:]
    links = {
        *pairwise(listings),
        *pairwise(listings[::-1]),
        *zip(listings, products),
        *zip(products, listings),
    }
    return listings[0], links | {(page_id, listings[0]) for page_id in page_ids} | {
        ("orphan", listings[-1]),
        (listings[9], listings[-9]),
    }


@pytest.mark.parametrize(
    ("task_rows", "most_searches", "most_contractions"), [(400, 9, 10), (4_000, 2, 0)]
)
def test_shortest_distances_over_random_node_ids_take_bounded_passes(
    spark, monkeypatch, task_rows, most_searches, most_contractions
):
    searches = []
    contractions = []
    original_write_table = paths.write_table
    original_contract = paths.contract

    def contract_spy(*args):
        contractions.extend((contraction := original_contract(*args)).removed)
        return contraction

    monkeypatch.setattr(
        paths,
        "write_table",
        lambda *args: searches.append(1) or original_write_table(*args),
    )
    monkeypatch.setattr(paths, "contract", contract_spy)
    edges, starts, expected = [], [], []
    for graph, num_pages in {"deep": 600, "lesser": 200, "small": 20}.items():
        (start, links), neighbours = make_shop_links(num_pages, graph), defaultdict(set)
        for src, dst in links:
            neighbours[src].add(dst)
        edges += [(graph, *link) for link in links]
        starts.append((graph, start))
        expected += [
            (graph, *node_distance)
            for node_distance in bfs_distances(neighbours, [start]).items()
        ]
    spark.conf.set(ROWS_PER_TASK, task_rows)
    try:
        distances_df = compute_shortest_distances(
            make_df(spark, EDGES, edges), make_df(spark, STARTS, starts)
        )
    finally:
        spark.conf.unset(ROWS_PER_TASK)
    assert_same_rows(distances_df, expected)
    assert len(searches) <= most_searches and len(contractions) <= most_contractions


def test_chains_resolve_to_terminal_node_or_null_for_cycles(spark, any_size):
    chain_edges = [(i, i + 1) for i in range(70)] + [(i, 10) for i in range(100, 140)]
    cycle_edges = [
        (200, 201),
        (201, 202),
        (202, 200),
        (199, 200),
        (300, 301),
        (301, 300),
    ]
    expected = [(i, 70, 70 - i) for i in range(70)] + [
        (i, 70, 61) for i in range(100, 140)
    ]
    chain_ends_df = resolve_chain_ends(
        make_df(spark, "src int, dst int", chain_edges + cycle_edges)
    )
    assert_same_rows(
        chain_ends_df, expected + [(src, None, None) for src, _ in cycle_edges]
    )


def test_empty_graphs(spark):
    assert resolve_chain_ends(make_df(spark, "src int, dst int", [])).isEmpty()
    assert compute_shortest_distances(
        make_df(spark, EDGES, []), make_df(spark, STARTS, [])
    ).isEmpty()
    assert compute_walks(
        make_df(spark, EDGES, []), make_df(spark, SEEDS_SCHEMA, [])
    ).isEmpty()
    assert find_connected_components(
        make_df(spark, "member int, key int", []), "member", ["key"]
    ).isEmpty()
