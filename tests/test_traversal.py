"""Tests that compare graph algorithms with pure-Python reference implementations.

The test graphs include hubs, chains, cycles and duplicate edges.
"""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import row_multiset, create_edges_df, settings
from tripleframe.operators.chains import Chains
from tripleframe.operators.patterns import co_occurrences
from tripleframe.operators.ranking import page_rank
from tripleframe.operators.traversal import (
    connected_components,
    distances_from_hub,
    find_reachable_nodes,
    transitive_closure,
)


def build_edge_case_graph() -> list[tuple[str, str]]:
    rng = random.Random(3)
    random_edges = [
        (f"r{rng.randrange(40)}", f"r{rng.randrange(40)}") for _ in range(45)
    ]
    chain = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    cycle = [(f"o{n}", f"o{(n + 1) % 5}") for n in range(5)]
    hub = [("hub", f"r{n}") for n in range(0, 40, 4)] + [
        (f"leaf{n}", "hub") for n in range(60)
    ]
    return (
        random_edges
        + chain
        + cycle
        + cycle
        + hub
        + [("self", "self"), ("é", "z"), ("", "z")]
    )


def bfs_distances(start, edges) -> dict[str, int]:
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {end for node, end in edges if node in frontier} - distances.keys()
    return distances


GRAPH = build_edge_case_graph()
UNDIRECTED_EDGES = set(GRAPH) | {(end, start) for start, end in GRAPH}
NODES = {node for edge in GRAPH for node in edge}


def test_transitive_closure(spark):
    expected = [
        (a, b, n) for a in NODES for b, n in bfs_distances(a, GRAPH).items() if a != b
    ]
    assert row_multiset(
        transitive_closure(create_edges_df(spark, GRAPH))
    ) == row_multiset(expected)


@pytest.mark.parametrize("edges_per_batch", ["2", "10000"])
def test_connected_components(spark, edges_per_batch):
    components = {node: bfs_distances(node, UNDIRECTED_EDGES) for node in NODES}
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert row_multiset(
            connected_components(create_edges_df(spark, GRAPH))
        ) == row_multiset(expected)


@pytest.mark.parametrize(
    "graph", [GRAPH, [edge for edge in UNDIRECTED_EDGES if "hub" not in edge]]
)
def test_reachable_nodes(spark, graph):
    seeds = [
        ("one", "c0"),
        ("one", "o0"),
        ("two", "c35"),
        ("three", "leaf1"),
        ("four", "unknown"),
    ]
    seeds_df = spark.createDataFrame(seeds, "origin string, node string")
    expected = {
        (origin, node)
        for origin, start in seeds
        for node in bfs_distances(start, graph)
    }
    assert row_multiset(
        find_reachable_nodes(seeds_df, create_edges_df(spark, graph))
    ) == row_multiset(expected)


def test_distances_from_hub(spark):
    distances = bfs_distances("hub", UNDIRECTED_EDGES)

    def find_predecessor(node):
        predecessors = (
            b
            for a, b in UNDIRECTED_EDGES
            if a == node and distances[b] == distances[node] - 1
        )
        return min(predecessors, default=None)

    expected = [
        (node, distance, find_predecessor(node)) for node, distance in distances.items()
    ]
    assert row_multiset(
        distances_from_hub(create_edges_df(spark, GRAPH))
    ) == row_multiset(expected)


def test_page_rank(spark):
    edges = {(start, end) for start, end in GRAPH if start != end}
    nodes = {node for edge in edges for node in edge}
    successors = defaultdict(list)
    for start, end in edges:
        successors[start].append(end)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        next_scores = dict.fromkeys(nodes, 0.15 / len(nodes))
        for node in nodes:
            for target in successors[node] or nodes:
                next_scores[target] += (
                    0.85 * scores[node] / len(successors[node] or nodes)
                )
        scores = next_scores
    ranks_df = page_rank(
        create_edges_df(spark, edges), iterations=7, edges_per_bundle=3
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "algorithm",
    [transitive_closure, connected_components, distances_from_hub, page_rank],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(create_edges_df(spark, [])).count() == 0


def test_chains_resolve_to_terminal_nodes_and_exclude_cycles(spark):
    links = {n: n + 1 for n in range(32)} | {
        100: 30,
        200: 201,
        201: 202,
        202: 201,
        300: 300,
    }
    chains = Chains(spark.createDataFrame(list(links.items()), "node int, next int"))
    assert row_multiset(chains.ends()) == row_multiset(
        (node, 32) for node in [*range(32), 100]
    )
    heads_df = spark.createDataFrame(
        [(n, n) for n in (0, 100, 200, 999)], "head int, node int"
    )
    paths = {0: range(33), 100: [100, 30, 31, 32], 999: [999]}
    assert row_multiset(chains.walk(heads_df)) == row_multiset(
        (head, node, position)
        for head, path in paths.items()
        for position, node in enumerate(path, 1)
    )


@pytest.mark.parametrize("block_size", [4, 1_000])
def test_co_occurrences_are_independent_of_block_size(spark, block_size):
    groups = {
        "big": [f"p{n:02}" for n in range(30)],
        "small": ["p00", "p01", "q"],
        "solo": ["r"],
    }
    memberships = [
        (group, member) for group, members in groups.items() for member in members
    ] * 2
    expected = {
        pair for members in groups.values() for pair in combinations(members, 2)
    }
    assert row_multiset(
        co_occurrences(create_edges_df(spark, memberships), block_size)
    ) == row_multiset(expected)
