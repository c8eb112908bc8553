"""Test the graph algorithms on both the in-memory path and the join-based fallback for oversized blocks."""

import random

import pytest

from namesake.graph.blocks import MAX_BLOCK_EDGES
from namesake.graph.bridges import find_bridges
from namesake.graph.components import connected_components
from namesake.graph.leaders import assign_greedy_leaders
from namesake.graph.paths import shortest_path_tree
from tests import brute_force
from tests.samples import HUGE_ID
from tests.support import to_multiset, make_df

EDGE_SCHEMA = "block int, id1 long, id2 long, score double"
parametrize_graph_strategies = pytest.mark.parametrize(
    "block_edges", [MAX_BLOCK_EDGES, 8], ids=["in memory", "by joins"]
)


def make_mixed_graph(chain: int) -> dict[tuple[int, int], int]:
    """Return an edge-to-block mapping for a sparse random graph, a star, a clique, an ordered chain, and extreme IDs."""
    rng = random.Random(5)
    subgraphs = [
        [rng.sample(range(70), 2) for _ in range(80)],
        [(150, leaf) for leaf in range(130, 170) if leaf != 150],
        [(src, dst) for src in range(200, 208) for dst in range(200, src)],
        [(vertex, vertex + 1) for vertex in range(300, 300 + chain)],
        [(-HUGE_ID, HUGE_ID), (HUGE_ID, HUGE_ID + 1)],
    ]
    return {
        (min(edge), max(edge)): i // 2
        for i, subgraph in enumerate(subgraphs)
        for edge in subgraph
    }


def edge_score(src: int, dst: int) -> float:
    return (src + dst) % 97 / 97


def make_edges_df(spark, edges):
    return make_df(
        spark,
        EDGE_SCHEMA,
        [(block, *edge, edge_score(*edge)) for edge, block in edges.items()],
    )


@parametrize_graph_strategies
def test_connected_components(spark, block_edges):
    edges = make_mixed_graph(chain=120)
    assert to_multiset(
        connected_components(make_edges_df(spark, edges), block_edges)
    ) == to_multiset(brute_force.components(edges).items())


def test_components_without_blocks_isolate_graphs_and_handle_self_loops_and_duplicate_edges(
    spark,
):
    edges_df = make_df(
        spark,
        "graph int, id1 long, id2 long",
        [(1, 1, 2), (1, 2, 1), (1, 3, 2), (2, 2, 3), (2, 7, 7)],
    )
    assert to_multiset(connected_components(edges_df)) == to_multiset(
        [(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 2, 2), (2, 3, 2), (2, 7, 7)]
    )


@parametrize_graph_strategies
def test_greedy_leaders(spark, block_edges):
    edges = make_mixed_graph(chain=120)
    assert to_multiset(
        assign_greedy_leaders(make_edges_df(spark, edges), block_edges)
    ) == to_multiset(brute_force.followers(edges).items())


@parametrize_graph_strategies
def test_shortest_paths(spark, block_edges):
    edges = make_mixed_graph(chain=9)
    expected = []
    for vertex, root in brute_force.components(edges).items():
        hops = brute_force.hop_distances(edges, root)
        predecessors = [
            other
            for other in hops
            if hops[other] < hops[vertex] and tuple(sorted((vertex, other))) in edges
        ]
        expected += [
            (vertex, root, hops[vertex], parent, edge_score(vertex, parent))
            for parent in sorted(predecessors)[:1]
        ]
    assert to_multiset(
        shortest_path_tree(make_edges_df(spark, edges), block_edges)
    ) == to_multiset(expected)


def test_bridges(spark):
    edges = make_mixed_graph(chain=16)
    labels = brute_force.components(edges)
    weights = {vertex: 1 + vertex % 3 for vertex in labels}
    expected = []
    for edge in edges:
        sides = [
            brute_force.hop_distances(edges.keys() - {edge}, endpoint)
            for endpoint in edge
        ]
        if edge[1] not in sides[0]:
            expected.append(
                (
                    *edge,
                    edge_score(*edge),
                    labels[edge[0]],
                    *(sum(map(weights.get, side)) for side in sides),
                )
            )
    assert to_multiset(
        find_bridges(
            make_edges_df(spark, edges),
            make_df(spark, "id long, weight long", weights.items()),
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "algorithm", [connected_components, assign_greedy_leaders, shortest_path_tree]
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_edges_df(spark, {})).collect() == []
