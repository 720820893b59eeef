"""Tests comparing graph algorithms with pure-Python references on edge-case topologies."""

from itertools import pairwise
from random import Random

import pytest

from frostdock.operators import graphs
from tests.building import make_df
from tests.comparing import assert_same_rows


def test_trace_roots_handles_long_chain_fan_out_and_cycles():
    chain = {node: node - 1 for node in range(1, 70)}
    fan_out = dict.fromkeys(range(100, 120), 69)
    cycles_with_tail = {
        200: 201,
        201: 202,
        202: 200,
        203: 200,
        204: 203,
        300: 301,
        301: 300,
    }
    edges = [
        (1, node, parent)
        for node, parent in (chain | fan_out | cycles_with_tail).items()
    ]
    other_scope_edges = [(2, 200, 201), (2, 0, 5)]

    roots_df = graphs.trace_roots(
        make_df("scope int, node int, parent int", edges + other_scope_edges), ["scope"]
    )

    expected = [(1, node, 0, node) for node in chain] + [
        (1, node, 0, 70) for node in fan_out
    ]
    assert_same_rows(roots_df, [*expected, (2, 200, 201, 1), (2, 0, 5, 1)])


def test_connected_components_handles_permuted_chain_star_and_random_edges():
    rng = Random(5)
    edges = list(pairwise(rng.sample(range(100), 100)))
    edges += [(199, leaf) for leaf in range(150, 199)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges += [(400, 400), (401, 402), (402, 401), (403, None)]

    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in (edge for edge in edges if None not in edge):
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(make_df("a int, b int", edges)), expected
    )


def reference_pagerank(edges, iterations):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    in_weights = {
        node: sum(w for _, target, w in edges if target == node) for node in nodes
    }
    out_weights = {
        node: sum(w for source, _, w in edges if source == node) for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, in_weights[node], out_weights[node], scores[node]) for node in nodes]


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_handles_dangling_nodes_and_nodes_without_incoming_edges():
    rng = Random(9)
    node_pairs = {(rng.randrange(12), rng.randrange(4, 20)) for _ in range(30)}
    edges_by_scope = {
        1: [(*pair, rng.randint(1, 9)) for pair in sorted(node_pairs)],
        2: [(1, 2, 3)],
    }
    edges = [
        (scope, *edge) for scope in edges_by_scope for edge in edges_by_scope[scope]
    ]

    scores_df = graphs.page_rank(
        make_df("scope int, source int, target int, weight int", edges),
        ["scope"],
        iterations=7,
    )

    expected = [
        (scope, *row)
        for scope in edges_by_scope
        for row in reference_pagerank(edges_by_scope[scope], 7)
    ]
    assert_same_rows(scores_df, expected)
