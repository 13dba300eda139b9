"""Test connected components against a set-merging reference implementation."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from forecourt.operators.components import connected_components
from tests.support import collect_multiset, make_df

rng = random.Random(11)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "ordered chain": list(pairwise(range(300))),
    "shuffled chain": list(pairwise(rng.sample(range(300), 300))),
    "hub that is not the smallest": [(150, leaf) for leaf in range(300)],
    "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
}


def expected_roots(edges):
    component_by_node = {}
    for edge in edges:
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    return Counter(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_maps_nodes_to_min_id_in_component(spark, scratch, graph):
    edges_df = make_df(spark, "a int, b int", GRAPHS[graph])
    assert collect_multiset(connected_components(edges_df, scratch)) == expected_roots(
        GRAPHS[graph]
    )


def test_salting_hub_node_does_not_change_components(spark, scratch, as_if_large):
    edges = GRAPHS["hub that is not the smallest"]
    result_df = connected_components(make_df(spark, "a int, b int", edges), scratch)
    assert collect_multiset(result_df) == expected_roots(edges)
