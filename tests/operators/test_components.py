import random

import pytest

from dayloom.operators.components import connected_components, with_component
from tests.support import CLUSTER_LIKE_SETTINGS, collect_sorted_rows, override_settings


def flood_fill_labels(edges):
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted((node, label) for node, label in labels.items() if node != label)


@pytest.mark.parametrize("nodes_per_merge", [1, 1000])
def test_components_are_labelled_with_min_node_id(spark, nodes_per_merge):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(2000, n) for n in range(1800, 2200)]
    random_edges = [
        (rng.randint(5000, 5300), rng.randint(5000, 5300)) for _ in range(250)
    ]
    edges_df = spark.createDataFrame(
        chain_edges + star_edges + random_edges, "a bigint, b bigint"
    )
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        components_df = connected_components(edges_df, nodes_per_merge=nodes_per_merge)
    assert collect_sorted_rows(components_df) == flood_fill_labels(
        chain_edges + star_edges + random_edges
    )


def test_scopes_are_independent_and_isolated_nodes_are_their_own_component(spark):
    edges_df = spark.createDataFrame(
        [(1, "a", "b"), (2, "b", "c")], "scope int, a string, b string"
    )
    nodes_df = spark.createDataFrame(
        [(1, "b"), (1, "c"), (2, "c")], "scope int, name string"
    )
    components_df = connected_components(edges_df, ["scope"])
    labelled_df = with_component(nodes_df, "name", components_df, "group", ["scope"])
    assert collect_sorted_rows(labelled_df) == [
        (1, "b", "a"),
        (1, "c", "c"),
        (2, "c", "b"),
    ]
