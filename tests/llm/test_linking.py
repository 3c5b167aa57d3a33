import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesflow.llm.linking import (
    label_local_components,
    connected_components,
    link_within_groups,
)
from tests.llm.samples import table


def label_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def drop_root_nodes(labels: dict[int, int]) -> dict[int, int]:
    return {node: label for node, label in labels.items() if node != label}


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=20))
def test_local_component_labels_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(
        enumerate(label_local_components(15, left, right))
    ) == label_connected_components(range(15), edges)


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 300)],
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    components_df = connected_components(
        table(spark, "id long, other long", [*edges, (None, 3)])
    )
    assert dict(components_df.collect()) == drop_root_nodes(
        label_connected_components({n for edge in edges for n in edge}, edges)
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(table(spark, "id long, other long", [])).collect() == []


def link_adjacent_numbers(spark, groups: dict[int, dict[int, int]], tile_weight: int):
    """Link group members whose values differ by at most 1. Return the edges and the number of pairs compared."""
    comparison_count = spark.sparkContext.accumulator(0)

    def build_adjacency_matrix(left, right):
        comparison_count.add(len(left) * len(right))
        return (
            abs(
                np.array(list(map(int, left)))[:, None]
                - np.array(list(map(int, right)))
            )
            <= 1
        )

    members = [
        (group, member, 1) for group, numbers in groups.items() for member in numbers
    ]
    payloads = [
        (member, b"%d" % number)
        for numbers in groups.values()
        for member, number in numbers.items()
    ]
    edges = link_within_groups(
        table(spark, "group long, id long, weight long", members),
        table(spark, "id long, payload binary", payloads),
        build_adjacency_matrix,
        tile_weight,
    ).collect()
    return edges, comparison_count.value


@pytest.mark.parametrize("spread", [3, 900])
def test_splitting_groups_preserves_connected_components(spark, spread):
    rng = random.Random(spread)
    large_group = {
        member: rng.randrange(spread) if member % 3 else rng.randrange(600)
        for member in range(700)
    }
    groups = {1: large_group, 2: {1000: 5, 1001: 6, 1002: 9}, 3: {2000: 5}}
    edges, _ = link_adjacent_numbers(spark, groups, tile_weight=100)
    nodes = [member for numbers in groups.values() for member in numbers]
    expected_edges = [
        (a, b)
        for group in groups.values()
        for a in group
        for b in group
        if abs(group[a] - group[b]) <= 1
    ]
    assert label_connected_components(nodes, edges) == label_connected_components(
        nodes, expected_edges
    )


def test_linking_exact_duplicates_has_linear_cost(spark):
    edges, comparison_count = link_adjacent_numbers(
        spark, {1: dict.fromkeys(range(6000), 7)}, tile_weight=100
    )
    assert set(label_connected_components(range(6000), edges).values()) == {0}
    assert len(edges) < 1.5 * 6000
    assert comparison_count < 250 * 6000
