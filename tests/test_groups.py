import random

import pytest

from scoped_retrieval.operators import groups
from scoped_retrieval.operators.components import connected_components
from scoped_retrieval.plans import sizing
from tests.support.sessions import configured


def compute_membership_depths(
    edges: list[tuple[str, str]],
) -> dict[tuple[str, str], int]:
    depths = {}
    for start in {member for member, _ in edges}:
        visited, frontier, depth = {start}, {start}, 0
        while frontier:
            frontier, depth = {
                b for a, b in edges if a in frontier
            } - visited, depth + 1
            visited |= frontier
            depths |= {(start, name): depth for name in frontier}
    return depths


def generate_random_edges(node_count: int, edge_count: int) -> list[tuple[str, str]]:
    randrange = random.Random(edge_count).randrange
    return [
        (f"g{randrange(node_count)}", f"g{randrange(node_count)}")
        for _ in range(edge_count)
    ]


@pytest.mark.parametrize(
    "links",
    [
        [(f"g{n}", f"g{(n + 1) % 150}") for n in range(150)],
        generate_random_edges(80, 240),
    ],
    ids=["long ring", "dense tangle"],
)
def test_transitive_closure_returns_shortest_path_depths(spark, links):
    memberships = spark.createDataFrame(links, "member_name STRING, group_name STRING")
    expected = [
        (*pair, depth) for pair, depth in compute_membership_depths(links).items()
    ]
    assert sorted(groups.compute_transitive_closure(memberships).collect()) == sorted(
        expected
    )


def test_connected_components_merge_across_partitions(spark):
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(120)] + generate_random_edges(
        200, 110
    )
    names = sorted({name for edge in edges for name in edge} | {"alone"})
    reachable = compute_membership_depths(edges + [(b, a) for a, b in edges])
    expected = {
        frozenset({a} | {b for b in names if (a, b) in reachable}) for a in names
    }

    nodes = spark.createDataFrame([(name,) for name in names], "node STRING")
    with configured(spark, {sizing.TASK_ROWS: 16}):
        labels = connected_components(
            nodes, spark.createDataFrame(edges, "a STRING, b STRING")
        )
    components = {}
    for row in labels.collect():
        components.setdefault(row.component, set()).add(row.node)
    assert set(map(frozenset, components.values())) == expected
