from __future__ import annotations

from itertools import pairwise
from random import Random

import pyarrow as pa

from dimkeeper.operators.chains import (
    find_roots,
    find_connected_components,
    find_path_nodes,
)
from tests.builders import collect_sorted_rows


def create_df(spark, rows, *column_names):
    return spark.createDataFrame(pa.table(dict(zip(column_names, zip(*rows)))))


def test_roots_and_depths_match_sequential_traversal(spark):
    rng = Random(1)
    edges = {(1, node): node - 1 for node in range(1, 300)}
    edges |= {(2, node): rng.randrange(110) for node in range(100)}
    edges |= {(3, 1): 1, (3, 2): 3, (3, 3): 2, (3, 4): 2}

    def traverse(scope, node):
        visited = []
        while (scope, node) in edges and node not in visited:
            visited.append(node)
            node = edges[scope, node]
        return (None, None) if node in visited else (node, len(visited))

    roots_df = find_roots(
        create_df(
            spark,
            [(*key, target) for key, target in edges.items()],
            "s",
            "node",
            "target",
        ),
        ["s"],
    )
    assert collect_sorted_rows(roots_df) == [
        (*key, *traverse(*key)) for key in sorted(edges)
    ]


def test_path_nodes_match_sequential_traversal(spark):
    rng = Random(2)
    edges = {
        (scope, node): node + rng.randint(1, 3)
        for scope in range(20)
        for node in range(scope * scope)
    }
    expected = []
    for scope in range(20):
        expected.append((scope, 1))
        while expected[-1] in edges:
            expected.append((scope, edges[expected[-1]]))

    start_nodes_df = create_df(spark, [(scope, 1) for scope in range(20)], "s", "node")
    edges_df = create_df(
        spark, [(*key, target) for key, target in edges.items()], "s", "node", "target"
    )
    assert (
        collect_sorted_rows(find_path_nodes(edges_df, start_nodes_df, ["s"]))
        == expected
    )


def test_connected_components_match_label_propagation(spark):
    rng = Random(3)
    edges = [(1, a, b) for a, b in pairwise(rng.sample(range(150), 150))]
    edges += [(2, rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges += [(3, 99, leaf) for leaf in range(50)]
    labels = {(scope, node): node for scope, *endpoints in edges for node in endpoints}
    for _ in labels:
        for scope, a, b in edges:
            labels[scope, a] = labels[scope, b] = min(
                labels[scope, a], labels[scope, b]
            )

    components_df = find_connected_components(
        create_df(spark, edges, "s", "a", "b"), ["s"]
    )
    assert collect_sorted_rows(components_df, "s", "node", "smallest") == sorted(
        (scope, node, label) for (scope, node), label in labels.items() if label != node
    )
