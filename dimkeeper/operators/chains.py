"""Traverse chains of any length in a logarithmic number of passes using pointer jumping.

``links`` has the columns in ``group_keys``, a ``node`` and its single ``target``. Each pass advances
every target by several hops, multiplying the distance covered. No chain, component or group is
ever collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, union, materialize_with_metrics

_HOPS_PER_PASS = 3


def find_roots(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with the ``root`` of its chain and its ``depth`` in links.

    Both are null if the chain leads into a loop.
    """
    pending, metrics = materialize_with_metrics(
        links.selectExpr(
            *group_keys, "node", "target", "1L AS depth", "false AS ended"
        ),
        pending="count(*)",
    )
    resolved: list[DataFrame] = []
    previous_pending_count = None
    # Each pass resolves the shortest pending chain, so a pass with no progress means only loops remain.
    while metrics["pending"] not in (0, previous_pending_count):
        previous_pending_count = metrics["pending"]
        next_hops = union(pending, *resolved).selectExpr(
            *group_keys,
            "node AS target",
            "target AS further",
            "depth AS more",
            "ended AS ends",
        )
        for _ in range(_HOPS_PER_PASS):
            pending = pending.join(
                next_hops, [*group_keys, "target"], "left"
            ).selectExpr(
                *group_keys,
                "node",
                "coalesce(further, target) AS target",
                "try_add(depth, coalesce(more, 0)) AS depth",
                "coalesce(ends, true) AS ended",
            )
        advanced, metrics = materialize_with_metrics(
            pending, pending="count_if(NOT ended)"
        )
        resolved.append(advanced.where("ended"))
        pending = advanced.where("NOT ended")
    return union(pending, *resolved).selectExpr(
        *group_keys,
        "node",
        "IF(ended, target, NULL) AS root",
        "IF(ended, depth, NULL) AS depth",
    )


def find_path_nodes(
    links: DataFrame, start_nodes: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return each group's single start node and every ``node`` reachable from it. Links must be acyclic."""
    # A row with a null node marks its target as visited.
    traversal = union(
        links.select(*group_keys, "node", "target"),
        start_nodes.selectExpr(*group_keys, "node AS target"),
    )
    traversal, metrics = materialize_with_metrics(traversal, going_on="count(node)")
    while metrics["going_on"]:
        pointers = traversal.where("node IS NOT NULL")
        hop_columns = ["target"]
        for hop_index in range(_HOPS_PER_PASS):
            next_hops = pointers.selectExpr(
                *group_keys, f"node AS {hop_columns[-1]}", f"target AS hop_{hop_index}"
            )
            traversal = traversal.join(
                next_hops, [*group_keys, hop_columns[-1]], "left"
            )
            hop_columns.append(f"hop_{hop_index}")
        traversal, metrics = materialize_with_metrics(
            traversal.selectExpr(
                *group_keys,
                "node",
                f"posexplode(array({', '.join(hop_columns)})) AS (hop, target)",
            ).where(f"target IS NOT NULL AND (node IS NULL OR hop = {_HOPS_PER_PASS})"),
            going_on=f"count_if(node IS NULL AND hop = {_HOPS_PER_PASS})",
        )
    return traversal.where("node IS NULL").selectExpr(*group_keys, "target AS node")


def find_connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the ``smallest`` in its component, given undirected edges (``a``, ``b``).

    The smallest node of each component is omitted. Each pass links every node to its smallest lower
    neighbour and contracts the resulting trees to their roots. Every two passes at least halve the
    number of nodes that still have an edge.
    """
    labels = edges.selectExpr(*group_keys, "a AS node", "b AS smallest").where("false")
    while True:
        oriented_edges = (
            edges.where("a != b")
            .selectExpr(*group_keys, "greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(oriented_edges, edges="count(*)")
        if not metrics["edges"]:
            return labels
        roots = find_roots(
            aggregate(edges, [*group_keys, "a AS node"], "min(b) AS target"), group_keys
        )
        labels = union(
            _replace_with_roots(labels, "smallest", roots, group_keys),
            roots.selectExpr(*group_keys, "node", "root AS smallest"),
        )
        edges = _replace_with_roots(
            _replace_with_roots(edges, "a", roots, group_keys), "b", roots, group_keys
        )


def _replace_with_roots(
    df: DataFrame, column: str, roots: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    return df.join(
        roots.selectExpr(*group_keys, f"node AS {column}", "root"),
        [*group_keys, column],
        "left",
    ).selectExpr(f"* EXCEPT ({column}, root)", f"coalesce(root, {column}) AS {column}")
