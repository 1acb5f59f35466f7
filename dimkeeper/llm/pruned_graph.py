"""Per-shard directed nearest-neighbour graph over unit vectors, built with robust pruning (Subramanya et al., 2019).

Points are inserted in batches of increasing size. A greedy search of the current graph finds each point's
candidate neighbours. Pruning selects the nearest, then drops any candidate that is much closer to a selected
neighbour than to the point, which diversifies edge directions. Rows of node ids are padded with the node count.
"""

from __future__ import annotations

import numpy as np

from dimkeeper.llm.batches import positions_within_runs, find_run_starts

_BATCH_SIZE = 256
_ENTRY_POINTS = 16
# A beam entry is a packed int64: distance in the upper 32 bits, then the node id, then a 1-bit expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1


def build_graph(
    points: np.ndarray, max_degree: int, beam: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's adjacency list, and entry points from which every point is reachable."""
    num_nodes = len(points)
    medoid = np.argmax(points @ points.mean(axis=0))
    order = np.append(
        medoid,
        np.random.default_rng(0).permutation(np.delete(np.arange(num_nodes), medoid)),
    )
    # Spare capacity avoids pruning a node every time it gains a reverse edge.
    edges = np.full((num_nodes, max_degree + max_degree // 2), num_nodes, np.int32)
    num_inserted = 1
    while num_inserted < num_nodes:
        batch = order[
            num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
        ]
        _, expanded = beam_search(
            points,
            edges,
            order[: min(num_inserted, _ENTRY_POINTS)],
            points[batch],
            beam,
        )
        edges[batch, :max_degree] = robust_prune(
            points, batch, expanded, max_degree, alpha
        )
        _add_reverse_edges(points, edges, batch, max_degree, alpha)
        num_inserted += len(batch)
    nodes_to_prune = np.flatnonzero((edges < num_nodes).sum(axis=1) > max_degree)
    edges[nodes_to_prune, :max_degree] = robust_prune(
        points, nodes_to_prune, edges[nodes_to_prune], max_degree, alpha
    )
    return edges[:, :max_degree], _add_covering_entry_points(
        edges[:, :max_degree], order[:_ENTRY_POINTS]
    )


def search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the ``beam`` nearest nodes found by beam search for each query, nearest first."""
    batch_starts = range(0, len(queries), _BATCH_SIZE)
    return np.vstack(
        [
            beam_search(
                points, edges, entry_points, queries[start : start + _BATCH_SIZE], beam
            )[0]
            for start in batch_starts
        ]
    )


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly expand each query's nearest unexpanded node. Return the final beams and all expanded nodes."""
    num_nodes = len(points)
    visited = np.zeros((len(queries), num_nodes + 1), bool)
    visited[:, num_nodes] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    expanded = []
    while len(active):
        distances = _cosine_distances(
            points.take(candidates, axis=0, mode="clip"), queries[active]
        )
        packed_candidates = (
            distances.view(np.int32).astype(np.int64) << 32 | candidates << 1
        )
        packed_candidates[visited[active[:, None], candidates]] = _EMPTY_SLOT
        visited[active[:, None], candidates] = True
        beams[active] = best = np.sort(
            np.hstack([beams[active], packed_candidates]), axis=1
        )[:, :beam_width]
        unexpanded = best & 1 == 0
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        next_slot = unexpanded[has_unexpanded].argmax(axis=1)
        beams[active, next_slot] |= 1
        expanded.append(np.full(len(queries), num_nodes))
        expanded[-1][active] = nodes = beams[active, next_slot] >> 1 & _NODE_MASK
        candidates = edges[nodes]
    return np.minimum(beams >> 1 & _NODE_MASK, num_nodes), np.column_stack(expanded)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours from each node's distinct candidates, nearest first.

    A candidate is pruned if it is at least ``alpha`` times closer to a selected neighbour than to the node.
    Candidates closer to the node than to any selected neighbour take priority, so that a dense cluster
    can't use up every edge.
    """
    num_nodes = len(points)
    selected = np.full((len(nodes), max_degree), num_nodes, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        batch_candidates = candidates[batch]
        rows = np.arange(len(nodes[batch]))
        vectors = points.take(batch_candidates, axis=0, mode="clip")
        dist_to_node = np.where(
            batch_candidates < num_nodes,
            _cosine_distances(vectors, points[nodes[batch]]),
            np.inf,
        )
        dist_to_selected = np.full(batch_candidates.shape, np.inf, np.float32)
        for column in range(max_degree):
            # Distances are at most 2, so a penalty of 4 ranks candidates that need the alpha relaxation last.
            cost = np.where(
                alpha**2 * dist_to_selected > dist_to_node,
                dist_to_node + 4 * (dist_to_selected <= dist_to_node),
                np.inf,
            )
            best = cost.argmin(axis=1)
            selected[batch, column] = np.where(
                np.isfinite(cost[rows, best]), batch_candidates[rows, best], num_nodes
            )
            dist_to_selected = np.minimum(
                dist_to_selected, _cosine_distances(vectors, vectors[rows, best])
            )
            dist_to_node[rows, best] = np.inf
    return selected


def _cosine_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the cosine distance (half the squared Euclidean distance) from each query to each vector in its row."""
    return np.abs(1 - (vectors @ queries[:, :, None])[:, :, 0])


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    batch: np.ndarray,
    max_degree: int,
    alpha: float,
) -> None:
    """Add reverse edges to a newly inserted batch in place, pruning adjacency lists that exceed capacity."""
    num_nodes, capacity = edges.shape
    row, column = np.nonzero(edges[batch] < num_nodes)
    order = np.lexsort([column, edges[batch[row], column]])
    sources = batch[row[order]]
    targets = edges[sources, column[order]]
    run_starts = find_run_starts(targets)
    run_lengths = np.diff(run_starts, append=len(targets))
    targets = targets[run_starts]
    merged = np.hstack(
        [
            edges[targets],
            np.full((len(targets), run_lengths.max()), num_nodes, np.int32),
        ]
    )
    degrees = (edges[targets] < num_nodes).sum(axis=1)
    merged[
        np.repeat(np.arange(len(targets)), run_lengths),
        np.repeat(degrees, run_lengths) + positions_within_runs(run_lengths),
    ] = sources
    over_capacity = degrees + run_lengths > capacity
    edges[targets] = np.where(over_capacity[:, None], num_nodes, merged[:, :capacity])
    edges[targets[over_capacity], :max_degree] = robust_prune(
        points, targets[over_capacity], merged[over_capacity], max_degree, alpha
    )


def _add_covering_entry_points(
    edges: np.ndarray, entry_points: np.ndarray
) -> np.ndarray:
    """Add entry points until every node is reachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    while True:
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(edges[frontier])
            frontier = neighbours[~visited[neighbours]]
        if visited.all():
            return entry_points
        frontier = np.array([visited.argmin()])
        entry_points = np.append(entry_points, frontier)
