"""Connect all 64-bit fingerprints within a Hamming distance, using a hierarchical index in Gray code order.

Fingerprints that are close in Gray code order share many bits. Consecutive runs form the nodes of a
tree, and each node stores the masked bit pattern common to its members, excluding bits covered by its
parent. A search accumulates the query's distance from these patterns as it descends, and prunes a
subtree once the total exceeds the threshold (Tang et al., 2015).

The upper levels of the tree, down to pages of bounded size, are searched with joins. Tasks search
the levels within the pages and emit only the edges of a spanning forest.

To keep the search selective at any scale, the index is built in several permuted layouts. If the bits
are split into n blocks and the maximum distance is d < n, matching fingerprints agree on at least n - d
blocks. Each combination of n - d blocks is the prefix of one layout, in which only fingerprints with
the same prefix (a *bucket*) are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dimkeeper.frames import aggregate
from dimkeeper.llm.tables import Workspace

_UPPER_FANOUT_BITS = 4
_LOWER_FANOUT_BITS = 2
_BUCKET_BITS = 48
_BUCKET_TARGET = 1024
_MOST_LAYOUTS = 128
_QUERY_BATCH_SIZE = 256


def find_spanning_edges(
    nodes_df: DataFrame,
    count: int,
    max_distance: int,
    ws: Workspace,
    page_size: int = 4096,
) -> DataFrame:
    """Return edges (``a``, ``b``) that form the same connected components as all pairs within ``max_distance``.

    ``nodes_df`` must have ``count`` rows, each holding a ``node`` struct with a unique ``fingerprint``.
    """
    entries, num_entries = ws.numbered(
        _explode_layouts(nodes_df, count, max_distance), ["bucket", "rank"]
    )
    entries = entries.withColumn("page", expr(f"number DIV {page_size}"))
    page_pairs_df = _find_candidate_page_pairs(
        entries, math.ceil(num_entries / page_size), max_distance, ws
    )
    candidates_df = entries.join(
        page_pairs_df.withColumn("page", expr("explode(array_distinct(array(a, b)))")),
        "page",
    )

    def find_page_pair_edges(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        codes, buckets, pages = (
            rows[name].to_numpy() for name in ("code", "bucket", "page")
        )
        # Compare each entry of page a with the later entries of page b in the same bucket.
        queries = np.flatnonzero(pages == key[0].as_py())
        first = np.maximum(queries + 1, np.searchsorted(pages, key[1].as_py()))
        last = np.searchsorted(buckets, buckets[queries], side="right") - 1
        roots = np.arange(len(codes))
        for matches in search(
            codes.view(np.uint64), queries, first, last, max_distance
        ):
            _union_sets(roots, *matches)
        non_roots = np.flatnonzero(roots != np.arange(len(codes)))
        return pa.table(
            {
                "a": rows["node"].take(non_roots),
                "b": rows["node"].take(roots[non_roots]),
            }
        )

    edge_schema = entries.selectExpr("node AS a", "node AS b").schema
    return (
        candidates_df.where("bucket BETWEEN low AND high")
        .groupBy("a", "b")
        .applyInArrow(find_page_pair_edges, edge_schema)
    )


def search(
    codes: np.ndarray,
    queries: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, match) positions whose codes are within ``max_distance``.

    Each query searches the positions from its ``first`` to its ``last``, inclusive.
    """
    levels = _build_tree(codes)
    child_offsets = np.arange(1 << _LOWER_FANOUT_BITS)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        query_idx = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
        nodes = np.zeros_like(query_idx)
        distances = np.zeros_like(query_idx)
        for height, masks, patterns in levels:
            nodes = (nodes[:, None] << _LOWER_FANOUT_BITS) + child_offsets
            shift = height * _LOWER_FANOUT_BITS
            row, child = np.nonzero(
                (nodes >= first[query_idx, None] >> shift)
                & (nodes <= last[query_idx, None] >> shift)
            )
            query_idx = query_idx[row]
            nodes = nodes[row, child]
            distances = distances[row] + np.bitwise_count(
                (codes[queries[query_idx]] ^ patterns[nodes]) & masks[nodes]
            )
            within_distance = distances <= max_distance
            query_idx = query_idx[within_distance]
            nodes = nodes[within_distance]
            distances = distances[within_distance]
        yield queries[query_idx], nodes


def _build_tree(codes: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return (height, masks, patterns) for each level, root first. Masks exclude bits inherited from the parent."""
    ones, zeros, levels = codes, ~codes, []
    while len(ones) > 1:
        starts = np.arange(0, len(ones), 1 << _LOWER_FANOUT_BITS)
        parent_ones = np.bitwise_and.reduceat(ones, starts)
        parent_zeros = np.bitwise_and.reduceat(zeros, starts)
        inherited = (parent_ones | parent_zeros)[
            np.arange(len(ones)) >> _LOWER_FANOUT_BITS
        ]
        levels.append((len(levels), (ones | zeros) & ~inherited, ones))
        ones, zeros = parent_ones, parent_zeros
    return [(len(levels), ones | zeros, ones), *reversed(levels)]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (``a``, ``b``) pair in place. ``roots`` maps each position to its set's smallest member."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _explode_layouts(nodes_df: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Return one row per node and layout, with the permuted ``code``, its Gray code ``rank`` and its ``bucket``."""
    num_blocks = max_distance + 1
    while (
        count >> (64 * (num_blocks - max_distance) // num_blocks) > _BUCKET_TARGET
        and num_blocks < 64
    ):
        if math.comb(num_blocks + 1, max_distance) > _MOST_LAYOUTS:
            break
        num_blocks += 1
    blocks = [
        (low, high - low)
        for low, high in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]
    layout_exprs = []
    for layout_id, prefix in enumerate(combinations(blocks, num_blocks - max_distance)):
        shift, block_exprs = 64, []
        for low, width in [
            *prefix,
            *(block for block in blocks if block not in prefix),
        ]:
            shift -= width
            block_exprs.append(
                f"shiftleft(shiftrightunsigned(shiftleft(bits, {64 - low - width}), {64 - width}), {shift})"
            )
        prefix_bits = min(sum(width for _, width in prefix), _BUCKET_BITS)
        layout_exprs.append(
            f"struct({layout_id << _BUCKET_BITS}L, {64 - prefix_bits}, {' | '.join(block_exprs)})"
        )
    gray_rank_expr = "aggregate(array(1, 2, 4, 8, 16, 32), code, (rank, step) -> rank ^ shiftrightunsigned(rank, step))"
    return (
        nodes_df.selectExpr("node", "node.fingerprint AS bits")
        .selectExpr(
            "node",
            f"inline(array({', '.join(layout_exprs)})) AS (layout, rest_bits, code)",
        )
        .withColumn("rank", expr(gray_rank_expr))
        .selectExpr(
            "node",
            "code",
            "rank",
            "layout | shiftrightunsigned(rank, rest_bits) AS bucket",
        )
    )


def _find_candidate_page_pairs(
    entries: DataFrame, pages: int, max_distance: int, ws: Workspace
) -> DataFrame:
    """Return the page pairs (``a``, ``b``) that may contain a match, with their bucket range ``low`` to ``high``."""
    agg_exprs = (
        "bit_and(ones) AS ones",
        "bit_and(zeros) AS zeros",
        "min(low) AS low",
        "max(high) AS high",
    )
    leaves_df = entries.selectExpr(
        "page", "code AS ones", "~code AS zeros", "bucket AS low", "bucket AS high"
    )
    leaves_df = ws.save(aggregate(leaves_df, ["page"], *agg_exprs))
    pairs_df = entries.sparkSession.sql("SELECT 0L AS a, 0L AS b")
    fanout = 1 << _UPPER_FANOUT_BITS
    for shift in reversed(range(0, max(pages - 1, 1).bit_length(), _UPPER_FANOUT_BITS)):
        level_df = aggregate(
            leaves_df, [f"shiftright(page, {shift}) AS node"], *agg_exprs
        )
        pairs_df = (
            pairs_df.selectExpr(
                f"explode(sequence(a * {fanout}, a * {fanout} + {fanout - 1})) AS a",
                "b",
            )
            .selectExpr(
                "a",
                f"explode(sequence(greatest(a, b * {fanout}), b * {fanout} + {fanout - 1})) AS b",
            )
            .join(level_df.selectExpr("node AS a", "struct(*) AS x"), "a")
            .join(level_df.selectExpr("node AS b", "struct(*) AS y"), "b")
            .where(
                f"y.low <= x.high AND bit_count((x.ones & y.zeros) | (x.zeros & y.ones)) <= {max_distance}"
            )
            .selectExpr("a", "b", "y.low", "x.high")
        )
    return pairs_df
