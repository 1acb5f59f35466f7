"""Build a generalized suffix array and find repeated substrings using only DataFrame operations.

Each input row holds a ``symbol``, its ``position``, the ``length`` of its sequence and the number of
symbols ``remaining`` in that sequence, including itself. Positions are consecutive within a
sequence, and smaller positions come earlier. Matches never cross a sequence boundary.

Each loop takes O(log n) iterations. To limit skew, equal suffixes are only grouped in aggregations with
a map-side combine and in joins that Spark can split. Iterations with a known small row count run
the same operations in a single partition, without shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    col,
    expr,
    lead,
    monotonically_increasing_id,
)

from dimkeeper.frames import aggregate, single_partition_if_small, union
from dimkeeper.llm.tables import Workspace

_FANOUT_BITS = 6
_FANOUT = 1 << _FANOUT_BITS


def find_longest_previous_matches(
    symbols: DataFrame, max_length: int, scratch: Workspace
) -> DataFrame:
    """Return each ``position`` with ``shared``, the length of its longest match at an earlier position.

    The first occurrence of a symbol produces no row. ``max_length`` is the length of the longest sequence.
    """
    suffixes = rank_suffixes(symbols, max_length, scratch)
    suffix_array, num_suffixes = scratch.numbered(suffixes, ["ranks", "position"])
    lcp_array = build_lcp_array(
        single_partition_if_small(suffix_array, num_suffixes), scratch
    )
    return _widen_intervals(
        single_partition_if_small(lcp_array, num_suffixes), num_suffixes, scratch
    )


def rank_suffixes(symbols: DataFrame, max_length: int, scratch: Workspace) -> DataFrame:
    """Rank suffixes by prefix doubling: ``ranks[h]`` orders a suffix by its first ``2 ** h`` symbols.

    Ranks are appended until they cover the whole suffix, so sorting by ``ranks`` sorts the suffixes.
    A sequence leaves the loop as soon as it is fully ranked.
    """
    pending = symbols.selectExpr(
        "position", "remaining", "length", "array(symbol) AS ranks"
    )
    sequence_window = Window.partitionBy(expr("position + remaining")).orderBy(
        "position"
    )
    completed, stride = [], 1
    while stride < max_length:
        completed.append(pending.where(f"length <= {stride}"))
        pending = pending.where(f"length > {stride}")
        pairs = pending.withColumn(
            "then", lead("ranks", stride).over(sequence_window)
        ).where(f"remaining > {stride}")
        ranked = pairs.select("ranks", "then").distinct().orderBy("ranks", "then")
        ranked = ranked.withColumn("rank", monotonically_increasing_id())
        doubled = pairs.join(ranked, ["ranks", "then"]).withColumn(
            "ranks", array_append("ranks", col("rank"))
        )
        pending, _ = scratch.save_gathering(
            union(pending.where(f"remaining <= {stride}"), doubled.drop("then", "rank"))
        )
        stride *= 2
    return union(pending, *completed).drop("length")


def build_lcp_array(suffixes: DataFrame, scratch: Workspace) -> DataFrame:
    """Compute ``shared``, the longest common prefix (LCP) length of each ``slot`` and the previous slot.

    ``position`` and ``previous`` identify the two suffixes, and ``remaining`` is the length of the former.
    Each iteration advances by the largest power-of-two length at which their ranks match.
    """
    lagged = suffixes.selectExpr(
        "number + 1 AS number",
        "position AS previous",
        "ranks AS other",
        "remaining AS room",
    )
    pairs = suffixes.join(lagged, "number").selectExpr(
        "* EXCEPT (number, room)",
        "number AS slot",
        "least(remaining, room) AS room",
        "0 AS shared",
    )
    matching_levels_expr = (
        "size(filter(ranks, (rank, level) -> rank = get(other, level)))"
    )
    pair_columns = ["slot", "position", "previous", "remaining"]
    completed = []
    while True:
        advanced = pairs.selectExpr(
            "*", f"{matching_levels_expr} AS levels"
        ).selectExpr(
            *pair_columns,
            "room",
            "levels",
            "int(least(shared + shiftleft(1L, levels) DIV 2, room)) AS shared",
        )
        advanced, metrics = scratch.save_gathering(
            advanced.selectExpr(
                "* EXCEPT (levels)", "levels > 1 AND shared < room AS open"
            ),
            open="count_if(open)",
        )
        completed.append(advanced.where("NOT open").select(*pair_columns, "shared"))
        if not metrics["open"]:
            return union(*completed)
        pending = advanced.where("open").selectExpr(
            "*", "explode(array(position + shared, previous + shared)) AS rest"
        )
        tail_ranks = pending.join(
            suffixes.selectExpr("position AS rest", "ranks"), "rest"
        )
        pairs = aggregate(
            tail_ranks,
            [*pair_columns, "room", "shared"],
            "max(ranks) AS ranks",
            "min(ranks) AS other",
        )


def _widen_intervals(
    lcp_array: DataFrame, num_suffixes: int, scratch: Workspace
) -> DataFrame:
    """Find the deepest LCP interval around each suffix that contains an earlier position.

    The search runs in both directions from a suffix's slot until it finds an earlier position; the
    minimum LCP over that range is the match length. A range-minimum tree lets it skip whole blocks,
    ascending until a block contains an earlier position and then descending into that block.
    """
    # Each edge links adjacent slots. Indices are mirrored for the search towards lower slots.
    edges = lcp_array.selectExpr(
        f"""stack(2, 0, {num_suffixes} - slot, position, previous, 1, slot - 1, previous, position)
            AS (side, index, position, reached)""",
        "shared",
    )
    blocks = single_partition_if_small(
        scratch.save(_build_range_min_tree(edges, num_suffixes)), num_suffixes
    )
    # Equal suffixes are sorted by position, so all but the first fully match their predecessor.
    duplicates = lcp_array.where("shared = remaining").select("position", "shared")
    cursors = edges.where("shared > 0").join(duplicates, "position", "left_anti")
    cursors = cursors.selectExpr("position", "side", "0 AS level", "index", "shared")
    matches = [duplicates]
    while True:
        cursors, metrics = scratch.save_gathering(
            _advance_one_block(cursors, blocks), walking="count_if(level >= 0)"
        )
        matches.append(cursors.where("level < 0").select("position", "shared"))
        if not metrics["walking"]:
            return aggregate(union(*matches), ["position"], "max(shared) AS shared")
        cursors = cursors.where("level >= 0")


def _build_range_min_tree(edges: DataFrame, num_suffixes: int) -> DataFrame:
    """Build a tree per search direction, with each ``block``'s per-child minimum position and LCP in ``parts``."""
    levels = edges.selectExpr(
        "*",
        f"explode(sequence(0, {num_suffixes.bit_length() // _FANOUT_BITS})) AS level",
    )
    child_minima = aggregate(
        levels,
        ["side", "level", f"shiftright(index, {_FANOUT_BITS} * level) AS index"],
        "min(reached) AS reached",
        "min(shared) AS shared",
    )
    return aggregate(
        child_minima,
        ["side", "level", f"index DIV {_FANOUT} AS block"],
        "sort_array(collect_list(struct(index, reached, shared))) AS parts",
    )


def _advance_one_block(cursors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Move each cursor up or down one tree level. Level -1 marks a match; cursors with an LCP of 0 are dropped."""
    return (
        cursors.withColumn("block", expr(f"index DIV {_FANOUT}"))
        .join(blocks, ["side", "level", "block"])
        .withColumn(
            "stop",
            expr(
                "get(filter(parts, p -> p.index >= index AND p.reached < position), 0).index"
            ),
        )
        .withColumn(
            "until", expr(f"coalesce(stop + int(level = 0), (block + 1) * {_FANOUT})")
        )
        .selectExpr(
            "position",
            "side",
            "IF(stop IS NULL, level + 1, level - 1) AS level",
            f"IF(stop IS NULL, block + 1, stop * {_FANOUT}) AS index",
            """explode(array_remove(array(aggregate(
                parts, shared, (low, p) -> IF(p.index >= index AND p.index < until, least(low, p.shared), low)
            )), 0)) AS shared""",
        )
    )
