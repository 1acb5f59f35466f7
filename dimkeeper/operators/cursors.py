"""Track each stream's cursor and compute the start offsets for the next poll.

A *pair* is a customer and one of its tenants; each pair has its own change stream. Its *head* is the
last change id reported by the registry, and a *pull* is the set of its change pages in one cycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, union
from dimkeeper.functions.times import iso_text
from dimkeeper.functions.values import as_timestamp
from dimkeeper.operators.cycles import STREAM_ENDPOINTS, Cycles
from dimkeeper.operators.ordered import FIRST_ORDINAL, running_max, total, with_running
from dimkeeper.operators.pages import FETCH_ORDER, GONE, PAGE_SIZE, PAIR
from dimkeeper.operators.shred import registry_entries
from dimkeeper.sources.landed import CHANGES, REGISTRY

# Start offset for a stream with no cursor, so the initial load replays its full history.
FIRST_OFFSET = 1
# Lists have no update timestamps, so their cursors use the poller's clock minus this margin for clock skew.
LIST_OVERLAP_SECONDS = 60

COMMIT_PREDICATE = "decision IN ('changed', 'backlog')"

_LIST_CURSOR = f"IF(items > 0, timestamp_micros(unix_micros(started_at) - {LIST_OVERLAP_SECONDS * 10**6}), NULL)"


def get_pair_heads(registry: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each pair's ``head`` from parsed registry pages, optionally also grouped by ``group_keys``."""
    return aggregate(
        registry_entries(registry), [*group_keys, *PAIR], "max(last_change_id) AS head"
    )


def get_advanced_pairs(registry: DataFrame) -> DataFrame:
    """Return one row per cycle and pair, with ``head`` and ``pull_rank`` (order of first appearance)."""
    pairs = aggregate(
        registry_entries(registry),
        ["cycle_id", *PAIR],
        "max(last_change_id) AS head",
        "count(*) AS registry_rows",
        "min(array(page_id, seq_rank)) AS first_mention",
    )
    return with_running(
        pairs, ["cycle_id"], "first_mention", ahead=total("1")
    ).selectExpr(
        "cycle_id",
        *PAIR,
        "head",
        "registry_rows",
        "int(coalesce(ahead, 0) + 1) AS pull_rank",
    )


def plan_pulls(heads: DataFrame, cursors: DataFrame) -> DataFrame:
    """Filter ``heads`` to pairs with unread changes, adding ``from_offset`` and ``first_contact``."""
    return (
        heads.join(cursors, PAIR, "left")
        .selectExpr(
            *heads.columns,
            f"coalesce(next_change_offset, {FIRST_OFFSET}) AS from_offset",
            "next_change_offset IS NULL AS first_contact",
        )
        .where("head >= from_offset")
    )


def summarize_pulls(cycles: Cycles) -> DataFrame:
    """Return one row per pull, with the cycle's ``head``, a ``has_gap`` flag and ``pull_end``.

    Changes pruned by the source are unrecoverable, so a pull with a ``GONE`` page skips past the head.
    """
    pages = cycles.surviving(CHANGES).selectExpr(
        "cycle_id", *PAIR, "page_id", "end_offset", f"{GONE} AS is_gone"
    )
    registry_heads = registry_entries(cycles.pages(REGISTRY)).select(
        "cycle_id", *PAIR, "last_change_id"
    )
    return (
        aggregate(
            union(pages, registry_heads),
            ["cycle_id", *PAIR],
            "max(last_change_id) AS head",
            "bool_or(is_gone) AS has_gap",
            "max_by(end_offset, page_id) AS last_end",
        )
        .where("has_gap IS NOT NULL")
        .selectExpr(
            "cycle_id",
            *PAIR,
            "head",
            "has_gap",
            "IF(has_gap, try_add(head, 1), last_end) AS pull_end",
        )
    )


def find_pruned_ranges(cycles: Cycles) -> DataFrame:
    """Return the pruned id range per pull with a ``GONE`` page. The end is null if the cycle has no head."""
    gone_pages = (
        cycles.surviving(CHANGES)
        .where(GONE)
        .select(*PAIR, "cycle_id", "request_offset")
    )
    registry_heads = registry_entries(cycles.pages(REGISTRY)).select(
        *PAIR, "cycle_id", "last_change_id"
    )
    return aggregate(
        union(gone_pages, registry_heads),
        [*PAIR, "cycle_id"],
        "min(request_offset) AS first_change_id",
        "max(last_change_id) AS last_change_id",
    ).where("first_change_id IS NOT NULL")


def get_cursor_advances(pulls: DataFrame, stored_cursors: DataFrame) -> DataFrame:
    """Return the pulls that advance their pair's cursor. Cursors never move backwards."""
    offsets = union(
        pulls.selectExpr(*PAIR, "cycle_id", "pull_end", "array(cycle_id) AS ordinal"),
        stored_cursors.selectExpr(
            *PAIR, "next_change_offset", f"{FIRST_ORDINAL} AS ordinal"
        ),
    )
    return (
        with_running(
            offsets,
            PAIR,
            "ordinal",
            saved=running_max("next_change_offset"),
            reached=running_max("pull_end"),
        )
        .where(f"pull_end > greatest(coalesce(saved, {FIRST_OFFSET}), reached)")
        .select(*PAIR, "cycle_id", "pull_end")
    )


def compute_final_cursors(
    pulls: DataFrame, stored_cursors: DataFrame, *aggregates: str
) -> DataFrame:
    """Return ``old_offset``, ``next_change_offset`` and the resulting ``has_cursor`` flag for each pair.

    Only the final state is needed, so a plain aggregation is enough. ``pulls`` may include other rows
    keyed by pair, from which ``aggregates`` compute additional columns.
    """
    return aggregate(
        union(pulls, stored_cursors.selectExpr(*PAIR, "next_change_offset AS saved")),
        PAIR,
        "max(saved) AS old_offset",
        f"greatest(coalesce(max(saved), {FIRST_OFFSET}), max(pull_end)) AS next_change_offset",
        *aggregates,
    ).selectExpr(
        "*",
        f"old_offset IS NOT NULL OR next_change_offset > {FIRST_OFFSET} AS has_cursor",
    )


def compute_commit_decisions(cycles: Cycles, *effect_dfs: DataFrame) -> DataFrame:
    """Return the commit ``decision`` per polled cycle. ``effect_dfs`` hold the ``cycle_id`` of every change.

    A cycle with no changes is rolled back to avoid committing an empty version. The exception is a
    full page of stale registry rows, which every poll would read again unless its end offset is
    saved.
    """
    changed_cycles = union(
        *(df.selectExpr("cycle_id", "true AS changed") for df in effect_dfs)
    ).distinct()
    return (
        cycles.summaries(STREAM_ENDPOINTS)
        .where("polled")
        .join(changed_cycles, "cycle_id", "left")
        .selectExpr(
            "cycle_id",
            "registry_rows",
            "registry_end",
            f"""CASE
                WHEN stream_failed THEN 'failed'
                WHEN registry_rows = 0 THEN 'idle'
                WHEN changed THEN 'changed'
                WHEN registry_rows >= {PAGE_SIZE} THEN 'backlog'
                ELSE 'rolled_back'
            END AS decision""",
        )
    )


def get_registry_start_offset(saved_offset: int | None) -> int:
    """Return the offset from which to poll the registry."""
    return max(saved_offset or FIRST_OFFSET, FIRST_OFFSET)


def parse_saved_list_cursors(stored_cursors: DataFrame) -> DataFrame:
    """Return ``object_type`` and ``saved_since``. A malformed cursor becomes null, forcing a full snapshot."""
    return stored_cursors.selectExpr(
        "object_type", f"{as_timestamp('next_updated_since')} AS saved_since"
    )


def compute_list_cursor_transitions(
    global_lists: DataFrame, stored_cursors: DataFrame
) -> DataFrame:
    """Return each list with its type's cursor before (``updated_since``) and after (``next_updated_since``)."""
    candidate_cursors = union(
        global_lists.selectExpr(
            "page_id",
            "object_type",
            "items",
            f"{_LIST_CURSOR} AS offered",
            f"{FETCH_ORDER} AS ordinal",
        ),
        parse_saved_list_cursors(stored_cursors).selectExpr(
            "object_type", "saved_since AS offered", f"{FIRST_ORDINAL} AS ordinal"
        ),
    )
    return (
        with_running(
            candidate_cursors,
            ["object_type"],
            "ordinal",
            updated_since=running_max("offered"),
        )
        .where("page_id IS NOT NULL")
        .selectExpr(
            "page_id",
            "object_type",
            "items",
            "updated_since",
            "greatest(updated_since, offered) AS next_updated_since",
        )
    )


def compute_final_list_cursors(
    global_lists: DataFrame, stored_cursors: DataFrame
) -> DataFrame:
    """Return ``next_updated_since`` as a string and a ``has_moved`` flag for each type that has a cursor."""
    candidate_cursors = union(
        global_lists.selectExpr("object_type", f"{_LIST_CURSOR} AS offered"),
        parse_saved_list_cursors(stored_cursors),
    )
    return (
        aggregate(
            candidate_cursors,
            ["object_type"],
            "max(saved_since) AS saved",
            "max(coalesce(offered, saved_since)) AS latest",
        )
        .where("latest IS NOT NULL")
        .selectExpr(
            "object_type",
            f"{iso_text('latest')} AS next_updated_since",
            "NOT (latest <=> saved) AS has_moved",
        )
    )
