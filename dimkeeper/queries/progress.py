"""Stream ingestion progress: pull plans, cursors, retention gaps, lag and commit decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import (
    aggregate,
    checkpoint_with_metrics,
    run_in_parallel,
    broadcast_if_small,
    union,
)
from dimkeeper.operators.audit import NewAuditRows, get_incoming_id_ranges
from dimkeeper.operators.cursors import (
    COMMIT_PREDICATE,
    get_advanced_pairs,
    compute_commit_decisions,
    get_cursor_advances,
    compute_final_cursors,
    get_pair_heads,
    plan_pulls,
    summarize_pulls,
    get_registry_start_offset,
)
from dimkeeper.operators.events import stream_changes
from dimkeeper.operators.merge import transitions
from dimkeeper.operators.ordered import latest, total, with_running
from dimkeeper.operators.pages import (
    FAILED,
    GONE,
    PAGE_SIZE,
    PAIR,
    READABLE,
    parse_registry_pages,
)
from dimkeeper.operators.shred import IDENTIFYING_FIELDS, registry_entries
from dimkeeper.plans.layouts import CHANGE_CURSOR, REGISTRY_CURSOR, write_single_value
from dimkeeper.plans.stream_phase import save_cursor_updates
from dimkeeper.queries.common import (
    STREAM_TABLES,
    open_data,
    open_lake,
    publish,
    stream_cycles,
)
from dimkeeper.sources.landed import CHANGES, REGISTRY


def registry_advanced_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each cycle's registry entries by customer-tenant pair, with its head and pull order.

    Order matters because a customer's tenants share keys, so the last pair pulled overwrites the others.
    Failed cycles are included.
    """
    return get_advanced_pairs(
        parse_registry_pages(open_data(spark, data_dir).read("registry_pages"))
    )


def change_pull_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs with pending changes and the start offset for each pull.

    All registry pages are treated as a single backlog. ``min_pages`` is the minimum number of pages
    needed to fetch the pending ids.
    """
    data = open_data(spark, data_dir)
    heads = get_pair_heads(parse_registry_pages(data.read("registry_pages")))
    return plan_pulls(heads, data.read("change_cursors")).selectExpr(
        "*",
        "try_add(try_subtract(head, from_offset), 1) AS pending_ids",
        f"try_subtract(head, from_offset) DIV {PAGE_SIZE} + 1 AS min_pages",
    )


def change_cursor_advance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Advance each pair's cursor monotonically to the end offset of its pulls, skipping pruned ranges.

    Returns one row per pair in the updated cursor table, with its previous offset and number of advances.
    """
    data = open_data(spark, data_dir)
    transaction = open_lake(data, lake_dir, [CHANGE_CURSOR]).begin()
    stored_cursors = transaction.read(CHANGE_CURSOR.name)
    advances = save_cursor_updates(
        transaction,
        get_cursor_advances(summarize_pulls(stream_cycles(data)), stored_cursors),
    )
    transaction.commit()
    return aggregate(
        union(
            stored_cursors.toDF(*PAIR, "old_offset"),
            transaction.read(CHANGE_CURSOR.name),
            advances,
        ),
        PAIR,
        "max(old_offset) AS old_offset",
        "max(next_change_offset) AS next_change_offset",
        "count(cycle_id) AS moves",
        "max(cycle_id) AS last_moved_cycle_id",
    )


def retention_gap_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Record the change ranges that the source pruned before they were pulled, with their resume offsets.

    Writes one row per ``GONE`` page to the ``retention_gap`` table. The end of the gap is unknown if
    the pair is missing from the cycle's registry.
    """
    data = open_data(spark, data_dir)
    pull_key = ["cycle_id", *PAIR]
    cycles = stream_cycles(data)
    pages = cycles.surviving(CHANGES).join(
        broadcast_if_small(summarize_pulls(cycles).where("has_gap")), pull_key
    )
    pages = with_running(
        pages,
        pull_key,
        "array(page_id)",
        pages_read=total(READABLE),
        entries_read=total("items"),
    )
    gaps = pages.where(GONE).selectExpr(
        "page_id",
        *pull_key,
        "request_offset AS gap_from",
        "head AS gap_to",
        "pull_end AS resume_offset",
        "IF(head < request_offset, 0, try_add(try_subtract(head, request_offset), 1)) AS lost_ids",
        "coalesce(pages_read, 0) AS pages_kept",
        "coalesce(entries_read, 0) AS entries_kept",
    )
    return publish(open_lake(data, lake_dir), "retention_gap", gaps, ["page_id"])


def cycle_commit_decisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Determine whether each cycle's stream phase commits, and track the resulting registry cursor.

    'changed' and 'backlog' commit; 'failed', 'idle' and 'rolled_back' don't. The final registry cursor
    is written to the lake.
    """
    data = open_data(spark, data_dir)
    cycles = stream_cycles(data, STREAM_TABLES, IDENTIFYING_FIELDS)
    changes = stream_changes(cycles.accepted_changes())
    saved_offset, *cycle_updates = run_in_parallel(
        spark,
        lambda: data.mark("next_seq_offset"),
        lambda: transitions(data.stored_rows(STREAM_TABLES), changes),
        lambda: NewAuditRows(
            cycles, data.read("audit_log"), get_incoming_id_ranges(cycles)
        )
        .per_cycle()
        .where("appended > 0"),
        lambda: get_cursor_advances(
            summarize_pulls(cycles), data.read("change_cursors")
        ),
    )
    start_offset = get_registry_start_offset(saved_offset)
    decisions = compute_commit_decisions(cycles, *cycle_updates).selectExpr(
        "*", f"IF({COMMIT_PREDICATE}, registry_end, NULL) AS saves"
    )
    decisions, metrics = checkpoint_with_metrics(
        with_running(
            decisions, [], "array(cycle_id)", saved=latest("saves")
        ).selectExpr(
            "cycle_id",
            "registry_rows",
            "decision",
            f"coalesce(saves, saved, {start_offset}) AS next_seq_offset",
        ),
        offset=f"coalesce(max_by(next_seq_offset, cycle_id), {start_offset})",
    )
    transaction = open_lake(data, lake_dir).begin()
    write_single_value(transaction, REGISTRY_CURSOR, metrics["offset"])
    transaction.commit()
    return decisions


def cursor_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's capture lag after processing all landed cycles.

    Returns one row per pair in the registry. ``behind_ids`` is the number of change ids from its cursor
    to its head.
    """
    data = open_data(spark, data_dir)
    cycles = stream_cycles(data)
    pair_activity = union(
        summarize_pulls(cycles).select(*PAIR, "pull_end"),
        registry_entries(cycles.pages(REGISTRY)).select(*PAIR, "last_change_id"),
        cycles.accepted_changes().select(*PAIR, "fetched_at"),
        cycles.pages(CHANGES).where(FAILED).select(*PAIR, "verdict"),
    )
    final_cursors = compute_final_cursors(
        pair_activity,
        data.read("change_cursors"),
        "max(last_change_id) AS head",
        "max(fetched_at) AS last_pulled_at",
        "count(verdict) AS failed_pages",
    )
    lag_expr = "IF(head < next_change_offset, 0, try_add(try_subtract(head, next_change_offset), 1)) AS behind_ids"
    return final_cursors.where("head IS NOT NULL").selectExpr(
        *PAIR, "head", "next_change_offset", lag_expr, "last_pulled_at", "failed_pages"
    )
