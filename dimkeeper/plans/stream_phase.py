"""Stream phase: apply change pages to the reference tables, audit log and cursors in a single commit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, checkpoint_and_coalesce, run_in_parallel
from dimkeeper.operators.cursors import (
    COMMIT_PREDICATE,
    compute_commit_decisions,
    get_cursor_advances,
    find_pruned_ranges,
    summarize_pulls,
)
from dimkeeper.operators.cycles import STREAM_ENDPOINTS, Cycles
from dimkeeper.operators.events import latest_events_per_page, stream_changes
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.apply import (
    apply_changes,
    count_poison,
    unprocessed_cycles_predicate,
)
from dimkeeper.plans.audit_append import append_audit_rows
from dimkeeper.plans.late_pages import advance_watermark
from dimkeeper.plans.layouts import (
    AUDIT,
    CHANGE_CURSOR,
    CHANGE_GAP,
    REGISTRY_CURSOR,
    STREAM_MARK,
    write_single_value,
)
from dimkeeper.plans.report import PhaseReport
from dimkeeper.sources.lake import Lake, Transaction

log = logging.getLogger(__name__)

_GAPS_LOGGED = 20


def run_stream_phase(lake: Lake, cycles: Cycles) -> PhaseReport:
    """Ingest unprocessed cycles and commit if anything changed."""
    transaction = lake.begin()
    return stage_stream_phase(transaction, cycles).commit(transaction, "stream phase")


def stage_stream_phase(transaction: Transaction, cycles: Cycles) -> PhaseReport:
    """Stage all stream phase writes without committing them."""
    cycles = cycles.where(unprocessed_cycles_predicate(transaction, STREAM_MARK))
    registry_stats, change_stats = cycles.tallies(STREAM_ENDPOINTS)
    cycles.log_trouble(STREAM_ENDPOINTS)
    if not registry_stats.items and not change_stats.pages:
        return PhaseReport()

    accepted_df = cycles.accepted_changes()
    tables = cycles.stream_tables
    merge_result, skipped_counts, (audited_df, audit_counts), cursor_updates_df, _ = (
        run_in_parallel(
            cycles.spark,
            lambda: apply_changes(transaction, tables, stream_changes(accepted_df)),
            lambda: count_poison(latest_events_per_page(accepted_df)),
            lambda: append_audit_rows(transaction, cycles),
            lambda: save_cursor_updates(
                transaction,
                get_cursor_advances(
                    summarize_pulls(cycles), transaction.read(CHANGE_CURSOR.name)
                ),
            ),
            lambda: change_stats.gone
            and save_gaps(transaction, find_pruned_ranges(cycles)),
        )
    )

    commit_cycles_df = compute_commit_decisions(
        cycles, merge_result.transitions, audited_df, cursor_updates_df
    ).where(COMMIT_PREDICATE)
    if last_cycle := commit_cycles_df.orderBy("cycle_id", ascending=False).first():
        write_single_value(transaction, REGISTRY_CURSOR, last_cycle["registry_end"])
    if merge_result.any or transaction.has_changes:
        advance_watermark(
            transaction, STREAM_MARK, cycles, cycles.last_cycle_id(STREAM_ENDPOINTS)
        )
    return PhaseReport(merge_result.counts, skipped_counts, {AUDIT.name: audit_counts})


def save_cursor_updates(transaction: Transaction, updates_df: DataFrame) -> DataFrame:
    """Upsert the cursors that advanced and return the checkpointed updates."""
    updates_df, _ = checkpoint_and_coalesce(updates_df)
    transaction.upsert(
        CHANGE_CURSOR.name,
        aggregate(updates_df, PAIR, "max(pull_end) AS next_change_offset"),
    )
    return updates_df


def save_gaps(transaction: Transaction, gaps_df: DataFrame) -> None:
    """Record every pruned offset range along with the cursor that skips it, and log warnings for the most recent."""
    gaps_df, metrics = checkpoint_and_coalesce(gaps_df)
    if not metrics["rows"]:
        return
    transaction.create(CHANGE_GAP)
    transaction.append(
        CHANGE_GAP.name, gaps_df, size=8 * len(gaps_df.columns) * metrics["rows"]
    )
    log.warning(
        "%d pulls met pruned offsets; table %s lists them",
        metrics["rows"],
        CHANGE_GAP.name,
    )
    for gap in (
        gaps_df.orderBy("cycle_id", ascending=False)
        .select(*CHANGE_GAP.columns)
        .take(_GAPS_LOGGED)
    ):
        log.warning(
            "customer %d, tenant %d, cycle %d: changes %d to %s are lost for good", *gap
        )
