"""The catalogue phase: update global lookups, tenants, list cursors and the revision from lists in one commit."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from dimkeeper.frames import (
    checkpoint_with_metrics,
    single_partition_if_small,
    run_in_parallel,
)
from dimkeeper.functions.values import as_timestamp
from dimkeeper.operators.cursors import compute_final_list_cursors
from dimkeeper.operators.cycles import ALL_ENDPOINTS, Cycles, has_object_type
from dimkeeper.operators.events import list_changes, unnest
from dimkeeper.plans.apply import (
    apply_changes,
    count_poison,
    unprocessed_cycles_predicate,
)
from dimkeeper.plans.late_pages import advance_watermark
from dimkeeper.plans.layouts import (
    CATALOGUE_CURSOR,
    CATALOGUE_MARK,
    CATALOGUE_REVISION,
    read_single_value,
    write_single_value,
)
from dimkeeper.plans.report import PhaseReport
from dimkeeper.sources.lake import Lake, Transaction
from dimkeeper.sources.landed import LIST

log = logging.getLogger(__name__)


def run_catalogue_phase(lake: Lake, cycles: Cycles) -> PhaseReport:
    """Capture the lists from unprocessed cycles and commit if anything changed.

    Snapshots and deltas are merged the same way: only a tombstone deletes a row, never absence from a list.
    """
    transaction = lake.begin()
    cycles = cycles.where(unprocessed_cycles_predicate(transaction, CATALOGUE_MARK))
    _, stored_revision = run_in_parallel(
        cycles.spark,
        lambda: cycles.tallies(ALL_ENDPOINTS),
        lambda: read_single_value(transaction, CATALOGUE_REVISION),
    )
    cycles.log_trouble([LIST])

    tables = cycles.list_tables
    revision_gate = cycles.gate(stored_revision)
    is_global = has_object_type(table for table in tables if not table.per_tenant)
    accepted_lists, metrics = checkpoint_with_metrics(
        cycles.accepted_lists(revision_gate),
        rows="count(*) + coalesce(sum(items), 0)",
        global_lists=f"count_if({is_global})",
        poisoned="count_if(array_contains(events.kind, 'poison'))",
    )
    accepted_lists = single_partition_if_small(accepted_lists, metrics["rows"])
    merge_result, skipped_counts, *_ = run_in_parallel(
        cycles.spark,
        lambda: apply_changes(
            transaction, tables, list_changes(accepted_lists, tables)
        ),
        lambda: (
            count_poison(unnest(accepted_lists, "events"))
            if metrics["poisoned"]
            else {}
        ),
        lambda: metrics["global_lists"]
        and save_list_cursors(transaction, accepted_lists.where(is_global)),
        lambda: save_revision(transaction, revision_gate, stored_revision),
    )

    if merge_result.any or transaction.has_changes:
        advance_watermark(
            transaction, CATALOGUE_MARK, cycles, cycles.last_cycle_id(ALL_ENDPOINTS)
        )
    return PhaseReport(merge_result.counts, skipped_counts).commit(
        transaction, "catalogue phase"
    )


def save_list_cursors(transaction: Transaction, global_lists: DataFrame) -> None:
    """Upsert the cursors of object types that had lists. The table has one row per type, so it is small."""
    stored_cursors = transaction.read(CATALOGUE_CURSOR.name).coalesce(1)
    for malformed_cursor in (
        stored_cursors.dropna()
        .where(f"{as_timestamp('next_updated_since')} IS NULL")
        .collect()
    ):
        log.warning(
            "the cursor of %s lists is malformed (%r), which asks for a full snapshot",
            *malformed_cursor,
        )
    transaction.upsert(
        CATALOGUE_CURSOR.name,
        compute_final_list_cursors(global_lists, stored_cursors).where("has_moved"),
    )


def save_revision(
    transaction: Transaction, revision_gate: DataFrame, stored_revision: int | None
) -> None:
    """Save the revision after the last cycle if it differs from ``stored_revision``, even if all its lists were empty."""
    last_cycle = revision_gate.orderBy("cycle_id", ascending=False).first()
    if last_cycle and last_cycle["saved_after"] != stored_revision:
        write_single_value(transaction, CATALOGUE_REVISION, last_cycle["saved_after"])
