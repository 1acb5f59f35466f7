"""Append fetched entries to the lake's audit log, exactly once.

The log is by far the largest table, and a poll must not scan it. A high watermark (the maximum logged
id) per customer-tenant pair is therefore maintained in the same commits. Ids above it are always new.
The log is read only when a pair's ids are redelivered, and then only for that customer and id range.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, checkpoint_and_coalesce, run_in_parallel, union
from dimkeeper.operators.audit import NewAuditRows, get_incoming_id_ranges
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.pages import PAIR
from dimkeeper.operators.shred import IDENTIFYING_FIELDS
from dimkeeper.plans.layouts import AUDIT, AUDIT_HEAD
from dimkeeper.plans.report import PhaseReport
from dimkeeper.sources.lake import Lake, Snapshot, Transaction
from dimkeeper.sources.landed import LandedPages

_IS_REDELIVERED = "lowest_id <= last_change_id"


def append_to_audit_log(lake: Lake, landed: LandedPages) -> PhaseReport:
    """Atomically commit entries missing from the audit log, leaving reference tables and cursors unchanged."""
    transaction = lake.begin()
    _, counts = append_audit_rows(
        transaction, Cycles(landed, entry_fields=IDENTIFYING_FIELDS)
    )
    return PhaseReport({AUDIT.name: counts}).commit(transaction, "audit append")


def append_audit_rows(
    transaction: Transaction, cycles: Cycles
) -> tuple[DataFrame, Counter[str]]:
    """Write new audit rows and return the cycles that produced them, plus ``inserted`` and ``skipped`` counts."""
    id_ranges, new_rows = new_audit_rows(transaction, cycles)
    cycle_counts, counts = checkpoint_and_coalesce(
        new_rows.per_cycle(),
        inserted="coalesce(sum(appended), 0)",
        skipped="coalesce(sum(unauditable), 0)",
    )
    if counts["inserted"]:
        transaction.create(AUDIT_HEAD)
        high_watermarks = id_ranges.selectExpr(
            *PAIR, "greatest(last_change_id, highest_id) AS last_change_id"
        )
        run_in_parallel(
            cycles.spark,
            lambda: transaction.append(AUDIT.name, new_rows.rows()),
            lambda: transaction.upsert(AUDIT_HEAD.name, high_watermarks),
        )
    return cycle_counts.where("appended > 0"), Counter(
        inserted=counts["inserted"], skipped=counts["skipped"]
    )


def new_audit_rows(
    snapshot: Snapshot, cycles: Cycles
) -> tuple[DataFrame, NewAuditRows]:
    """Return each pair's incoming id range with its ``last_change_id``, and the rows missing from the log."""
    id_ranges, scope, metrics = snapshot.checkpoint_scoped(
        _with_high_watermarks(snapshot, get_incoming_id_ranges(cycles)),
        counting=_IS_REDELIVERED,
        ids=f"array(min(IF({_IS_REDELIVERED}, lowest_id, NULL)), max(IF({_IS_REDELIVERED}, highest_id, NULL)))",
    )
    audit_log = snapshot.read(AUDIT.name, scope.within("change_id", *metrics["ids"]))
    return id_ranges, NewAuditRows(
        cycles, audit_log, id_ranges.where(_IS_REDELIVERED) if scope.buckets else None
    )


def audit_high_watermarks(audit_log: DataFrame) -> DataFrame:
    return aggregate(audit_log, PAIR, "max(change_id) AS last_change_id")


def _with_high_watermarks(snapshot: Snapshot, id_ranges: DataFrame) -> DataFrame:
    """Add ``last_change_id``. On the first run, bootstrap it from the audit log for every logged pair."""
    if AUDIT_HEAD.name in snapshot.layouts:
        return id_ranges.join(snapshot.read(AUDIT_HEAD.name), PAIR, "left")
    combined_df = union(
        id_ranges,
        snapshot.read(AUDIT.name).selectExpr(*PAIR, "change_id AS last_change_id"),
    )
    return aggregate(
        combined_df,
        PAIR,
        *(f"max({name}) AS {name}" for name in combined_df.drop(*PAIR).columns),
    )
