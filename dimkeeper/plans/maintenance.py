"""Lake maintenance: table rebuilds from the audit log, and compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from dimkeeper.declarations import StreamTable
from dimkeeper.frames import aggregate, checkpoint, run_in_parallel, union
from dimkeeper.operators.audit import AUDIT_COLUMNS, ENTRY_KEY, replay_changes
from dimkeeper.operators.merge import merge
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.audit_append import audit_high_watermarks
from dimkeeper.plans.layouts import AUDIT, AUDIT_HEAD, reference_layout
from dimkeeper.sources.lake import Lake, Transaction


class IntegrityError(RuntimeError):
    """Raised when a job's output fails validation. Nothing is published."""


class LakeNotEmptyError(RuntimeError):
    """Raised when a job that builds tables from scratch would overwrite another job's rows."""


def claim_table_ownership(
    transaction: Transaction, tables: Stack, job_name: str
) -> None:
    """Allow a job to overwrite tables only if they are empty or nothing was committed since its last overwrite."""
    version_key = f"{job_name}_version"
    if transaction.marks.get(version_key) != transaction.version:
        for name in (
            table.name for table in tables if table.name in transaction.layouts
        ):
            if not transaction.read(name).isEmpty():
                raise LakeNotEmptyError(
                    f"{job_name} would replace the rows of table {name!r}; give it a lake of its own"
                )
    transaction.marks[version_key] = transaction.version + 1


def replace_tables(
    transaction: Transaction, tables: Stack, stacked_df: DataFrame
) -> DataFrame:
    """Overwrite the tables with the stacked rows, creating any missing tables, and return the checkpointed rows."""
    stacked_df = checkpoint(stacked_df)
    for table in tables:
        transaction.create(reference_layout(table))
    run_in_parallel(
        stacked_df.sparkSession,
        *(
            partial(
                transaction.overwrite,
                table.name,
                tables.unstack(stacked_df, table.name),
            )
            for table in tables
        ),
    )
    return stacked_df


def rebuild(
    lake: Lake, tables: Stack[StreamTable], audit_log: DataFrame | None = None
) -> DataFrame:
    """Rebuild stream tables by replaying an audit log, which defaults to the lake's own.

    The log retains every payload, so this can restore corrupted tables and backfill newly declared
    ones. Other tables and the cursors are unchanged. Returns the stacked rows, each with the
    ``last_entry`` that wrote it.
    """
    transaction = lake.begin()
    audit_log = transaction.read(AUDIT.name) if audit_log is None else audit_log
    last_entry_expr = "max_by(struct(tenant_id, change_id), ordinal) AS last_entry"
    rebuilt_df = replace_tables(
        transaction,
        tables,
        merge(None, replay_changes(audit_log, tables), last_entry_expr),
    )
    transaction.commit()
    return rebuilt_df


def compact_audit_log(lake: Lake, audit_log: DataFrame | None = None) -> None:
    """Deduplicate an audit log, sort it by key and commit the result. Defaults to the lake's own log."""
    transaction = lake.begin()
    transaction.create(AUDIT)
    source_df = transaction.read(AUDIT.name) if audit_log is None else audit_log
    transaction.overwrite(AUDIT.name, source_df, distinct=True)
    check_same_entries(source_df, transaction.read(AUDIT.name))
    if AUDIT_HEAD.name in transaction.layouts:
        transaction.overwrite(
            AUDIT_HEAD.name, audit_high_watermarks(transaction.read(AUDIT.name))
        )
    transaction.commit()


def merge_small_files(lake: Lake, *names: str) -> None:
    """Compact small files in the given tables (default: all). Cost scales with recent commits, not table size."""
    transaction = lake.begin()
    run_in_parallel(
        lake.spark,
        *(
            partial(transaction.merge_small_files, name)
            for name in names or transaction.layouts
        ),
    )
    transaction.commit()


def check_same_entries(source_df: DataFrame, compacted_df: DataFrame) -> None:
    """Raise unless ``compacted_df`` contains each entry of ``source_df`` exactly once, unchanged, with no extras."""
    digest_expr = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in AUDIT_COLUMNS)}) AS digest"
    combined_df = union(
        source_df.selectExpr(*ENTRY_KEY, digest_expr, "false AS copied"),
        compacted_df.selectExpr(*ENTRY_KEY, digest_expr, "true AS copied"),
    )
    intact_expr = (
        "count_if(copied) = 1 AND count(*) > 1 AND min(digest) = max(digest) AS intact"
    )
    if (
        mismatch_count := aggregate(combined_df, ENTRY_KEY, intact_expr)
        .where("NOT intact")
        .count()
    ):
        raise IntegrityError(
            f"{mismatch_count} audit entries are missing, repeated or altered in the compacted copy"
        )
