"""Change data capture jobs that load a data folder into a lake. Each returns its committed results."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DEFAULT_TABLES, Declarations
from dimkeeper.frames import aggregate, run_in_parallel, union
from dimkeeper.operators.cursors import compute_final_cursors, summarize_pulls
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import list_changes, stream_changes
from dimkeeper.operators.merge import merge, with_update_counts
from dimkeeper.operators.names import flatten_entity_rows
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.apply import apply_changes
from dimkeeper.plans.audit_append import append_to_audit_log
from dimkeeper.plans.layouts import (
    AUDIT,
    CHANGE_CURSOR,
    capture_layouts,
    reference_layout,
)
from dimkeeper.plans.maintenance import (
    IntegrityError,
    claim_table_ownership,
    replace_tables,
)
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.stream_phase import stage_stream_phase
from dimkeeper.plans.sync import build_sync_cycles, sync
from dimkeeper.queries.common import (
    ALL_TABLES,
    LIST_TABLES,
    STREAM_TABLES,
    default_tables,
    open_data,
    open_lake,
    stream_cycles,
)
from dimkeeper.sources.lake import Snapshot

_STREAMS_ONLY = Declarations(streams=DEFAULT_TABLES.streams)
_LISTS_ONLY = Declarations(lists=DEFAULT_TABLES.lists)


def lake_tables_setup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create the reference, audit and state tables, load the stored rows unchanged, and return row counts.

    Returns one row per table, counted from the lake. Existing tables are skipped, so the job is
    idempotent.
    """
    source = open_data(spark, data_dir)
    layouts = capture_layouts(DEFAULT_TABLES)
    lake = open_lake(source, lake_dir)
    initialize_tables(lake, layouts, source, keep_repeats=True)
    return _table_row_counts(lake.snapshot(), [layout.name for layout in layouts])


def change_stream_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync the change stream to the reference tables, audit log and cursors, and return the five stream tables.

    Returns every reference row, including unchanged and soft-deleted ones. All outputs are committed
    atomically, and the inserted, updated, deleted, audited and skipped counts are logged.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir, capture_layouts(_STREAMS_ONLY))
    sync(lake, source.landed(lists=False), _STREAMS_ONLY)
    return flatten_entity_rows(STREAM_TABLES.stack(lake.snapshot().read))


def catalogue_list_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync the revision-gated lists to lookups, tenants, list cursors and revision, and return the five list tables.

    Returns one row per key. Only tenants have a ``customer_id``, and only models and tools have a
    ``parent_id``, which may reference an unknown parent.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir, capture_layouts(_LISTS_ONLY))
    sync(lake, source.landed(), _LISTS_ONLY)
    return flatten_entity_rows(LIST_TABLES.stack(lake.snapshot().read))


def reference_sync_once(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run both phases over all landed cycles, and report row counts and change counts per table.

    Returns one row per reference table and one for the audit log. Transitions are counted per page, so a
    key can be counted more than once. A rerun against the same lake reports no changes and commits nothing.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir, capture_layouts(DEFAULT_TABLES))
    counts = sync(lake, source.landed()).counts
    table_names = [*(table.name for table in ALL_TABLES), AUDIT.name]
    metrics = ["inserted", "updated", "deleted"]
    metrics_df = _table_metrics_df(
        spark,
        metrics,
        {name: [counts[name][metric] for metric in metrics] for name in table_names},
    )
    return (
        _table_row_counts(lake.snapshot(), table_names)
        .fillna(0)
        .join(metrics_df, "table_name")
    )


def capture_restart_recovery(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Simulate a crash: commit early cycles, abort a run before its commit, resume, and return totals per customer.

    The aborted run leaves orphan files in the lake that are never read. Totals are computed from the
    committed tables and match those of an uninterrupted run.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir, capture_layouts(_STREAMS_ONLY))
    landed = source.landed(lists=False)
    split_cycle_id = landed.changes.selectExpr(
        "coalesce(bigint(avg(cycle_id)), 0)"
    ).first()[0]

    sync(lake, landed.where(f"cycle_id <= {split_cycle_id}"), _STREAMS_ONLY)
    version_before_crash = lake.latest_version()
    stage_stream_phase(
        lake.begin(),
        build_sync_cycles(landed.where(f"cycle_id > {split_cycle_id}"), _STREAMS_ONLY),
    )
    if lake.latest_version() != version_before_crash:
        raise IntegrityError("a run that didn't commit became visible")
    sync(lake, landed, _STREAMS_ONLY)

    final_snapshot = lake.snapshot()
    combined_df = union(
        STREAM_TABLES.stack(final_snapshot.read).select("customer_id", "is_deleted"),
        final_snapshot.read(AUDIT.name).select("customer_id", "change_id"),
        final_snapshot.read(CHANGE_CURSOR.name).select(
            "customer_id", "next_change_offset"
        ),
    )
    return aggregate(
        combined_df,
        ["customer_id"],
        "count(is_deleted) AS reference_rows",
        "count_if(is_deleted) AS flagged_rows",
        "count(change_id) AS audit_rows",
        "count(next_change_offset) AS cursor_rows",
        "coalesce(sum(next_change_offset), 0) AS cursor_sum",
    )


def audit_log_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append pulled entries that aren't yet in the audit log, with both payloads, and return the appended rows.

    Entries of every type are included, even poison records, as long as they have an id, a type and an
    action. Type and action are stored as received.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir, [AUDIT])
    initial_snapshot = lake.snapshot()
    append_to_audit_log(lake, source.landed(lists=False))
    return lake.snapshot().read_added(AUDIT.name, since=initial_snapshot)


def tenant_snapshot_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sync the tenant table from per-pair snapshots, which need no revision gate or cursor.

    Returns one row per tenant, with the number of ``updates`` that renamed or restored it. Tenants that
    are no longer listed are retained.
    """
    source = open_data(spark, data_dir)
    tables = default_tables("tenant")
    transaction = open_lake(source, lake_dir, map(reference_layout, tables)).begin()
    snapshots_df = Cycles(source.landed(), list_tables=tables).accepted_lists()
    merge_result = apply_changes(
        transaction, tables, list_changes(snapshots_df, tables)
    )
    transaction.commit()
    return tables.unstack(
        with_update_counts(tables.stack(transaction.read), merge_result.transitions),
        "tenant",
        "updates",
    )


def first_contact_bootstrap(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Bootstrap reference rows and cursors for tenants without a cursor, using only their change history.

    The tables start empty and are loaded only from the new pairs' pages; existing cursors are preserved.
    ``first_cycle_id`` is the cycle that inserted a row. Raises if the tables contain another job's rows.
    """
    source = open_data(spark, data_dir)
    cycles = stream_cycles(source, STREAM_TABLES)
    cursors_df = source.read("change_cursors")
    history_df = stream_changes(
        cycles.accepted_changes().join(cursors_df, PAIR, "left_anti")
    )
    merged_df = merge(
        None,
        history_df,
        "min(cycle_id) FILTER (WHERE attrs IS NOT NULL) AS first_cycle_id",
    )
    new_cursors_df = compute_final_cursors(summarize_pulls(cycles), cursors_df).where(
        "has_cursor AND old_offset IS NULL"
    )

    transaction = open_lake(source, lake_dir, [CHANGE_CURSOR]).begin()
    claim_table_ownership(transaction, STREAM_TABLES, "first_contact_bootstrap")
    reference_df, _ = run_in_parallel(
        spark,
        lambda: replace_tables(transaction, STREAM_TABLES, merged_df),
        lambda: transaction.upsert(CHANGE_CURSOR.name, new_cursors_df),
    )
    transaction.commit()
    return flatten_entity_rows(reference_df, "first_cycle_id")


def _table_row_counts(snapshot: Snapshot, table_names: list[str]) -> DataFrame:
    """Return ``row_count`` per table, including empty ones, and ``flagged_rows`` for those with a soft-delete flag."""
    has_delete_flag = {
        name: "is_deleted" in snapshot.layouts[name].columns for name in table_names
    }
    count_dfs = [
        snapshot.read(name).selectExpr(
            f"'{name}' AS table_name",
            "1 AS held",
            f"int({'is_deleted' if has_delete_flag[name] else 'NULL'}) AS flagged",
        )
        for name in table_names
    ]
    zero_counts = {
        name: [0, 0 if has_delete_flag[name] else None] for name in table_names
    }
    count_dfs.append(
        _table_metrics_df(snapshot.lake.spark, ["held", "flagged"], zero_counts)
    )
    return aggregate(
        union(*count_dfs),
        ["table_name"],
        "sum(held) AS row_count",
        "sum(flagged) AS flagged_rows",
    )


def _table_metrics_df(
    spark: SparkSession, columns: list[str], numbers: dict[str, list[int | None]]
) -> DataFrame:
    """Build a DataFrame with one row per table, containing ``table_name`` and the given metric columns."""
    rows = [
        dict(zip(["table_name", *columns], [name, *values], strict=True))
        for name, values in numbers.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
