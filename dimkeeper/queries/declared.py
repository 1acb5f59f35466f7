"""Capture the additional tables declared in ``declared_tables.toml``."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import parse_declarations
from dimkeeper.frames import aggregate, checkpoint, run_in_parallel
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import list_changes, stream_changes, unnest
from dimkeeper.operators.merge import merge, with_update_counts
from dimkeeper.operators.stacking import ROW_KEY, Stack
from dimkeeper.plans.apply import apply_changes, count_poison
from dimkeeper.plans.layouts import reference_layout
from dimkeeper.plans.maintenance import rebuild
from dimkeeper.plans.report import PhaseReport
from dimkeeper.queries.common import (
    accepted_changes,
    default_tables,
    read_accepted_lists,
    open_data,
    open_lake,
    stream_cycles,
)
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake

DECLARED_TABLES = parse_declarations(
    files(__package__).joinpath("declared_tables.toml").read_text(encoding="utf-8")
)


def declared_table_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Capture budgets, a table with decimal, array and time columns, and count each row's updates.

    Values are compared after casting, so a change in an amount's formatting doesn't count as an update.
    """
    return _capture_stream_table(open_data(spark, data_dir), lake_dir, "budget")


def edge_table_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Capture group memberships, a key-only bridge table where an update can only restore a deleted row.

    Returns one row per customer, group and user, with the restore count in ``revivals``. Neither the
    group nor the user has to exist.
    """
    memberships = _capture_stream_table(
        open_data(spark, data_dir), lake_dir, "membership"
    )
    return memberships.withColumnRenamed("updates", "revivals")


def declared_list_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Capture server details, a list-fed table with more attributes than the default lookup.

    The table starts empty. A list item missing any attribute is treated as a poison record, even if it
    is valid for the default lookup.
    """
    data = open_data(spark, data_dir)
    tables = _declared_table_stack("mcp_server_detail")
    lake = open_lake(data, lake_dir)
    lists = checkpoint(
        read_accepted_lists(data, Cycles(data.landed(), list_tables=tables))
    )
    _capture(lake, tables, lists, list_changes(lists, tables))
    return lake.read("mcp_server_detail")


def declared_table_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill rule details from the audit log payloads, then catch up from the change pages.

    Both steps use the same declaration, and no other table or cursor is modified. ``origin`` identifies
    the step that inserted each row.
    """
    data = open_data(spark, data_dir)
    tables = _declared_table_stack("rule_detail")
    lake = open_lake(data, lake_dir)
    _, pages = run_in_parallel(
        spark,
        lambda: rebuild(lake, tables, data.read("audit_log")),
        stream_cycles(data, tables).accepted_changes,
    )
    inserts = _capture(lake, tables, pages, stream_changes(pages)).where(
        "transition = 'insert'"
    )
    rows = tables.stack(lake.read).join(
        inserts.select(*ROW_KEY, "transition"), ROW_KEY, "left"
    )
    return tables.unstack(
        rows, "rule_detail", "IF(transition IS NULL, 'audit', 'stream') AS origin"
    )


def group_membership_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each active group's memberships after capture, by user status: active, deleted or unknown.

    The source doesn't remove a deleted user's memberships, so a plain count would overstate group size.
    Groups without members are included.
    """
    data = open_data(spark, data_dir)
    entity_tables = default_tables("user", "group")
    tables = Stack([*entity_tables, *_declared_table_stack("membership")])
    merged = checkpoint(merge(data.stored_rows(tables), accepted_changes(data, tables)))
    users = tables.unstack(merged, "user").selectExpr(
        "customer_id", "user_id", "is_deleted AS user_deleted"
    )
    memberships = tables.unstack(merged, "membership").where("NOT is_deleted")
    member_counts = aggregate(
        memberships.join(users, ["customer_id", "user_id"], "left"),
        ["customer_id", "group_id"],
        "count_if(NOT user_deleted) AS live_members",
        "count_if(user_deleted) AS deleted_members",
        "count_if(user_deleted IS NULL) AS unknown_members",
    )
    groups = tables.unstack(merged, "group").where("NOT is_deleted").drop("is_deleted")
    return groups.join(member_counts, ["customer_id", "group_id"], "left").fillna(0)


def _declared_table_stack(name: str) -> Stack:
    return Stack(DECLARED_TABLES.only(name).tables)


def _capture_stream_table(
    data: DataFolder, lake_dir: str | None, name: str
) -> DataFrame:
    lake = open_lake(data, lake_dir)
    tables = _declared_table_stack(name)
    pages = stream_cycles(data, tables).accepted_changes()
    transitions = _capture(lake, tables, pages, stream_changes(pages))
    return tables.unstack(
        with_update_counts(tables.stack(lake.read), transitions), name, "updates"
    )


def _capture(
    lake: Lake, tables: Stack, pages: DataFrame, changes: DataFrame
) -> DataFrame:
    """Create any missing tables, commit the changes from ``pages``, and return the transitions."""
    transaction = lake.begin()
    for table in tables:
        transaction.create(reference_layout(table))
    merge_result, poison_counts = run_in_parallel(
        lake.spark,
        lambda: apply_changes(transaction, tables, changes),
        lambda: count_poison(unnest(pages, "events")),
    )
    PhaseReport(merge_result.counts, poison_counts).commit(
        transaction, "declared tables"
    )
    return merge_result.transitions
