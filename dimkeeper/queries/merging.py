"""Queries on the merge into the stream-fed tables: changes, point-in-time state and idempotency."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import (
    aggregate,
    checkpoint,
    run_in_parallel,
    broadcast_if_small,
    union,
)
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import stream_changes
from dimkeeper.operators.merge import (
    TRANSITION_COUNTS,
    compute_change_effects,
    merge,
    transitions,
)
from dimkeeper.operators.names import ENTITY_ID, NAME, flatten_entity_rows
from dimkeeper.operators.pages import FETCH_ORDER, GONE
from dimkeeper.operators.shred import IDENTIFYING_FIELDS
from dimkeeper.operators.stacking import ROW_KEY
from dimkeeper.plans.apply import apply_changes
from dimkeeper.plans.audit_append import append_audit_rows
from dimkeeper.plans.layouts import AUDIT, reference_layout
from dimkeeper.plans.maintenance import (
    IntegrityError,
    claim_table_ownership,
    replace_tables,
)
from dimkeeper.queries.common import (
    STREAM_TABLES,
    accepted_changes,
    default_tables,
    open_data,
    open_lake,
    publish,
    stream_cycles,
)
from dimkeeper.sources.lake import Lake, Snapshot
from dimkeeper.sources.landed import CHANGES

AS_OF = datetime(2026, 3, 16, tzinfo=UTC)


def rule_fanout_sync(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fan out one entity type to both rule tables, and flag rules left active in both after a type change.

    Returns one row per rule, with its state in each table. The tables are merged independently, so a
    rule that changes type is never deleted from its previous table.
    """
    data = open_data(spark, data_dir)
    tables = default_tables("llm_access_rule", "mcp_access_rule")
    transaction = open_lake(data, lake_dir).begin()
    claim_table_ownership(transaction, tables, "rule_fanout_sync")
    replace_tables(
        transaction,
        tables,
        merge(data.stored_rows(tables), accepted_changes(data, tables)),
    )
    transaction.commit()
    llm_rules, mcp_rules = (
        transaction.read(f"{rule_type}_access_rule").toDF(
            "customer_id", "rule_id", f"{rule_type}_name", f"{rule_type}_deleted"
        )
        for rule_type in ("llm", "mcp")
    )
    return llm_rules.join(mcp_rules, ["customer_id", "rule_id"], "full").selectExpr(
        "*", "coalesce(NOT llm_deleted AND NOT mcp_deleted, false) AS live_in_both"
    )


def merge_counts_per_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts, updates and deletes per cycle in each stream-fed table.

    ``unchanged`` counts deduplicated changes that were no-ops: upserts identical to an active row, and
    tombstones for soft-deleted or unknown rows.
    """
    data = open_data(spark, data_dir)
    changes = accepted_changes(data).drop("page_id", "tenant_id", "change_id")
    return aggregate(
        compute_change_effects(data.stored_rows(STREAM_TABLES), changes),
        ["cycle_id", "dimension"],
        *TRANSITION_COUNTS,
        "count_if(transition IS NULL) AS unchanged",
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish every effective change to a reference row, with its before and after values.

    Writes one row per transition to the ``change_feed`` table. Applying the feed to the stored tables
    in cycle and page order reproduces the merged tables.
    """
    data = open_data(spark, data_dir)
    feed = transitions(
        data.stored_rows(STREAM_TABLES), accepted_changes(data)
    ).selectExpr(
        "page_id",
        "dimension",
        f"{ENTITY_ID} AS entity_id",
        "customer_id",
        "tenant_id",
        "change_id",
        "transition",
        f"old_{NAME} AS old_name",
        "was_deleted",
        f"{NAME} AS new_name",
        "cycle_id",
    )
    return publish(
        open_lake(data, lake_dir), "change_feed", feed, ["cycle_id", "page_id"]
    ).drop("cycle_id")


def changed_customer_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the merged tables, rewriting only files with a changed row, and list the affected customers.

    Returns one row per table and customer with a net change. Changes reverted by a later page
    aren't counted.
    """
    data = open_data(spark, data_dir)
    lake, changes = run_in_parallel(
        spark,
        lambda: open_lake(data, lake_dir, map(reference_layout, STREAM_TABLES)),
        lambda: accepted_changes(data),
    )
    initial_snapshot = lake.snapshot()
    transaction = lake.begin()
    changed_rows = apply_changes(transaction, STREAM_TABLES, changes).changed_rows
    transaction.commit()
    labelled_rows = union(
        STREAM_TABLES.stack(initial_snapshot.read).selectExpr(
            "dimension", "customer_id", "'before' AS seen"
        ),
        changed_rows.selectExpr(
            "dimension", "customer_id", "IF(is_new, 'added', 'changed') AS seen"
        ),
        STREAM_TABLES.stack(transaction.read).selectExpr(
            "dimension", "customer_id", "'after' AS seen"
        ),
    )
    count_exprs = (
        f"count_if(seen = '{label}') AS rows_{label}"
        for label in ("before", "added", "changed", "after")
    )
    return aggregate(labelled_rows, ["dimension", "customer_id"], *count_exprs).where(
        "rows_added + rows_changed > 0"
    )


def full_replay_convergence(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply all pages twice, simulating lost cursors, to check that table and audit log writes are idempotent.

    Returns one row per customer and table. The second pass can repeat a row's intermediate states, but
    it inserts nothing and leaves no ``differing_rows``. Raises ``IntegrityError`` if the audit log grows.
    """
    data = open_data(spark, data_dir)
    lake = open_lake(data, lake_dir, [*map(reference_layout, STREAM_TABLES), AUDIT])
    cycles = stream_cycles(data, STREAM_TABLES, IDENTIFYING_FIELDS)
    _apply_ignoring_cursors(lake, cycles)
    first_snapshot = lake.snapshot()
    replay_transitions, appended_count = _apply_ignoring_cursors(lake, cycles)
    if appended_count:
        raise IntegrityError(
            f"replaying the pages appended {appended_count} audit rows"
        )
    compared_rows = _compare_snapshots(lake.snapshot(), first_snapshot).select(
        "customer_id", "dimension", "is_deleted", "differs"
    )
    return aggregate(
        union(
            compared_rows,
            replay_transitions.select("customer_id", "dimension", "transition"),
        ),
        ["customer_id", "dimension"],
        "count(is_deleted) AS row_count",
        "count_if(is_deleted) AS flagged_rows",
        "count_if(transition = 'insert') AS replay_inserted",
        "count_if(transition = 'update') AS replay_updated",
        "count_if(transition = 'delete') AS replay_deleted",
        "count_if(differs) AS differing_rows",
    )


def reference_tables_as_of(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    instant: datetime = AS_OF,
) -> DataFrame:
    """Read the tables as of ``instant`` using time travel, and flag the rows that have changed since.

    The earlier commit contains the cycles whose change pages were all fetched before ``instant``. It is
    read back after the final commit.
    """
    data = open_data(spark, data_dir)
    later_pages = data.read("change_pages").where(
        f"fetched_at >= TIMESTAMP '{instant.isoformat()}'"
    )
    changes = checkpoint(accepted_changes(data))
    earlier_changes = changes.join(
        broadcast_if_small(later_pages.select("cycle_id").distinct()),
        "cycle_id",
        "left_anti",
    )

    lake, versions = open_lake(data, lake_dir), []
    for batch in (earlier_changes, changes):
        transaction = lake.begin()
        claim_table_ownership(transaction, STREAM_TABLES, "reference_tables_as_of")
        replace_tables(
            transaction, STREAM_TABLES, merge(data.stored_rows(STREAM_TABLES), batch)
        )
        transaction.commit()
        versions.append(transaction.version)
    return flatten_entity_rows(
        _compare_snapshots(*map(lake.snapshot, versions)), "differs AS changed_since"
    )


def stale_after_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active rows that haven't been refreshed since a retention gap and may have missed a pruned change.

    Uses each customer's latest 'gone' page across all of its tenants. Any later upsert or tombstone
    refreshes a row, even if it is a no-op.
    """
    data = open_data(spark, data_dir)
    cycles = stream_cycles(data, STREAM_TABLES)
    gaps = aggregate(
        cycles.surviving(CHANGES).where(GONE),
        ["customer_id"],
        f"max({FETCH_ORDER}) AS last_gap",
    )
    changes = stream_changes(cycles.accepted_changes())
    merged_rows = merge(
        data.stored_rows(STREAM_TABLES), changes, "max(ordinal) AS last_seen"
    )
    return flatten_entity_rows(
        merged_rows.join(broadcast_if_small(gaps), "customer_id").where(
            "NOT is_deleted AND last_seen < last_gap"
        ),
        "last_gap[1] AS gap_page_id",
        "get(last_seen, 1) AS last_seen_page_id",
    ).drop("is_deleted")


def _apply_ignoring_cursors(lake: Lake, cycles: Cycles) -> tuple[DataFrame, int]:
    """Commit the accepted pages to the tables and audit log; return the transitions and new audit row count."""
    transaction = lake.begin()
    changes = stream_changes(cycles.accepted_changes())
    merge_result, (_, audit_counts) = run_in_parallel(
        lake.spark,
        lambda: apply_changes(transaction, STREAM_TABLES, changes),
        lambda: append_audit_rows(transaction, cycles),
    )
    transaction.commit()
    return merge_result.transitions, audit_counts["inserted"]


def _compare_snapshots(snapshot: Snapshot, other: Snapshot) -> DataFrame:
    """Return the stacked rows of ``snapshot``, with ``differs`` set for rows changed or missing in ``other``."""
    other_rows = STREAM_TABLES.stack(other.read).selectExpr(
        *ROW_KEY, "struct(attrs, is_deleted) AS there"
    )
    return (
        STREAM_TABLES.stack(snapshot.read)
        .join(other_rows, ROW_KEY, "left")
        .selectExpr(
            "* EXCEPT (there)", "NOT (struct(attrs, is_deleted) <=> there) AS differs"
        )
    )
