"""Audit log reports: who changed what and when, and whether the log is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import payload_schema
from dimkeeper.frames import aggregate, union
from dimkeeper.functions.documents import (
    preserve_number_literals,
    restore_member_literals,
)
from dimkeeper.functions.times import utc_day
from dimkeeper.functions.values import as_boolean
from dimkeeper.operators.audit import ENTRY_KEY, deduplicate_entries, with_payload
from dimkeeper.operators.events import is_delete_expr
from dimkeeper.operators.names import with_entity_name
from dimkeeper.operators.ordered import latest, next_non_null, with_running
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.layouts import AUDIT
from dimkeeper.plans.maintenance import compact_audit_log
from dimkeeper.plans.views import create_audit_view
from dimkeeper.queries.common import open_data, open_lake


def audit_named_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``audit_named`` view: the audit log enriched with tenant, entity and actor names.

    Returns one row per audit entry. Names are also resolved for soft-deleted entities and actors;
    unmatched names are null.
    """
    return create_audit_view(open_data(spark, data_dir))


def audit_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured changes by day, customer, entity type and action.

    Days are in UTC, and entries without a timestamp form a separate group. Duplicates are counted once.
    """
    audit_df = open_data(spark, data_dir).read("audit_log")
    return aggregate(
        deduplicate_entries(
            audit_df,
            f"{utc_day('changed_at')} AS day",
            "entity_type",
            "action",
            "entity_id",
            "changed_by",
        ),
        ["day", "customer_id", "entity_type", "action"],
        "count(*) AS changes",
        "count(DISTINCT entity_id) AS entities",
        "count(DISTINCT tenant_id) AS tenants",
        "count(DISTINCT changed_by) AS actors",
    )


def actor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes by customer and actor, resolving actor names even for deleted accounts.

    Returns one row per customer and actor; changes without an actor are grouped together. ``removals``
    includes deletes that were sent as updates.
    """
    source = open_data(spark, data_dir)
    entries_df = deduplicate_entries(
        with_payload(source.read("audit_log"), payload_schema([])),
        "changed_by",
        "changed_at",
        "entity_type",
        "entity_id",
        "txn_id",
        f"{is_delete_expr('action', 'payload')} AS is_removal",
    )
    activity_df = aggregate(
        entries_df,
        ["customer_id", "changed_by"],
        "count(*) AS changes",
        "count_if(is_removal) AS removals",
        "count(DISTINCT entity_type, entity_id) AS entities",
        "count(DISTINCT txn_id) AS transactions",
        "min(changed_at) AS first_at",
        "max(changed_at) AS last_at",
    )
    return with_entity_name(
        activity_df, source.read("stored_entities"), "user", "changed_by", "actor"
    ).select(
        "customer_id",
        "changed_by",
        "actor_name",
        "actor_deleted",
        *activity_df.columns[2:],
    )


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field-level diffs between each entry's display payload and the entity's previous one.

    Returns one row per entry and top-level field whose string value changed. Missing fields are treated as null.
    """
    entity_key = ["entity_type", "entity_id"]
    audit_df = (
        open_data(spark, data_dir).read("audit_log").where("entity_id IS NOT NULL")
    )
    payloads_df = with_payload(
        audit_df, "map<string, string>", preserve_number_literals("human_payload")
    ).where("cardinality(payload) > 0")
    # No deduplication needed: a duplicate row is compared with its own copy and produces no diff.
    with_previous_df = with_running(
        payloads_df.selectExpr(
            *ENTRY_KEY,
            *entity_key,
            f"{restore_member_literals('payload', 'human_payload')} AS payload",
        ),
        [*PAIR, *entity_key],
        "array(change_id)",
        keys=audit_df,
        previous=latest("struct(change_id, payload)"),
    )
    value_pairs_expr = (
        "map_zip_with(previous.payload, payload, (field, old, new) -> struct(old, new))"
    )
    return (
        with_previous_df.selectExpr(
            "*", f"explode({value_pairs_expr}) AS (field, texts)"
        )
        .where("NOT (texts.old <=> texts.new)")
        .selectExpr(
            *ENTRY_KEY,
            "field",
            *entity_key,
            "previous.change_id AS previous_change_id",
            "texts.old AS old_value",
            "texts.new AS new_value",
        )
    )


def activation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each rollout: its changes, whether it was activated or forced, and changed types it didn't list.

    Returns one row per customer-tenant pair and activation id. ``activated_at``, ``is_forced`` and
    ``unlisted_types`` come from the latest ACTIVATION entry and are null if there is none.
    """
    entries_df = deduplicate_entries(
        open_data(spark, data_dir).read("audit_log").where("activation_id IS NOT NULL"),
        "activation_id",
        "entity_type",
        "IF(entity_type = 'ACTIVATION', struct(change_id, changed_at, machine_payload), NULL) AS attempt",
    )
    rollouts_df = aggregate(
        entries_df,
        [*PAIR, "activation_id"],
        "count(attempt) AS attempts",
        "count_if(attempt IS NULL) AS changes",
        "sort_array(collect_set(entity_type) FILTER (WHERE attempt IS NULL)) AS changed_types",
        "max(attempt) AS last_attempt",
    )
    unlisted_expr = "filter(changed_types, kind -> NOT coalesce(array_contains(payload.modifiedTypes, kind), false))"
    return with_payload(
        rollouts_df,
        "struct<isForced: string, modifiedTypes: array<string>>",
        "last_attempt.machine_payload",
    ).selectExpr(
        "* EXCEPT (last_attempt, payload)",
        "last_attempt.changed_at AS activated_at",
        f"{as_boolean('payload.isForced')} AS is_forced",
        f"IF(attempts > 0, {unlisted_expr}, NULL) AS unlisted_types",
    )


def audit_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each customer-tenant pair's change ids, up to its saved cursor.

    Returns one row per contiguous range of missing ids, with the timestamps of the adjacent entries.
    ``at_end`` marks a trailing range that the cursor advanced past but that was never logged.
    """
    source = open_data(spark, data_dir)
    ids_df = union(
        source.read("audit_log").select(*ENTRY_KEY, "changed_at"),
        source.read("change_cursors"),
    )
    entries_df = with_running(
        ids_df,
        PAIR,
        "array(change_id)",
        keys=ids_df,
        saved=latest("next_change_offset"),
        above=next_non_null("struct(change_id, changed_at)"),
    )
    return (
        entries_df.selectExpr(
            "*", "try_subtract(coalesce(above.change_id, saved), 1) AS gap_to"
        )
        .where("gap_to > change_id")
        .selectExpr(
            *PAIR,
            "change_id + 1 AS gap_from",
            "gap_to",
            "try_subtract(gap_to, change_id) AS missing_ids",
            "changed_at AS before_at",
            "above.changed_at AS after_at",
            "above IS NULL AS at_end",
        )
    )


def audit_log_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate and sort the audit log by key, validate it, and compare row counts per customer-tenant pair.

    The compacted log is published only if it contains every entry exactly once and unchanged.
    """
    source = open_data(spark, data_dir)
    lake = open_lake(source, lake_dir)
    audit_df = source.read("audit_log")
    compact_audit_log(lake, audit_df)
    compacted_stats_df = aggregate(
        lake.read(AUDIT.name),
        PAIR,
        "count(*) AS rows_after",
        "min(change_id) AS first_change_id",
        "max(change_id) AS last_change_id",
        "coalesce(sum(octet_length(machine_payload)), 0) + coalesce(sum(octet_length(human_payload)), 0)"
        " AS payload_bytes",
    )
    return aggregate(audit_df, PAIR, "count(*) AS rows_before").join(
        compacted_stats_df, PAIR
    )
