"""Current and historical reference rows, reconstructed from the audit log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import aggregate, checkpoint
from dimkeeper.functions.times import utc_day
from dimkeeper.operators.audit import replay_changes
from dimkeeper.operators.merge import merge, transitions
from dimkeeper.operators.names import flatten_entity_rows
from dimkeeper.operators.ordered import total, next_non_null, with_running
from dimkeeper.operators.stacking import ROW_KEY
from dimkeeper.plans.maintenance import rebuild
from dimkeeper.queries.common import STREAM_TABLES, open_data, open_lake, publish
from dimkeeper.sources.data_folder import DataFolder

_ENTITY_KEY = ["dimension", "customer_id", "entity_id"]


def entity_version_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of every reference row, with a validity interval for each version.

    Replays the audit log and writes one row per transition to the ``entity_version`` table.
    Intervals use log time and can have zero length.
    """
    data = open_data(spark, data_dir)
    changes = checkpoint(_replay_audit_changes(data))
    row_transitions = transitions(None, changes, keys=changes).drop(
        "old_attrs", "was_deleted", "transition"
    )
    running_aggs = {
        "earlier": total("1"),
        "successor": next_non_null("struct(log_time)"),
    }
    versions = flatten_entity_rows(
        with_running(row_transitions, ROW_KEY, "ordinal", keys=changes, **running_aggs),
        "tenant_id",
        "change_id",
        "log_time AS valid_from",
        "successor.log_time AS valid_to",
        "successor IS NULL AS is_current",
        "coalesce(earlier, 0) + 1 AS version",
    ).selectExpr(
        *_ENTITY_KEY, "version", f"* EXCEPT ({', '.join(_ENTITY_KEY)}, version)"
    )
    key_columns = ["customer_id", "dimension", "entity_id", "version"]
    return publish(open_lake(data, lake_dir), "entity_version", versions, key_columns)


def rebuild_from_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the five stream-fed tables from the audit log, and identify the entry that last wrote each row.

    The log has no page boundaries, so a poison entry doesn't mask other entries. The result can
    therefore be more accurate than the captured tables.
    """
    data = open_data(spark, data_dir)
    rebuilt_rows = rebuild(
        open_lake(data, lake_dir), STREAM_TABLES, data.read("audit_log")
    )
    return flatten_entity_rows(
        rebuilt_rows,
        "last_entry.tenant_id AS last_tenant_id",
        "last_entry.change_id AS last_change_id",
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored reference rows against a replay of the audit log.

    Returns one row per key that exists on only one side or differs in name, deletion flag or both.
    Names are compared exactly.
    """
    data = open_data(spark, data_dir)
    replayed = flatten_entity_rows(merge(None, _replay_audit_changes(data)))
    stored = flatten_entity_rows(data.stored_rows(STREAM_TABLES)).toDF(
        *_ENTITY_KEY, "stored_name", "stored_deleted"
    )
    finding_expr = """CASE
        WHEN audit_name IS NULL THEN 'not_in_audit'
        WHEN stored_name IS NULL THEN 'not_stored'
        WHEN stored_name != audit_name THEN IF(stored_deleted = audit_deleted, 'name', 'name_and_flag')
        WHEN stored_deleted != audit_deleted THEN 'flag'
    END AS finding"""
    return (
        stored.join(
            replayed.toDF(*_ENTITY_KEY, "audit_name", "audit_deleted"),
            _ENTITY_KEY,
            "full",
        )
        .selectExpr(
            *_ENTITY_KEY,
            finding_expr,
            "stored_name",
            "stored_deleted",
            "audit_name",
            "audit_deleted",
        )
        .where("finding IS NOT NULL")
    )


def live_entities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's active workspaces, users, groups and rules by day.

    Returns one row per table, customer and UTC day with a transition. A restored row counts as
    ``added``; ``live`` is the end-of-day count.
    """
    daily_counts = aggregate(
        transitions(None, _replay_audit_changes(open_data(spark, data_dir))),
        ["dimension", "customer_id", f"{utc_day('log_time')} AS day"],
        "count_if(transition = 'insert' OR was_deleted) AS added",
        "count_if(transition = 'delete') AS removed",
        "count_if(transition = 'update' AND NOT was_deleted) AS renamed",
    )
    # Even the largest customer has only one row per day here, so a plain window is safe from skew.
    return daily_counts.selectExpr(
        "*",
        "sum(added - removed) OVER (PARTITION BY dimension, customer_id ORDER BY day) AS live",
    )


def _replay_audit_changes(data: DataFolder) -> DataFrame:
    return replay_changes(data.read("audit_log"), STREAM_TABLES)
