"""Streaming jobs that read a data folder's tables. Reruns against the same lake process only new data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.frames import aggregate, union
from dimkeeper.operators.names import flatten_entity_rows
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.audit_append import append_to_audit_log
from dimkeeper.plans.layouts import AUDIT, capture_layouts
from dimkeeper.plans.sync import sync
from dimkeeper.queries.common import ALL_TABLES, open_data, open_lake
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.streaming import monitors
from dimkeeper.streaming.activations import ACTIVATION_DELAYS
from dimkeeper.streaming.replay import catch_up, catch_up_by_cycle
from dimkeeper.streaming.runner import LiveTable
from dimkeeper.streaming.sessions import ACTOR_SESSIONS


def reference_sync_continuous(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally sync all ten reference tables from incoming pages, tolerating failed cycles and restarts.

    Returns the final tables, which match the result of a single batch run over all pages.
    """
    data = open_data(spark, data_dir)
    lake = open_lake(data, lake_dir, capture_layouts(DEFAULT_TABLES))
    catch_up_by_cycle(partial(sync, lake), "capture_tables", data, lake)
    return flatten_entity_rows(ALL_TABLES.stack(lake.snapshot().read))


def stream_audit_append(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append incoming entries to the audit log exactly once, and count its rows per pair and entity type.

    ``appended_rows`` counts only the rows added by this run.
    """
    data = open_data(spark, data_dir)
    lake = open_lake(data, lake_dir, [AUDIT])
    initial_snapshot = lake.snapshot()
    catch_up_by_cycle(
        partial(append_to_audit_log, lake), "audit_tables", data, lake, lists=False
    )
    appended = (
        lake.snapshot()
        .read_added(AUDIT.name, since=initial_snapshot)
        .selectExpr("*", "true AS appended")
    )
    return aggregate(
        union(initial_snapshot.read(AUDIT.name), appended),
        [*PAIR, "entity_type"],
        "count(*) AS audit_rows",
        "count(appended) AS appended_rows",
        "count(DISTINCT change_id) AS distinct_ids",
        "max(change_id) AS last_change_id",
    )


def stream_registry_heads(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track the highest known change id for each customer-tenant pair as registry pages arrive.

    Returns one row per pair. A stale entry never lowers ``head``; ``head_since`` is when that head was
    first reported.
    """
    return _refresh_live_table(
        monitors.REGISTRY_HEADS, open_data(spark, data_dir), lake_dir
    )


def stream_entity_latest_state(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain each entity's latest state per tenant, handling late, duplicate and out-of-order audit rows.

    Returns one row per pair, table and key with an upsert. Events are ordered by change id, so a
    late-arriving older upsert can't overwrite a tombstone.
    """
    return _refresh_live_table(
        monitors.ENTITY_STATES, open_data(spark, data_dir), lake_dir
    )


def stream_poison_monitor(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Monitor the fraction of incoming events that can't be applied, by hour and table.

    Returns one row per UTC arrival hour and table. A spike in ``bad_share`` usually indicates an
    upstream payload change.
    """
    return _refresh_live_table(
        monitors.POISON_RATES, open_data(spark, data_dir), lake_dir
    )


def stream_change_volume(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count changes per entity type in sliding one-hour event-time windows.

    Windows slide every 15 minutes, so each entry falls into four. Duplicates are counted once,
    regardless of how late they arrive.
    """
    return _refresh_live_table(
        monitors.CHANGE_VOLUME, open_data(spark, data_dir), lake_dir
    )


def stream_mass_delete_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Raise an alert when one actor deletes five or more of a customer's reference rows in ten minutes.

    Returns one row per customer, actor and window, updated as more deletions arrive. Soft deletes sent
    as updates are included.
    """
    return _refresh_live_table(
        monitors.MASS_DELETE_ALERTS, open_data(spark, data_dir), lake_dir
    )


def stream_activation_delay(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Match incoming changes to their rollout activations to identify those not activated within a day.

    Returns one row per change, with its rollout's first activation in the next 24 hours, or nulls if none.
    """
    return _refresh_live_table(
        ACTIVATION_DELAYS, open_data(spark, data_dir), lake_dir
    ).drop("changed_at")


def stream_actor_sessions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each actor's incoming changes using a 30-minute inactivity gap.

    Returns one row per session, across the customer's tenants. A late entry can merge two sessions.
    """
    return _refresh_live_table(ACTOR_SESSIONS, open_data(spark, data_dir), lake_dir)


def stream_call_enrichment(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily usage totals for incoming calls, enriched with tenant and workspace names.

    Returns one row per pair, workspace and UTC day. Calls with unresolved ids are still counted.
    """
    data = open_data(spark, data_dir)
    usage_table = monitors.named_daily_usage(
        data.read("stored_entities"), data.read("stored_tenants")
    )
    return _refresh_live_table(usage_table, data, lake_dir)


def _refresh_live_table(
    table: LiveTable, data: DataFolder, lake_dir: str | None
) -> DataFrame:
    """Process all available source rows and return the updated live table."""
    lake = open_lake(data, lake_dir)
    catch_up(table, data, lake)
    return lake.read(table.name)
