"""Live tables built from streaming aggregations.

None uses a watermark: audit rows and calls can arrive days late or be redelivered much later, and must
still be counted exactly once. All aggregates are commutative, so arrival order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.frames import aggregate
from dimkeeper.functions.times import utc_day
from dimkeeper.operators.audit import ENTRY_KEY, deduplicate_entries, extract_log_events
from dimkeeper.operators.events import APPLICABLE, unnest
from dimkeeper.operators.names import (
    ENTITY_ID,
    NAME,
    with_entity_name,
    with_tenant_name,
)
from dimkeeper.operators.pages import PAIR, parse_registry_pages
from dimkeeper.operators.shred import registry_entries, shred_change_pages
from dimkeeper.operators.stacking import Stack
from dimkeeper.sources.lake import Transaction
from dimkeeper.streaming.runner import LiveTable, upsert_result

MASS_DELETE_THRESHOLD = 5

_TABLES = Stack(DEFAULT_TABLES.streams)
_USAGE_KEY = [*PAIR, "workspace_id", "day"]


def _registry_heads(registry_pages: DataFrame) -> DataFrame:
    # Take the highest head and the earliest time it was reported.
    return aggregate(
        registry_entries(parse_registry_pages(registry_pages)),
        PAIR,
        "max(last_change_id) AS head",
        "count(*) AS registry_rows",
        "max_by(fetched_at, struct(last_change_id, -unix_micros(fetched_at))) AS head_since",
        "max(fetched_at) AS last_seen_at",
    )


def _entity_states(audit_rows: DataFrame) -> DataFrame:
    events = extract_log_events(audit_rows, _TABLES).where(APPLICABLE)
    return aggregate(
        events.selectExpr("*", f"{ENTITY_ID} AS entity_id"),
        [*PAIR, "dimension", "entity_id"],
        f"max_by({NAME}, change_id) FILTER (WHERE kind = 'upsert') AS name",
        "max_by(kind = 'tombstone', change_id) AS is_deleted",
        "max(change_id) AS last_change_id",
    ).where("name IS NOT NULL")


def _poison_rates(change_pages: DataFrame) -> DataFrame:
    return aggregate(
        unnest(
            shred_change_pages(change_pages, tables=_TABLES), "events", ["fetched_at"]
        ),
        ["window(fetched_at, '1 hour') AS hour", "dimension"],
        "count(*) AS events",
        "count_if(kind = 'poison') AS poison",
        "count_if(kind = 'inert') AS inert",
        "count_if(kind = 'tombstone' AND NOT has_key) AS keyless_tombstones",
    ).selectExpr(
        "hour.start AS hour_start",
        "* EXCEPT (hour)",
        "(poison + inert + keyless_tombstones) / events AS bad_share",
    )


def _change_volume(audit_rows: DataFrame) -> DataFrame:
    entries = deduplicate_entries(
        audit_rows.where("changed_at IS NOT NULL"),
        "changed_at",
        "entity_type",
        "action = 'DELETE' AS is_delete",
    )
    return aggregate(
        entries,
        ["window(changed_at, '1 hour', '15 minutes') AS period", "entity_type"],
        "count(*) AS changes",
        "count_if(is_delete) AS deletes",
    ).selectExpr("period.start AS window_start", "* EXCEPT (period)")


def _mass_deletes(audit_rows: DataFrame) -> DataFrame:
    events = extract_log_events(
        audit_rows.where("changed_at IS NOT NULL"),
        _TABLES,
        ["changed_by", "changed_at"],
    )
    # Streaming doesn't support distinct counts, and a collected set would grow with the incident. Instead,
    # unpivot each tombstone into an entity row and a timestamp row, then deduplicate before aggregating.
    unpivoted = events.where("kind = 'tombstone' AND has_key").selectExpr(
        "customer_id",
        "changed_by",
        "window(changed_at, '10 minutes').start AS window_start",
        f"stack(2, dimension, {ENTITY_ID}, NULL, NULL, NULL, changed_at) AS (dimension, entity_id, seen_at)",
    )
    return aggregate(
        unpivoted.distinct(),
        ["customer_id", "changed_by", "window_start"],
        "count(entity_id) AS entities",
        "min(seen_at) AS first_at",
        "max(seen_at) AS last_at",
    ).where(f"entities >= {MASS_DELETE_THRESHOLD}")


def _daily_usage(calls: DataFrame) -> DataFrame:
    usage = calls.selectExpr(
        "call_id", *PAIR, "workspace_id", f"{utc_day('called_at')} AS day", "tokens"
    )
    return aggregate(
        usage.dropDuplicates(["call_id"]),
        _USAGE_KEY,
        "count(*) AS calls",
        "coalesce(sum(tokens), 0) AS tokens",
    )


def named_daily_usage(entities: DataFrame, tenants: DataFrame) -> LiveTable:
    """Return a live table of calls and tokens per tenant, workspace and day. Names are joined after aggregation."""

    def enrich_and_upsert(
        table: LiveTable, transaction: Transaction, totals: DataFrame
    ) -> None:
        enriched = with_entity_name(
            with_tenant_name(totals, tenants),
            entities,
            "workspace",
            "workspace_id",
            "workspace",
        )
        columns = [*table.key, "tenant_name", "workspace_name", "calls", "tokens"]
        upsert_result(transaction, table.name, enriched.select(*columns), table.key)

    return LiveTable(
        "daily_usage",
        key=_USAGE_KEY,
        source="gateway_calls",
        reads=["call_id", "called_at", *PAIR, "workspace_id", "tokens"],
        updates=_daily_usage,
        fold=enrich_and_upsert,
    )


REGISTRY_HEADS = LiveTable(
    "registry_head",
    key=PAIR,
    source="registry_pages",
    reads=["*"],
    updates=_registry_heads,
)
POISON_RATES = LiveTable(
    "poison_share",
    key=["hour_start", "dimension"],
    source="change_pages",
    reads=["*"],
    updates=_poison_rates,
)
ENTITY_STATES = LiveTable(
    "entity_state",
    key=[*PAIR, "dimension", "entity_id"],
    source="audit_log",
    reads=[*ENTRY_KEY, "entity_type", "action", "machine_payload"],
    updates=_entity_states,
)
CHANGE_VOLUME = LiveTable(
    "change_volume",
    key=["window_start", "entity_type"],
    source="audit_log",
    reads=[*ENTRY_KEY, "entity_type", "action", "changed_at"],
    updates=_change_volume,
)
MASS_DELETE_ALERTS = LiveTable(
    "mass_delete_alert",
    key=["customer_id", "changed_by", "window_start"],
    source="audit_log",
    reads=[
        *ENTRY_KEY,
        "entity_type",
        "action",
        "changed_at",
        "changed_by",
        "machine_payload",
    ],
    updates=_mass_deletes,
)
