"""Data quality reports for the change stream: invalid entries, schema drift, duplicates and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DELETION_FIELDS
from dimkeeper.frames import (
    aggregate,
    checkpoint,
    broadcast_if_small,
    ensure_parallelism,
    union,
)
from dimkeeper.functions.times import millis_between
from dimkeeper.functions.values import is_one_of
from dimkeeper.operators.audit import AUDITABLE, ENTRY_KEY
from dimkeeper.operators.events import latest_events_per_page, stream_changes, unnest
from dimkeeper.operators.names import ENTITY_ID, NAME
from dimkeeper.operators.ordered import running_max, latest, next_non_null, with_running
from dimkeeper.operators.pages import FETCH_ORDER, PAIR, parse_change_pages
from dimkeeper.operators.shred import IDENTIFYING_FIELDS, entries_with_events
from dimkeeper.operators.stacking import ROW_KEY
from dimkeeper.queries.common import (
    STREAM_TABLES,
    accepted_changes,
    open_data,
    open_lake,
    publish,
    stream_cycles,
)
from dimkeeper.session import payload_field
from dimkeeper.sources.landed import CHANGES

_ERROR_CONDITIONS = {
    "missing_id": "change_id IS NULL",
    "missing_type": "entity_type IS NULL",
    "missing_action": "action IS NULL",
    "bad_key": "NOT event.has_key",
    "missing_name": f"event.kind = 'poison' AND event.{NAME} IS NULL",
}


def poison_entry_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine entries that can't be audited or applied, along with their error reasons and raw JSON.

    Writes one row per invalid entry in an accepted page to the ``entry_quarantine`` table. An entity
    type with no target table is not an error.
    """
    data = open_data(spark, data_dir)
    reasons_sql = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in _ERROR_CONDITIONS.items()
    )
    invalid_entries = broadcast_if_small(
        entries_with_events(
            stream_cycles(data, STREAM_TABLES, IDENTIFYING_FIELDS).accepted_changes()
        )
        .where(" OR ".join(_ERROR_CONDITIONS.values()))
        .selectExpr(
            "page_id",
            "position",
            *PAIR,
            "change_id",
            "event.dimension",
            f"filter(array({reasons_sql}), reason -> reason IS NOT NULL) AS reasons",
            f"{AUDITABLE} AS auditable",
        )
    )
    # Re-parse only the pages with invalid entries to extract the raw JSON.
    affected_pages = data.read("change_pages").join(
        invalid_entries, "page_id", "left_semi"
    )
    raw_entries = parse_change_pages(affected_pages, "variant").selectExpr(
        "page_id", "posexplode(sent) AS (position, sent_entry)"
    )
    quarantined = raw_entries.join(invalid_entries, ["page_id", "position"]).selectExpr(
        *invalid_entries.columns, "coalesce(to_json(sent_entry), 'null') AS entry"
    )
    return publish(
        open_lake(data, lake_dir),
        "entry_quarantine",
        quarantined,
        ["page_id", "position"],
    ).drop("entry")


def skipped_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged, deduplicated and skipped events per customer and table.

    ``skipped`` matches the count logged by the capture job: poison events that remain after per-page
    deduplication. Events without a key are treated as a single key within each page.
    """
    pages = stream_cycles(open_data(spark, data_dir), STREAM_TABLES).accepted_changes()
    events = union(
        unnest(pages, "events").selectExpr(
            "customer_id", "dimension", "kind", "false AS as_winner"
        ),
        latest_events_per_page(pages).selectExpr(
            "customer_id", "dimension", "kind", "true AS as_winner"
        ),
    )
    return aggregate(
        events,
        ["customer_id", "dimension"],
        "count_if(NOT as_winner) AS events",
        "count_if(NOT as_winner AND kind = 'poison') AS poison_events",
        "count_if(as_winner) AS winners",
        "count_if(as_winner AND kind = 'poison') AS skipped",
    )


def entity_type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries by entity type and action, including how many are routed to a table.

    Returns one row per raw type and action, including nulls. A type with many entries but none
    ``routed`` may need a table declaration.
    """
    pages = stream_cycles(
        open_data(spark, data_dir), STREAM_TABLES, ["entity_type", "action"]
    ).accepted_changes()
    page_counts = aggregate(
        entries_with_events(pages),
        ["entity_type", "action", *PAIR, "page_id"],
        "count(*) AS entries",
        "count(event.dimension) AS routed",
    )
    return aggregate(
        page_counts,
        ["entity_type", "action"],
        "sum(entries) AS entries",
        "count(*) AS pages",
        "count(DISTINCT customer_id, tenant_id) AS pairs",
        "sum(routed) AS routed",
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types to detect schema drift and undeclared fields.

    Returns one row per entity type, field and JSON type across all readable pages. ``first_cycle_id``
    shows when a source schema change first appeared.
    """
    payload_col = payload_field(spark)
    pages = parse_change_pages(
        ensure_parallelism(open_data(spark, data_dir).read("change_pages")),
        f"struct<entityType: string, {payload_col}: map<string, variant>>",
    )
    fields = (
        unnest(pages, "sent")
        .where("entityType IS NOT NULL")
        .selectExpr(
            "cycle_id",
            "customer_id",
            "entityType AS entity_type",
            f"explode({payload_col}) AS (field, value)",
        )
    )
    json_type_expr = """CASE substring_index(coalesce(schema_of_variant(value), 'VOID'), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END"""
    is_declared_expr = " OR ".join(
        f"entity_type = '{table.entity_type}' AND "
        + is_one_of(
            "field",
            [
                *DELETION_FIELDS,
                *(field for column in table.inputs for field in column.fields),
            ],
        )
        for table in STREAM_TABLES
    )
    return aggregate(
        fields,
        ["entity_type", "field", f"{json_type_expr} AS json_type"],
        "count(*) AS entries",
        "count(DISTINCT customer_id) AS customers",
        "min(cycle_id) AS first_cycle_id",
        "max(cycle_id) AS last_cycle_id",
    ).selectExpr("*", f"{is_declared_expr} AS is_declared")


def masked_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid changes that were dropped because a later invalid event in the same page superseded them.

    Returns one row per page and key. Unless ``superseded_later`` is true, the masked change is still
    missing from the table.
    """
    pages = stream_cycles(open_data(spark, data_dir), STREAM_TABLES).accepted_changes()
    candidate_pages = pages.where(
        "exists(events, event -> event.has_key AND event.kind IN ('poison', 'inert'))"
    )
    masking_events = (
        latest_events_per_page(candidate_pages)
        .where("has_key AND superseded > 0 AND kind IN ('poison', 'inert')")
        .selectExpr("page_id", *ROW_KEY, "change_id AS winner_change_id")
    )
    valid_events_expr = (
        "filter(events, event -> event.kind IN ('upsert', 'tombstone')) AS events"
    )
    latest_valid_events = latest_events_per_page(
        candidate_pages.selectExpr("* EXCEPT (events)", valid_events_expr)
    )
    masked = checkpoint(latest_valid_events.join(masking_events, ["page_id", *ROW_KEY]))
    last_applied = aggregate(
        stream_changes(pages), ROW_KEY, "max(ordinal) AS last_applied"
    )
    last_applied = broadcast_if_small(
        last_applied.join(
            broadcast_if_small(masked.select(*ROW_KEY).distinct()), ROW_KEY, "left_semi"
        )
    )
    return masked.join(last_applied, ROW_KEY, "left").selectExpr(
        "page_id",
        "dimension",
        f"{ENTITY_ID} AS entity_id",
        "customer_id",
        "winner_change_id",
        "change_id AS masked_change_id",
        "kind AS masked_kind",
        f"IF(kind = 'upsert', {NAME}, NULL) AS masked_name",
        f"coalesce(last_applied > {FETCH_ORDER}, false) AS superseded_later",
    )


def cross_tenant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows written by multiple tenants of a customer, whose final state depends on pull order.

    ``handovers`` counts writes from a different tenant than the previous write. ``conflicts`` counts
    those that also change the row's attributes.
    """
    writes = accepted_changes(open_data(spark, data_dir)).select(
        *ROW_KEY, "tenant_id", "attrs", "ordinal"
    )
    tenant_stats = aggregate(
        with_running(
            writes, ROW_KEY, "ordinal", previous=latest("struct(tenant_id, attrs)")
        ),
        ["dimension", "customer_id", f"{ENTITY_ID} AS entity_id", "tenant_id"],
        "count(*) AS writes",
        "count_if(previous.tenant_id != tenant_id) AS handovers",
        "count_if(previous.tenant_id != tenant_id AND NOT (previous.attrs <=> attrs)) AS conflicts",
        "max(ordinal) AS last_write",
    )
    return aggregate(
        tenant_stats,
        ["dimension", "customer_id", "entity_id"],
        "count(*) AS tenants",
        "sum(writes) AS writes",
        "sum(handovers) AS handovers",
        "sum(conflicts) AS conflicts",
        "max_by(tenant_id, last_write) AS last_tenant_id",
    ).where("tenants > 1")


def reapplied_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find old changes that were applied again or late, since a later page wins whatever its ids.

    One row per winner whose tenant had already written the key with that id or a greater one. If it
    ``undoes_write`` and wasn't ``overwritten_later``, the table is left with an outdated state.
    """
    changes = accepted_changes(open_data(spark, data_dir))
    writes = with_running(
        changes,
        ROW_KEY,
        "ordinal",
        previous=latest("struct(attrs)"),
        later=next_non_null("page_id"),
    )
    # Change ids are scoped to a customer-tenant pair, so they aren't comparable across tenants.
    writes = with_running(
        writes,
        [*ROW_KEY, "tenant_id"],
        "ordinal",
        newest_change_id=running_max("change_id"),
    )
    return writes.where("change_id <= newest_change_id").selectExpr(
        "page_id",
        "dimension",
        f"{ENTITY_ID} AS entity_id",
        *PAIR,
        "change_id",
        "newest_change_id",
        "NOT (attrs <=> previous.attrs) AS undoes_write",
        "later IS NOT NULL AS overwritten_later",
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries caused by retries, replays and duplicates for each customer-tenant pair.

    Deliveries in failed cycles count as ``discarded``. ``only_discarded`` counts ids that never arrived
    in a successful cycle and may be lost.
    """
    data = open_data(spark, data_dir)
    cycles = stream_cycles(data, fields=["change_id"])
    failed_cycles = cycles.failed_cycles()
    deliveries = unnest(
        cycles.pages(CHANGES).join(failed_cycles, "cycle_id", "left"),
        "entries",
        [*PAIR, "cycle_failed"],
    )
    audited_keys = data.read("audit_log").selectExpr(*ENTRY_KEY, "true AS logged")
    delivery_counts = aggregate(
        union(deliveries.where("change_id IS NOT NULL"), audited_keys),
        ENTRY_KEY,
        "count(position) AS deliveries",
        "count(cycle_failed) AS discarded",
        "count(logged) > 0 AS audited",
    )
    return aggregate(
        delivery_counts.where("deliveries > 0"),
        PAIR,
        "sum(deliveries) AS deliveries",
        "count(*) AS distinct_ids",
        "max(deliveries) AS max_deliveries",
        "sum(discarded) AS discarded",
        "count_if(discarded = deliveries) AS only_discarded",
        "count_if(audited) AS already_audited",
    )


def split_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source transactions that span multiple pages and may have been partially visible to readers.

    Only the first delivery of each change counts, so a redelivered page is not reported as a split.
    ``open_ms`` is the time between the first and last pages.
    """
    pages = stream_cycles(
        open_data(spark, data_dir), fields=["change_id", "txn_id"]
    ).accepted_changes()
    first_deliveries = aggregate(
        unnest(pages, "entries", ["cycle_id", "page_id", *PAIR, "fetched_at"]).where(
            "change_id IS NOT NULL"
        ),
        ENTRY_KEY,
        "min(struct(cycle_id, page_id, position, txn_id, fetched_at)) AS delivery",
    )
    page_counts = aggregate(
        first_deliveries.select(*PAIR, "delivery.*").where("txn_id IS NOT NULL"),
        [*PAIR, "txn_id", "cycle_id", "page_id", "fetched_at"],
        "count(*) AS entries",
    )
    return aggregate(
        page_counts,
        [*PAIR, "txn_id"],
        "sum(entries) AS entries",
        "count(*) AS pages",
        "count(DISTINCT cycle_id) AS cycles",
        "min(cycle_id) AS first_cycle_id",
        "max(cycle_id) AS last_cycle_id",
        f"{millis_between('min(fetched_at)', 'max(fetched_at)')} AS open_ms",
    ).where("pages > 1")
