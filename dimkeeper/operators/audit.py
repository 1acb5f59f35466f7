"""Append change entries to the audit log idempotently, and replay the log as change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeeper.declarations import StreamTable
from dimkeeper.frames import aggregate, broadcast_if_small, union
from dimkeeper.functions.documents import (
    matches_schema,
    is_json,
    preserve_number_literals,
    parse,
    parse_json_strict,
    sentinel_compatible_schema,
    get_parsed_value,
)
from dimkeeper.functions.values import is_one_of
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import (
    to_merge_changes,
    entry_kind_expr,
    event_field_exprs,
    route_exprs,
    unnest,
)
from dimkeeper.operators.ordered import FIRST_ORDINAL, running_max, with_running
from dimkeeper.operators.pages import FETCH_ORDER, PAIR
from dimkeeper.operators.shred import IDENTIFYING_FIELDS, parse_full_entries
from dimkeeper.operators.stacking import Stack

AUDIT_COLUMNS = {
    "change_id": "bigint",
    "customer_id": "bigint",
    "tenant_id": "bigint",
    "entity_type": "string",
    "entity_id": "bigint",
    "action": "string",
    "activation_id": "bigint",
    "txn_id": "bigint",
    "changed_at": "timestamp",
    "changed_by": "bigint",
    "machine_payload": "string",
    "human_payload": "string",
}
ENTRY_KEY = [*PAIR, "change_id"]
AUDITABLE = " AND ".join(f"{name} IS NOT NULL" for name in IDENTIFYING_FIELDS)

# Change ids order entries within a pair. Log time extends that order across a customer's tenants.
AUDIT_ORDER = "array(unix_micros(log_time), tenant_id, change_id)"


def get_incoming_id_ranges(cycles: Cycles) -> DataFrame:
    """Return the ``lowest_id`` and ``highest_id`` of each pair's auditable entries in accepted pages."""
    entries = unnest(cycles.accepted_changes(), "entries").where(AUDITABLE)
    return aggregate(
        entries, PAIR, "min(change_id) AS lowest_id", "max(change_id) AS highest_id"
    )


class NewAuditRows:
    """Auditable entries from accepted pages, deduplicated against ``audit_log`` and earlier pages.

    Duplicates within the first page that contains an id are all retained. Deduplication compares only
    ids and yields a small set of duplicate keys, so payloads are shuffled only once, by the writer.

    ``cycles`` must have been parsed with ``IDENTIFYING_FIELDS``. Because the log grows without bound,
    only the pairs in ``id_ranges`` are compared, each starting at its ``lowest_id``.
    """

    def __init__(
        self, cycles: Cycles, audit_log: DataFrame, id_ranges: DataFrame | None
    ) -> None:
        self._cycles = cycles
        self._entries = unnest(cycles.accepted_changes(), "entries")
        entry_keys = self._entries.where(AUDITABLE).selectExpr(
            *ENTRY_KEY, f"{FETCH_ORDER} AS ordinal"
        )
        if id_ranges is not None:
            existing = audit_log.join(
                broadcast_if_small(id_ranges.select(*PAIR, "lowest_id")), PAIR
            ).where("change_id >= lowest_id")
            entry_keys = union(
                entry_keys,
                existing.selectExpr(*ENTRY_KEY, f"{FIRST_ORDINAL} AS ordinal"),
            )
        key_counts = aggregate(
            entry_keys, ENTRY_KEY, "min(ordinal) AS earliest", "count(*) AS copies"
        )
        self._repeats = broadcast_if_small(
            key_counts.where("copies > 1").selectExpr(
                *ENTRY_KEY, "copies", "get(earliest, 1) AS first_page_id"
            )
        )

    def rows(self) -> DataFrame:
        """Return the rows to append, in the audit log schema."""
        entries = self._cycles.without_failed(
            parse_full_entries(self._cycles.landed.changes)
        )
        return self._flagged(entries).where("is_new").select(*AUDIT_COLUMNS)

    def per_cycle(self) -> DataFrame:
        """Count the ``appended`` and ``unauditable`` entries per cycle."""
        return aggregate(
            self._flagged(self._entries),
            ["cycle_id"],
            "count_if(is_new) AS appended",
            f"count_if(NOT ({AUDITABLE})) AS unauditable",
        )

    def _flagged(self, entries: DataFrame) -> DataFrame:
        is_new = f"{AUDITABLE} AND (copies IS NULL OR page_id <=> first_page_id)"
        return entries.join(self._repeats, ENTRY_KEY, "left").selectExpr(
            "*", f"{is_new} AS is_new"
        )


def deduplicate_entries(audit_log: DataFrame, *column_exprs: str) -> DataFrame:
    """Select the entry key and ``column_exprs``, dropping duplicates. Duplicates match in every column."""
    return audit_log.selectExpr(*ENTRY_KEY, *column_exprs).distinct()


def with_payload(
    audit_log: DataFrame, schema: str, json_expr: str = "machine_payload"
) -> DataFrame:
    """Add ``payload`` by parsing ``json_expr`` with ``schema``. Invalid JSON yields null."""
    return audit_log.selectExpr(
        "*", f"explode(array({parse_json_strict(json_expr, schema)})) AS sealed"
    ).selectExpr(
        *audit_log.columns,
        f"""CASE
            WHEN {matches_schema("sealed")} THEN {get_parsed_value("sealed")}
            WHEN {is_json(json_expr)} THEN {parse(json_expr, sentinel_compatible_schema(schema))}
        END AS payload""",
    )


def with_dimension(audit_log: DataFrame, tables: Stack[StreamTable]) -> DataFrame:
    """Add ``dimension``, the first table each entry routes to. Payloads are parsed only to apply filters."""
    tables_with_filters = Stack(table for table in tables if table.filter)
    when_clauses = " ".join(
        f"WHEN entity_type = '{table.entity_type}' AND {table.filter_on('payload')} THEN '{table.name}'"
        for table in tables
    )
    parsed = with_payload(
        audit_log, tables_with_filters.payload_schema, _payload_sql(tables_with_filters)
    )
    return parsed.selectExpr(
        *audit_log.columns, f"CASE {when_clauses} END AS dimension"
    )


def extract_log_events(
    audit_log: DataFrame, tables: Stack[StreamTable], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per event in the audit log, with the entry key and ``keep_columns``."""
    return _explode_events(
        audit_log.where(_has_entity_type(tables)), tables, keep_columns
    ).where("dimension IS NOT NULL")


def with_log_time(entries: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Add ``log_time``, the running maximum of ``changed_at`` per pair, which never decreases.

    Skewed pairs are detected from the key columns of ``audit_log``, the source of ``entries``.
    """
    return with_running(
        entries,
        PAIR,
        "array(change_id)",
        keys=audit_log,
        earlier_time=running_max("changed_at"),
    ).selectExpr(*entries.columns, "greatest(earlier_time, changed_at) AS log_time")


def replay_changes(audit_log: DataFrame, tables: Stack[StreamTable]) -> DataFrame:
    """Convert the log to changes in audit order, with ``tenant_id``, ``change_id`` and ``log_time``.

    Duplicates are retained: each directly follows its original and is a no-op in a merge, so
    deduplicating would add a shuffle without changing the result.
    """
    entries = with_log_time(
        _explode_events(audit_log, tables, ["changed_at"]), audit_log
    )
    return to_merge_changes(entries.drop("changed_at"), AUDIT_ORDER)


def _explode_events(
    audit_log: DataFrame, tables: Stack[StreamTable], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per event and at least one per entry. Placeholder rows have a null dimension and key."""
    parsed = with_payload(audit_log, tables.payload_schema, _payload_sql(tables))
    fields = event_field_exprs(tables, "route", entry_kind_expr("action", "payload"))
    candidate_routes = ", ".join(route_exprs(tables, "entity_type", "payload"))
    return (
        parsed.selectExpr("*", f"posexplode(array({candidate_routes})) AS (n, route)")
        .where("route IS NOT NULL OR n = 0")
        .selectExpr(
            *ENTRY_KEY,
            *keep_columns,
            *(f"{value} AS {name}" for name, value in fields.items()),
        )
    )


def _payload_sql(tables: Stack[StreamTable]) -> str:
    return f"IF({_has_entity_type(tables)}, {preserve_number_literals('machine_payload')}, NULL)"


def _has_entity_type(tables: Stack[StreamTable]) -> str:
    return is_one_of("entity_type", (table.entity_type for table in tables))
