"""Route change entries and list members to the declared tables, and deduplicate events within each page.

An *event* is one entry or member routed to one table. It has the ``dimension``, ``key`` and
``attrs`` of a stacked row, plus ``has_key`` and a ``kind``:

``tombstone``  a deletion, in any of the forms the API sends
``inert``      an entry with no action
``poison``     a record that can't be stored because a declared column is missing or malformed
``upsert``     an insert or update

Each page is a single row, so these operations run on that row's arrays and need no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame

from dimkeeper.declarations import ListTable, StreamTable
from dimkeeper.functions.values import as_boolean, as_integer, is_one_of
from dimkeeper.operators.pages import FETCH_ORDER
from dimkeeper.operators.stacking import Stack

APPLICABLE = "has_key AND kind IN ('upsert', 'tombstone')"

_PAGE_COLUMNS = ("page_id", "cycle_id", "customer_id", "tenant_id")


def is_delete_expr(action: str, payload: str) -> str:
    """Build a SQL predicate matching delete entries, including deletions the API sends as updates."""
    return f"({action} = 'DELETE' OR {payload}.op = 'delete' OR {as_boolean(f'{payload}.isDeleted')})"


def entry_kind_expr(action: str, payload: str) -> str:
    """Build SQL for a change entry's kind. Evaluates to null if the kind depends on a table's columns."""
    return f"CASE WHEN {is_delete_expr(action, payload)} THEN 'tombstone' WHEN {action} IS NULL THEN 'inert' END"


def route_exprs(
    tables: Stack,
    source_type: str,
    payload: str,
    entry: str | None = None,
    **extra_fields: str,
) -> list[str]:
    """Build SQL expressions that route a payload to its target tables.

    Each evaluates to a struct of ``dimension``, ``key``, ``attrs`` and ``extra_fields``, or to null.
    Tables with different source types are mutually exclusive and share an expression, so the number
    of expressions is the maximum number of tables for any one type.
    """
    branches_by_type = defaultdict(list)
    for table in tables:
        fields = {
            "dimension": f"'{table.name}'",
            "key": tables.key_of(table, lambda column: column.read_from(payload)),
            "attrs": tables.attrs_of(table, lambda column: column.read_from(payload)),
            **extra_fields,
        }
        condition = f"{source_type} = '{table.source_type}' AND {table.filter_on(payload, entry)}"
        branches_by_type[table.source_type].append(
            f"WHEN {condition} THEN {_struct_expr(fields)} "
        )
    return [
        f"CASE {''.join(branches)}END"
        for branches in zip_longest(*branches_by_type.values(), fillvalue="")
    ]


def event_field_exprs(
    tables: Stack, route: str, kind_override: str, **sort_fields: str
) -> dict[str, str]:
    """Build a SQL expression for each field of a route's event.

    Events sort by their fields in this order, so ``sort_fields`` determines the latest event for a key.
    """
    has_key = tables.has_key(route)
    return {
        "dimension": f"{route}.dimension",
        "key": f"{route}.key",
        **sort_fields,
        "attrs": f"{route}.attrs",
        "has_key": has_key,
        "kind": f"coalesce({kind_override}, IF({has_key} AND {tables.has_values(route)}, 'upsert', 'poison'))",
    }


def change_page_events_expr(
    tables: Stack[StreamTable], entries: str, payload_field: str
) -> str:
    """Build SQL for a change page's events, sorted by table, key, change id (nulls first) and position."""
    entry = f"{entries}[route.place]"
    kind_override = entry_kind_expr(f"{entry}.action", f"{entry}.{payload_field}")
    fields = event_field_exprs(
        tables,
        "route",
        kind_override,
        change_id=as_integer(f"{entry}.id"),
        position="route.place",
    )
    routes = route_exprs(
        tables, "item.entityType", f"item.{payload_field}", "item", place="place"
    )
    return _sorted_events_expr(entries, routes, fields)


def list_page_events_expr(tables: Stack[ListTable], members: str) -> str:
    """Build SQL for a list page's events, sorted by table, key and member name."""
    member = f"{members}[route.place]"
    kind_override = (
        f"CASE WHEN {as_boolean(f'{member}.value.isDeleted')} THEN 'tombstone' END"
    )
    fields = event_field_exprs(
        tables, "route", kind_override, member_name=f"{member}.key"
    )
    return _sorted_events_expr(
        members, route_exprs(tables, "object_type", "item.value", place="place"), fields
    )


def unnest(
    pages: DataFrame, array_expr: str, keep_columns: Sequence[str] = _PAGE_COLUMNS
) -> DataFrame:
    """Explode ``array_expr`` into one row per struct, with the struct's fields and ``keep_columns``."""
    # With a plain explode, Spark adds a filter on the array's size and evaluates the array twice.
    return (
        pages.selectExpr(*keep_columns, f"explode_outer({array_expr}) AS element")
        .where("element IS NOT NULL")
        .selectExpr(*keep_columns, "element.*")
    )


def latest_events_per_page(pages: DataFrame) -> DataFrame:
    """Return each page's latest event per table and key, with a count of the events it ``superseded``."""
    is_last = "NOT (get(events, i + 1).key <=> event.key AND get(events, i + 1).dimension <=> event.dimension)"
    last_indices = f"array_compact(transform(events, (event, i) -> CASE WHEN {is_last} THEN i END))"
    latest_events = (
        "transform(ends, (i, n) ->"
        " named_struct('event', events[i], 'superseded', bigint(i - coalesce(get(ends, n - 1), -1) - 1)))"
    )
    return unnest(
        pages.selectExpr("*", f"{last_indices} AS ends"), latest_events
    ).selectExpr(*_PAGE_COLUMNS, "event.*", "superseded")


def to_merge_changes(events: DataFrame, order: str) -> DataFrame:
    """Convert upserts and tombstones that have a key into merge changes, to be applied in ``order``."""
    return events.where(APPLICABLE).selectExpr(
        "* EXCEPT (attrs, kind, has_key)",
        "IF(kind = 'upsert', attrs, NULL) AS attrs",
        "kind = 'tombstone' AS is_deleted",
        f"{order} AS ordinal",
    )


def stream_changes(pages: DataFrame) -> DataFrame:
    """Extract merge changes from change pages.

    If a key's latest event in a page is poison or inert, that page produces no change for the key.
    """
    return to_merge_changes(
        latest_events_per_page(pages).drop("position", "superseded"), FETCH_ORDER
    )


def list_changes(list_pages: DataFrame, tables: Stack[ListTable]) -> DataFrame:
    """Extract merge changes from lists. Poison members are dropped first and never supersede valid ones."""
    filtered_pages = list_pages.selectExpr(
        *_PAGE_COLUMNS, "filter(events, event -> event.kind != 'poison') AS events"
    )
    latest_events = latest_events_per_page(filtered_pages).drop(
        "member_name", "superseded"
    )
    return to_merge_changes(
        clear_global_customer_id(latest_events, tables), FETCH_ORDER
    )


def clear_global_customer_id(events: DataFrame, tables: Stack[ListTable]) -> DataFrame:
    """Set ``customer_id`` to null for global tables' events; the customer in their requests is a placeholder."""
    is_per_customer = is_one_of(
        "dimension", (table.name for table in tables if table.per_customer)
    )
    return events.selectExpr(
        "* EXCEPT (customer_id)",
        f"IF({is_per_customer}, customer_id, NULL) AS customer_id",
    )


def _sorted_events_expr(
    items: str, item_routes: Sequence[str], fields: Mapping[str, str]
) -> str:
    route_arrays = ", ".join(
        f"transform({items}, (item, place) -> {route})" for route in item_routes
    )
    return f"sort_array(transform(filter(concat({route_arrays}), route -> route IS NOT NULL), route -> {_struct_expr(fields)}))"


def _struct_expr(fields: Mapping[str, str]) -> str:
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )
