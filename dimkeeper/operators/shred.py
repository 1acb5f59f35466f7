"""Shred page bodies into typed entries and events, parsing only the requested JSON fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dimkeeper.declarations import ListTable, StreamTable
from dimkeeper.frames import ensure_parallelism
from dimkeeper.functions.documents import (
    to_lossless_json,
    preserve_number_literals,
    may_parse_lossily,
    parse,
)
from dimkeeper.functions.envelope import ENVELOPE, envelope_value
from dimkeeper.operators.events import (
    change_page_events_expr,
    list_page_events_expr,
    unnest,
)
from dimkeeper.operators.pages import PAIR, parse_change_pages, parse_list_pages
from dimkeeper.operators.stacking import Stack
from dimkeeper.session import payload_field

ENTRY_COLUMNS = (*ENVELOPE, "machine_payload", "human_payload")
IDENTIFYING_FIELDS = ("change_id", "entity_type", "action")


def shred_change_pages(
    pages: DataFrame,
    fields: Sequence[str] = (),
    tables: Stack[StreamTable] | None = None,
) -> DataFrame:
    """Parse change pages, adding ``entries`` if ``fields`` are given and ``events`` if ``tables`` are.

    An entry is a struct of ``position`` and the selected envelope fields, each null if it is
    missing or malformed.
    """
    field_types = {ENVELOPE[name][0]: "string" for name in fields}
    pages, extra_exprs = ensure_parallelism(pages), []
    if fields:
        typed_fields = "".join(
            f", '{name}', {envelope_value('entry', name)}" for name in fields
        )
        extra_exprs.append(
            f"transform(sent, (entry, place) -> named_struct('position', place{typed_fields})) AS entries"
        )
    if tables:
        payload = payload_field(pages.sparkSession)
        routing_fields = [
            *IDENTIFYING_FIELDS,
            *(name for table in tables for name in table.envelope_inputs),
        ]
        field_types |= {ENVELOPE[name][0]: "string" for name in routing_fields} | {
            payload: tables.payload_schema
        }
        pages = _preserve_numeric_precision(pages)
        extra_exprs.append(
            f"{change_page_events_expr(tables, 'sent', payload)} AS events"
        )
    return parse_change_pages(pages, _struct_schema(field_types)).selectExpr(
        "* EXCEPT (sent)", *extra_exprs
    )


def parse_full_entries(pages: DataFrame) -> DataFrame:
    """Parse landed change pages into one row per entry, with all ``ENTRY_COLUMNS`` and payloads as JSON text.

    Parsing a payload as text is twice as fast as parsing it as a variant, but it loses the quotes of
    a bare string and the last digits of a very long decimal. Only pages that might contain either
    are therefore also parsed as variants.
    """
    payload_fields = {
        "machine_payload": payload_field(pages.sparkSession),
        "human_payload": "human",
    }
    field_types = dict.fromkeys(
        [*(json_name for json_name, _ in ENVELOPE.values()), *payload_fields.values()],
        "string",
    )
    has_non_object_payload = " OR ".join(
        f"NOT startswith(entry.{json_name}, '{{')"
        for json_name in payload_fields.values()
    )
    needs_variant = (
        f"exists(sent, entry -> {has_non_object_payload}) OR {may_parse_lossily('raw')}"
    )
    variants = f"IF(items > 0 AND ({needs_variant}), {parse('raw', 'entries array<variant>')}.entries, NULL)"
    page_cols = ["page_id", "cycle_id", *PAIR]
    return (
        parse_change_pages(
            ensure_parallelism(pages).selectExpr("*", "body AS raw"),
            _struct_schema(field_types),
        )
        .selectExpr(
            *page_cols, "sent AS entry", f"coalesce({variants}, array()) AS exact"
        )
        .selectExpr(
            *page_cols, "posexplode(arrays_zip(entry, exact)) AS (position, readings)"
        )
        .selectExpr(*page_cols, "position", "readings.*")
        .selectExpr(
            *page_cols,
            "position",
            *(f"{envelope_value('entry', name)} AS {name}" for name in ENVELOPE),
            *(
                to_lossless_json(
                    f"entry.{json_name}", f"variant_get(exact, '$.{json_name}')"
                )
                + f" AS {name}"
                for name, json_name in payload_fields.items()
            ),
        )
    )


def shred_list_pages(
    pages: DataFrame, tables: Stack[ListTable] | None = None
) -> DataFrame:
    """Parse list pages, adding ``events`` if ``tables`` are given."""
    if not tables:
        return parse_list_pages(pages).drop("sent")
    events_expr = list_page_events_expr(tables, "sent")
    parsed_pages = parse_list_pages(
        _preserve_numeric_precision(pages), tables.payload_schema
    )
    return parsed_pages.selectExpr("* EXCEPT (sent)", f"{events_expr} AS events")


def entries_with_events(pages: DataFrame) -> DataFrame:
    """Explode pages with both ``entries`` and ``events`` into one row per entry and ``event`` it produces.

    An entry that isn't routed to any table yields one row with a null ``event``.
    """
    routed = "transform(events, event -> named_struct('entry', entries[event.position], 'event', event))"
    unrouted_positions = "array_except(entries.position, events.position)"
    unrouted = f"transform({unrouted_positions}, place -> named_struct('entry', entries[place], 'event', NULL))"
    return unnest(pages, f"concat({routed}, {unrouted})").selectExpr(
        "* EXCEPT (entry)", "entry.*"
    )


def registry_entries(registry: DataFrame) -> DataFrame:
    """Explode parsed registry pages into one row per entry; ``seq_rank`` is its 1-based rank within the page."""
    return (
        registry.selectExpr(
            "page_id",
            "cycle_id",
            "fetched_at",
            "posexplode_outer(entries) AS (place, entry)",
        )
        .where("entry IS NOT NULL")
        .selectExpr(
            "page_id", "cycle_id", "fetched_at", "place + 1 AS seq_rank", "entry.*"
        )
        .drop("lacks_seq")
    )


def _preserve_numeric_precision(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "* EXCEPT (body)", f"{preserve_number_literals('body')} AS body"
    )


def _struct_schema(field_types: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in field_types.items())}>"
