"""Parse and validate landed API responses.

Every parsed page has a ``verdict``, the first of these that applies:

``no_answer``   the request got no response
``gone``        a change request asked for an offset that the source has pruned (410)
``bad_status``  any other status but 200
``blank``       the body is null or whitespace, which is treated as ``{}``
``bad_json``    the body isn't exactly one JSON value
``bad_header``  ``nextOffset`` or ``hasMore`` is present but malformed
``ok``

Blank and ok pages are *readable*. A gone page is a gap in the stream but not a failure. The others
have *failed*. A well-formed body is parsed once; only a body that doesn't match the schema is
reparsed, field by field.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dimkeeper.functions.documents import (
    check_sentinel,
    matches_schema,
    is_json,
    parse,
    parse_array_elements,
    parse_with_sentinel,
    get_parsed_value,
)
from dimkeeper.functions.values import as_boolean, as_integer

# Maximum number of entries the API returns per page.
PAGE_SIZE = 1000

HTTP_OK = 200
HTTP_GONE = 410

PAIR = ["customer_id", "tenant_id"]
FETCH_ORDER = "array(cycle_id, page_id)"
READABLE = "verdict IN ('ok', 'blank')"
GONE = "verdict = 'gone'"
FAILED = "verdict NOT IN ('ok', 'blank', 'gone')"

_PAGING_HEADER = {"nextOffset": "string", "hasMore": "string"}
_REGISTRY_HEADER = {**_PAGING_HEADER, "globalCatalog": "struct<schemaRevision: string>"}
_REGISTRY_ENTRY = (
    "struct<seq: string, customerId: string, tenantId: string, lastChangeId: string>"
)


def parse_change_pages(pages: DataFrame, entry_schema: str = "struct<>") -> DataFrame:
    """Replace ``body`` with ``verdict``, the paging columns and ``sent`` (entries parsed with ``entry_schema``).

    The paging columns are ``items``, ``next_offset``, ``has_more`` and ``end_offset``, the offset
    reached after consuming the page. They and ``sent`` are null unless the page is readable.
    """
    return _parse_paged(pages, _PAGING_HEADER, entry_schema, can_be_gone=True)


def parse_registry_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``verdict``, the paging columns, ``revision`` and ``entries``.

    ``entries`` holds those with both a customer and a tenant id, sorted by ``seq`` (nulls last), then position.
    """
    typed_entries = f"""transform(sent, (entry, position) -> named_struct(
        'lacks_seq', {as_integer("entry.seq")} IS NULL,
        'seq', {as_integer("entry.seq")},
        'position', position,
        'customer_id', {as_integer("entry.customerId")},
        'tenant_id', {as_integer("entry.tenantId")},
        'last_change_id', coalesce({as_integer("entry.lastChangeId")}, 0)))"""
    valid_entries = f"filter({typed_entries}, entry -> entry.customer_id IS NOT NULL AND entry.tenant_id IS NOT NULL)"
    return (
        _parse_paged(pages, _REGISTRY_HEADER, _REGISTRY_ENTRY, can_be_gone=False)
        .selectExpr(
            "*",
            f"{as_integer('globalCatalog.schemaRevision')} AS revision",
            f"sort_array({valid_entries}) AS entries",
        )
        .drop("sent", "globalCatalog")
    )


def parse_list_pages(pages: DataFrame, member_schema: str = "struct<>") -> DataFrame:
    """Replace ``body`` with ``verdict``, ``items`` and ``sent`` (the members as ``key``/``value`` structs)."""
    string_map = parse("body", "map<string, string>")
    variant_map = parse("body", "map<string, variant>")
    values = parse_array_elements(
        f"map_values({string_map})", f"map_values({variant_map})", member_schema
    )
    fallback_expr = f"zip_with(map_keys({string_map}), {values}, (name, fields) -> named_struct('key', name, 'value', fields))"
    passthrough_cols = [name for name in pages.columns if name != "body"]
    return (
        _validate_bodies(pages, f"map<string, {member_schema}>", can_be_gone=False)
        .selectExpr(
            *passthrough_cols,
            "verdict",
            f"{_extract_field_expr('map_entries(document)', fallback_expr)} AS sent",
        )
        .selectExpr(
            "*", f"{_if_readable('coalesce(bigint(array_size(sent)), 0)')} AS items"
        )
    )


def _parse_paged(
    pages: DataFrame, header: Mapping[str, str], entry_schema: str, *, can_be_gone: bool
) -> DataFrame:
    header_schema = ", ".join(f"{name}: {dtype}" for name, dtype in header.items())
    strings, variants = (
        parse("body", f"entries array<{dtype}>") + ".entries"
        for dtype in ("string", "variant")
    )
    passthrough_cols = [name for name in pages.columns if name != "body"]
    parsed_pages = _validate_bodies(
        pages,
        f"struct<{header_schema}, entries: array<{entry_schema}>>",
        can_be_gone=can_be_gone,
    )
    parsed_pages = parsed_pages.selectExpr(
        *passthrough_cols,
        "verdict AS body_verdict",
        *(
            f"{_extract_field_expr(f'document.{name}', parse('body', f'{name} {dtype}') + f'.{name}')} AS {name}"
            for name, dtype in header.items()
        ),
        f"{_extract_field_expr('document.entries', parse_array_elements(strings, variants, entry_schema))} AS sent",
    )
    next_offset = as_integer("nextOffset")
    has_more = as_boolean("hasMore")
    bad_header = f"nextOffset IS NOT NULL AND {next_offset} IS NULL OR hasMore IS NOT NULL AND {has_more} IS NULL"
    return parsed_pages.selectExpr(
        "*", f"IF({bad_header}, 'bad_header', body_verdict) AS verdict"
    ).selectExpr(
        *passthrough_cols,
        "verdict",
        f"{_if_readable('coalesce(bigint(array_size(sent)), 0)')} AS items",
        f"{_if_readable(f'coalesce({next_offset}, request_offset)')} AS next_offset",
        f"{_if_readable(f'coalesce({has_more}, false)')} AS has_more",
        f"{_if_readable(f'greatest({next_offset}, request_offset)')} AS end_offset",
        *(
            f"{_if_readable(name)} AS {name}"
            for name in ["sent", *header]
            if name not in _PAGING_HEADER
        ),
    )


def _validate_bodies(pages: DataFrame, schema: str, *, can_be_gone: bool) -> DataFrame:
    """Add the parsed ``document``, ``is_fit`` (schema match) and a ``verdict`` based on status and syntax only."""
    # Wrap the parse in a generator so that predicate pushdown can't cause the body to be parsed again.
    parse_expr = parse_with_sentinel(f"IF(status = {HTTP_OK}, body, NULL)", schema)
    parsed_pages = pages.selectExpr("*", f"explode(array({parse_expr})) AS parsed")
    return parsed_pages.selectExpr(
        *pages.columns, f"{check_sentinel('parsed', schema)} AS sealed"
    ).selectExpr(
        *pages.columns,
        f"{get_parsed_value('sealed')} AS document",
        f"{matches_schema('sealed')} AS is_fit",
        rf"""CASE
            WHEN status IS NULL THEN 'no_answer'
            WHEN status = {HTTP_GONE} AND {can_be_gone} THEN 'gone'
            WHEN status != {HTTP_OK} THEN 'bad_status'
            WHEN {matches_schema("sealed")} THEN 'ok'
            WHEN body IS NULL OR body RLIKE r'\A\p{{javaWhitespace}}*\z' THEN 'blank'
            WHEN {is_json("body")} THEN 'ok'
            ELSE 'bad_json'
        END AS verdict""",
    )


def _extract_field_expr(document_expr: str, fallback_expr: str) -> str:
    return f"CASE WHEN is_fit THEN {document_expr} WHEN verdict = 'ok' THEN {fallback_expr} END"


def _if_readable(value: str) -> str:
    return f"CASE WHEN {READABLE} THEN {value} END"
