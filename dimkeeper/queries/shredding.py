"""Parse page bodies into typed rows, with one query per capture step. Failed cycles are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.operators.events import (
    latest_events_per_page,
    clear_global_customer_id,
    unnest,
)
from dimkeeper.operators.names import ENTITY_ID, NAME, PARENT_ID
from dimkeeper.operators.pages import PAIR, parse_registry_pages
from dimkeeper.operators.shred import (
    ENTRY_COLUMNS,
    registry_entries,
    shred_change_pages,
    shred_list_pages,
    parse_full_entries,
)
from dimkeeper.queries.common import LIST_TABLES, STREAM_TABLES, open_data


def change_entries_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse change pages into one typed row per entry, setting malformed fields to null.

    Duplicate and null entries are retained and distinguished by ``position``. Both payloads are JSON strings.
    """
    entries = parse_full_entries(open_data(spark, data_dir).read("change_pages"))
    return entries.select("page_id", "position", *PAIR, *ENTRY_COLUMNS)


def registry_entries_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registry pages into typed rows ranked by sequence, dropping entries with no customer-tenant pair.

    ``position`` is the index in the source array, and ``seq_rank`` is the rank by ``seq``. A missing
    last change id defaults to 0.
    """
    pages = parse_registry_pages(open_data(spark, data_dir).read("registry_pages"))
    return registry_entries(pages).select(
        "page_id", "position", "cycle_id", *PAIR, "seq", "last_change_id", "seq_rank"
    )


def list_entries_shred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalogue and tenant lists (JSON maps) into one typed row per member.

    The row key comes from the member's fields, never from its map key. Members with duplicate row keys
    are retained.
    """
    pages = shred_list_pages(open_data(spark, data_dir).read("list_pages"), LIST_TABLES)
    return clear_global_customer_id(unnest(pages, "events"), LIST_TABLES).selectExpr(
        "page_id",
        "member_name",
        "dimension",
        "customer_id",
        f"{ENTITY_ID} AS entity_id",
        f"{NAME} AS name",
        f"{PARENT_ID} AS parent_id",
        "kind",
    )


def staged_entity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route change entries to their target tables, handling both payload shapes and all deletion formats.

    Returns one row per event; see ``operators.events`` for the event kinds. ``entity_id`` comes from
    the payload, not the envelope.
    """
    pages = shred_change_pages(
        open_data(spark, data_dir).read("change_pages"), tables=STREAM_TABLES
    )
    return unnest(pages, "events").selectExpr(
        "page_id",
        "position",
        "dimension",
        *PAIR,
        "change_id",
        f"{ENTITY_ID} AS entity_id",
        f"{NAME} AS name",
        "kind",
    )


def page_winner_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each key within each change page.

    Selects the highest change id, breaking ties by last position. All event kinds are considered, so the
    latest may be a poison event. ``superseded`` counts the discarded events.
    """
    pages = shred_change_pages(
        open_data(spark, data_dir).read("change_pages"), tables=STREAM_TABLES
    )
    latest_events = latest_events_per_page(pages).where("has_key")
    return latest_events.selectExpr(
        "page_id",
        "dimension",
        f"{ENTITY_ID} AS entity_id",
        "customer_id",
        "position",
        "change_id",
        "kind",
        f"{NAME} AS name",
        "superseded",
    )
