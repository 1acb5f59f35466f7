"""Lake table layouts for a capture: the declared reference tables, the audit log and the sync state."""

from __future__ import annotations

from dimkeeper.declarations import Declarations, Table
from dimkeeper.operators.audit import AUDIT_COLUMNS, ENTRY_KEY
from dimkeeper.operators.pages import PAIR
from dimkeeper.sources.lake import Layout, Snapshot, Transaction

AUDIT = Layout(
    "audit",
    AUDIT_COLUMNS,
    key=ENTRY_KEY,
    required=[*ENTRY_KEY, "entity_type", "action"],
)
# Derived from the audit log on the first append, so it isn't created during lake setup.
AUDIT_HEAD = Layout(
    "audit_head",
    {"customer_id": "bigint", "tenant_id": "bigint", "last_change_id": "bigint"},
    key=PAIR,
    required=[*PAIR, "last_change_id"],
)
CHANGE_CURSOR = Layout(
    "change_cursor",
    {"customer_id": "bigint", "tenant_id": "bigint", "next_change_offset": "bigint"},
    key=PAIR,
    required=[*PAIR, "next_change_offset"],
)
REGISTRY_CURSOR = Layout(
    "registry_cursor", {"next_seq_offset": "bigint"}, required=["next_seq_offset"]
)
CATALOGUE_CURSOR = Layout(
    "catalogue_cursor",
    {"object_type": "string", "next_updated_since": "string"},
    key=["object_type"],
    required=["object_type"],
)
CATALOGUE_REVISION = Layout(
    "catalogue_revision", {"schema_revision": "bigint"}, required=["schema_revision"]
)
# The pages read by committed phases, and the change id ranges that the source had already pruned when
# they were requested. Both tables are created on first write.
CAPTURED_PAGE = Layout(
    "captured_page",
    {"cycle_id": "bigint", "endpoint": "string", "page_id": "bigint"},
    ["cycle_id"],
)
CHANGE_GAP = Layout(
    "change_gap",
    dict.fromkeys([*PAIR, "cycle_id", "first_change_id", "last_change_id"], "bigint"),
    key=[*PAIR, "cycle_id"],
    required=[*PAIR, "cycle_id", "first_change_id"],
)

# Keys of the watermarks that track each phase's last committed cycle.
STREAM_MARK = "stream_cycle"
CATALOGUE_MARK = "catalogue_cycle"

# Tables exported with an unchanged schema, mapped to their names in a data folder.
EXPORTED_AS_IS = {
    AUDIT.name: "audit_log",
    CHANGE_CURSOR.name: "change_cursors",
    CATALOGUE_CURSOR.name: "catalogue_cursors",
}


def reference_layout(table: Table) -> Layout:
    """Build a declared table's layout. Capture writes no nulls, but loaded rows may have null values except in ``name``."""
    customer_cols = {"customer_id": "bigint"} if table.per_customer else {}
    columns = {
        **customer_cols,
        **{column.name: column.type for column in table.columns},
        "is_deleted": "boolean",
    }
    key_cols = [*customer_cols, *(column.name for column in table.keys)]
    return Layout(
        table.name,
        columns,
        key_cols,
        required=[
            name for name in columns if name in (*key_cols, "name", "is_deleted")
        ],
    )


def capture_layouts(declarations: Declarations) -> list[Layout]:
    """Return all layouts needed to capture the declared tables."""
    return [
        *map(reference_layout, declarations.tables),
        *([AUDIT, CHANGE_CURSOR, REGISTRY_CURSOR] if declarations.streams else []),
        *([CATALOGUE_CURSOR, CATALOGUE_REVISION] if declarations.lists else []),
    ]


def read_single_value(snapshot: Snapshot, layout: Layout) -> int | None:
    """Read the value of a single-column table that normally has one row; return the maximum if it has several."""
    (column,) = layout.columns
    return (
        snapshot.read(layout.name).coalesce(1).selectExpr(f"max({column})").first()[0]
    )


def write_single_value(transaction: Transaction, layout: Layout, value: int) -> None:
    (column,) = layout.columns
    transaction.create(layout)
    transaction.overwrite(
        layout.name,
        transaction.lake.spark.sql(f"SELECT {int(value)}L AS {column}"),
        size=0,
    )
