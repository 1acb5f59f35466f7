"""Resolve ids to names using the default reference tables.

Soft-deleted rows are retained so that they resolve like active ones. Per-customer tables grow with
the customer base, so these joins have no broadcast hint: Spark broadcasts a side if it is small
enough and otherwise splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.operators.audit import ENTRY_KEY, deduplicate_entries, with_dimension
from dimkeeper.operators.pages import PAIR
from dimkeeper.operators.stacking import Stack

# Field paths for the single key, name and parent id in a default table's stacked row.
ENTITY_ID = "key.bigint_0"
NAME = "attrs.string_0"
PARENT_ID = "attrs.bigint_0"

PARENT_DIMENSION = {"model": "provider", "mcp_tool": "mcp_server"}


def flatten_entity_rows(stacked: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten stacked rows of the default tables into top-level columns, followed by ``extra_columns``."""
    has_parent_id = "bigint_0" in stacked.schema["attrs"].dataType.names
    return stacked.selectExpr(
        "dimension",
        "customer_id",
        f"{ENTITY_ID} AS entity_id",
        f"{NAME} AS name",
        *([f"{PARENT_ID} AS parent_id"] if has_parent_id else []),
        "is_deleted",
        *extra_columns,
    )


def with_tenant_name(df: DataFrame, tenants: DataFrame) -> DataFrame:
    return df.join(tenants.selectExpr(*PAIR, "name AS tenant_name"), PAIR, "left")


def with_entity_name(
    df: DataFrame, entities: DataFrame, dimension: str, id_column: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_name`` and ``<prefix>_deleted`` by looking up the customer's entity in ``dimension``."""
    return df.join(
        _name_lookup(
            entities.where(f"dimension = '{dimension}'"), id_column, prefix
        ).drop("dimension"),
        ["customer_id", id_column],
        "left",
    )


def with_name_by_dimension(
    df: DataFrame, entities: DataFrame, id_column: str, prefix: str
) -> DataFrame:
    """Like ``with_entity_name``, but with each row's ``dimension`` column as part of the join key."""
    return df.join(
        _name_lookup(entities, id_column, prefix),
        ["customer_id", id_column, "dimension"],
        "left",
    )


def catalogue_with_parents(catalogue: DataFrame, dimension: str) -> DataFrame:
    """Return the catalogue's models or tools, with ``parent_name`` and ``parent_deleted`` (null if unmatched)."""
    parents = catalogue.where(
        f"dimension = '{PARENT_DIMENSION[dimension]}'"
    ).selectExpr(
        "entity_id AS parent_id", "name AS parent_name", "is_deleted AS parent_deleted"
    )
    return catalogue.where(f"dimension = '{dimension}'").join(
        parents, "parent_id", "left"
    )


def enrich_audit_entries(
    audit_log: DataFrame, entities: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Deduplicate audit entries and add the names of the tenant, entity and acting user."""
    detail_columns = ["entity_type", "entity_id", "action", "changed_at"]
    routed = with_dimension(audit_log, Stack(DEFAULT_TABLES.streams))
    entries = deduplicate_entries(routed, *detail_columns, "changed_by", "dimension")
    entries = with_name_by_dimension(
        with_tenant_name(entries, tenants), entities, "entity_id", "entity"
    )
    return with_entity_name(entries, entities, "user", "changed_by", "actor").select(
        *ENTRY_KEY,
        *detail_columns,
        "tenant_name",
        "entity_name",
        "entity_deleted",
        "actor_name",
    )


def _name_lookup(entities: DataFrame, id_column: str, prefix: str) -> DataFrame:
    return entities.selectExpr(
        "dimension",
        "customer_id",
        f"entity_id AS {id_column}",
        f"name AS {prefix}_name",
        f"is_deleted AS {prefix}_deleted",
    )
