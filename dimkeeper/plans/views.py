"""Expose a lake snapshot as Spark SQL views and as a data source for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.frames import union
from dimkeeper.operators.names import flatten_entity_rows, enrich_audit_entries
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.layouts import (
    AUDIT,
    CATALOGUE_REVISION,
    EXPORTED_AS_IS,
    REGISTRY_CURSOR,
)
from dimkeeper.sources.data_folder import (
    EXPORT_TABLE_NAMES,
    DataFolder,
    get_column_types,
)
from dimkeeper.sources.lake import Snapshot
from dimkeeper.sources.landed import LandedPages
from dimkeeper.sources.landing import LANDING_IN_LAKE, Landing

AUDIT_VIEW = "audit_named"


class LakeData(DataFolder):
    """Adapter that reads a lake's default tables and landing zone in place, using the export schema.

    Usage facts aren't captured; they are read from ``gateway_calls.parquet`` in the lake root.
    """

    def __init__(self, snapshot: Snapshot) -> None:
        super().__init__(snapshot.lake.spark, snapshot.lake.root)
        self._snapshot = snapshot

    def read(self, name: str) -> DataFrame:
        return self._rows(name).select(*get_column_types(name))

    def read_stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Read a table as a stream. Pages arrive in landing batches; compaction re-emits audit rows as duplicates."""
        if name.endswith("_pages"):
            return _select_page_table(
                name, Landing.inside(self._snapshot.lake).read_stream()
            )
        return super().read_stream(name, batch_bytes)

    def _place_of(self, name: str) -> str:
        if name.endswith("_pages"):
            return f"{LANDING_IN_LAKE}/pages"
        return AUDIT.name if name == "audit_log" else super()._place_of(name)

    def _rows(self, name: str) -> DataFrame:
        read_table = self._snapshot.read
        if tables := Stack(
            table
            for table in DEFAULT_TABLES.tables
            if EXPORT_TABLE_NAMES[table.name] == name
        ):
            return flatten_entity_rows(tables.stack(read_table)).selectExpr(
                "*", "entity_id AS tenant_id"
            )
        if passthrough_tables := [
            table
            for table, export_name in EXPORTED_AS_IS.items()
            if export_name == name
        ]:
            return read_table(*passthrough_tables)
        if name == "sync_marks":
            return union(
                read_table(REGISTRY_CURSOR.name), read_table(CATALOGUE_REVISION.name)
            )
        if name.endswith("_pages"):
            return _select_page_table(name, Landing.inside(self._snapshot.lake).read())
        return super().read(name)


def create_audit_view(source: DataFolder) -> DataFrame:
    """Register the audit log, enriched with names, as the temporary view ``audit_named`` and return it."""
    enriched_df = enrich_audit_entries(
        source.read("audit_log"),
        source.read("stored_entities"),
        source.read("stored_tenants"),
    )
    enriched_df.createOrReplaceTempView(AUDIT_VIEW)
    return enriched_df


def register_views(snapshot: Snapshot) -> None:
    """Register each table as a temporary view, plus ``audit_named`` if its source tables exist."""
    for name in snapshot.layouts:
        snapshot.read(name).createOrReplaceTempView(name)
    if {AUDIT.name, "tenant", *(table.name for table in DEFAULT_TABLES.streams)} <= set(
        snapshot.layouts
    ):
        create_audit_view(LakeData(snapshot))


def _select_page_table(name: str, pages_df: DataFrame) -> DataFrame:
    landed = LandedPages.split(pages_df)
    return {
        "registry_pages": landed.registry,
        "change_pages": landed.changes,
        "list_pages": landed.lists,
    }[name]
