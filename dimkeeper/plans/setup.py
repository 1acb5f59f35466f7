"""Create a lake's tables and load them from an export."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import (
    DEFAULT_TABLES,
    DeclarationError,
    Declarations,
    payload_schema,
)
from dimkeeper.frames import run_in_parallel, create_empty_df
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.layouts import (
    AUDIT,
    CATALOGUE_REVISION,
    EXPORTED_AS_IS,
    REGISTRY_CURSOR,
)
from dimkeeper.sources.data_folder import EXPORT_TABLE_NAMES, DataFolder
from dimkeeper.sources.lake import DEFAULT_BUCKETS, Lake, Layout

log = logging.getLogger(__name__)

_BUCKET_BYTES = 256 * 1024 * 1024
_MAX_BUCKETS = 1024


def estimate_bucket_count(export: DataFolder) -> int:
    """Estimate the number of customer buckets from the largest table's size and the target file size."""
    max_table_bytes = max(export.size("stored_entities"), export.size("audit_log"))
    return min(max(max_table_bytes // _BUCKET_BYTES, DEFAULT_BUCKETS), _MAX_BUCKETS)


def validate_filters(spark: SparkSession, declarations: Declarations) -> None:
    """Validate the declared filters, the only part of a declaration that needs Spark's analyzer to check."""
    for table in declarations.streams:
        try:
            create_empty_df(
                spark, {**AUDIT.columns, "payload": payload_schema([table])}
            ).where(table.filter_on("payload"))
        except AnalysisException as error:
            raise DeclarationError(
                f"table {table.name!r}: bad filter: {error.getMessage()}"
            ) from error


def initialize_tables(
    lake: Lake,
    layouts: Iterable[Layout],
    export: DataFolder | None = None,
    *,
    keep_repeats: bool = False,
) -> list[str]:
    """Create any missing tables, load them from ``export``, and return their names.

    Existing tables are skipped, so this is safe to run on every startup. Tables are created and loaded
    in one atomic commit, so a crash can't leave a table created but not loaded. Catalogue rows are
    deduplicated by key unless ``keep_repeats`` is set.
    """
    transaction = lake.begin()
    created_layouts = [layout for layout in layouts if transaction.create(layout)]

    def load_table(layout: Layout) -> None:
        if (
            exported_df := _read_exported_rows(export, layout, keep_repeats)
        ) is not None:
            source_table = (EXPORT_TABLE_NAMES | EXPORTED_AS_IS).get(
                layout.name, "sync_marks"
            )
            transaction.append(
                layout.name, exported_df, size=export.size(source_table) or None
            )

    if export is not None:
        run_in_parallel(
            lake.spark, *(partial(load_table, layout) for layout in created_layouts)
        )
    table_names = [layout.name for layout in created_layouts]
    if transaction.commit():
        log.info("created in %s: %s", lake.root, ", ".join(table_names))
    return table_names


def _read_exported_rows(
    export: DataFolder, layout: Layout, keep_repeats: bool
) -> DataFrame | None:
    if layout.name in EXPORT_TABLE_NAMES:
        tables = Stack(DEFAULT_TABLES.only(layout.name).tables)
        return tables.unstack(
            export.stored_rows(tables, keep_repeats=keep_repeats), layout.name
        )
    if layout.name in EXPORTED_AS_IS:
        return export.read(EXPORTED_AS_IS[layout.name])
    if layout in (REGISTRY_CURSOR, CATALOGUE_REVISION):
        (column,) = layout.columns
        return (
            export.read("sync_marks")
            .coalesce(1)
            .selectExpr(f"max({column}) AS {column}")
            .dropna()
        )
    return None
