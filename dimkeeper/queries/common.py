"""Shared query helpers for reading input, selecting the default tables and writing to a lake."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.events import stream_changes
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.setup import estimate_bucket_count, initialize_tables
from dimkeeper.plans.views import LakeData
from dimkeeper.session import new_folder
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake, Layout

STREAM_TABLES = Stack(DEFAULT_TABLES.streams)
LIST_TABLES = Stack(DEFAULT_TABLES.lists)
GLOBAL_TABLES = Stack(table for table in DEFAULT_TABLES.lists if not table.per_tenant)
ALL_TABLES = Stack(DEFAULT_TABLES.tables)


def open_data(spark: SparkSession, data_dir: str) -> DataFolder:
    """Open ``data_dir`` as a data folder, or as the latest snapshot if it contains a lake."""
    snapshot = Lake(spark, str(data_dir)).snapshot()
    return LakeData(snapshot) if snapshot.version else DataFolder(spark, data_dir)


def default_tables(*names: str) -> Stack:
    return Stack(DEFAULT_TABLES.only(*names).tables)


def stream_cycles(
    data: DataFolder, tables: Stack | None = None, fields: Sequence[str] = ()
) -> Cycles:
    """Build cycles from the registry and change pages, with events for ``tables`` and the entry ``fields``."""
    return Cycles(data.landed(lists=False), stream_tables=tables, entry_fields=fields)


def accepted_changes(data: DataFolder, tables: Stack = STREAM_TABLES) -> DataFrame:
    """Return the changes to ``tables`` from the folder's accepted change pages."""
    return stream_changes(stream_cycles(data, tables).accepted_changes())


def read_accepted_lists(data: DataFolder, cycles: Cycles) -> DataFrame:
    """Return the accepted lists, starting the revision check from the folder's saved revision."""
    return cycles.accepted_lists(cycles.gate(data.mark("schema_revision")))


def open_lake(
    data: DataFolder, lake_dir: str | None, layouts: Iterable[Layout] = ()
) -> Lake:
    """Open the lake at ``lake_dir`` or create one in the shared folder, and load missing tables in ``layouts``."""
    lake = Lake(
        data.spark,
        lake_dir or new_folder(data.spark, "lake"),
        estimate_bucket_count(data),
    )
    initialize_tables(lake, layouts, data)
    return lake


def publish(
    lake: Lake, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Overwrite a table with ``df`` and return the committed table."""
    transaction = lake.begin()
    transaction.create(Layout(table_name, dict(df.dtypes), key_columns))
    transaction.overwrite(table_name, df)
    transaction.commit()
    return transaction.read(table_name)
