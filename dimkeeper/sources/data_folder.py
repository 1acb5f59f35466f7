"""Read a directory of Parquet tables: landed API responses, an export of the stored state, and usage facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DEFAULT_TABLES, Column
from dimkeeper.frames import aggregate, create_empty_df, union
from dimkeeper.functions.values import is_one_of
from dimkeeper.operators.stacking import Stack
from dimkeeper.sources.files import Files, file_stream_reader
from dimkeeper.sources.landed import LandedPages

SCHEMAS = {
    "registry_pages": """page_id bigint, cycle_id bigint, request_offset bigint, fetched_at timestamp,
        status int, body string""",
    "change_pages": """page_id bigint, cycle_id bigint, customer_id bigint, tenant_id bigint,
        request_offset bigint, fetched_at timestamp, status int, body string""",
    "list_pages": """page_id bigint, cycle_id bigint, object_type string, customer_id bigint, tenant_id bigint,
        started_at timestamp, status int, body string""",
    "audit_log": """change_id bigint, customer_id bigint, tenant_id bigint, entity_type string, entity_id bigint,
        action string, activation_id bigint, txn_id bigint, changed_at timestamp, changed_by bigint,
        machine_payload string, human_payload string""",
    "stored_entities": "entity_id bigint, dimension string, customer_id bigint, name string, is_deleted boolean",
    "stored_tenants": "tenant_id bigint, customer_id bigint, name string, is_deleted boolean",
    "stored_catalogue": "entity_id bigint, dimension string, name string, parent_id bigint, is_deleted boolean",
    "change_cursors": "customer_id bigint, tenant_id bigint, next_change_offset bigint",
    "catalogue_cursors": "object_type string, next_updated_since string",
    "sync_marks": "next_seq_offset bigint, schema_revision bigint",
    "gateway_calls": """call_id bigint, called_at timestamp, customer_id bigint, tenant_id bigint, user_id bigint,
        workspace_id bigint, model_id bigint, mcp_tool_id bigint, access_rule_id bigint, tokens bigint""",
}

# Maps each default reference table to the export table that holds its rows.
EXPORT_TABLE_NAMES = {
    **{table.name: "stored_entities" for table in DEFAULT_TABLES.streams},
    **{
        table.name: "stored_tenants" if table.per_tenant else "stored_catalogue"
        for table in DEFAULT_TABLES.lists
    },
}


def get_column_types(name: str) -> dict[str, str]:
    """Return a mapping of column name to SQL type for a table."""
    return dict(column.split() for column in SCHEMAS[name].split(","))


class DataFolder:
    """Reads ``<path>/<table>.parquet``, either a single file or a directory, using ``SCHEMAS``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def read_stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream a table's files. Each micro-batch reads up to ``batch_bytes``, but at least one file."""
        reader = file_stream_reader(self.spark).schema(SCHEMAS[name])
        reader = (
            reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
        )
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{self.path}/{{{self._place_of(name)}}}")

    def files(self, name: str) -> DataFrame:
        """Return the ``path`` and ``length`` of each file in a table."""
        if not self.size(name):
            return create_empty_df(self.spark, {"path": "string", "length": "bigint"})
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(f"{self.path}/{self._place_of(name)}").select(
            "path", "length"
        )

    def size(self, name: str) -> int:
        """Return a table's size in bytes, or 0 if it does not exist."""
        files = Files(self.spark, self.path)
        table_path = self._place_of(name)
        return files.size(table_path) if files.exists(table_path) else 0

    def landed(self, *, lists: bool = True) -> LandedPages:
        """Read all landed responses. If ``lists`` is False, ``list_pages`` is not read and is treated as empty."""
        list_pages = (
            self.read("list_pages")
            if lists
            else create_empty_df(self.spark, get_column_types("list_pages"))
        )
        return LandedPages(
            self.read("registry_pages"), self.read("change_pages"), list_pages
        )

    def mark(self, name: str) -> int | None:
        """Return the maximum value of a ``sync_marks`` column."""
        return self.read("sync_marks").selectExpr(f"max({name})").first()[0]

    def catalogue(self) -> DataFrame:
        """Read ``stored_catalogue`` deduplicated by key, keeping the maximum ``(name, parent_id, is_deleted)``."""
        return aggregate(
            self.read("stored_catalogue"),
            ["dimension", "entity_id"],
            "max(struct(name, parent_id, is_deleted)) AS kept",
        ).select("dimension", "entity_id", "kept.*")

    def stored_rows(self, tables: Stack, *, keep_repeats: bool = False) -> DataFrame:
        """Return the exported rows of the default tables in ``tables``, stacked. Each export is scanned once."""
        export_dfs = []
        for export in dict.fromkeys(
            EXPORT_TABLE_NAMES[table.name]
            for table in tables
            if table.name in EXPORT_TABLE_NAMES
        ):
            exported_tables = [
                table
                for table in tables
                if EXPORT_TABLE_NAMES.get(table.name) == export
            ]
            attr_cases = " ".join(
                f"WHEN '{table.name}' THEN {tables.attrs_of(table, _export_column_name)}"
                for table in exported_tables
            )
            export_dfs.append(
                self._export(export, keep_repeats)
                .where(
                    is_one_of("dimension", (table.name for table in exported_tables))
                )
                .selectExpr(
                    "dimension",
                    "customer_id",
                    f"{tables.key_of(exported_tables[0], lambda _: 'entity_id')} AS key",
                    f"CASE dimension {attr_cases} END AS attrs",
                    "is_deleted",
                )
            )
        return union(*export_dfs)

    def _place_of(self, name: str) -> str:
        return f"{name}.parquet"

    def _export(self, name: str, keep_repeats: bool) -> DataFrame:
        if name == "stored_tenants":
            return self.read(name).selectExpr(
                "*", "'tenant' AS dimension", "tenant_id AS entity_id"
            )
        if name == "stored_catalogue":
            catalogue_df = self.read(name) if keep_repeats else self.catalogue()
            return catalogue_df.selectExpr("*", "bigint(NULL) AS customer_id")
        return self.read(name)


def _export_column_name(column: Column) -> str:
    return "name" if column.name == "name" else "parent_id"
