"""Builders for small test data folders. All ids, names and addresses in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from dimkeeper.sources.data_folder import SCHEMAS, get_column_types

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)
PAIR = (1, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_entry(
    change_id: int | None,
    action: str | None,
    entity_type: str = "USER",
    /,
    **machine: Any,
) -> dict[str, Any]:
    """Build a change entry in the API's response format."""
    entry_id = None if change_id is None else str(change_id)
    return {
        "id": entry_id,
        "entityType": entity_type,
        "action": action,
        "machine": machine,
        "human": {"shown": True},
    }


def make_user_entry(
    change_id: int | None,
    action: str | None,
    user_id: Any,
    name: str | None = None,
    **extra_fields: Any,
) -> dict[str, Any]:
    return make_entry(
        change_id, action, userId=str(user_id), userName=name, **extra_fields
    )


def paged_body(
    entries: list[Any],
    next_offset: int | None,
    has_more: bool = False,
    **extra_fields: Any,
) -> str:
    return json.dumps(
        {
            "entries": entries,
            "nextOffset": next_offset,
            "hasMore": has_more,
            **extra_fields,
        }
    )


def registry_body(
    heads: list[tuple[int, int, int]],
    next_offset: int,
    revision: int | None = None,
    has_more: bool = False,
) -> str:
    entries = [
        {
            "seq": str(seq),
            "customerId": str(customer),
            "tenantId": str(tenant),
            "lastChangeId": str(head),
        }
        for seq, (customer, tenant, head) in enumerate(heads)
    ]
    return paged_body(
        entries, next_offset, has_more, globalCatalog={"schemaRevision": revision}
    )


def list_body(*members: dict[str, Any]) -> str:
    return json.dumps({str(index): member for index, member in enumerate(members)})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class DataFolderBuilder:
    """Accumulates the rows of a data folder. Pages are added to the current cycle; ``cycle`` starts a new one."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict[str, Any]]] = {name: [] for name in SCHEMAS}
        self.cycle_id = 0
        self.clock = NOON
        self._page_ids = count(1)

    def add(self, table: str, **row: Any) -> DataFolderBuilder:
        self.tables[table].append(row)
        return self

    def page(
        self, table: str, body: str | None, status: int | None = 200, **request: Any
    ) -> DataFolderBuilder:
        timestamps = {"fetched_at": self.clock, "started_at": self.clock}
        ids = {"page_id": next(self._page_ids), "cycle_id": self.cycle_id}
        return self.add(table, status=status, body=body, **ids, **timestamps, **request)

    def cycle(
        self,
        *heads: tuple[int, int, int],
        next_seq: int = 1,
        revision: int | None = None,
    ) -> DataFolderBuilder:
        self.cycle_id += 1
        return self.page(
            "registry_pages",
            registry_body(list(heads), next_seq, revision),
            request_offset=1,
        )

    def changes(
        self,
        start: int,
        end: int,
        *entries: Any,
        pair: tuple[int, int] = PAIR,
        status: int | None = 200,
    ) -> DataFolderBuilder:
        body = paged_body(list(entries), end)
        return self.page(
            "change_pages",
            body,
            status,
            customer_id=pair[0],
            tenant_id=pair[1],
            request_offset=start,
        )

    def listing(
        self,
        object_type: str,
        *members: dict[str, Any],
        pair: tuple[int, int] = (1, 1),
        status: int = 200,
    ) -> DataFolderBuilder:
        body = list_body(*members)
        return self.page(
            "list_pages",
            body,
            status,
            object_type=object_type,
            customer_id=pair[0],
            tenant_id=pair[1],
        )

    def audit(
        self,
        change_id: int,
        minute: float | None = 0,
        pair: tuple[int, int] = PAIR,
        **columns: Any,
    ) -> DataFolderBuilder:
        changed_at = None if minute is None else NOON + timedelta(minutes=minute)
        row = {
            "entity_type": "USER",
            "action": "UPDATE",
            "changed_at": changed_at,
            **columns,
        }
        return self.add(
            "audit_log",
            change_id=change_id,
            customer_id=pair[0],
            tenant_id=pair[1],
            **row,
        )

    def write(self, folder: Path) -> str:
        """Write each table as a single Parquet file."""
        folder.mkdir(parents=True, exist_ok=True)
        for name, rows in self.tables.items():
            _write_table(name, rows, folder / f"{name}.parquet")
        return str(folder)

    def write_part(
        self, folder: Path, part: int, partitioner: Callable[[str, dict[str, Any]], int]
    ) -> str:
        """Add a part file to each table's folder, containing the rows where ``partitioner(table, row) == part``."""
        for name, rows in self.tables.items():
            (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            part_rows = [row for row in rows if partitioner(name, row) == part]
            _write_table(name, part_rows, folder / f"{name}.parquet/{part}.parquet")
        return str(folder)


def _write_table(name: str, rows: list[dict[str, Any]], path: Path) -> None:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[type_name])
            for column, type_name in get_column_types(name).items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
