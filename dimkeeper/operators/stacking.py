"""A common row schema for several declared tables, so that a single plan can merge all of them.

A *stacked* row has the columns

* ``dimension``: the name of its table;
* ``customer_id``: null in a global table;
* ``key`` and ``attrs``: structs of the key columns and of the value columns;
* ``is_deleted``.

The structs have one slot per type and position: ``bigint_0`` holds a table's first bigint column,
``bigint_1`` its second. Tables share slots and leave unused ones null, so the row
stays narrow however many tables are declared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from dimkeeper.declarations import Column, Table, payload_schema
from dimkeeper.frames import union

ROW_KEY = ["customer_id", "key", "dimension"]

TableT = TypeVar("TableT", bound=Table)


class Stack(Generic[TableT]):
    """A collection of declared tables, with conversions between their schemas and the stacked schema."""

    def __init__(self, tables: Iterable[TableT]) -> None:
        self._tables = {table.name: table for table in tables}
        self._key_types = _slot_types(table.keys for table in self)
        # Even a stack of link tables needs a struct in ``attrs``, because null marks a tombstone.
        self._attr_types = _slot_types(table.values for table in self) or {
            "unused": "boolean"
        }

    def __iter__(self) -> Iterator[TableT]:
        return iter(self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, name: str) -> TableT:
        return self._tables[name]

    @property
    def payload_schema(self) -> str:
        return payload_schema(self)

    def key_of(self, table: Table, column_expr: Callable[[Column], str]) -> str:
        """Return SQL for a table's ``key`` struct, using ``column_expr`` to build each field."""
        return _struct_expr(self._key_types, table.keys, column_expr)

    def attrs_of(self, table: Table, column_expr: Callable[[Column], str]) -> str:
        """Return SQL for a table's ``attrs`` struct, using ``column_expr`` to build each field."""
        return _struct_expr(self._attr_types, table.values, column_expr)

    def first_key(self, table: Table) -> str:
        """Return SQL for a table's first key column in stacked rows; it is null for rows of other tables."""
        return f"IF(dimension = '{table.name}', key.{next(iter(_assign_slots(table.keys)))}, NULL)"

    def has_key(self, row: str) -> str:
        """Return SQL that checks all key columns are non-null in ``row``, a struct with the stacked columns."""
        return self._all_present(row, "key", lambda table: table.keys)

    def has_values(self, row: str) -> str:
        """Return SQL that checks all value columns are non-null in ``row``, a struct with the stacked columns."""
        return self._all_present(row, "attrs", lambda table: table.values)

    def stack(
        self,
        read_table: Callable[[str], DataFrame],
        include: Container[str] | None = None,
        *extra_cols: str,
    ) -> DataFrame:
        """Read all tables (or those in ``include``) by name and union them as stacked rows with ``extra_cols``."""
        return union(
            *(
                read_table(table.name).selectExpr(
                    f"'{table.name}' AS dimension",
                    (
                        "customer_id"
                        if table.per_customer
                        else "bigint(NULL) AS customer_id"
                    ),
                    f"{self.key_of(table, _quoted_name)} AS key",
                    f"{self.attrs_of(table, _quoted_name)} AS attrs",
                    "is_deleted",
                    *extra_cols,
                )
                for table in self
                if include is None or table.name in include
            )
        )

    def unstack(self, stacked_df: DataFrame, name: str, *extra_cols: str) -> DataFrame:
        """Select one table's rows and restore its declared columns, followed by ``extra_cols``."""
        table = self[name]
        return stacked_df.where(f"dimension = '{name}'").selectExpr(
            *(["customer_id"] if table.per_customer else []),
            *(
                f"key.{slot} AS `{column.name}`"
                for slot, column in _assign_slots(table.keys).items()
            ),
            *(
                f"attrs.{slot} AS `{column.name}`"
                for slot, column in _assign_slots(table.values).items()
            ),
            "is_deleted",
            *extra_cols,
        )

    def _all_present(
        self, row: str, struct: str, get_columns: Callable[[Table], Sequence[Column]]
    ) -> str:
        predicates = {
            table.name: " AND ".join(
                f"{row}.{struct}.{slot} IS NOT NULL"
                for slot in _assign_slots(get_columns(table))
            )
            or "true"
            for table in self
        }
        if len(set(predicates.values())) == 1:
            return f"({next(iter(predicates.values()))})"
        cases = " ".join(
            f"WHEN '{name}' THEN {predicate}" for name, predicate in predicates.items()
        )
        return f"CASE {row}.dimension {cases} END"


def _assign_slots(columns: Sequence[Column]) -> dict[str, Column]:
    type_counts: Counter[str] = Counter()
    slots = {}
    for column in columns:
        type_prefix = "_".join(re.findall(r"\w+", column.type))
        slots[f"{type_prefix}_{type_counts[type_prefix]}"] = column
        type_counts[type_prefix] += 1
    return slots


def _slot_types(column_lists: Iterable[Sequence[Column]]) -> dict[str, str]:
    return {
        slot: column.type
        for columns in column_lists
        for slot, column in _assign_slots(columns).items()
    }


def _struct_expr(
    slot_types: dict[str, str],
    columns: Sequence[Column],
    column_expr: Callable[[Column], str],
) -> str:
    values = {
        slot: column_expr(column) for slot, column in _assign_slots(columns).items()
    }
    fields = (
        f"'{slot}', {values.get(slot, f'CAST(NULL AS {type_name})')}"
        for slot, type_name in slot_types.items()
    )
    return f"named_struct({', '.join(fields)})"


def _quoted_name(column: Column) -> str:
    return f"`{column.name}`"
