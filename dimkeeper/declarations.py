"""Declarations of the captured tables: each table's source and its field-to-column mapping.

Declarations are validated on construction, before any data is read. An invalid declaration fails
the job with an error naming the table, because a silently skipped table would be noticed much later.
"""

from __future__ import annotations

import re
import tomllib
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path
from string import Formatter
from typing import Any

from dimkeeper.functions.documents import restore_number_literals
from dimkeeper.functions.envelope import ENVELOPE, envelope_value
from dimkeeper.functions.values import as_type, canonical_type, element_type

_FIELD_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_ENTITY_TYPE = re.compile(r"[A-Z][A-Z0-9_]*")
_OBJECT_TYPE = re.compile(r"[a-z][a-z0-9]*")

_RESERVED_COLUMNS = {"customer_id", "is_deleted", "customer_bucket", "write_id"}
_RESERVED_TABLES = {
    "audit",
    "audit_head",
    "captured_page",
    "catalogue_cursor",
    "catalogue_revision",
    "change_cursor",
    "change_gap",
    "registry_cursor",
}
_FRACTIONAL_TYPES = ("string", "double", "decimal")
_ENVELOPE_PLACEHOLDERS = {
    f"entry.{field}": column for column, (field, _) in ENVELOPE.items()
}

# Payload fields that the API uses to mark deletes. They are read for every table.
DELETION_FIELDS = ("isDeleted", "op")


class DeclarationError(ValueError):
    """Raised when a table declaration is invalid."""


@dataclass(frozen=True)
class Column:
    """A column populated from the first non-null field in ``fields``, even if that value is malformed."""

    name: str
    fields: Sequence[str]
    type: str

    def __post_init__(self) -> None:
        _validate_pattern("column name", self.name, _NAME)
        if isinstance(self.fields, str) or not self.fields:
            raise DeclarationError(
                f"column {self.name!r} needs a list of at least one field"
            )
        for field in self.fields:
            _validate_pattern("field name", field, _FIELD_NAME)
        object.__setattr__(self, "fields", tuple(self.fields))
        try:
            object.__setattr__(self, "type", canonical_type(str(self.type)))
        except ValueError as error:
            raise DeclarationError(f"column {self.name!r} has {error}") from error

    def read_from(self, payload: str) -> str:
        """Return SQL that extracts this column from ``payload``, a struct matching ``payload_schema``."""
        raw_expr = "coalesce({})".format(
            ", ".join(f"{payload}.`{field}`" for field in self.fields)
        )
        if element_type(self.type):
            raw_expr = f"transform({raw_expr}, written -> {restore_number_literals('written')})"
        elif self.type.startswith(_FRACTIONAL_TYPES):
            raw_expr = restore_number_literals(raw_expr)
        return as_type(raw_expr, self.type)


@dataclass(frozen=True, kw_only=True)
class Table(ABC):
    """Base class for stream-fed and list-fed tables. A table without ``values`` is a link table."""

    name: str
    keys: Sequence[Column] = ()
    values: Sequence[Column] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "values", tuple(self.values))
        with _table_error_context(self.name):
            self._check()

    def _check(self) -> None:
        _validate_pattern("table name", self.name, _NAME)
        if self.name.lower() in _RESERVED_TABLES:
            raise DeclarationError(
                "the name belongs to a table that the capture keeps itself"
            )
        if not self.keys:
            raise DeclarationError("at least one key column is needed")
        names = [column.name.lower() for column in self.columns]
        if reserved := _RESERVED_COLUMNS.intersection(names):
            raise DeclarationError(
                f"column {min(reserved)!r} is added by the capture and can't be declared"
            )
        if duplicate := _find_duplicate(names):
            raise DeclarationError(f"column {duplicate!r} is declared twice")

    @property
    def columns(self) -> tuple[Column, ...]:
        return (*self.keys, *self.values)

    @property
    def inputs(self) -> tuple[Column, ...]:
        """All columns read from the payload for this table, including those that aren't stored."""
        return self.columns

    @property
    def per_customer(self) -> bool:
        """Whether rows are scoped to the customer of their source page."""
        return True

    @property
    @abstractmethod
    def source_type(self) -> str:
        """The API entity type or object type that feeds this table."""

    def filter_on(self, payload: str, entry: str | None = None) -> str:
        """Return a SQL predicate for whether a ``payload`` of this source type is routed to this table.

        Envelope fields are read from the ``entry`` struct if given, otherwise from the audit log's columns.
        """
        return "true"


@dataclass(frozen=True, kw_only=True)
class StreamTable(Table):
    """A table populated from the change entries of one entity type.

    ``filter`` is a Spark SQL predicate used to route one entity type to several tables. The placeholder
    ``{field}`` expands to a payload field as a string, and ``{field:type}`` casts it to the given type.
    ``{entry.action}``, ``{entry.changedBy}``, etc. expand to envelope fields, typed as in the audit log.
    """

    entity_type: str
    filter: str | None = None

    def _check(self) -> None:
        super()._check()
        _validate_pattern("entity type", self.entity_type, _ENTITY_TYPE)
        if self.filter is not None and (
            not (self._filter_inputs() or self.envelope_inputs) or ";" in self.filter
        ):
            raise DeclarationError(
                "a filter must be one predicate over at least one {field}"
            )

    @property
    def inputs(self) -> tuple[Column, ...]:
        return (*self.columns, *self._filter_inputs())

    @property
    def source_type(self) -> str:
        return self.entity_type

    @property
    def envelope_inputs(self) -> list[str]:
        """The envelope columns referenced by the filter."""
        return [source for _, source in self._filter_parts() if isinstance(source, str)]

    def filter_on(self, payload: str, entry: str | None = None) -> str:
        def render_placeholder(source: Column | str) -> str:
            if isinstance(source, Column):
                return source.read_from(payload)
            return envelope_value(entry, source) if entry else source

        parts = [
            text + (f"({render_placeholder(source)})" if source else "")
            for text, source in self._filter_parts()
        ]
        return f"({''.join(parts)})" if parts else "true"

    def _filter_inputs(self) -> list[Column]:
        return [
            source for _, source in self._filter_parts() if isinstance(source, Column)
        ]

    def _filter_parts(self) -> Iterator[tuple[str, Column | str | None]]:
        """Yield each literal segment of the filter with the payload field or envelope column that follows it."""
        for text, field, type_name, _ in Formatter().parse(self.filter or ""):
            if field in _ENVELOPE_PLACEHOLDERS and not type_name:
                yield text, _ENVELOPE_PLACEHOLDERS[field]
            else:
                yield text, (
                    None
                    if field is None
                    else Column("filtered", [field], type_name or "string")
                )


@dataclass(frozen=True, kw_only=True)
class ListTable(Table):
    """A table populated from the lists of one object type: a single global list, or one ``per_tenant``."""

    object_type: str
    per_tenant: bool = False

    def _check(self) -> None:
        super()._check()
        _validate_pattern("object type", self.object_type, _OBJECT_TYPE)
        if not isinstance(self.per_tenant, bool):
            raise DeclarationError("per_tenant must be true or false")

    @property
    def per_customer(self) -> bool:
        return self.per_tenant

    @property
    def source_type(self) -> str:
        return self.object_type


@dataclass(frozen=True)
class Declarations:
    """All table declarations for a capture job, in the order they are applied."""

    streams: Sequence[StreamTable] = ()
    lists: Sequence[ListTable] = ()

    def __post_init__(self) -> None:
        if not self.tables:
            raise DeclarationError("no table is declared, so nothing would be captured")
        if duplicate := _find_duplicate(table.name.lower() for table in self.tables):
            raise DeclarationError(f"table {duplicate!r} is declared twice")
        if conflicting_type := _find_duplicate(
            object_type
            for object_type, _ in {
                (table.object_type, table.per_tenant) for table in self.lists
            }
        ):
            raise DeclarationError(
                f"object type {conflicting_type!r} is declared both global and per tenant"
            )
        payload_schema(self.streams)
        payload_schema(self.lists)

    @property
    def tables(self) -> tuple[Table, ...]:
        return (*self.streams, *self.lists)

    def only(self, *names: str) -> Declarations:
        """Return the declarations for the named tables only."""
        if unknown := set(names) - {table.name for table in self.tables}:
            raise DeclarationError(f"table {min(unknown)!r} is not declared")
        return Declarations(
            [table for table in self.streams if table.name in names],
            [table for table in self.lists if table.name in names],
        )


def payload_schema(tables: Iterable[Table]) -> str:
    """Build a struct schema of all payload fields the tables read, typed as strings or string arrays."""
    field_ddls = {field.lower(): f"`{field}`: string" for field in DELETION_FIELDS}
    for table in tables:
        for column in table.inputs:
            for field in column.fields:
                field_ddl = f"`{field}`: {'array<string>' if element_type(column.type) else 'string'}"
                if field_ddls.setdefault(field.lower(), field_ddl) != field_ddl:
                    raise DeclarationError(
                        f"table {table.name!r}: field {field_ddl} is also read as {field_ddls[field.lower()]}"
                    )
    return f"struct<{', '.join(field_ddls.values())}>"


def parse_declarations(toml: str) -> Declarations:
    """Parse declarations from a TOML string with ``[[stream]]`` and ``[[list]]`` blocks."""
    config = tomllib.loads(toml)
    for section, blocks in config.items():
        if section not in ("stream", "list"):
            raise DeclarationError(f"unknown section {section!r}")
        if not blocks or not isinstance(blocks, list):
            raise DeclarationError(f"section {section!r} must list at least one table")
    return Declarations(
        [_parse_table(block, StreamTable) for block in config.get("stream", [])],
        [_parse_table(block, ListTable) for block in config.get("list", [])],
    )


def load_declarations(path: str | Path) -> Declarations:
    return parse_declarations(Path(path).read_text(encoding="utf-8"))


def _parse_table(block: Mapping[str, Any], table_cls: type[Table]) -> Any:
    options = dict(block)
    name = options.pop("table", None)
    with _table_error_context(name):
        for role in ("keys", "values"):
            options[role] = [Column(**column) for column in options.get(role, [])]
        return table_cls(name=name, **options)


@contextmanager
def _table_error_context(table: object) -> Iterator[None]:
    """Prefix validation errors with the table name. Missing or unknown options surface as a TypeError."""
    prefix = f"table {table!r}: "
    try:
        yield
    except (TypeError, ValueError) as error:
        raise DeclarationError(prefix + str(error).removeprefix(prefix)) from error


def _validate_pattern(label: str, value: object, pattern: re.Pattern[str]) -> None:
    if not isinstance(value, str) or not pattern.fullmatch(value):
        raise DeclarationError(f"{label} {value!r} doesn't match {pattern.pattern}")


def _find_duplicate(names: Iterable[str]) -> str | None:
    return next((name for name, count in Counter(names).items() if count > 1), None)


DEFAULT_TABLES = parse_declarations(
    files(__package__).joinpath("tables.toml").read_text(encoding="utf-8")
)
