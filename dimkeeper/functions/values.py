"""Strict casts from JSON field strings to typed values.

The API sends most numbers as strings, so every field is first read as a string and then cast here.
Unlike Spark's casts, these reject padding, partial dates and timestamps without a time zone.
Malformed values become null and never raise an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_INTEGER = r"[+-]?[0-9]+"
# The exponent is bounded because even try_cast raises on extremely large exponents.
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?"
_WORD = r"\w+"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE = _DATE + r"T[0-9]{2}:[0-9]{2}"
_SECOND = r":[0-9]{2}(\.[0-9]+)?"
_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

_TYPE_PATTERNS = {
    "bigint": _INTEGER,
    "int": _INTEGER,
    "double": _NUMBER,
    "boolean": _WORD,
    "date": _DATE,
}
_TYPE_ALIASES = {
    "varchar": "string",
    "text": "string",
    "integer": "int",
    "timestamptz": "timestamp",
    "timestamp with time zone": "timestamp",
}
_DECIMAL_TYPE = re.compile(r"decimal\((\d+)(?:, ?(\d+))?\)")
_ARRAY_TYPE = re.compile(r"array<(.+)>|(.+)\[\]")
_MAX_PRECISION = 38


def as_integer(text: str) -> str:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return as_type(text, "bigint")


def as_boolean(text: str) -> str:
    """Parse true/t/yes/y/1 or false/f/no/n/0 as a boolean, ignoring case."""
    return as_type(text, "boolean")


def as_timestamp(text: str) -> str:
    """Parse an ISO-8601 datetime with a Z suffix or UTC offset as a timestamp."""
    with_seconds = f"concat(left({text}, 16), ':00', substr({text}, 17))"
    return (
        f"CASE WHEN {_matches(text, _MINUTE + _SECOND + _ZONE)} THEN try_cast({text} AS timestamp)"
        f" WHEN {_matches(text, _MINUTE + _ZONE)} THEN try_cast({with_seconds} AS timestamp) END"
    )


def as_type(text: str, type_name: str) -> str:
    """Cast to a type normalized by ``canonical_type``. For array types, ``text`` is an array of strings."""
    if item_type := element_type(type_name):
        return f"transform({text}, element -> {as_type('element', item_type)})"
    if type_name == "string":
        return text
    if type_name == "timestamp":
        return as_timestamp(text)
    pattern = (
        _NUMBER if _DECIMAL_TYPE.fullmatch(type_name) else _TYPE_PATTERNS[type_name]
    )
    return (
        f"CASE WHEN {_matches(text, pattern)} THEN try_cast({text} AS {type_name}) END"
    )


def is_one_of(text: str, names: Iterable[str]) -> str:
    """Check whether ``text`` equals one of the declared ``names``, which must not contain quotes."""
    literals = ", ".join(f"'{name}'" for name in sorted(set(names)))
    return f"{text} IN ({literals})" if literals else "false"


def canonical_type(type_name: str) -> str:
    """Normalize a type name to its Spark SQL form. Raises ``ValueError`` for unsupported types."""
    normalized_name = type_name.strip().lower()
    item_type = element_type(normalized_name)
    scalar_type = _canonical_scalar(item_type or normalized_name)
    if scalar_type is None:
        raise ValueError(f"unknown type {type_name!r}")
    return f"array<{scalar_type}>" if item_type else scalar_type


def element_type(type_name: str) -> str | None:
    """Return the element type of an array type, or None for other types."""
    match = _ARRAY_TYPE.fullmatch(type_name)
    return (match[1] or match[2]) if match else None


def _canonical_scalar(type_name: str) -> str | None:
    if decimal_match := _DECIMAL_TYPE.fullmatch(type_name):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2] or 0)
        return (
            f"decimal({precision},{scale})"
            if max(scale, 1) <= precision <= _MAX_PRECISION
            else None
        )
    canonical_name = _TYPE_ALIASES.get(type_name, type_name)
    return (
        canonical_name
        if canonical_name in {"string", "timestamp", *_TYPE_PATTERNS}
        else None
    )


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"
