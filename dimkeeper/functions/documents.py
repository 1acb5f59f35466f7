"""Strict JSON parsing on top of ``from_json``.

``from_json`` ignores trailing content after the first value, and it reports malformed JSON and
schema mismatches the same way. A capture job must distinguish them: malformed JSON fails the
cycle, while a schema mismatch only makes some fields null.
"""

from __future__ import annotations

import secrets

# Randomly generated in each process so that it can't collide with input data.
_SENTINEL_TOKEN = f"s{secrets.token_hex(12)}_"
_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_unfit')"
# Matches, from the decimal point on, an unquoted number that a double could round or format in scientific notation.
_LONG_DECIMAL = r"\.(?:\d{8}|(?<=\d{8}\.)|(?<=0\.)000)\d*[eE\s,}\]]"


def parse(text: str, schema: str) -> str:
    """Parse valid JSON with a schema. Fields that don't match the schema become null."""
    return f"from_json({text}, '{schema}', {_JSON_OPTIONS})"


def parse_json_strict(text: str, schema: str) -> str:
    """Parse ``text`` as an array element followed by a sentinel, forcing the parser to consume all of it.

    The sentinel and the array's key are random, so the input can't close the array and forge the rest.
    Structs gain a ``_seal`` field. Inspect the result with ``matches_schema`` and ``get_parsed_value``.
    """
    return f"transform(array({parse_with_sentinel(text, schema)}), parsed -> {check_sentinel('parsed', schema)})[0]"


def parse_with_sentinel(text: str, schema: str) -> str:
    """Build the parsing step of ``parse_json_strict``.

    Select it as a separate column to avoid copying a large document for the sentinel check.
    """
    wrapped_json = f"""concat('{{"{_SENTINEL_TOKEN}":[', {text}, ',{_build_sentinel(schema)[0]}]}}')"""
    return parse(
        wrapped_json,
        f"{_SENTINEL_TOKEN} array<{sentinel_compatible_schema(schema)}>, _unfit string",
    )


def check_sentinel(parsed: str, schema: str) -> str:
    """Build the validation step of ``parse_json_strict`` for a column produced by ``parse_with_sentinel``."""
    is_sentinel = _build_sentinel(schema)[1].format(
        f"get({parsed}.{_SENTINEL_TOKEN}, 1)"
    )
    is_valid = f"coalesce({parsed}._unfit IS NULL AND array_size({parsed}.{_SENTINEL_TOKEN}) = 2 AND {is_sentinel}, false)"
    return (
        f"named_struct('fits', {is_valid}, 'value', get({parsed}.{_SENTINEL_TOKEN}, 0))"
    )


def _build_sentinel(schema: str) -> tuple[str, str]:
    """Return a JSON sentinel that matches the schema and a SQL predicate template that detects it."""
    if schema.startswith("struct"):
        return f'{{"_seal":"{_SENTINEL_TOKEN}"}}', f"{{}}._seal = '{_SENTINEL_TOKEN}'"
    if schema.startswith("map"):
        return (
            f'{{"{_SENTINEL_TOKEN}":null}}',
            f"map_contains_key({{}}, '{_SENTINEL_TOKEN}')",
        )
    return f'"{_SENTINEL_TOKEN}"', f"{{}} = '{_SENTINEL_TOKEN}'"


def sentinel_compatible_schema(schema: str) -> str:
    """Return the type of the value parsed by ``parse_json_strict``, which adds a sentinel field to structs."""
    if not schema.startswith("struct<"):
        return schema
    return f"struct<_seal: string{'' if schema == 'struct<>' else ', '}{schema.removeprefix('struct<')}"


def matches_schema(parse_result: str) -> str:
    """Check whether the input was exactly one JSON value matching the schema. Never null."""
    return f"{parse_result}.fits"


def get_parsed_value(parse_result: str) -> str:
    """Extract the parsed value, which is only meaningful where ``matches_schema`` is true."""
    return f"{parse_result}.value"


def preserve_number_literals(json: str) -> str:
    """Replace numbers that a double would round or format in scientific notation with tagged strings.

    ``from_json`` converts every fractional number to a double, even when reading it as a string. Any
    string read from the result must be passed through ``restore_number_literals``.
    """
    lossy_number_pattern = rf"(?=-?\d++{_LONG_DECIMAL})-?(?:0|[1-9]\d*+)\.\d++(?:[eE][+-]?\d++)?(?=\s*+[,}}\]])"
    skip_pattern = (
        rf'[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{lossy_number_pattern})[\d.eE+-]++'
    )
    tagged_json = rf"""regexp_replace({json}, r'\G((?:{skip_pattern})*+)({lossy_number_pattern})', '$1"{_SENTINEL_TOKEN}$2"')"""
    return f"IF({json} RLIKE r'{_LONG_DECIMAL}', {tagged_json}, {json})"


def restore_number_literals(text: str) -> str:
    """Restore the original number literals in a string read from ``preserve_number_literals`` output."""
    untagged_text = rf"""regexp_replace({text}, r'\A{_SENTINEL_TOKEN}|"{_SENTINEL_TOKEN}([^"]*)"', '$1')"""
    return f"IF(contains({text}, '{_SENTINEL_TOKEN}'), {untagged_text}, {text})"


def restore_member_literals(members: str, json: str) -> str:
    """Restore the original literals in ``members``, a string map parsed from ``preserve_number_literals(json)``."""
    is_nested = (
        f"schema_of_variant({parse(json, 'map<string, variant>')}[name]) != 'STRING'"
    )
    unescaped_text = rf"IF(contains(text, r'\uD') AND {is_nested}, {_unescape_supplementary_chars('text')}, text)"
    return f"transform_values(transform_values({members}, (name, text) -> {unescaped_text}), (_, text) -> {restore_number_literals('text')})"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value of any type."""
    return f"exists(array({parse_json_strict(text, 'string')}), sealed -> {matches_schema('sealed')})"


def parse_array_elements(texts: str, variants: str, schema: str) -> str:
    """Parse array elements individually, so that an invalid element doesn't affect the others.

    The same elements are passed as both strings and variants, because only a variant distinguishes
    an object from a string that contains a serialized object.
    """
    return (
        f"zip_with({texts}, coalesce({variants}, array()), (text, typed) ->"
        f" IF(schema_of_variant(typed) = 'STRING', NULL, {parse('text', schema)}))"
    )


def may_parse_lossily(json: str) -> str:
    """Check whether a string in ``json`` could be mistaken for an object, or a number could exceed double precision."""
    return f"""(contains({json}, '"{{') OR {json} RLIKE r'{_LONG_DECIMAL}')"""


def to_lossless_json(text: str, variant: str) -> str:
    """Serialize a value as compact JSON from its ``text`` form and, if available, its ``variant`` form.

    The text preserves field order, so the variant is used only where the text is lossy.
    """
    variant_json = f"nullif(to_json({variant}), 'null')"
    return rf"IF({variant_json} RLIKE r'\A[^{{]|{_LONG_DECIMAL}', {variant_json}, {_unescape_supplementary_chars(text)})"


def _unescape_supplementary_chars(json: str) -> str:
    """Undo Spark's escaping of characters above U+FFFF by JSON-encoding all but those escapes and reparsing."""
    quoted = (
        rf"regexp_replace(to_json(array({json})), r'(\\{{4}})|\\(\\uD[89A-F])', '$1$2')"
    )
    return rf"IF(contains({json}, r'\uD'), {parse(quoted, 'array<string>')}[0], {json})"
