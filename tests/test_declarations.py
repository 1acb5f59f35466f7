from __future__ import annotations

import pytest

from dimkeeper.declarations import (
    DEFAULT_TABLES,
    Column,
    DeclarationError,
    load_declarations,
    parse_declarations,
)

KEYS_TOML = (
    'keys = [{ name = "widget_id", fields = ["widgetId", "id"], type = "bigint" }]'
)
STREAM_TOML = f'[[stream]]\ntable = "widget"\nentity_type = "WIDGET"\n{KEYS_TOML}\n'
LIST_TOML = f'[[list]]\ntable = "widget"\nobject_type = "widgets"\n{KEYS_TOML}\n'


def test_default_tables_are_ordered_parents_first():
    assert [table.name for table in DEFAULT_TABLES.tables] == [
        *("workspace", "user", "group", "llm_access_rule", "mcp_access_rule"),
        *("provider", "model", "mcp_server", "mcp_tool", "tenant"),
    ]
    assert [table.name for table in DEFAULT_TABLES.lists if table.per_tenant] == [
        "tenant"
    ]


def test_values_filter_and_per_tenant_are_optional(tmp_path):
    path = tmp_path / "tables.toml"
    path.write_text(STREAM_TOML + LIST_TOML.replace('"widget"', '"gadget"'))
    stream_table, list_table = load_declarations(path).tables
    assert (stream_table.values, stream_table.filter, stream_table.per_customer) == (
        (),
        None,
        True,
    )
    assert stream_table.keys == (Column("widget_id", ["widgetId", "id"], "bigint"),)
    assert not list_table.per_customer


@pytest.mark.parametrize(
    ("spelled", "canonical"),
    [
        ("VARCHAR", "string"),
        ("DECIMAL(10, 2)", "decimal(10,2)"),
        ("BIGINT[]", "array<bigint>"),
        ("array<text>", "array<string>"),
        ("TIMESTAMP WITH TIME ZONE", "timestamp"),
    ],
)
def test_sql_type_aliases_are_normalized(spelled, canonical):
    assert Column("a", ["a"], spelled).type == canonical


@pytest.mark.parametrize(
    ("toml", "complaint"),
    [
        (STREAM_TOML.replace(KEYS_TOML, ""), "at least one key"),
        (LIST_TOML.replace(KEYS_TOML, "keys = []"), "at least one key"),
        (STREAM_TOML.replace('["widgetId", "id"]', "[]"), "at least one field"),
        (STREAM_TOML.replace('["widgetId", "id"]', '"id"'), "at least one field"),
        (STREAM_TOML.replace("widgetId", "a'b"), "field name"),
        (STREAM_TOML.replace("widget_id", "widget id"), "column name"),
        (STREAM_TOML.replace("widget_id", "customer_id"), "added by the capture"),
        (STREAM_TOML + KEYS_TOML.replace("keys", "values"), "declared twice"),
        (STREAM_TOML.replace("bigint", "hugeint"), "unknown type"),
        (STREAM_TOML.replace("bigint", "decimal(2,5)"), "unknown type"),
        (STREAM_TOML.replace("bigint", "bigint[][]"), "unknown type"),
        (STREAM_TOML.replace("WIDGET", "widget"), "entity type"),
        (STREAM_TOML.replace("entity_type", "entity"), "entity"),
        (LIST_TOML.replace("widgets", "../widgets"), "object type"),
        (LIST_TOML + 'per_tenant = "no"', "true or false"),
        (STREAM_TOML + 'filter = " "', "one predicate"),
        (STREAM_TOML + 'filter = "{a} = 1; SELECT 1"', "one predicate"),
        (STREAM_TOML + 'filter = "{a:money} = 1"', "unknown type"),
        (
            STREAM_TOML
            + 'values = [{ name = "ids", fields = ["id"], type = "bigint[]" }]',
            "also read as",
        ),
    ],
)
def test_invalid_declaration_error_includes_table_name(toml, complaint):
    with pytest.raises(DeclarationError, match=f"^table 'widget': .*{complaint}"):
        parse_declarations(toml)


@pytest.mark.parametrize(
    ("toml", "complaint"),
    [
        ("", "no table is declared"),
        (f"list = []\n{STREAM_TOML}", "at least one table"),
        (STREAM_TOML.replace("stream", "streams"), "unknown section"),
        (STREAM_TOML + STREAM_TOML, "'widget' is declared twice"),
        (STREAM_TOML + LIST_TOML, "'widget' is declared twice"),
        (STREAM_TOML.replace('"widget"', '"audit"'), "keeps itself"),
        (STREAM_TOML.replace('"widget"', '"a/b"'), "table name"),
        (
            LIST_TOML + LIST_TOML.replace('"widget"', '"gadget"') + "per_tenant = true",
            "both global and per tenant",
        ),
    ],
)
def test_invalid_declaration_set_is_rejected(toml, complaint):
    with pytest.raises(DeclarationError, match=complaint):
        parse_declarations(toml)
