"""Test reports on small inputs with hand-computed expected rows."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

from dimkeeper.queries import QUERIES
from dimkeeper.sources.lake import Lake
from tests.builders import (
    NOON,
    DataFolderBuilder,
    make_entry,
    paged_body,
    collect_sorted_rows,
    make_user_entry,
)


def result(spark, folder, query_name, builder, *columns, **options):
    return collect_sorted_rows(
        QUERIES[query_name](spark, builder.write(folder), **options), *columns
    )


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def test_activation_rollup_uses_latest_activation(spark, tmp_path):
    def make_activation(**payload):
        return {"entity_type": "ACTIVATION", "machine_payload": json.dumps(payload)}

    builder = DataFolderBuilder()
    for change_id, entity_type in [
        (1, "USER"),
        (1, "USER"),
        (2, "activation"),
        (3, "RULE"),
        (4, "USER"),
    ]:
        builder.audit(change_id, activation_id=1, entity_type=entity_type)
    builder.audit(
        6,
        5,
        activation_id=1,
        **make_activation(modifiedTypes=["USER", "rule"], isForced="yes"),
    )
    builder.audit(
        5, 9, activation_id=1, **make_activation(modifiedTypes=["RULE"], isForced=False)
    )
    builder.audit(7, activation_id=2).audit(8).audit(9, activation_id=3)
    builder.audit(10, 1, activation_id=3, **make_activation(isForced="perhaps"))
    builder.audit(
        1,
        2,
        pair=(1, 3),
        activation_id=1,
        **make_activation(modifiedTypes=["USER"], isForced=0),
    )
    assert result(spark, tmp_path, "activation_rollup", builder) == [
        (
            1,
            2,
            1,
            2,
            4,
            ["RULE", "USER", "activation"],
            minutes_after_noon(5),
            True,
            ["RULE", "activation"],
        ),
        (1, 2, 2, 0, 1, ["USER"], None, None, None),
        (1, 2, 3, 1, 1, ["USER"], minutes_after_noon(1), None, ["USER"]),
        (1, 3, 1, 1, 0, [], minutes_after_noon(2), False, []),
    ]


def test_detects_id_gaps_between_entries_and_before_cursor(spark, tmp_path):
    builder = (
        DataFolderBuilder()
        .audit(3, 1)
        .audit(4, 2)
        .audit(4, 2)
        .audit(7, None)
        .audit(9, 3)
    )
    builder.audit(5, pair=(1, 3)).audit(1, 4, pair=(1, 4)).audit(3, 5, pair=(1, 4))
    for tenant, offset in (2, 12), (3, 6), (5, 100):
        builder.add(
            "change_cursors", customer_id=1, tenant_id=tenant, next_change_offset=offset
        )
    assert result(spark, tmp_path, "audit_id_gaps", builder) == [
        (1, 2, 5, 6, 2, minutes_after_noon(2), None, False),
        (1, 2, 8, 8, 1, None, minutes_after_noon(3), False),
        (1, 2, 10, 11, 2, minutes_after_noon(3), None, True),
        (1, 4, 2, 2, 1, minutes_after_noon(4), minutes_after_noon(5), False),
    ]


def test_tenant_list_requests_are_expected_from_first_cursor_advance(spark, tmp_path):
    builder = DataFolderBuilder().add(
        "change_cursors", customer_id=1, tenant_id=2, next_change_offset=5
    )
    builder.cycle().changes(1, 1, pair=(1, 3)).listing("tenant", pair=(1, 2))
    builder.cycle().changes(1, 2, pair=(1, 4)).changes(5, 6, status=500).listing(
        "tenant", pair=(1, 2)
    )
    builder.cycle().changes(1, 2, pair=(1, 3)).listing("tenant", pair=(1, 2)).listing(
        "tenant", pair=(1, 9)
    )
    builder.cycle().listing("tenant", pair=(1, 2)).listing(
        "tenant", pair=(1, 3), status=500
    )
    assert result(spark, tmp_path, "tenant_request_plan", builder) == [
        (1, 2, None, 3, 2, 3),
        (1, 3, 3, 2, 0, None),
    ]


def test_invalid_latest_event_masks_latest_valid_event_in_page(spark, tmp_path):
    upserts = (
        make_user_entry(2, "UPDATE", 1, "second"),
        make_user_entry(1, "UPDATE", 1, "first"),
        make_user_entry(3, "UPDATE", 1),
    )
    deletion = make_user_entry(None, "DELETE", 2, "gone"), make_user_entry(
        4, None, 2, "inert"
    )
    unmasked = (
        make_user_entry(5, "UPDATE", 3),
        make_user_entry(6, "UPDATE", 3, "wins"),
        make_user_entry(7, "UPDATE", 4),
    )
    builder = DataFolderBuilder().cycle().changes(1, 8, *upserts, *deletion, *unmasked)
    builder.changes(
        1,
        3,
        make_user_entry(1, "DELETE", 2),
        make_user_entry(2, "UPDATE", 1),
        pair=(1, 3),
    )
    builder.changes(
        1, 2, make_user_entry(1, "UPDATE", 1, "of another customer"), pair=(2, 2)
    )
    assert result(spark, tmp_path, "masked_change_report", builder) == [
        (2, "user", 1, 1, 3, 2, "upsert", "second", False),
        (2, "user", 2, 1, 4, None, "tombstone", None, True),
    ]


def test_reapplied_change_can_overwrite_newer_change(spark, tmp_path):
    replayed_entries = (
        make_user_entry(1, "UPDATE", 1, "old"),
        make_user_entry(2, "UPDATE", 2, "same"),
        make_user_entry(3, "UPDATE", 3, "old"),
    )
    builder = (
        DataFolderBuilder()
        .cycle()
        .changes(1, 4, *replayed_entries)
        .changes(
            4,
            6,
            make_user_entry(4, "UPDATE", 1, "new"),
            make_user_entry(5, "DELETE", 3),
        )
    )
    builder.changes(1, 4, *replayed_entries).changes(
        1, 2, make_user_entry(1, "UPDATE", 3, "counted by its own tenant"), pair=(1, 3)
    )
    assert result(spark, tmp_path, "reapplied_change_report", builder) == [
        (4, "user", 1, 1, 2, 1, 4, True, False),
        (4, "user", 2, 1, 2, 2, 2, False, False),
        (4, "user", 3, 1, 2, 3, 5, True, True),
    ]


def test_catalogue_change_feed_excludes_no_op_updates(spark, tmp_path):
    builder = DataFolderBuilder()
    model = {"modelCatalogueId": 1, "name": "m", "providerCatalogueId": 7}
    for overrides in (
        {},
        {},
        {"providerCatalogueId": 8},
        {"isDeleted": True},
        {"name": "renamed"},
    ):
        builder.cycle().listing("modelcatalogue", model | overrides)
    builder.listing(
        "tenant",
        {"tenantId": 2, "name": "east"},
        {"tenantId": 3, "isDeleted": True},
        pair=(5, 2),
    )
    assert result(spark, tmp_path, "catalogue_change_feed", builder) == [
        (1, 2, "model", None, 1, "insert", None, None, None, "m", 7),
        (3, 6, "model", None, 1, "update", "m", 7, False, "m", 8),
        (4, 8, "model", None, 1, "delete", "m", 8, False, "m", 8),
        (5, 10, "model", None, 1, "update", "m", 8, True, "renamed", 7),
        (5, 11, "tenant", 5, 2, "insert", None, None, None, "east", None),
    ]


def test_list_cursors_advance_monotonically_with_overlap_and_are_persisted(
    spark, tmp_path
):
    builder = DataFolderBuilder()
    for object_type, raw_cursor in ("modelcatalogue", "yesterday"), (
        "mcptoolcatalogue",
        "2026-03-10T14:00:00+01:00",
    ):
        builder.add(
            "catalogue_cursors", object_type=object_type, next_updated_since=raw_cursor
        )
    builder.cycle().listing("providercatalogue").listing(
        "modelcatalogue", None
    ).listing("mcptoolcatalogue", {})
    builder.clock = minutes_after_noon(-30)
    builder.cycle().listing("modelcatalogue", {})
    assert result(
        spark,
        tmp_path,
        "catalogue_cursor_advance",
        builder,
        lake_dir=f"{tmp_path}/lake",
    ) == [
        (2, "providercatalogue", "snapshot", None, 0, None),
        (3, "modelcatalogue", "snapshot", None, 1, minutes_after_noon(-1)),
        (
            4,
            "mcptoolcatalogue",
            "delta",
            minutes_after_noon(60),
            1,
            minutes_after_noon(60),
        ),
        (
            6,
            "modelcatalogue",
            "delta",
            minutes_after_noon(-1),
            1,
            minutes_after_noon(-1),
        ),
    ]
    assert collect_sorted_rows(
        Lake(spark, f"{tmp_path}/lake").read("catalogue_cursor")
    ) == [
        ("mcptoolcatalogue", "2026-03-10T13:00:00Z"),
        ("modelcatalogue", "2026-03-10T11:59:00Z"),
    ]


def test_field_changes_preserve_numeric_literals_and_nested_text(spark, tmp_path):
    before = '{"exact":0.12345678901234567891,"small":0.0001,"said":"0.00001, \\\\uD83D\\\\uDE00","nested":["😀"]}'
    after = '{"exact":0.12345678901234567892,"small": 12345678.5,"nested":{"a": [-0.00002, "😀 0.00003]"]}}'
    builder = (
        DataFolderBuilder()
        .audit(1, entity_id=1, human_payload=before)
        .audit(2, entity_id=1, human_payload=after)
    )
    assert result(
        spark,
        tmp_path,
        "audit_field_changes",
        builder,
        "field",
        "old_value",
        "new_value",
    ) == [
        ("exact", "0.12345678901234567891", "0.12345678901234567892"),
        ("nested", '["😀"]', '{"a":[-0.00002,"😀 0.00003]"]}'),
        ("said", "0.00001, \\uD83D\\uDE00", None),
        ("small", "0.0001", "12345678.5"),
    ]


def test_quoted_and_unquoted_high_precision_decimals_are_rounded_once(spark, tmp_path):
    fields = {"budgetName": 0.0001, "modelIds": [], "expiresAt": "2026-04-01T00:00:00Z"}
    amounts = "2.67499999999999999", "unquoted"
    budgets = [
        make_entry(n, "CREATE", "BUDGET", budgetId=n, limitAmount=amounts[n], **fields)
        for n in (0, 1)
    ]
    body = paged_body(budgets, 3).replace('"unquoted"', amounts[0])
    builder = (
        DataFolderBuilder()
        .cycle()
        .page("change_pages", body, customer_id=1, tenant_id=2, request_offset=1)
    )
    stored_rows = result(
        spark, tmp_path, "declared_table_sync", builder, "name", "limit_amount"
    )
    assert stored_rows == [("0.0001", Decimal("2.67"))] * 2
