"""Tests for the change stream phase, from landed pages to committed tables."""

from __future__ import annotations

import json

import pytest

from dimkeeper.declarations import DEFAULT_TABLES, Declarations, parse_declarations
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.maintenance import rebuild
from dimkeeper.plans.setup import validate_filters, initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake, Transaction
from tests.builders import (
    DataFolderBuilder,
    make_entry,
    collect_sorted_rows,
    make_user_entry,
)

STREAM_DECLARATIONS = Declarations(DEFAULT_TABLES.streams)

# Each case uses its own customer and holds (pages of entries, expected user rows). User 1 is seeded as "old".
CASES = {
    "create, update and delete in one page": (
        [
            [
                make_user_entry(1, "CREATE", 2, "new"),
                make_user_entry(2, "UPDATE", 2, "newer"),
                make_user_entry(3, "DELETE", 1),
            ]
        ],
        [(1, "old", True), (2, "newer", False)],
    ),
    "the later page wins whatever its ids": (
        [
            [make_user_entry(9, "UPDATE", 1, "first")],
            [make_user_entry(2, "UPDATE", 1, "second")],
        ],
        [(1, "second", False)],
    ),
    "ids compare as numbers": (
        [
            [
                make_user_entry(10, "UPDATE", 1, "ten"),
                make_user_entry(9, "UPDATE", 1, "nine"),
            ]
        ],
        [(1, "ten", False)],
    ),
    "a deletion sent as an update keeps the name": (
        [[make_user_entry(1, "UPDATE", 1, "x", isDeleted=True)]],
        [(1, "old", True)],
    ),
    "the generic payload shape": (
        [
            [
                make_entry(1, "CREATE", id="2", email="generic"),
                make_entry(2, "UPDATE", id="1", op="delete"),
            ]
        ],
        [(1, "old", True), (2, "generic", False)],
    ),
    "created and deleted in one page leaves no row": (
        [[make_user_entry(1, "CREATE", 2, "brief"), make_user_entry(2, "DELETE", 2)]],
        [(1, "old", False)],
    ),
    "created and deleted in two pages leaves a flagged row": (
        [[make_user_entry(1, "CREATE", 2, "brief")], [make_user_entry(2, "DELETE", 2)]],
        [(1, "old", False), (2, "brief", True)],
    ),
    "an upsert revives": (
        [[make_user_entry(1, "DELETE", 1)], [make_user_entry(2, "UPDATE", 1, "old")]],
        [(1, "old", False)],
    ),
    "poison blocks nothing else": (
        [
            [
                make_user_entry(1, "CREATE", 2),
                make_user_entry(2, "CREATE", "not-a-number", "x", id="3"),
                None,
                make_user_entry(3, "UPDATE", 1, "new"),
            ]
        ],
        [(1, "new", False)],
    ),
    "a poison winner hides its page's good event": (
        [[make_user_entry(1, "UPDATE", 1, "hidden"), make_user_entry(2, "UPDATE", 1)]],
        [(1, "old", False)],
    ),
    "an entry without an id applies but loses to any other": (
        [
            [
                make_user_entry(1, "UPDATE", 1, "with id"),
                make_user_entry(None, "UPDATE", 1, "without"),
                make_user_entry(None, "CREATE", 2, "alone"),
            ]
        ],
        [(1, "with id", False), (2, "alone", False)],
    ),
    "an entry without an action does nothing": (
        [[make_user_entry(1, None, 1, "new")]],
        [(1, "old", False)],
    ),
}
CUSTOMER_ID_BY_CASE = {
    case: customer_id for customer_id, case in enumerate(CASES, start=100)
}


def setup_lake_and_landed_data(spark, base_dir, recording):
    data = DataFolder(spark, recording.write(base_dir))
    lake = Lake(spark, f"{base_dir}/lake")
    initialize_tables(lake, capture_layouts(STREAM_DECLARATIONS), data)
    return lake, data.landed()


def make_recording_with_saved_cursors():
    recording = DataFolderBuilder().add("sync_marks", next_seq_offset=6)
    return recording.add(
        "change_cursors", customer_id=1, tenant_id=2, next_change_offset=43
    )


@pytest.fixture(scope="module")
def captured(spark, tmp_path_factory):
    recording = make_recording_with_saved_cursors().cycle(
        (1, 2, 60), (3, 4, 46), (5, 6, 7), next_seq=9
    )
    recording.changes(43, 43, status=410)
    recording.changes(
        1, 44, make_user_entry(43, "CREATE", 1, "kept"), pair=(3, 4)
    ).changes(44, 44, pair=(3, 4), status=410)
    recording.changes(
        1,
        8,
        make_entry(1, "CREATE", "WORKSPACE", workspaceId="1", workspaceName="lab"),
        make_entry(2, "CREATE", "USERGROUP", groupId="1", groupName="staff"),
        *(
            make_entry(
                3 + rule_type,
                "CREATE",
                "RULE",
                ruleId=rule_type,
                name="rule",
                ruleType=rule_type,
            )
            for rule_type in range(5)
        ),
        make_entry(8, "ACTIVATE", "ACTIVATION", isForced=True),
        pair=(5, 6),
    )
    for case, (pages, _) in CASES.items():
        existing_user = {
            "dimension": "user",
            "entity_id": 1,
            "name": "old",
            "is_deleted": False,
        }
        recording.add(
            "stored_entities", customer_id=CUSTOMER_ID_BY_CASE[case], **existing_user
        )
        for entries in pages:
            recording.changes(1, 11, *entries, pair=(CUSTOMER_ID_BY_CASE[case], 1))
    recording.cycle((7, 8, 1), (9, 9, 1), next_seq=11)
    recording.changes(
        1, 2, make_user_entry(1, "CREATE", 1, "voided"), pair=(7, 8)
    ).changes(1, 2, pair=(9, 9), status=503)

    lake, landed = setup_lake_and_landed_data(
        spark, tmp_path_factory.mktemp("stream"), recording
    )
    return lake, landed, sync(lake, landed, STREAM_DECLARATIONS).stream


@pytest.mark.parametrize("case", CASES)
def test_merge_produces_expected_users(captured, case):
    users_df = captured[0].snapshot().read_customer("user", CUSTOMER_ID_BY_CASE[case])
    assert (
        collect_sorted_rows(users_df, "user_id", "name", "is_deleted") == CASES[case][1]
    )


def test_routes_entries_to_target_tables_with_page_customer_id(captured):
    lake = captured[0]
    assert collect_sorted_rows(lake.read("workspace")) == [(5, 1, "lab", False)]
    assert collect_sorted_rows(lake.read("group")) == [(5, 1, "staff", False)]
    assert collect_sorted_rows(lake.read("llm_access_rule"), "llm_access_rule_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(lake.read("mcp_access_rule"), "mcp_access_rule_id") == [
        (2,),
        (3,),
    ]


def test_audits_every_entity_type_with_both_payloads(captured):
    audit_df = captured[0].snapshot().read_customer("audit", 5)
    assert audit_df.count() == 8
    (payloads,) = collect_sorted_rows(
        audit_df.where("entity_type = 'ACTIVATION'"), "machine_payload", "human_payload"
    )
    assert [json.loads(payload) for payload in payloads] == [
        {"isForced": True},
        {"shown": True},
    ]


def test_http_410_advances_cursor_past_head_and_keeps_earlier_changes(captured):
    lake = captured[0]
    assert collect_sorted_rows(lake.read("change_cursor").where("customer_id < 6")) == [
        (1, 2, 61),
        (3, 4, 47),
        (5, 6, 8),
    ]
    assert collect_sorted_rows(lake.snapshot().read_customer("user", 3), "name") == [
        ("kept",)
    ]


def test_failed_cycle_does_not_write_rows_or_advance_cursors(captured):
    snapshot = captured[0].snapshot()
    assert all(
        snapshot.read_customer(table, 7).isEmpty()
        for table in ("user", "audit", "change_cursor")
    )
    assert collect_sorted_rows(snapshot.read("registry_cursor")) == [(9,)]


def test_sync_commits_once_and_reports_row_counts(captured):
    lake, _, report = captured
    assert (report.committed, lake.latest_version()) == (True, 2)
    assert report.counts["user"] == {
        "inserted": 5,
        "updated": 6,
        "deleted": 5,
        "skipped": 3,
    }
    # One null element, two entries without an id and one without an action can't be audited.
    assert report.counts["audit"] == {
        "inserted": lake.read("audit").count(),
        "skipped": 4,
    }


def test_rerun_commits_nothing(captured):
    lake, landed, _ = captured
    assert str(sync(lake, landed, STREAM_DECLARATIONS).stream) == "nothing to commit"
    assert lake.latest_version() == 2


@pytest.mark.parametrize(
    ("stale_rows", "registry_cursor"), [(0, 6), (999, 6), (1000, 1100)]
)
def test_stale_registry_rows_advance_cursor_only_when_page_is_full(
    spark, tmp_path, stale_rows, registry_cursor
):
    lake, landed = setup_lake_and_landed_data(
        spark,
        tmp_path,
        make_recording_with_saved_cursors().cycle(
            *[(1, 2, 40)] * stale_rows, next_seq=1100
        ),
    )
    assert sync(lake, landed, STREAM_DECLARATIONS).stream.committed == (
        registry_cursor != 6
    )
    assert collect_sorted_rows(lake.read("registry_cursor")) == [(registry_cursor,)]
    assert collect_sorted_rows(lake.read("change_cursor")) == [(1, 2, 43)]


def test_failed_write_commits_nothing_and_next_run_recovers(
    spark, tmp_path, monkeypatch
):
    recording = (
        make_recording_with_saved_cursors()
        .cycle((1, 2, 43), next_seq=7)
        .changes(43, 44, make_user_entry(43, "CREATE", 1, "new"))
    )
    lake, landed = setup_lake_and_landed_data(spark, tmp_path, recording)

    def raise_disk_full(*_):
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no space"):
        patch.setattr(Transaction, "append", raise_disk_full)
        sync(lake, landed, STREAM_DECLARATIONS)
    assert lake.latest_version() == 1

    sync(lake, landed, STREAM_DECLARATIONS)
    assert collect_sorted_rows(lake.read("user")) == [(1, 1, "new", False)]
    assert (
        lake.read("audit").count(),
        collect_sorted_rows(lake.read("change_cursor")),
    ) == (1, [(1, 2, 44)])


def test_filter_on_envelope_fields_applies_to_capture_and_rebuild(spark, tmp_path):
    tables = parse_declarations("""
        [[stream]]
        table = "invited_user"
        entity_type = "USER"
        filter = "{entry.action} = 'CREATE' AND {entry.changedBy} != {userId:bigint}"
        keys = [{ name = "user_id", fields = ["userId"], type = "bigint" }]
    """)
    actions = [(1, "CREATE"), (2, "UPDATE"), (7, "CREATE")]
    entries = [
        make_entry(user_id, action, userId=user_id, action="CREATE")
        | {"changedBy": "7"}
        for user_id, action in actions
    ]
    data = DataFolder(
        spark, DataFolderBuilder().cycle().changes(1, 8, *entries).write(tmp_path)
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    validate_filters(spark, tables)
    initialize_tables(lake, capture_layouts(tables))
    sync(lake, data.landed(), tables)
    assert collect_sorted_rows(lake.read("invited_user")) == [(1, 1, False)]
    rebuild(lake, Stack(tables.streams))
    assert collect_sorted_rows(lake.read("invited_user")) == [(1, 1, False)]
