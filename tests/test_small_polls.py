"""Test that a small incremental sync reads and rewrites only a small part of a large lake."""

from __future__ import annotations

import re

import pytest

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.session import UNSLICED_ROWS
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake, Snapshot
from tests.builders import DataFolderBuilder, collect_sorted_rows, make_user_entry

USER_DECLARATIONS = DEFAULT_TABLES.only("user")


@pytest.fixture(scope="module")
def small_poll(spark, tmp_path_factory):
    """Sync two changes into a single-bucket, multi-file lake; return before/after snapshots and the sync's reads."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("small-poll")
    builder = DataFolderBuilder()
    session.conf.set(UNSLICED_ROWS.key, "400")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for i in range(8000):
        user = {
            "customer_id": i // 100,
            "entity_id": i,
            "name": "old",
            "is_deleted": False,
        }
        builder.add("stored_entities", dimension="user", **user).audit(
            i, pair=(i // 100, 2)
        )
    builder.cycle().changes(
        1, 2, make_user_entry(4321, "UPDATE", 4350, "new"), pair=(43, 2)
    )
    builder.changes(1, 2, make_user_entry(4567, "UPDATE", 4550, "old"), pair=(45, 2))
    data = DataFolder(session, builder.write(folder))
    lake = Lake(session, f"{folder}/lake", buckets=1)
    initialize_tables(lake, capture_layouts(USER_DECLARATIONS), data)

    snapshot_before = lake.snapshot()
    reads = []
    original_read = Snapshot.read

    def read_spy(snapshot, name, *args, **kwargs):
        reads.append((name, df := original_read(snapshot, name, *args, **kwargs)))
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Snapshot, "read", read_spy)
        sync(lake, data.landed(), USER_DECLARATIONS)
    return snapshot_before, lake.snapshot(), reads


def get_pushed_filters(df, capsys):
    df.explain("formatted")
    return re.search("PushedFilters: (.*)", capsys.readouterr().out)[1]


def test_table_is_scanned_once_with_customer_and_key_filters_pushed_down(
    small_poll, capsys
):
    (scan_df,) = (df for name, df in small_poll[2] if name == "user")
    filters = get_pushed_filters(scan_df, capsys)
    assert "In(customer_id, [43,45])" in filters
    assert (
        "GreaterThanOrEqual(user_id,4350)" in filters
        and "LessThanOrEqual(user_id,4550)" in filters
    )


def test_audit_log_scan_is_limited_to_redelivered_id_range(small_poll, capsys):
    filters = get_pushed_filters(dict(small_poll[2])["audit"], capsys)
    assert "In(customer_id, [43,45])" in filters
    assert (
        "GreaterThanOrEqual(change_id,4321)" in filters
        and "LessThanOrEqual(change_id,4567)" in filters
    )
    assert small_poll[1].read("audit").count() == 8000


def test_single_row_update_rewrites_only_one_file(small_poll):
    files_before, files_after = (
        set(snapshot.read("user").inputFiles()) for snapshot in small_poll[:2]
    )
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (8, 1, 1)
    assert collect_sorted_rows(small_poll[1].read("user").groupBy("name").count()) == [
        ("new", 1),
        ("old", 7999),
    ]
