"""Jobs must either record potential data loss or fail."""

from __future__ import annotations

import pytest

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.plans.late_pages import LatePageError
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.maintenance import LakeNotEmptyError
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.queries import QUERIES
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from tests.builders import DataFolderBuilder, collect_sorted_rows, make_user_entry

USERS = DEFAULT_TABLES.only("user")
PROVIDERS = DEFAULT_TABLES.only("provider")


def create_synced_lake(
    spark, folder, builder, tables=USERS, cycles="true", **options
) -> Lake:
    data = DataFolder(spark, builder.write(folder))
    lake = Lake(spark, f"{folder}/lake")
    initialize_tables(lake, capture_layouts(tables), data)
    sync(lake, data.landed().where(cycles), tables, **options)
    return lake


def test_late_page_fails_sync_until_skipped(spark, tmp_path):
    builder = (
        DataFolderBuilder()
        .cycle((1, 2, 2))
        .changes(1, 2, make_user_entry(1, "CREATE", 1, "on time"))
    )
    lake = create_synced_lake(spark, tmp_path, builder)
    builder.changes(2, 3, make_user_entry(2, "CREATE", 2, "late")).cycle(
        (1, 2, 3)
    ).changes(3, 4, make_user_entry(3, "CREATE", 3, "next"))
    with pytest.raises(LatePageError, match="cycle 1: changes page 3"):
        create_synced_lake(spark, tmp_path, builder)
    assert collect_sorted_rows(lake.read("change_cursor")) == [(1, 2, 2)]

    create_synced_lake(spark, tmp_path, builder, skip_late=True)
    assert collect_sorted_rows(
        create_synced_lake(spark, tmp_path, builder).read("user"), "name"
    ) == [("next",), ("on time",)]


def test_late_cycle_fails_sync_only_if_it_contains_data(spark, tmp_path):
    builder = (
        DataFolderBuilder()
        .cycle()
        .cycle((1, 2, 1))
        .changes(1, 2, make_user_entry(1, "CREATE", 1, "late"))
    )
    builder.cycle((1, 2, 2)).changes(2, 3, make_user_entry(2, "CREATE", 2, "on time"))
    create_synced_lake(spark, tmp_path, builder, cycles="cycle_id = 3")
    create_synced_lake(spark, tmp_path, builder, cycles="cycle_id != 2")
    with pytest.raises(LatePageError, match="cycle 2"):
        create_synced_lake(spark, tmp_path, builder)


def test_logs_malformed_list_cursor_and_detects_late_list_page(spark, tmp_path, caplog):
    builder = DataFolderBuilder().add(
        "catalogue_cursors", object_type="providercatalogue", next_updated_since="soon"
    )
    builder.cycle().listing(
        "providercatalogue", {"providerCatalogueId": 1, "name": "maker"}
    )
    create_synced_lake(spark, tmp_path, builder, PROVIDERS)
    assert "providercatalogue lists is malformed ('soon')" in caplog.text
    with pytest.raises(LatePageError, match="list page 3"):
        create_synced_lake(
            spark, tmp_path, builder.listing("providercatalogue"), PROVIDERS
        )


def test_pruned_range_is_committed_atomically_with_cursor_advance(
    spark, tmp_path, caplog
):
    builder = (
        DataFolderBuilder()
        .cycle((1, 3, 5))
        .changes(1, 1, pair=(1, 3), status=410)
        .changes(1, 1, status=503)
    )
    builder.cycle((1, 2, 9)).changes(
        1, 3, make_user_entry(1, "CREATE", 1, "kept")
    ).changes(3, 3, status=410)
    lake = create_synced_lake(
        spark, tmp_path, builder.changes(4, 4, pair=(1, 4), status=410)
    )
    assert collect_sorted_rows(lake.read("change_gap")) == [
        (1, 2, 2, 3, 9),
        (1, 4, 2, 4, None),
    ]
    assert (lake.latest_version(), collect_sorted_rows(lake.read("change_cursor"))) == (
        2,
        [(1, 2, 10)],
    )
    assert "customer 1, tenant 2, cycle 2: changes 3 to 9 are lost" in caplog.text


@pytest.mark.parametrize(
    "name", ["first_contact_bootstrap", "rule_fanout_sync", "reference_tables_as_of"]
)
def test_full_rebuild_job_rejects_non_empty_lake(spark, tmp_path, name):
    rule = {
        "dimension": "llm_access_rule",
        "customer_id": 9,
        "entity_id": 1,
        "name": "kept",
        "is_deleted": False,
    }
    lake = create_synced_lake(
        spark,
        tmp_path,
        DataFolderBuilder().add("stored_entities", **rule),
        DEFAULT_TABLES.only("llm_access_rule"),
    )
    with pytest.raises(LakeNotEmptyError, match="llm_access_rule"):
        QUERIES[name](spark, str(tmp_path), lake.root)
    assert collect_sorted_rows(lake.read("llm_access_rule")) == [(9, 1, "kept", False)]


def test_bootstrap_initializes_only_new_advanced_cursors_and_is_idempotent(
    spark, tmp_path
):
    builder = DataFolderBuilder().add(
        "change_cursors", customer_id=1, tenant_id=2, next_change_offset=4
    )
    builder.cycle().changes(
        4, 9, make_user_entry(4, "CREATE", 1, "known pair")
    ).changes(1, 1, pair=(1, 4))
    data_dir = builder.changes(
        1, 3, make_user_entry(1, "CREATE", 2, "new pair"), pair=(1, 3)
    ).write(tmp_path)
    for _ in range(2):
        result_df = QUERIES["first_contact_bootstrap"](
            spark, data_dir, f"{tmp_path}/lake"
        )
        assert collect_sorted_rows(result_df) == [("user", 1, 2, "new pair", False, 1)]
        assert collect_sorted_rows(
            Lake(spark, f"{tmp_path}/lake").read("change_cursor")
        ) == [(1, 2, 4), (1, 3, 3)]
