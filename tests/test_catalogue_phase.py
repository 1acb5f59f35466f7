"""End-to-end tests for the catalogue phase, from landed list pages to committed tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

import pytest

from dimkeeper.declarations import DEFAULT_TABLES, Declarations
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from tests.builders import NOON, DataFolderBuilder, collect_sorted_rows, make_user_entry

LIST_DECLARATIONS = Declarations(lists=DEFAULT_TABLES.lists)
MODELS = "modelcatalogue"
PROVIDERS = "providercatalogue"


def model(model_id, name, **extra_fields):
    return {
        "modelCatalogueId": model_id,
        "name": name,
        "providerCatalogueId": "1",
        **extra_fields,
    }


@pytest.fixture(scope="module")
def after_cycle(spark, tmp_path_factory):
    """Sync six cycles one at a time and return the lake snapshot and catalogue report for each cycle id."""
    recording = DataFolderBuilder().add(
        "catalogue_cursors", object_type=PROVIDERS, next_updated_since="yesterday"
    )
    recording.cycle(revision=3).listing(
        PROVIDERS, {"providerCatalogueId": "1", "name": "maker"}
    )
    recording.listing(
        MODELS,
        model("10", "small"),
        model("11", "large"),
        model("x", "keyless"),
        model("12", None),
    )
    recording.listing("tenant", {"tenantId": "2", "name": "east"}, pair=(7, 2))

    recording.clock = NOON + timedelta(minutes=10)
    recording.cycle(revision=3).listing(MODELS, model("10", "behind a closed gate"))
    recording.listing("tenant", {"tenantId": "2", "name": "west"}, pair=(7, 2))
    recording.cycle(revision=4).listing(PROVIDERS)
    recording.listing(MODELS, model("10", "tiny"), model("11", None, isDeleted=True))

    recording.clock = NOON
    recording.cycle(revision=None).listing(MODELS, model("13", "ungated"))
    recording.cycle(revision=5).listing(MODELS)
    recording.cycle(revision=5).listing(
        "tenant", {"tenantId": "2", "name": "west"}, pair=(7, 2)
    )

    folder = tmp_path_factory.mktemp("lists")
    data = DataFolder(spark, recording.write(folder))
    lake = Lake(spark, f"{folder}/lake")
    initialize_tables(lake, capture_layouts(LIST_DECLARATIONS), data)
    states = {}
    for cycle_id in range(1, 7):
        report = sync(
            lake, data.landed().where(f"cycle_id <= {cycle_id}"), LIST_DECLARATIONS
        ).catalogue
        states[cycle_id] = lake.snapshot(), report
    return states


def test_full_load_populates_tables_cursors_and_revision_and_skips_invalid_records(
    after_cycle,
):
    snapshot, report = after_cycle[1]
    assert collect_sorted_rows(snapshot.read("provider")) == [(1, "maker", False)]
    assert collect_sorted_rows(snapshot.read("model")) == [
        (10, "small", 1, False),
        (11, "large", 1, False),
    ]
    assert collect_sorted_rows(snapshot.read("tenant")) == [(7, 2, "east", False)]
    cursors = dict(collect_sorted_rows(snapshot.read("catalogue_cursor")))
    assert cursors == dict.fromkeys([MODELS, PROVIDERS], "2026-03-10T11:59:00Z")
    assert collect_sorted_rows(snapshot.read("catalogue_revision")) == [(3,)]
    assert +report.counts["model"] == {"inserted": 2, "skipped": 2}


def test_unchanged_revision_skips_global_lists_but_not_tenant_lists(after_cycle):
    snapshot, _ = after_cycle[2]
    assert collect_sorted_rows(snapshot.read("model"), "name") == [
        ("large",),
        ("small",),
    ]
    assert collect_sorted_rows(snapshot.read("tenant"), "name") == [("west",)]


def test_incremental_load_merges_and_advances_cursors_only_for_non_empty_lists(
    after_cycle,
):
    snapshot, report = after_cycle[3]
    assert collect_sorted_rows(snapshot.read("model")) == [
        (10, "tiny", 1, False),
        (11, "large", 1, True),
    ]
    assert dict(collect_sorted_rows(snapshot.read("catalogue_cursor"))) == {
        MODELS: "2026-03-10T12:09:00Z",
        PROVIDERS: "2026-03-10T11:59:00Z",
    }
    assert +report.counts["model"] == {"updated": 1, "deleted": 1}


def test_lists_apply_without_revision_and_clock_skew_does_not_rewind_cursor(
    after_cycle,
):
    snapshot, _ = after_cycle[4]
    assert snapshot.read("model").count() == 3
    assert (
        dict(collect_sorted_rows(snapshot.read("catalogue_cursor")))[MODELS]
        == "2026-03-10T12:09:00Z"
    )
    assert collect_sorted_rows(snapshot.read("catalogue_revision")) == [(4,)]


def test_revision_is_saved_when_all_lists_are_empty(after_cycle):
    assert collect_sorted_rows(after_cycle[5][0].read("catalogue_revision")) == [(5,)]


def test_repeated_full_load_does_not_commit(after_cycle):
    assert not after_cycle[6][1].committed
    assert after_cycle[6][0].version == after_cycle[5][0].version


def test_stream_phase_stays_committed_when_catalogue_phase_fails(spark, tmp_path):
    recording = (
        DataFolderBuilder()
        .cycle((1, 2, 1))
        .changes(1, 2, make_user_entry(1, "CREATE", 1, "new"))
    )
    recording.listing("tenant", {"tenantId": "2", "name": "east"}, pair=(1, 2))
    landed = DataFolder(spark, recording.write(tmp_path)).landed()
    lake = Lake(spark, f"{tmp_path}/lake")
    initialize_tables(lake, capture_layouts(DEFAULT_TABLES))

    unreadable_df = landed.lists.selectExpr(
        "* EXCEPT (body)", "IF(page_id > 0, raise_error('lost file'), body) AS body"
    )
    with pytest.raises(Exception, match="lost file"):
        sync(lake, replace(landed, lists=unreadable_df))
    assert (lake.read("user").count(), lake.read("tenant").count()) == (1, 0)

    retry = sync(lake, landed)
    assert (
        retry.stream.committed,
        retry.catalogue.committed,
        lake.read("tenant").count(),
    ) == (False, True, 1)
