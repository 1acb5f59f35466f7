"""End-to-end capture tests on malformed data: the final lake state must not depend on how cycles are batched."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.queries import equivalent_sql
from dimkeeper.queries.capture import (
    catalogue_list_sync,
    lake_tables_setup,
    reference_sync_once,
)
from dimkeeper.queries.streams import reference_sync_continuous
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import LandedPages
from tests.builders import DataFolderBuilder, collect_sorted_rows
from tests.comparison import run_sql
from tests.messy import generate_messy_recording


@pytest.fixture(scope="module")
def synced_once(spark, tmp_path_factory):
    data_dir = generate_messy_recording(seed=3).write(tmp_path_factory.mktemp("messy"))
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    reference_sync_once(spark, data_dir, lake.root)
    return data_dir, lake


def read_all_tables(lake):
    snapshot = lake.snapshot()
    return {name: collect_sorted_rows(snapshot.read(name)) for name in snapshot.layouts}


def test_continuous_sync_with_restarts_matches_single_run(spark, tmp_path, synced_once):
    data_dir, lake = synced_once
    reference_sync_continuous(spark, data_dir, str(tmp_path))
    assert read_all_tables(Lake(spark, str(tmp_path))) == read_all_tables(lake)


def test_result_is_unchanged_when_failed_cycles_exceed_list_limit(
    spark, tmp_path, synced_once, monkeypatch
):
    monkeypatch.setattr("dimkeeper.operators.cycles._LISTED_FAILURES", 1)
    data_dir, lake = synced_once
    reference_sync_once(spark, data_dir, str(tmp_path))
    assert read_all_tables(Lake(spark, str(tmp_path))) == read_all_tables(lake)


def test_task_retries_do_not_affect_tables_or_counts(spark, tmp_path, synced_once):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    data_dir, baseline_lake = synced_once
    data = DataFolder(spark, data_dir)
    lake = Lake(spark, str(tmp_path))
    initialize_tables(lake, capture_layouts(DEFAULT_TABLES), data)
    pages_df = (
        data.landed()
        .combined()
        .repartition(spark.sparkContext.defaultParallelism, "page_id")
    )
    report = sync(
        lake,
        LandedPages.split(pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema)),
    )

    assert read_all_tables(lake) == read_all_tables(baseline_lake)
    for expected in run_sql(
        equivalent_sql("reference_sync_once"), data_dir
    ).to_pylist():
        for metric in ("inserted", "updated", "deleted"):
            assert report.counts[expected["table_name"]][metric] == expected[metric]


def test_phases_commit_separately_and_sync_is_idempotent(spark, synced_once):
    data_dir, lake = synced_once
    assert [sorted(lake.snapshot(version).marks) for version in (1, 2, 3)] == [
        [],
        ["stream_cycle"],
        ["catalogue_cycle", "stream_cycle"],
    ]
    rerun_df = reference_sync_once(spark, data_dir, lake.root)
    assert set(collect_sorted_rows(rerun_df, "inserted", "updated", "deleted")) == {
        (0, 0, 0)
    }
    assert lake.latest_version() == 3


@pytest.mark.parametrize(
    ("table", "query", "column"),
    [
        ("registry_cursor", "cycle_commit_decisions", "next_seq_offset"),
        ("catalogue_revision", "catalogue_gate_decisions", "saved_after"),
    ],
)
def test_saved_state_matches_last_cycle(synced_once, table, query, column):
    data_dir, lake = synced_once
    last_cycle = (
        run_sql(equivalent_sql(query), data_dir).sort_by("cycle_id").to_pylist()[-1]
    )
    assert collect_sorted_rows(lake.read(table)) == [(last_cycle[column],)]


def test_merge_deduplicates_stored_key_using_max_row(spark, tmp_path):
    recording = (
        DataFolderBuilder()
        .cycle()
        .listing("providercatalogue", {"providerCatalogueId": 1, "name": "a"})
    )
    for name in ("a", "b", "a"):
        recording.add(
            "stored_catalogue",
            dimension="provider",
            entity_id=1,
            name=name,
            is_deleted=False,
        )
    data_dir = recording.write(tmp_path)
    lake_tables_setup(spark, data_dir, f"{tmp_path}/lake")
    assert collect_sorted_rows(
        catalogue_list_sync(spark, data_dir, f"{tmp_path}/lake"), "entity_id", "name"
    ) == [(1, "a")]
