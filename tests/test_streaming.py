"""Streaming tests for late data, duplicates and restarts. Results on larger datasets are compared with SQL."""

from __future__ import annotations

import json
import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.queries import QUERIES, equivalent_sql
from dimkeeper.queries.streams import stream_audit_append, stream_registry_heads
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake, Transaction
from dimkeeper.sources.landing import Landing
from dimkeeper.streaming.activations import ACTIVATION_DELAYS
from dimkeeper.streaming.capture import start_audit_append, start_capture
from dimkeeper.streaming.monitors import (
    CHANGE_VOLUME,
    ENTITY_STATES,
    MASS_DELETE_ALERTS,
)
from dimkeeper.streaming.replay import RewrittenInputError, catch_up
from dimkeeper.streaming.sessions import ACTOR_SESSIONS
from tests.builders import NOON, DataFolderBuilder, collect_sorted_rows, make_user_entry
from tests.comparison import assert_matches_sql, run_sql
from tests.messy import generate_messy_recording


def stream_to_live_table(spark, base_dir, table, recording):
    """Stream the audit rows in two batches, split by ``txn_id``, and return the resulting live table."""
    lake = Lake(spark, f"{base_dir}/lake")
    for part in range(2):
        catch_up(
            table,
            DataFolder(
                spark,
                recording.write_part(base_dir, part, lambda _, row: row["txn_id"]),
            ),
            lake,
        )
    return lake.read(table.name)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_user_payload(user_id, **fields):
    return json.dumps({"userId": user_id, **fields})


@pytest.mark.parametrize("commits_before_crash", [False, True])
def test_late_row_merges_sessions_exactly_once_after_crash(
    cluster_like, tmp_path, monkeypatch, commits_before_crash
):
    recording = DataFolderBuilder()
    for change_id, minute, batch_id in [
        (1, 0, 0),
        (2, 60, 0),
        (3, 90.01, 0),
        (4, 30, 1),
        (1, 0, 1),
    ]:
        recording.audit(change_id, minute, changed_by=7, txn_id=batch_id)
    original_commit = Transaction.commit

    def crash_in_second_batch(transaction):
        is_second_batch = transaction.version == 1
        if commits_before_crash or not is_second_batch:
            original_commit(transaction)
        if is_second_batch:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Transaction, "commit", crash_in_second_batch)
        stream_to_live_table(cluster_like, tmp_path, ACTOR_SESSIONS, recording)

    sessions_df = stream_to_live_table(
        cluster_like, tmp_path, ACTOR_SESSIONS, recording
    )
    assert collect_sorted_rows(sessions_df, "started_at", "ended_at", "changes") == [
        (minutes_after_noon(0), minutes_after_noon(60), 3),
        (minutes_after_noon(90.01), minutes_after_noon(90.01), 1),
    ]


def test_late_arriving_earlier_activation_replaces_existing_match(
    cluster_like, tmp_path
):
    recording = DataFolderBuilder()
    for change_id, minute, batch_id in [
        (1, 0, 0),
        (2, 10 - 24 * 60, 0),
        (3, 9 - 24 * 60, 0),
        (4, 20, 1),
        (5, 21, 1),
    ]:
        recording.audit(change_id, minute, activation_id=1, txn_id=batch_id)
    for change_id, minute, batch_id in [(8, 20, 0), (9, 10, 1)]:
        recording.audit(
            change_id,
            minute,
            activation_id=1,
            txn_id=batch_id,
            entity_type="ACTIVATION",
        )

    delays_df = stream_to_live_table(
        cluster_like, tmp_path, ACTIVATION_DELAYS, recording
    )
    assert collect_sorted_rows(
        delays_df, "change_id", "activation_change_id", "delay_ms"
    ) == [
        (1, 9, 600_000),
        (2, 9, 86_400_000),
        (3, None, None),
        (4, 8, 0),
        (5, None, None),
    ]


def test_out_of_order_upsert_does_not_override_newer_tombstone(cluster_like, tmp_path):
    recording = DataFolderBuilder().audit(
        2, action="DELETE", machine_payload=make_user_payload(1), txn_id=0
    )
    recording.audit(1, machine_payload=make_user_payload(1, userName="late"), txn_id=1)
    states_df = stream_to_live_table(cluster_like, tmp_path, ENTITY_STATES, recording)
    assert collect_sorted_rows(states_df, "name", "is_deleted", "last_change_id") == [
        ("late", True, 2)
    ]


def test_change_volume_counts_row_one_year_late_and_ignores_duplicate(
    cluster_like, tmp_path
):
    recording = (
        DataFolderBuilder().audit(1, 0, txn_id=0).audit(2, 365 * 24 * 60, txn_id=0)
    )
    volume_df = stream_to_live_table(
        cluster_like,
        tmp_path,
        CHANGE_VOLUME,
        recording.audit(1, 0, txn_id=1).audit(3, 0, txn_id=1),
    )
    assert collect_sorted_rows(volume_df, "window_start", "changes")[:4] == [
        (minutes_after_noon(start), 2) for start in (-45, -30, -15, 0)
    ]


def test_mass_delete_alert_requires_five_distinct_entities_across_batches(
    cluster_like, tmp_path
):
    recording = DataFolderBuilder()
    for actor, user_ids in ((None, [1, 2, 3, 4, 5, 5]), (7, [1, 2, 3, 4, 4, 1])):
        for minute, user_id in enumerate(user_ids):
            delete_event = {
                "action": "DELETE",
                "machine_payload": make_user_payload(user_id),
                "changed_by": actor,
            }
            recording.audit(
                len(recording.tables["audit_log"]),
                minute,
                txn_id=minute % 2,
                **delete_event,
            )
    alerts_df = stream_to_live_table(
        cluster_like, tmp_path, MASS_DELETE_ALERTS, recording
    )
    assert collect_sorted_rows(alerts_df) == [
        (1, None, NOON, 5, NOON, minutes_after_noon(5))
    ]


def test_streaming_capture_skips_failed_cycle_and_continues(spark, tmp_path):
    recording = (
        DataFolderBuilder()
        .cycle((1, 2, 1))
        .changes(1, 2, make_user_entry(1, "CREATE", 1, "first"))
    )
    recording.cycle((1, 2, 3)).changes(
        2, 3, make_user_entry(2, "CREATE", 2, "voided")
    ).changes(3, 4, status=503)
    recording.cycle((1, 2, 3)).changes(2, 4, make_user_entry(3, "UPDATE", 1, "second"))
    pages_df = DataFolder(spark, recording.write(tmp_path)).landed().combined()
    tables = DEFAULT_TABLES.only("user")
    lake = Lake(spark, f"{tmp_path}/lake")
    landing = Landing(spark, f"{tmp_path}/landing")
    initialize_tables(lake, capture_layouts(tables))

    query = start_capture(landing.read_stream(), lake, tables, interval=0.1)
    observed_states = []
    try:
        for cycle_id in (1, 2, 3):
            landing.land(pages_df.where(f"cycle_id = {cycle_id}"))
            query.processAllAvailable()
            observed_states.append(
                (lake.latest_version(), collect_sorted_rows(lake.read("user"), "name"))
            )
    finally:
        query.stop()
    assert observed_states == [(2, [("first",)]), (2, [("first",)]), (3, [("second",)])]


def test_audit_stream_ingests_files_regardless_of_modification_time(spark, tmp_path):
    recording = (
        DataFolderBuilder()
        .cycle()
        .changes(1, 2, make_user_entry(1, "CREATE", 1))
        .cycle()
        .changes(2, 3, make_user_entry(2, "DELETE", 1))
    )
    pages_df = DataFolder(spark, recording.write(tmp_path)).landed().combined()
    lake = Lake(spark, f"{tmp_path}/lake")
    landing = Landing(spark, f"{tmp_path}/landing")
    initialize_tables(lake, capture_layouts(DEFAULT_TABLES.only("user")))
    for cycle_id in (1, 2):
        landing.land(pages_df.where(f"cycle_id = {cycle_id}"))
        for file in tmp_path.glob("landing/pages/**/*.json") if cycle_id == 2 else ():
            os.utime(file, (1, 1))
        start_audit_append(landing.read_stream(), lake, interval=0).awaitTermination()
    assert collect_sorted_rows(lake.read("audit"), "change_id") == [(1,), (2,)]


def test_multi_file_table_is_streamed_in_place_exactly_once(
    spark, sample_data, tmp_path
):
    DataFolder(spark, sample_data).read("registry_pages").repartition(6).write.parquet(
        f"{tmp_path}/registry_pages.parquet"
    )
    versions = []
    for _ in range(2):
        heads_df = stream_registry_heads(spark, str(tmp_path), f"{tmp_path}/lake")
        assert_matches_sql(heads_df, "stream_registry_heads", sample_data)
        versions.append(Lake(spark, f"{tmp_path}/lake").latest_version())
    assert versions[0] == versions[1] >= 3


STREAMING_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ == stream_registry_heads.__module__
]


@pytest.fixture(scope="module")
def resumed_runs(request, cluster_like, tmp_path_factory):
    """Run the selected streaming queries in a thread pool, each on one file per table and then again on three."""
    recording = generate_messy_recording(seed=2)
    full_data_dir = recording.write(tmp_path_factory.mktemp("whole"))
    last_cycle_id = max(page["cycle_id"] for page in recording.tables["registry_pages"])

    def run_and_resume(name, data_dir):
        # The two jobs that append to an audit log are initialized with the complete log, so don't split it.
        incremental_tables = (
            ()
            if name in ("reference_sync_continuous", "stream_audit_append")
            else ("audit_log", "gateway_calls")
        )

        def get_part_index(table, row):
            if "cycle_id" in row:
                return min(3 * row["cycle_id"] // last_cycle_id, 2)
            return (
                zlib.crc32(str(row).encode()) % 3 if table in incremental_tables else 0
            )

        QUERIES[name](
            cluster_like,
            recording.write_part(data_dir, 0, get_part_index),
            f"{data_dir}/lake",
        )
        for part in (1, 2):
            recording.write_part(data_dir, part, get_part_index)
        for file in data_dir.glob("*.parquet/1.parquet"):
            os.utime(file, (1, 1))
        return QUERIES[name](cluster_like, str(data_dir), f"{data_dir}/lake"), run_sql(
            equivalent_sql(name), full_data_dir
        )

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if "resumed_runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_and_resume, name, tmp_path_factory.mktemp(name))
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


def test_rewritten_file_is_reprocessed_by_capture_and_rejected_by_live_table(
    cluster_like, tmp_path
):
    recording = (
        DataFolderBuilder()
        .cycle((1, 2, 1))
        .changes(1, 2, make_user_entry(1, "CREATE", 1, "first"))
    )
    for query in stream_audit_append, stream_registry_heads:
        query(cluster_like, recording.write(tmp_path), f"{tmp_path}/lake")
    data_dir = (
        recording.cycle((1, 2, 2))
        .changes(2, 3, make_user_entry(2, "CREATE", 2, "second"))
        .write(tmp_path)
    )
    assert collect_sorted_rows(
        stream_audit_append(cluster_like, data_dir, f"{tmp_path}/lake"), "audit_rows"
    ) == [(2,)]
    with pytest.raises(RewrittenInputError, match="registry_pages"):
        stream_registry_heads(cluster_like, data_dir, f"{tmp_path}/lake")


def test_lake_and_landing_zone_can_be_streamed_in_place(cluster_like, tmp_path):
    data = DataFolder(
        cluster_like, DataFolderBuilder().cycle((1, 2, 7)).audit(1).write(tmp_path)
    )
    lake = Lake(cluster_like, f"{tmp_path}/lake")
    initialize_tables(lake, capture_layouts(DEFAULT_TABLES.only("user")), data)
    Landing.inside(lake).land(data.landed().combined())
    assert collect_sorted_rows(
        stream_registry_heads(cluster_like, lake.root), "head"
    ) == [(7,)]
    assert (
        collect_sorted_rows(
            QUERIES["stream_change_volume"](cluster_like, lake.root), "changes"
        )
        == [(1,)] * 4
    )
