from __future__ import annotations

from dimkeeper.plans.audit_append import append_to_audit_log
from dimkeeper.plans.layouts import AUDIT
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from tests.builders import DataFolderBuilder, make_entry, collect_sorted_rows


def setup_audit_append(spark, folder, existing_ids, *pages):
    """Return a lake with ``existing_ids`` in its audit log and a function that appends the n-th page of ids."""
    recording = DataFolderBuilder()
    for change_id in existing_ids:
        recording.audit(change_id)
    for change_ids in pages:
        recording.cycle().changes(
            1, 2, *(make_entry(change_id, "UPDATE") for change_id in change_ids)
        )
    data = DataFolder(spark, recording.write(folder))
    lake = Lake(spark, f"{folder}/lake")
    initialize_tables(lake, [AUDIT], data)
    return lake, lambda cycle_id: append_to_audit_log(
        lake, data.landed().where(f"cycle_id = {cycle_id}")
    )


def test_appends_only_unseen_ids_and_keeps_duplicates_within_first_page(
    spark, tmp_path
):
    lake, append = setup_audit_append(spark, tmp_path, [1, 5], [5, 6, 6], [1, 3, 6])
    assert [append(cycle_id).committed for cycle_id in (1, 2, 2)] == [True, True, False]
    assert [
        change_id
        for (change_id,) in collect_sorted_rows(lake.read("audit"), "change_id")
    ] == [1, 3, 5, 6, 6]


def test_appends_ids_above_high_watermark_without_scanning_log(spark, tmp_path):
    lake, append = setup_audit_append(spark, tmp_path, [1], [2], [3, 4])
    append(1)
    # Corrupt the audit log files so that any attempt to read them fails.
    for file in (tmp_path / "lake/audit").rglob("*.parquet"):
        file.write_bytes(b"ruined")
    assert append(2).counts["audit"]["inserted"] == 2
    assert collect_sorted_rows(lake.read("audit_head")) == [(1, 2, 4)]
