from __future__ import annotations

from dimkeeper.queries.landing import landed_files_load
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landing import LandingBatch, Landing
from tests.builders import DataFolderBuilder, collect_sorted_rows
from tests.messy import generate_messy_recording


def test_landing_round_trips_pages_and_is_idempotent(cluster_like, tmp_path):
    recording = generate_messy_recording(seed=2)
    recording.page(
        "change_pages",
        '\r\n\u2028\0\\ "😀',
        customer_id=2**63 - 1,
        tenant_id=-(2**63),
        request_offset=0,
    )
    pages_df = DataFolder(cluster_like, recording.write(tmp_path)).landed().combined()
    landing = Landing(cluster_like, f"{tmp_path}/landing")

    for incoming_df in (pages_df.where("cycle_id < 50"), pages_df, pages_df):
        landing.land(incoming_df)
    assert collect_sorted_rows(landing.read()) == collect_sorted_rows(pages_df)
    assert len(list((tmp_path / "landing/pages").iterdir())) == 2


def test_batch_is_not_visible_until_published(spark, tmp_path):
    landing = Landing(spark, f"{tmp_path}/landing")
    batch = LandingBatch(landing)
    staged_df = batch.add(
        DataFolder(spark, DataFolderBuilder().cycle().write(tmp_path))
        .landed()
        .combined()
    )
    assert (staged_df.count(), landing.read().count()) == (1, 0)
    batch.publish()
    assert landing.read().count() == 1


def test_malformed_lines_are_quarantined(spark, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = ['{"page_id":"seven"}', '{"page_id":7', '{"page_id":7}']
    partition_dir = (
        tmp_path
        / "lake/_landing/pages/delivery=damaged/endpoint=registry/day=2026-03-10"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "part.json").write_text("\n".join(malformed_lines))

    summary_df = landed_files_load(
        spark, DataFolderBuilder().cycle().write(tmp_path), f"{tmp_path}/lake"
    )
    assert collect_sorted_rows(summary_df, "endpoint", "pages") == [("registry", 1)]
    rejected_df = Lake(spark, f"{tmp_path}/lake").read("rejected_line")
    assert collect_sorted_rows(rejected_df, "rejected_line") == [
        (line,) for line in malformed_lines
    ]
