from __future__ import annotations

import pytest

from dimkeeper.queries.capture import lake_tables_setup
from dimkeeper.queries.common import open_data
from dimkeeper.queries.landing import landed_files_load
from dimkeeper.queries.progress import cursor_lag_report
from dimkeeper.sources.data_folder import SCHEMAS
from tests.builders import collect_sorted_rows


@pytest.fixture(scope="module")
def lake_dir(spark, sample_data, tmp_path_factory):
    lake_root = str(tmp_path_factory.mktemp("lake"))
    lake_tables_setup(spark, sample_data, lake_root)
    landed_files_load(spark, sample_data, lake_root)
    return lake_root


@pytest.mark.parametrize(
    "table", sorted(set(SCHEMAS) - {"gateway_calls", "sync_marks"})
)
def test_lake_tables_match_source_folder(spark, sample_data, lake_dir, table):
    assert collect_sorted_rows(
        open_data(spark, lake_dir).read(table)
    ) == collect_sorted_rows(open_data(spark, sample_data).read(table))


@pytest.mark.parametrize("mark", ["next_seq_offset", "schema_revision"])
def test_lake_sync_state_matches_source_folder(spark, sample_data, lake_dir, mark):
    assert open_data(spark, lake_dir).mark(mark) == open_data(spark, sample_data).mark(
        mark
    )


def test_cursor_lag_report_on_lake_matches_source_folder(spark, sample_data, lake_dir):
    assert collect_sorted_rows(
        cursor_lag_report(spark, lake_dir)
    ) == collect_sorted_rows(cursor_lag_report(spark, sample_data))
