"""Test that a batch of cycles uses all cores regardless of how its pages are distributed across files."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from dimkeeper.frames import ensure_parallelism
from dimkeeper.operators.cycles import ALL_ENDPOINTS, Cycles
from dimkeeper.operators.shred import parse_full_entries
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake, Layout
from tests.builders import DataFolderBuilder, collect_sorted_rows, make_user_entry

CYCLES_PER_FILE = 200


@pytest.fixture(scope="module")
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture(scope="module")
def landed(cluster_like, cores, tmp_path_factory):
    """Return synthetic pages written in cycle order to one file per core."""
    builder = DataFolderBuilder()
    folder = tmp_path_factory.mktemp("ordered")
    for i in range(1, cores * CYCLES_PER_FILE + 1):
        builder.cycle((1, 2, i)).changes(
            i, i + 1, make_user_entry(i, "CREATE", i)
        ).listing("tenant")
    for file_index in range(cores):
        builder.write_part(
            folder,
            file_index,
            lambda _, page: (page["cycle_id"] - 1) // CYCLES_PER_FILE,
        )
    return DataFolder(cluster_like, str(folder)).landed()


def assert_evenly_partitioned(df, cores):
    assert collect_sorted_rows(df, "cycle_id") == [
        (cycle_id,) for cycle_id in range(1, CYCLES_PER_FILE + 1)
    ]
    (max_partition_rows,) = collect_sorted_rows(
        df.groupBy(spark_partition_id()).count(), "count"
    )[-1]
    assert max_partition_rows <= CYCLES_PER_FILE / cores + 25


@pytest.mark.parametrize("endpoint", ALL_ENDPOINTS)
def test_cycles_from_single_file_are_parsed_on_all_cores(landed, cores, endpoint):
    assert_evenly_partitioned(
        Cycles(landed.where(f"cycle_id <= {CYCLES_PER_FILE}")).pages(endpoint), cores
    )


def test_payloads_from_single_file_are_parsed_on_all_cores(landed, cores):
    assert_evenly_partitioned(
        parse_full_entries(landed.changes.where(f"cycle_id <= {CYCLES_PER_FILE}")),
        cores,
    )


@pytest.mark.parametrize("chosen", ["true", "cycle_id < 0"])
def test_balanced_or_empty_scan_is_not_shuffled(landed, chosen):
    pages_df = landed.changes.where(chosen)
    assert ensure_parallelism(pages_df) is pages_df


@pytest.mark.parametrize(("count", "shared"), [(100, False), (500_000, True)])
def test_bucket_is_written_in_parallel_only_for_large_appends(
    spark, cores, tmp_path, count, shared
):
    transaction = Lake(spark, str(tmp_path), buckets=1).begin()
    transaction.create(
        Layout("log", {"customer_id": "bigint", "noise": "bigint"}, ["customer_id"])
    )
    transaction.append(
        "log",
        spark.range(count).selectExpr("id AS customer_id", "xxhash64(id) AS noise"),
    )
    written_df = transaction.read("log")
    assert written_df.count() == written_df.distinct().count() == count
    assert (len(written_df.inputFiles()) > 1) == (shared and cores > 1)
