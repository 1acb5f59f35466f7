from __future__ import annotations

import pytest

from dimkeeper.sources.lake import ConcurrentCommitError, Lake, Layout
from tests.builders import collect_sorted_rows

THING_LAYOUT = Layout(
    "thing",
    {"customer_id": "bigint", "id": "bigint", "name": "string"},
    ["customer_id", "id"],
    ["customer_id", "name"],
)


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/a lake")
    transaction = lake.begin()
    transaction.create(THING_LAYOUT)
    transaction.append(
        "thing",
        spark.range(100).selectExpr("id DIV 5 AS customer_id", "id", "'old' AS name"),
    )
    transaction.commit()
    return lake


def create_things_df(lake, *rows):
    return lake.spark.sql(
        f"SELECT * FROM VALUES {', '.join(rows)} AS t(customer_id, id, name)"
    )


def test_writes_are_isolated_until_commit_and_old_versions_stay_readable(lake):
    transaction = lake.begin()
    transaction.upsert(
        "thing", create_things_df(lake, "(0, 0, 'new')", "(99, 0, 'new')")
    )
    transaction.marks["position"] = 7
    assert transaction.read("thing").count() == 101
    assert (lake.read("thing").count(), lake.snapshot().marks) == (100, {})

    assert transaction.commit()
    assert collect_sorted_rows(lake.read("thing").where("name = 'new'")) == [
        (0, 0, "new"),
        (99, 0, "new"),
    ]
    assert lake.snapshot().marks == {"position": 7}
    assert collect_sorted_rows(
        lake.snapshot(1).read("thing").select("name").distinct()
    ) == [("old",)]


def test_upsert_rewrites_only_files_with_changed_rows(lake):
    files_before = set(lake.read("thing").inputFiles())
    transaction = lake.begin()
    transaction.upsert("thing", create_things_df(lake, "(3, 15, 'new')"))
    files_after = set(transaction.read("thing").inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(files_after - files_before),
    ) == (4, 1, 1)
    assert transaction.read("thing").count() == 100


def test_upsert_matches_null_keys(lake):
    transaction = lake.begin()
    for name in ("first", "second"):
        transaction.upsert(
            "thing", create_things_df(lake, f"(3, bigint(NULL), '{name}')")
        )
    assert collect_sorted_rows(transaction.read("thing").where("id IS NULL")) == [
        (3, None, "second")
    ]


def test_commit_without_changes_is_noop(lake):
    transaction = lake.begin()
    assert not transaction.create(THING_LAYOUT)
    transaction.upsert("thing", lake.read("thing").where("id < 0"))
    assert not transaction.commit()
    assert lake.latest_version() == 1


def test_read_customer_prunes_partitions_to_one_bucket(lake, capsys):
    customer_df = lake.snapshot().read_customer("thing", 3)
    assert collect_sorted_rows(customer_df, "id") == [
        (row_id,) for row_id in range(15, 20)
    ]
    customer_df.explain("formatted")
    (partition_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "customer_bucket" in partition_filters and " = " in partition_filters


def test_nulls_in_required_columns_are_rejected(lake):
    with pytest.raises(Exception, match="thing.name must not be null"):
        lake.begin().append(
            "thing", create_things_df(lake, "(1, 1, 'fine')", "(1, 2, NULL)")
        )
    assert lake.read("thing").count() == 100


def test_create_rejects_schema_mismatch_with_existing_table(lake):
    with pytest.raises(ValueError, match="other columns"):
        lake.begin().create(Layout("thing", {"id": "string"}))


def test_second_concurrent_commit_is_rejected(lake):
    first_txn, second_txn = lake.begin(), lake.begin()
    first_txn.marks["writer"], second_txn.marks["writer"] = 1, 2
    first_txn.commit()
    with pytest.raises(ConcurrentCommitError):
        second_txn.commit()
    assert lake.snapshot().marks == {"writer": 1}


def test_latest_version_increments_after_each_commit(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for version in range(20):
        assert lake.latest_version() == version
        transaction = lake.begin()
        transaction.marks["count"] = version
        transaction.commit()


def test_small_file_compaction_preserves_rows_and_is_idempotent(lake):
    transaction = lake.begin()
    transaction.append("thing", create_things_df(lake, "(3, 100, 'new')"))
    rows_before = collect_sorted_rows(transaction.read("thing"))
    transaction.merge_small_files("thing")
    transaction.commit()
    assert (
        collect_sorted_rows(lake.read("thing")),
        len(lake.read("thing").inputFiles()),
    ) == (rows_before, 4)

    transaction.merge_small_files("thing")
    assert not transaction.has_changes


@pytest.mark.parametrize(
    ("count", "kind"), [(1999, "customer_id IN"), (5000, "customer_id >=")]
)
def test_scope_predicate_matches_all_customers_at_any_cardinality(lake, count, kind):
    customers_df = lake.spark.range(0, count, 1, 7).selectExpr(
        "xxhash64(id) AS customer_id"
    )
    _, scope, _ = lake.snapshot().checkpoint_scoped(customers_df)
    assert scope.predicate.startswith(kind)
    assert customers_df.where(scope.predicate).count() == count
