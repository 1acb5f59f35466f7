from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from dimkeeper.llm import queries
from dimkeeper.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)


def compute_optimal_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard, using dynamic programming over the last split point."""
    best = prefix_sums = list(accumulate(sizes, initial=0))
    for _ in range(num_shards - 1):
        best = [
            min(max(best[split], total - prefix_sums[split]) for split in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return best[-1]


def assert_optimal(rows: list[tuple], num_shards: int) -> Counter:
    """Assert that the (group, size, shard, slot) rows form a valid, optimal assignment and return each shard's size."""
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in rows:
        shard_sizes[shard] += size
        group_sizes[group] += size
        shards_by_group[group].add(shard)
        slots_by_shard[shard].append(slot)
    shard_ids = [
        shard for group in sorted(shards_by_group) for shard in shards_by_group[group]
    ]
    assert (
        len(shard_ids) == len(shards_by_group)
        and shard_ids == sorted(shard_ids)
        and set(shard_sizes) <= set(range(num_shards))
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == compute_optimal_capacity(
        [group_sizes[group] for group in sorted(shards_by_group)], num_shards
    )
    return shard_sizes


def run_assign_shards(spark, rows: list[tuple], num_shards: int, **options):
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "g int, bytes int, id int"),
        "size",
        "number",
        "offset",
    )
    return assign_shards(
        df, num_shards, size=col("bytes"), group=col("g"), order=col("id"), **options
    )


@pytest.mark.parametrize(
    ("seed", "shards", "per_fetch"), [(1, 7, 30), (2, 3, 2), (3, 1, 8)]
)
def test_minimizes_largest_shard_with_small_fetch_size(
    cluster_like, seed, shards, per_fetch
):
    rng = random.Random(seed)
    rows = [
        (rng.randrange(300), int(10 * rng.paretovariate(1.5)), row_id)
        for row_id in range(600)
    ]
    result = run_assign_shards(
        cluster_like, rows, shards, groups_per_fetch=per_fetch
    ).collect()
    assert sorted(tuple(row)[:3] for row in result) == sorted(rows)
    assert (
        len(
            assert_optimal(
                [(row.g, row.bytes, row.shard, row.slot) for row in result], shards
            )
        )
        == shards
    )


def test_skewed_group_of_duplicate_rows_is_not_split(spark, tmp_path):
    rows = [(50, 10, 0)] * 200 + [(group, 10, group) for group in range(100)]
    result_df = run_assign_shards(spark, rows, 6)
    shard_sizes = assert_optimal(
        [(row.g, row.bytes, row.shard, row.slot) for row in result_df.collect()], 6
    )
    assert len(shard_sizes) == 6
    write_shards(result_df.drop("a.b"), str(tmp_path / "shards"))
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "shards"))
            .groupBy("shard")
            .sum("bytes")
            .collect()
        )
        == shard_sizes
    )


def test_nulls_and_fewer_groups_than_shards(spark):
    result = run_assign_shards(
        spark, [(None, 5, 2), (None, None, None), (1, -3, 0), (2, 5, 1), (3, 0, 1)], 4
    ).collect()
    assert {(row.size, row.number, row.offset) for row in result} == {
        ("size", "number", "offset")
    }
    assert {(row.g, row.id): (row.shard, row.slot) for row in result} == {
        (None, None): (0, 0),
        (None, 2): (0, 1),
        (1, 0): (0, 2),
        (2, 1): (1, 0),
        (3, 1): (1, 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 3).collect() == []


def test_balanced_shards_query_colocates_duplicates_and_balances_sizes(
    spark, sample_data, tmp_path
):
    texts = [
        doc["text"] for doc in read_table_rows(sample_data, "documents")
    ] + EDGE_CASE_TEXTS[:6]
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.balanced_shards(spark, str(tmp_path)).orderBy("doc_id").collect()
    contents = [(text or "").encode() for text in texts]
    expected = [
        (len(content) + 8, zlib.crc32(content), "bytes", None) for content in contents
    ]
    assert [
        (row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ] == expected
    assignments = [
        (sha256(contents[row.doc_id]), row.size, row.shard, row.slot) for row in rows
    ]
    assert len(assert_optimal(assignments, 24)) == 24
