from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from dimkeeper.frames import checkpoint
from dimkeeper.operators import ordered
from dimkeeper.operators.ordered import (
    running_max,
    latest,
    total,
    next_non_null,
    with_running,
)
from tests.builders import collect_sorted_rows

NUM_ROWS = 20_000


def create_skewed_df(spark):
    """Create a DataFrame where half the rows share one key, 10% have a null key, and most values are null."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN 1 + id % 97 END AS k",
        "nullif(pmod(hash(id), 5), 0) - 3 AS major",
        "IF(pmod(hash(id, 1), 700) = 0, hash(id, 2), NULL) AS v",
    )


@pytest.mark.parametrize(
    ("by", "from_keys"), [(["k"], False), (["k"], True), ([], False)]
)
def test_sliced_aggregates_match_native_window_functions(cluster_like, by, from_keys):
    df = create_skewed_df(cluster_like)
    aggregates = {
        "a": latest("v"),
        "b": next_non_null("v"),
        "c": running_max("v"),
        "d": total("1"),
        "e": total("v", ahead=True),
    }
    window = f"{'PARTITION BY k' if by else ''} ORDER BY major, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    reverse_window = window.replace("major, id", "major DESC, id DESC")
    expected_df = df.selectExpr(
        "*",
        f"last(v, true) OVER ({window}) AS a",
        f"last(v, true) OVER ({reverse_window}) AS b",
        f"max(v) OVER ({window}) AS c",
        f"sum(1) OVER ({window}) AS d",
        f"sum(v) OVER ({reverse_window}) AS e",
    )
    keys_df = df.drop("v") if from_keys else None
    assert collect_sorted_rows(
        with_running(df, by, "array(major, id)", keys=keys_df, **aggregates)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("order", "from_keys"),
    [("array(id)", False), ("array(0)", False), ("array(id)", True)],
)
def test_skewed_group_is_split_across_tasks_even_with_tied_sort_keys(
    cluster_like, order, from_keys
):
    session = cluster_like.newSession()
    session.conf.set("spark.dimkeeper.unslicedRows", "0")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys_df = create_skewed_df(session) if from_keys else None
    numbered_df = with_running(
        create_skewed_df(session), ["k"], order, keys=keys_df, earlier=total("1")
    ).where("k = 0")

    partition_counts_df = (
        numbered_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(count for _, count in collect_sorted_rows(partition_counts_df))
        < NUM_ROWS // 2 // 4
    )
    assert collect_sorted_rows(numbered_df, "earlier") == [
        (None,),
        *((i,) for i in range(1, NUM_ROWS // 2)),
    ]


def test_passing_keys_computes_rows_once_and_checkpoints_only_skewed_groups(
    cluster_like, monkeypatch
):
    udf_calls = cluster_like.sparkContext.accumulator(0)
    checkpoints = []

    def count_calls(value):
        udf_calls.add(1)
        return value

    def checkpoint_spy(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(ordered, "checkpoint", checkpoint_spy)
    keys_df = create_skewed_df(cluster_like)
    input_df = keys_df.withColumn("v", udf(count_calls, "int")("v"))
    assert (
        len(
            with_running(
                input_df, ["k"], "array(id)", keys=keys_df, a=latest("v")
            ).collect()
        )
        == NUM_ROWS
    )
    assert udf_calls.value == NUM_ROWS
    assert NUM_ROWS // 2 <= sum(df.count() for df in checkpoints) <= NUM_ROWS * 6 // 10
