"""Running aggregates over ordered groups, with handling for data skew.

A plain window sends a whole group to one task. Here a skewed group is split into consecutive slices.
Each slice is partially aggregated, the combined aggregates of all earlier slices are added to it as
one leading carry-in row, and the window then runs per slice. The choice of split points affects only
task balance, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row

from dimkeeper.frames import (
    aggregate,
    checkpoint,
    checkpoint_and_coalesce,
    single_partition_if_small,
    union,
)
from dimkeeper.session import UNSLICED_ROWS

# A sort key that precedes all others, so a stored row sorts before its changes.
FIRST_ORDINAL = "CAST(array() AS array<bigint>)"

_SAMPLES_PER_SLICE = 16
_MIN_SLICES = 32
_MAX_SLICES = 4096


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of the SQL ``value`` over preceding rows, or following rows if ``ahead``."""

    function: str
    value: str
    ahead: bool = False


def latest(value: str) -> RunningAggregate:
    """Return an aggregate for the nearest preceding non-null value."""
    return RunningAggregate("last", value)


def next_non_null(value: str) -> RunningAggregate:
    """Return an aggregate for the nearest following non-null value."""
    return RunningAggregate("last", value, ahead=True)


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate("max", value)


def total(value: str, *, ahead: bool = False) -> RunningAggregate:
    return RunningAggregate("sum", f"bigint({value})", ahead)


def with_running(
    rows: DataFrame,
    by: Sequence[str],
    order: str,
    *,
    keys: DataFrame | None = None,
    at_most: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding or following rows of each group, excluding the current row.

    ``order`` is an ``array<bigint>`` SQL expression; arrays compare element by element, nulls first.
    Ties are broken arbitrarily. A column is null where its window frame has no non-null value.
    If ``by`` is empty, all rows form one group.

    Skewed groups are detected by sampling, so the input is checkpointed first to avoid recomputing it.
    This is skipped if ``at_most`` gives a small upper bound on the row count. It is also skipped if
    ``keys`` is a plain scan with approximately the same groups and order: then only its key columns
    are sampled, and only skewed groups are checkpointed.
    """
    keyed_df = _with_sort_key(rows, by, order)
    unskewed_dfs = []
    split_points = []
    partition_cols = ["_group", *by]
    if at_most is not None and at_most <= UNSLICED_ROWS.of(rows.sparkSession):
        keyed_df = single_partition_if_small(keyed_df, at_most)
    elif keys is None:
        keyed_df, metrics = checkpoint_and_coalesce(keyed_df)
        split_points = _sample_split_points(keyed_df, metrics["rows"])
    elif split_points := _sample_split_points(
        _with_sort_key(keys, by, order), keys.count()
    ):
        keyed_df = checkpoint(
            _with_sort_key(rows, by, order, _is_skewed_expr(split_points))
        )
        unskewed_dfs = [
            _with_sort_key(rows, by, order, f"NOT {_is_skewed_expr(split_points)}")
        ]
    if split_points:
        keyed_df = union(
            _slice_skewed_groups(keyed_df, partition_cols, split_points, columns),
            *unskewed_dfs,
        )
        partition_cols.append("_slice")
        columns = {
            name: replace(agg, value=f"IF(_place IS NULL, _total_{name}, {agg.value})")
            for name, agg in columns.items()
        }
    window_exprs = (
        f"{_window_expr(agg, partition_cols, '_place')} AS {name}"
        for name, agg in columns.items()
    )
    return (
        keyed_df.selectExpr("*", *window_exprs)
        .where("_place IS NOT NULL")
        .selectExpr(*rows.columns, *columns)
    )


def _with_sort_key(
    rows: DataFrame, by: Sequence[str], order: str, group_filter: str = "true"
) -> DataFrame:
    # Spark can't push a filter below monotonically_increasing_id(), so filter first to avoid computing other groups.
    filtered_df = rows.selectExpr(
        "*", f"xxhash64({', '.join(by) or 0}) AS _group"
    ).where(group_filter)
    return filtered_df.selectExpr(
        "*",
        # The serial number lets a split point fall between duplicate rows. A checkpoint makes it stable.
        f"named_struct('rank', CAST({order} AS array<bigint>), 'serial', monotonically_increasing_id()) AS _place",
    )


def _is_skewed_expr(split_points: Sequence[Row]) -> str:
    return f"_group IN ({', '.join(sorted({_bigint_literal(point['_group']) for point in split_points}))})"


def _sample_split_points(keyed_df: DataFrame, row_count: int) -> list[Row]:
    """Return split points for groups that exceed one task's share of rows, using a bounded sample."""
    spark = keyed_df.sparkSession
    if row_count <= UNSLICED_ROWS.of(spark):
        return []
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    sample_size = _SAMPLES_PER_SLICE * min(max(num_tasks, _MIN_SLICES), _MAX_SLICES)
    sample = keyed_df.select("_group", "_place").sample(
        min(1.0, sample_size / row_count), seed=0
    )
    sorted_sample = sample.orderBy("_group", "_place").limit(2 * sample_size).collect()
    return [
        point
        for _, group_rows in groupby(sorted_sample, key=lambda row: row["_group"])
        for point in islice(group_rows, _SAMPLES_PER_SLICE, None, _SAMPLES_PER_SLICE)
    ]


def _slice_skewed_groups(
    keyed_df: DataFrame,
    group: Sequence[str],
    split_points: Sequence[Row],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Assign slice indexes to skewed groups and add a row per slice carrying in the other slices' aggregates."""
    is_skewed = _is_skewed_expr(split_points)
    sliced_df = keyed_df.selectExpr(
        "*",
        f"CASE WHEN {is_skewed} THEN {_slice_index_expr(split_points)} END AS _slice",
    )
    partial_agg_exprs = (
        f"{_aggregate_expr(agg)} AS _total_{name}" for name, agg in columns.items()
    )
    carry_in_exprs = (
        f"{_window_expr(replace(agg, value=f'_total_{name}'), group, '_slice')} AS _total_{name}"
        for name, agg in columns.items()
    )
    slice_totals = aggregate(
        sliced_df.where(is_skewed), [*group, "_slice"], *partial_agg_exprs
    )
    return union(sliced_df, slice_totals.selectExpr(*group, "_slice", *carry_in_exprs))


def _slice_index_expr(split_points: Sequence[Row]) -> str:
    """Return SQL that counts the split points at or before a row, using binary search."""
    literals = ", ".join(
        f"array(array({_bigint_literal(group)}), array({', '.join(map(_bigint_literal, rank))}), array({_bigint_literal(serial)}))"
        for group, (rank, serial) in split_points
    )
    sort_key = "array(array(_group), _place.rank, array(_place.serial))"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(split_points).bit_length()))
    )
    return (
        f"aggregate(array({steps}), 0, (passed, step) ->"
        f" IF(get(array({literals}), passed + step - 1) <= {sort_key}, passed + step, passed))"
    )


def _window_expr(agg: RunningAggregate, group: Sequence[str], order: str) -> str:
    """Return the aggregate as window SQL. A carry-in row's null sort key puts it first in either direction."""
    return (
        f"{agg.function}({agg.value}) {'IGNORE NULLS' if agg.function == 'last' else ''}"
        f" OVER (PARTITION BY {', '.join(group)} ORDER BY {order} {'DESC' if agg.ahead else 'ASC'} NULLS FIRST"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )


def _aggregate_expr(agg: RunningAggregate) -> str:
    if agg.function == "last":
        function_name = "min_by" if agg.ahead else "max_by"
        return f"{function_name}({agg.value}, _place) FILTER (WHERE ({agg.value}) IS NOT NULL)"
    return f"{agg.function}({agg.value})"


def _bigint_literal(number: int | None) -> str:
    return "NULL" if number is None else f"{number}L"
