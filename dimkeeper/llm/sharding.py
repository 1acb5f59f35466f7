"""Partition ordered, indivisible groups of rows into shards, minimizing the size of the largest shard.

A cumulative sum of row sizes gives each group an offset range. The minimum shard capacity is found by
binary search; a capacity is feasible if greedily filling the shards in order covers every group.
That check only needs the groups that contain a split point. The search therefore starts by assuming
that any offset is a valid split point, fetches a bounded number of groups around the unverified
offsets it used, and repeats. The result is exact once it depends on no unverified offsets.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from dimkeeper.frames import aggregate, checkpoint
from dimkeeper.llm.tables import long_array_literal, unwrap_rows, workspace

_CANDIDATES_PER_FETCHED = 16


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    size: Column,
    group: Column,
    order: Column,
    groups_per_fetch: int = 8192,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Rows with the same ``group`` share a shard. Groups are sorted by that value, and rows within a group
    by ``order``. Nulls form one group and sort first; a null or negative size counts as 0. Duplicate
    rows get consecutive slots. If the minimum capacity allows several split points, the one closest to
    an even split is chosen. With too few groups some shards stay empty, and empty input produces
    empty output. Existing ``shard`` and ``slot`` columns are replaced; other columns pass through.

    Large groups are spread across tasks. Each fetch collects the offsets of at most
    ``groups_per_fetch`` groups; this setting only affects the number of fetches.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with workspace(rows.sparkSession) as scratch:
        sized_rows = rows.select(
            struct("*").alias("row"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            group.alias("group"),
            order.alias("order"),
            monotonically_increasing_id().alias("serial"),
        )
        indexed, _ = scratch.numbered(
            scratch.save(sized_rows), ["group", "order", "serial"], "size"
        )
        groups, metrics = scratch.save_measuring(
            aggregate(
                indexed,
                ["`group`"],
                "min(offset) AS start",
                "max(offset + size) AS end",
                "min(number) AS first_row",
            )
            .where("end > start")
            .drop("group"),
            total="coalesce(max(end), 0)",
            count="count(*)",
        )
        start_rows = _find_shard_start_rows(
            groups, metrics["count"], metrics["total"], num_shards, groups_per_fetch
        )
        indexed = indexed.withColumn(
            "shard", _count_at_most(start_rows, col("number")) - 1
        )
        slot = col("number") - get(long_array_literal(start_rows), "shard")
        return checkpoint(unwrap_rows(indexed, shard=col("shard"), slot=slot))


def write_shards(sharded_rows: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to ``path/shard=N``, with file name order matching slot order."""
    sorted_rows = sharded_rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


class _GroupOffsets:
    """Driver-side index of the offset ranges of the groups fetched so far."""

    def __init__(self, total: int) -> None:
        self.total = total
        self.guessed: set[int] = set()
        self.first_rows: dict[int, int] = {}
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, groups: DataFrame) -> None:
        for start, end, first_row in groups.collect():
            self._ends[start], self.first_rows[start] = end, first_row
        self._starts = sorted(self._ends)

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest split points at or before and at or after ``offset``, or the offset itself if unknown."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset)
        if index and offset < self._ends[start := self._starts[index - 1]]:
            return start, self._ends[start] if start < offset else start
        if offset < self.total:
            self.guessed.add(offset)
        return offset, offset


def _find_shard_start_rows(
    groups: DataFrame, count: int, total: int, num_shards: int, fetch_size: int
) -> list[int]:
    """Return the first row number of each shard, up to the last non-empty shard."""
    offsets = _GroupOffsets(total)

    def fetch_groups(priority: Column, cutoff: float) -> None:
        # Filter first so that not every partition sends a full batch of candidates.
        offsets.learn(
            groups.where(priority <= cutoff)
            .orderBy(priority, "start")
            .limit(fetch_size)
        )

    # Fetch the largest groups first, since they affect the split points most.
    fetch_groups(
        col("start") - col("end"), -total / (_CANDIDATES_PER_FETCHED * fetch_size)
    )
    while True:
        capacity = bisect_left(
            range(total),
            True,
            key=lambda size: _is_feasible_capacity(offsets, num_shards, size),
        )
        offsets.guessed.clear()
        splits = _find_split_points(offsets, num_shards, capacity)
        if not offsets.guessed:
            return [
                0,
                *(offsets.first_rows[split] for split in splits if split < total),
            ]
        fetch_groups(
            _distance_to_nearest(sorted(offsets.guessed)),
            total / count * fetch_size / len(offsets.guessed),
        )


def _is_feasible_capacity(
    offsets: _GroupOffsets, num_shards: int, capacity: int
) -> bool:
    end_offset = 0
    for _ in range(num_shards):
        end_offset = offsets.around(end_offset + capacity)[0]
    return end_offset == offsets.total


def _find_split_points(
    offsets: _GroupOffsets, num_shards: int, capacity: int
) -> list[int]:
    """Return split points for a feasible capacity, each bounded by the backward and forward greedy splits."""
    lower_bounds = [offsets.total]
    for _ in range(num_shards - 1):
        lower_bounds.append(offsets.around(lower_bounds[-1] - capacity)[1])
    splits = [0]
    for remaining_shards in range(num_shards, 1, -1):
        target = splits[-1] - (splits[-1] - offsets.total) // remaining_shards
        before, after = offsets.around(target)
        nearest = (
            before
            if before > splits[-1] and target - before < after - target
            else after
        )
        splits.append(
            offsets.around(
                min(
                    max(nearest, lower_bounds[remaining_shards - 1]),
                    splits[-1] + capacity,
                )
            )[0]
        )
    return splits[1:]


def _distance_to_nearest(offsets: Sequence[int]) -> Column:
    """Return a group's distance to the nearest of the sorted offsets, or at most 0 if it contains one."""
    index = _count_at_most(offsets, col("end") - 1)
    return least(
        col("start") - get(long_array_literal(offsets), index - 1),
        get(long_array_literal(offsets), index) - col("end") + 1,
    )


def _count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are at most ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(sorted_values).bit_length()))])
    sorted_array = long_array_literal(sorted_values)
    return F.aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
