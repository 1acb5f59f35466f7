"""Count integer tuples across Spark partitions, shuffling them in compressed blocks.

A corpus has nearly as many distinct n-grams as words, so map-side aggregation saves little, and
shuffling one row per n-gram costs several times the corpus size. Instead, each task counts locally
and emits one row per shard, holding that shard's tuples sorted, split into byte planes and compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimkeeper.llm.batches import find_run_starts, argsort_uint64
from dimkeeper.llm.hash_arrays import order_by_shard, hash_rows

BLOCK_SCHEMA = "shard int, width int, size int, data binary"

_BLOCK_FIELDS = pa.schema(
    {"shard": pa.int32(), "width": pa.int32(), "size": pa.int32(), "data": pa.binary()}
)
_MERGE_THRESHOLD = 2_500_000


@dataclass(frozen=True)
class Counts:
    """Tuples of 32-bit integers in columnar layout, with their occurrence counts."""

    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, counts: np.ndarray | None = None) -> Counts:
        """Aggregate counts per distinct tuple. The result is sorted by ``hash_rows``."""
        hashes = hash_rows(columns)
        order = argsort_uint64(hashes)
        run_starts = find_run_starts(hashes[order])
        totals = (
            np.diff(run_starts, append=len(order))
            if counts is None
            else np.add.reduceat(counts[order], run_starts)
        )
        return cls(columns.take(order[run_starts], axis=1), totals)

    def blocks(self, shard_ids: np.ndarray) -> pa.RecordBatch:
        """Serialize the tuples and counts into one ``BLOCK_SCHEMA`` row per target shard."""
        order = order_by_shard(
            shard_ids, self.columns[0].astype(np.uint64) << np.uint64(32)
        )
        shard_ids = shard_ids[order]
        counts = self.counts[order]
        count_halves = counts.astype(np.uint32), (counts >> 32).astype(np.uint32)
        columns = np.vstack([self.columns.take(order, axis=1), *count_halves])
        rows = []
        for start, stop in pairwise([*find_run_starts(shard_ids), len(shard_ids)]):
            block = columns[:, start:stop].copy()
            block[0, 1:] = np.diff(block[0])
            byte_planes = np.ascontiguousarray(
                block.view(np.uint8).reshape(len(block), -1, 4).transpose(0, 2, 1)
            )
            data = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
            rows.append(
                {
                    "shard": shard_ids[start],
                    "width": len(block),
                    "size": stop - start,
                    "data": data,
                }
            )
        return pa.RecordBatch.from_pylist(rows, _BLOCK_FIELDS)


def repartition_by_shard(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition the blocks so that each shard has its own partition."""
    return blocks_df.repartitionById(num_shards, "shard")


def map_shards(
    blocks_df: DataFrame, func: Callable[[int, Counts], pa.RecordBatch], schema: str
) -> DataFrame:
    """Call ``func`` with each shard's id and merged counts."""

    def process_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield func(
            key[0].as_py(),
            _merge_counts(
                _unpack_block(**row) for batch in batches for row in batch.to_pylist()
            ),
        )

    return blocks_df.groupBy("shard").applyInArrow(process_shard, schema)


def _unpack_block(width: int, size: int, data: bytes, **_: int) -> Counts:
    byte_planes = np.frombuffer(
        pa.decompress(data, 4 * width * size, "zstd"), np.uint8
    ).reshape(width, 4, size)
    columns = np.stack(list(byte_planes.transpose(1, 0, 2)), axis=2).view(np.uint32)[
        :, :, 0
    ]
    columns[0] = np.cumsum(columns[0])
    return Counts(columns[:-2], columns[-1].astype(np.int64) << 32 | columns[-2])


def _merge_counts(parts: Iterable[Counts]) -> Counts:
    """Merge partial counts incrementally so that memory usage scales with the number of distinct tuples."""
    pending, num_unmerged = [], 0
    for part in parts:
        if num_unmerged > _MERGE_THRESHOLD:
            pending, num_unmerged = [_merged(pending)], 0
        pending.append(part)
        num_unmerged += len(part.counts)
    return _merged(pending)


def _merged(parts: list[Counts]) -> Counts:
    return Counts.of(
        np.hstack([part.columns for part in parts]),
        np.concatenate([part.counts for part in parts]),
    )
