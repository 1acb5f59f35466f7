"""Read-only lookup tables of sorted hashes, written by Spark in shards and memory-mapped by the workers.

Each shard stores its hashes in sorted order. The leading bits are not stored: they index a directory of
buckets of about eight entries each, and the bucket is then searched by the remaining bits. Values are
dictionary-encoded, which is compact because n-gram counts have few distinct values. With 32-bit
remainders, an entry takes about six bytes and the false positive rate is about one in 500 million lookups.
"""

from __future__ import annotations

import glob
import os
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from dimkeeper.llm.batches import chained, find_run_starts, argsort_uint64
from dimkeeper.session import new_folder
from dimkeeper.sources.files import Files

_BUCKET_ENTRIES = 8
_CACHED_ROWS = 8192
_HALF_BITS = np.uint64(32)


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.ones(columns.shape[1], np.uint64)
    for start in range(0, len(hashes), _CACHED_ROWS):
        rows = slice(start, start + _CACHED_ROWS)
        hashes[rows] = chained(
            reduce(chained, columns[:, rows].astype(np.uint64), hashes[rows]),
            np.uint64(0),
        )
    return hashes


def order_by_shard(shard_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort by shard, then by the high bits of the 64-bit keys."""
    shard_bits = int(shard_ids.max(initial=1)).bit_length()
    return argsort_uint64(
        shard_ids.astype(np.uint64) << np.uint64(64 - shard_bits)
        | keys >> np.uint64(shard_bits)
    )


def serialize_shard(
    hashes: np.ndarray, values: np.ndarray, remainder_dtype: type = np.uint32
) -> bytes:
    """Serialize a shard's sorted hashes and their value columns as an Arrow IPC stream."""
    num_buckets = len(hashes) // _BUCKET_ENTRIES + 1
    bucket_ids, remainders = _split_hashes(hashes, num_buckets, remainder_dtype)
    encoded = pa.array(hash_rows(values)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_values = np.zeros((len(values), len(encoded.dictionary)), np.int64)
    distinct_values[:, codes] = values
    arrays = {
        "directory": np.searchsorted(bucket_ids, np.arange(num_buckets + 1)).astype(
            np.uint32
        ),
        "remainders": remainders,
        "codes": codes.astype(np.min_scalar_type(len(encoded.dictionary))),
        "values": distinct_values.ravel().astype(
            np.min_scalar_type(distinct_values.max())
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class StoredTables:
    """A handle that workers use to locate and open a set of stored tables."""

    folder: str
    mounted: bool
    _opened: dict[str, MappedTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def open(self, name: str, width: int) -> MappedTable:
        """Open the table ``name``, which has ``width`` value columns, from within a task."""
        root = (
            urlparse(self.folder).path
            if self.mounted
            else SparkFiles.get(self.folder.rpartition("/")[2])
        )
        if not os.path.isdir(root):
            raise FileNotFoundError(f"this executor doesn't see {root}")
        return self._opened.setdefault(name, MappedTable(f"{root}/name={name}", width))


def store_tables(shards_df: DataFrame) -> StoredTables:
    """Write each (``name``, ``shard``, ``data``) row to the shared folder as one uncompressed file.

    If the folder is not on a mounted file system, Spark copies the files to each executor.
    """
    spark = shards_df.sparkSession
    folder = new_folder(spark, "hash-arrays")
    shards_df.selectExpr("name", "shard", "string(data)").write.partitionBy(
        "name", "shard"
    ).text(folder, "none")
    is_mounted = Files(spark, folder).on_local_disk
    if not is_mounted:
        spark.sparkContext.addFile(folder, recursive=True)
    return StoredTables(folder, is_mounted)


class MappedTable:
    """A lookup table whose shards are lazily memory-mapped on first access."""

    def __init__(self, folder: str, width: int) -> None:
        self._folder, self._width = folder, width
        self._shards: dict[int, list[np.ndarray]] = {}

    def get(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in its shard and return the value columns, with zeros for missing hashes."""
        order = order_by_shard(shard_ids, hashes)
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        # Value index 0 is reserved for missing hashes.
        value_indices = np.zeros(len(hashes), np.int64)
        values = [np.zeros((self._width, 1), np.int64)]
        offset = 1
        for start, stop in pairwise([*find_run_starts(shard_ids), len(shard_ids)]):
            if arrays := self._mapped(int(shard_ids[start])):
                directory, remainders, codes, distinct_values = arrays
                positions, is_match = _search_buckets(
                    directory, remainders, hashes[start:stop]
                )
                value_indices[order[start:stop]] = is_match * (
                    codes.take(positions, mode="clip") + np.int64(offset)
                )
                values.append(distinct_values.reshape(self._width, -1))
                offset += values[-1].shape[1]
        return np.hstack(values, dtype=np.int64).take(value_indices, axis=1)

    def _mapped(self, shard_id: int) -> list[np.ndarray]:
        if shard_id not in self._shards:
            self._shards[shard_id] = []
            for path in glob.glob(
                f"{glob.escape(self._folder)}/shard={shard_id}/part-*"
            ):
                with pa.memory_map(path) as file:
                    batch = pa.ipc.open_stream(file.read_buffer()).read_next_batch()
                self._shards[shard_id] = [
                    column.values.to_numpy() for column in batch.columns
                ]
        return self._shards[shard_id]


def _split_hashes(
    hashes: np.ndarray, num_buckets: int, remainder_dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a bucket id and a remainder within that bucket, preserving sort order."""
    scaled = (hashes >> _HALF_BITS) * np.uint64(num_buckets) + (
        hashes.astype(np.uint32) * np.uint64(num_buckets) >> _HALF_BITS
    )
    return (scaled >> _HALF_BITS).astype(np.int64), (
        hashes if remainder_dtype == np.uint64 else scaled.astype(np.uint32)
    )


def _search_buckets(
    directory: np.ndarray, remainders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search in each hash's bucket and return the positions and a match mask."""
    bucket_ids, targets = _split_hashes(
        hashes, len(directory) - 1, remainders.dtype.type
    )
    positions = directory[bucket_ids].astype(np.int64)
    last = directory[bucket_ids + 1].astype(np.int64) - 1
    is_nonempty = positions <= last
    for bit in reversed(range(int((last - positions).max(initial=0)).bit_length())):
        probes = np.minimum(positions + (1 << bit), last)
        positions += (probes - positions) * (remainders[probes] <= targets)
    return positions, is_nonempty & (remainders.take(positions, mode="clip") == targets)
