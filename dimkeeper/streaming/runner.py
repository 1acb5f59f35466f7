"""Start streaming queries that commit their micro-batches to a lake."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dimkeeper.sources.files import scratch_folder
from dimkeeper.sources.lake import Lake, Layout, Transaction

# The streams never drop late rows, so their state is unbounded. Use RocksDB to keep it on disk, off the heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


def start_stream(
    df: DataFrame,
    lake: Lake,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
    interval: float,
) -> StreamingQuery:
    """Start a stream that calls ``on_batch`` with the updated rows of ``df`` every ``interval`` seconds.

    If the interval isn't positive, the stream processes the available data and stops. Its checkpoint is
    stored in the lake, so a restart resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each action on a micro-batch would rerun the full streaming plan, without column pruning or
        # adaptive execution. Materialize it once and read it back as a regular table in the lake's session.
        with scratch_folder(lake.spark) as staging_dir:
            batch_df.write.parquet(staging_dir)
            on_batch(
                lake.spark.read.schema(batch_df.schema).parquet(staging_dir), batch_id
            )

    trigger = (
        {"processingTime": f"{int(interval * 1000)} milliseconds"}
        if interval > 0
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{lake.root}/_streams/{name}"
    )
    with _with_state_store_defaults(df.sparkSession):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def upsert_result(
    transaction: Transaction,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    on: Sequence[str] | None = None,
) -> None:
    """Upsert ``df`` into a table, creating the table with the schema of ``df`` on the first write."""
    transaction.create(Layout(name, dict(df.dtypes), key))
    transaction.upsert(name, df, on)


@dataclass(frozen=True)
class LiveTable:
    """A table with one current row per ``key``, maintained from a stream of ``source`` rows.

    ``updates`` transforms the columns in ``reads`` into a stream of changed rows. These are upserted
    by key, unless ``fold`` provides custom merge logic.
    """

    name: str
    key: Sequence[str]
    source: str
    reads: Sequence[str]
    updates: Callable[[DataFrame], DataFrame]
    fold: Callable[[LiveTable, Transaction, DataFrame], None] | None = None

    def start(
        self, source_df: DataFrame, lake: Lake, interval: float = 0
    ) -> StreamingQuery:
        updates = self.updates(source_df.select(*self.reads))
        return start_stream(
            updates, lake, self.name, partial(self.commit_batch, lake), interval
        )

    def commit_batch(self, lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch exactly once: its id is committed with its rows, so a replayed batch is skipped."""
        transaction = lake.begin()
        batch_id_key = f"{self.name}_batch"
        if batch_id <= transaction.marks.get(batch_id_key, -1):
            return
        if self.fold is None:
            upsert_result(transaction, self.name, batch_df, self.key)
        else:
            self.fold(self, transaction, batch_df)
        transaction.marks[batch_id_key] = batch_id
        transaction.commit()


@contextmanager
def _with_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options, so that a stream copies them on startup."""
    with _settings_lock:
        unset_keys = [key for key in _STATE_CONF if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
