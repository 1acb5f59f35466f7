"""Replay a data folder's tables through streaming jobs, reading the files in place.

Each table is read as a file stream, regardless of file count or age. A restarted job processes only
the new files, and produces the same result as a single run over all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, checkpoint_with_metrics, union
from dimkeeper.session import BATCH_BYTES
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import LandedPages
from dimkeeper.streaming.runner import LiveTable, start_stream

_MIN_BATCHES = 3


class RewrittenInputError(RuntimeError):
    """Raised when a file changes after a stream has read it. File streams only detect new files."""


def catch_up(table: LiveTable, data: DataFolder, lake: Lake) -> None:
    """Bring a live table up to date with its source files."""

    def fail_on_rewrite() -> None:
        raise RewrittenInputError(
            f"a file of {table.source} was rewritten; add new files, or start a new lake"
        )

    _detect_rewritten_files(data, [table.source], lake, table.name, fail_on_rewrite)
    table.start(
        data.read_stream(table.source, _batch_bytes(data, [table.source])), lake
    ).awaitTermination()


def catch_up_by_cycle(
    job: Callable[[LandedPages], object],
    name: str,
    data: DataFolder,
    lake: Lake,
    *,
    lists: bool = True,
) -> None:
    """Run ``job`` on the cycles that have new pages, in batches of complete cycles in ascending order.

    Only cycle ids are streamed; each batch reads its id range directly from the source tables. Cycles
    are reprocessed after a crash or a file rewrite, so the job must be idempotent.
    """
    tables = ["registry_pages", "change_pages", *(["list_pages"] if lists else [])]

    def process_cycles(new_pages: DataFrame) -> None:
        landed = data.landed(lists=lists)
        min_cycle, max_cycle, page_count = new_pages.selectExpr(
            "min(cycle_id)", "max(cycle_id)", "count(*)"
        ).first()
        if not page_count:
            return
        estimated_bytes = (
            sum(map(data.size, tables)) * page_count / landed.combined().count()
        )
        n_batches = math.ceil(estimated_bytes / _batch_bytes(data, tables))
        bounds = new_pages.approxQuantile(
            "cycle_id", [i / n_batches for i in range(1, n_batches)], 0.01 / n_batches
        )
        for lower, upper in pairwise(
            sorted({min_cycle - 1, *map(int, bounds), max_cycle})
        ):
            job(landed.where(f"cycle_id > {lower} AND cycle_id <= {upper}"))

    _detect_rewritten_files(
        data,
        tables,
        lake,
        name,
        lambda: process_cycles(data.landed(lists=lists).combined()),
    )
    cycle_ids = union(*(data.read_stream(table).select("cycle_id") for table in tables))
    start_stream(
        cycle_ids, lake, name, lambda df, _: process_cycles(df), interval=0
    ).awaitTermination()


def _batch_bytes(data: DataFolder, tables: Sequence[str]) -> int:
    return max(
        min(
            BATCH_BYTES.of(data.spark),
            math.ceil(sum(map(data.size, tables)) / _MIN_BATCHES),
        ),
        1,
    )


def _detect_rewritten_files(
    data: DataFolder,
    tables: Sequence[str],
    lake: Lake,
    name: str,
    on_rewrite: Callable[[], object],
) -> None:
    """Record input file sizes next to the stream's checkpoint, and call ``on_rewrite`` if any size has changed."""
    manifest_dir = f"_streams/{name}-files"
    files = union(*map(data.files, tables))
    if lake.files.exists(manifest_dir):
        manifest = lake.spark.read.schema(files.schema).parquet(
            f"{lake.root}/{manifest_dir}"
        )
        known_sizes = aggregate(manifest, ["path"], "collect_set(length) AS lengths")
        files, metrics = checkpoint_with_metrics(
            files.join(known_sizes, "path", "left").where(
                "lengths IS NULL OR NOT array_contains(lengths, length)"
            ),
            rewritten="count(lengths)",
        )
        if metrics["rewritten"]:
            on_rewrite()
    files.select("path", "length").write.mode("append").parquet(
        f"{lake.root}/{manifest_dir}"
    )
