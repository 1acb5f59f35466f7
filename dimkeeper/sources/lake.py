"""Parquet tables with atomic multi-table commits.

Data, audit rows and cursors must become visible atomically, or a crash could leave a cursor ahead of
its data. Every write therefore goes to a new directory, and a commit is one small JSON manifest that
lists the active paths of all tables::

    <root>/<table>/write_id=<id>/customer_bucket=<n>/part-*.parquet
    <root>/_commits/<version>.json

Files are never modified or deleted: earlier versions stay readable, and the output of an uncommitted
run is not referenced by any manifest. A lake supports one writer at a time; a concurrent writer
fails at commit.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dimkeeper.frames import (
    checkpoint_and_coalesce,
    create_empty_df,
    observe_metrics,
    union,
)
from dimkeeper.session import UNSLICED_ROWS
from dimkeeper.sources.files import Files

DEFAULT_BUCKETS = 4

_SMALL_FILE_BYTES = 16 * 1024 * 1024
_MAX_LISTED_CUSTOMERS = 2000
_ROW_BYTES = 64
_WRITE_TASKS_PER_CORE = 3

# A data file as (path, size in bytes).
File = tuple[str, int]


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first; retry from the latest version."""


@dataclass(frozen=True)
class Layout:
    """A table definition: column types, sort ``key`` and non-nullable (``required``) columns."""

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    required: Sequence[str] = ()

    @property
    def by_customer(self) -> bool:
        return "customer_id" in self.key


@dataclass(frozen=True)
class Scope:
    """A scan filter for a customer-bucketed table: buckets for partition pruning and a Parquet pushdown predicate."""

    buckets: list[int]
    predicate: str = "true"

    def within(
        self, column: str, min_value: int | None, max_value: int | None
    ) -> Scope:
        """Restrict the scope to an inclusive range of an integer column, if the range is known."""
        range_filter = f" AND `{column}` >= {min_value}L AND `{column}` <= {max_value}L"
        return (
            self
            if min_value is None
            else Scope(self.buckets, self.predicate + range_filter)
        )


class Lake:
    """The versioned tables under ``root``. ``buckets`` applies only to a lake with no commits yet."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.spark = spark
        self.files = Files(spark, root)
        self.root = self.files.root
        self.initial_buckets = buckets

    def latest_version(self) -> int:
        """Return the latest version, which equals the number of commits."""
        return self.files.count_numbered(_commit_path)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables as of ``version``, defaulting to the latest."""
        return Snapshot(self, self.latest_version() if version is None else version)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        return Transaction(self, self.latest_version())


class Snapshot:
    """All tables at one version, plus the ``marks`` that jobs use to track their progress."""

    def __init__(self, lake: Lake, version: int) -> None:
        self.lake = lake
        self.version = version
        manifest = (
            json.loads(lake.files.read_text(_commit_path(version))) if version else {}
        )
        self.buckets: int = manifest.get("buckets", lake.initial_buckets)
        self.marks: dict[str, int] = manifest.get("marks", {})
        self.layouts = {
            layout["name"]: Layout(**layout) for layout in manifest.get("layouts", [])
        }
        self._paths: dict[str, list[str]] = manifest.get("paths", {})

    @property
    def bucket_of_customer(self) -> str:
        """SQL expression that maps ``customer_id`` to its hash bucket."""
        return f"int(pmod(xxhash64(bigint(customer_id)), {self.buckets}))"

    def read(
        self, name: str, scope: Scope | None = None, *, located: bool = False
    ) -> DataFrame:
        """Read a table, returning at least the rows in ``scope``. ``located`` adds each row's source ``_file``."""
        df = self._scan(name, self._paths[name], scope)
        return df.select(*self.layouts[name].columns, *(["_file"] if located else []))

    def checkpoint_scoped(
        self, rows: DataFrame, /, *, counting: str = "true", **metrics: str
    ) -> tuple[DataFrame, Scope, dict[str, Any]]:
        """Run ``checkpoint_and_coalesce`` and also return the customer scope of the rows matching ``counting``."""
        customer_expr = (
            f"IF({counting}, customer_id, NULL)"
            if "customer_id" in rows.columns
            else "bigint(NULL)"
        )
        bucket_expr = self.bucket_of_customer if "customer_id" in rows.columns else "0"
        rows, stats = checkpoint_and_coalesce(
            rows,
            buckets=f"collect_set(IF({counting}, {bucket_expr}, NULL))",
            owned=f"count({customer_expr})",
            ownerless=f"count_if(({counting}) AND {customer_expr} IS NULL)",
            bounds=f"array(min({customer_expr}), max({customer_expr}))",
            listed=f"approx_top_k({customer_expr}, {_MAX_LISTED_CUSTOMERS}, {_MAX_LISTED_CUSTOMERS})",
            **metrics,
        )
        if stats["ownerless"] or not stats["owned"]:
            predicate = "true"
        elif stats["owned"] < _MAX_LISTED_CUSTOMERS:
            # The top-k sketch is bounded in size, and exact as long as the input count is below its capacity.
            customer_ids = sorted(
                value for value, _ in stats["listed"] if value is not None
            )
            predicate = (
                f"customer_id IN ({', '.join(f'{value}L' for value in customer_ids)})"
            )
        else:
            predicate = "customer_id >= {}L AND customer_id <= {}L".format(
                *stats["bounds"]
            )
        return rows, Scope(stats["buckets"], predicate), stats

    def read_customer(self, name: str, customer_id: int) -> DataFrame:
        """Read one customer's rows, pruning the scan to its bucket and the matching row groups."""
        return (
            self._scan(name, self._paths[name])
            .where(
                f"customer_id = {int(customer_id)}L AND customer_bucket = {self.bucket_of_customer}"
            )
            .select(*self.layouts[name].columns)
        )

    def read_added(self, name: str, since: Snapshot) -> DataFrame:
        """Read the rows added to an append-only table after the ``since`` snapshot."""
        added_paths = sorted(
            set(self._paths[name]).difference(since._paths.get(name, ()))
        )
        return self._scan(name, added_paths).select(*self.layouts[name].columns)

    def _scan(
        self, name: str, paths: Sequence[str], scope: Scope | None = None
    ) -> DataFrame:
        layout = self.layouts[name]
        table_dir = f"{self.lake.root}/{name}"
        columns = {
            **layout.columns,
            "write_id": "string",
            **({"customer_bucket": "int"} if layout.by_customer else {}),
        }
        scope = scope if layout.by_customer else None
        if not paths or (scope and not scope.buckets):
            return create_empty_df(
                self.lake.spark,
                {**columns, "_file": "struct<file_path: string, file_size: bigint>"},
            )
        schema = ", ".join(
            f"`{column}` {type_name}" for column, type_name in columns.items()
        )
        reader = self.lake.spark.read.schema(schema).option("basePath", table_dir)
        df = reader.parquet(*(f"{table_dir}/{path}" for path in paths))
        df = df.selectExpr(
            "*", "struct(_metadata.file_path, _metadata.file_size) AS _file"
        )
        return (
            df.where(col("customer_bucket").isin(scope.buckets)).where(scope.predicate)
            if scope
            else df
        )


class Transaction(Snapshot):
    """Pending changes for the next version. It reads its own writes; other readers see them after ``commit``.

    Different tables may be written from different threads.
    """

    def __init__(self, lake: Lake, version: int) -> None:
        super().__init__(lake, version)
        self._committed = self._record()

    @property
    def has_changes(self) -> bool:
        return self._record() != self._committed

    def create(self, layout: Layout) -> bool:
        """Create an empty table if it does not exist. Returns True if it was created."""
        existing = self.layouts.get(layout.name)
        if existing is None:
            self.layouts[layout.name], self._paths[layout.name] = layout, []
        elif dict(existing.columns) != dict(layout.columns):
            raise ValueError(
                f"table {layout.name!r} exists with other columns: {existing.columns}"
            )
        return existing is None

    def append(self, name: str, rows: DataFrame, *, size: int | None = None) -> None:
        """Append rows. Pass their estimated ``size`` in bytes if they are cheap to read twice; see ``_write``."""
        self._paths[name] = [*self._paths[name], self._write(name, rows, size)]

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        *,
        size: int | None = None,
        distinct: bool = False,
    ) -> None:
        """Overwrite a table. ``distinct`` deduplicates rows, reusing the shuffle that the write already needs."""
        self._paths[name] = [self._write(name, rows, size, distinct)]

    def upsert(
        self, name: str, rows: DataFrame, on: Sequence[str] | None = None
    ) -> None:
        """Upsert ``rows``, matching existing rows by the ``on`` columns (the table key by default).

        Only files that contain a matching row are rewritten.
        """
        layout = self.layouts[name]
        rows, scope, stats = self.checkpoint_scoped(rows.select(*layout.columns))
        if not stats["rows"]:
            return
        key_sql = ", ".join(
            f"CAST(`{column}` AS {layout.columns[column]})"
            for column in on or layout.key
        )
        existing_df = self.read(name, scope, located=True).selectExpr(
            "_file", f"xxhash64({key_sql}) AS key_hash"
        )
        matched_df = existing_df.join(
            rows.selectExpr(f"xxhash64({key_sql}) AS key_hash"), "key_hash", "left_semi"
        )
        self.replace_rows(
            name,
            rows,
            stats["rows"],
            _collect_source_files(matched_df) if self._paths[name] else [],
            on,
        )

    def replace_rows(
        self,
        name: str,
        rows: DataFrame,
        row_count: int,
        files: Sequence[File],
        on: Sequence[str] | None = None,
    ) -> None:
        """Rewrite ``files``, upserting ``rows`` by key. ``row_count`` is an upper bound on the number of ``rows``."""
        layout = self.layouts[name]
        stale_paths = [_relative_path(path) for path, _ in files]
        size = row_count * _ROW_BYTES + sum(size for _, size in files)
        old_df = self._scan(name, stale_paths).select(*layout.columns)
        on = on or layout.key
        if files and self._fits_one_task(size):
            combined_df = union(
                old_df.withColumn("_age", lit(1)), rows.withColumn("_age", lit(0))
            ).coalesce(1)
            rows = combined_df.withColumn(
                "_least", F.min("_age").over(Window.partitionBy(*on))
            ).where("_age = _least")
        elif files:
            rows = union(
                old_df.alias("old").join(
                    rows.alias("new"), _key_join_condition(layout, on), "left_anti"
                ),
                rows,
            )
        self._rewrite(name, stale_paths, rows, size)

    def merge_small_files(self, name: str) -> None:
        """Compact the small files that accumulate across commits, leaving large files untouched."""
        files = _collect_source_files(
            self._scan(name, self._paths[name]).where(
                f"_file.file_size < {_SMALL_FILE_BYTES}"
            )
        )
        if len(files) > (self.buckets if self.layouts[name].by_customer else 1):
            small_file_paths = [_relative_path(path) for path, _ in files]
            self._rewrite(
                name,
                small_file_paths,
                self._scan(name, small_file_paths),
                sum(size for _, size in files),
            )

    def commit(self) -> bool:
        """Commit all writes and marks atomically. Returns False without committing if nothing changed."""
        manifest = self._record()
        if manifest == self._committed:
            return False
        try:
            self.lake.files.publish_text(_commit_path(self.version + 1), manifest)
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {self.version + 1} of {self.lake.root} exists already"
            ) from error
        self.version, self._committed = self.version + 1, manifest
        return True

    def _rewrite(
        self, name: str, stale_paths: Sequence[str], rows: DataFrame, size: int
    ) -> None:
        """Replace ``stale_paths`` with ``rows``. Only directories holding stale files are expanded into child paths."""
        affected_dirs = {
            str(parent)
            for file in stale_paths
            for parent in PurePosixPath(file).parents
        }

        def expand_path(path: str) -> list[str]:
            if path not in affected_dirs:
                return [path]
            return [
                entry
                for child in self.lake.files.children(f"{name}/{path}")
                for entry in expand_path(f"{path}/{child}")
            ]

        retained_paths = {
            entry for path in self._paths[name] for entry in expand_path(path)
        }.difference(stale_paths)
        self._paths[name] = [*sorted(retained_paths), self._write(name, rows, size)]

    def _write(
        self, name: str, rows: DataFrame, size: int | None, distinct: bool = False
    ) -> str:
        """Write sorted files to a new directory and return its relative path.

        If ``size`` is known, rows are range-partitioned by key, so a lookup or later update finds each key
        in a single file. Otherwise they are only rebalanced, which avoids a second read to sample the range
        boundaries. Either way, a bucket skewed by a very large customer is split across several tasks and files.
        """
        layout = self.layouts[name]
        partition_cols = ["customer_bucket"] if layout.by_customer else []
        sort_cols = [*partition_cols, *layout.key]
        rows = rows.selectExpr(
            *(_null_checked_expr(layout, column) for column in layout.columns),
            *(
                f"{self.bucket_of_customer} AS {partition_col}"
                for partition_col in partition_cols
            ),
        )
        if size is not None and (not sort_cols or self._fits_one_task(size)):
            rows = rows.coalesce(1)
        elif sort_cols and (size is not None or distinct):
            rows = rows.repartitionByRange(*sort_cols)
        elif partition_cols:
            # Split the buckets, since there can be fewer buckets than cores. AQE coalesces small splits.
            num_splits = math.ceil(
                _WRITE_TASKS_PER_CORE
                * self.lake.spark.sparkContext.defaultParallelism
                / self.buckets
            )
            rows = rows.selectExpr(
                "*", f"pmod(hash(customer_id), {num_splits}) AS _lane"
            )
            rows = rows.hint("rebalance", *partition_cols, "_lane").drop("_lane")
        else:
            rows = rows.hint("rebalance")
        rows = rows.distinct() if distinct else rows
        path = f"write_id={uuid.uuid4().hex}"
        rows = rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
        rows.write.partitionBy(*partition_cols).parquet(
            f"{self.lake.root}/{name}/{path}"
        )
        return path

    def _fits_one_task(self, size: int) -> bool:
        return size < _ROW_BYTES * UNSLICED_ROWS.of(self.lake.spark)

    def _record(self) -> str:
        layouts = [asdict(layout) for layout in self.layouts.values()]
        return json.dumps(
            {
                "buckets": self.buckets,
                "marks": self.marks,
                "layouts": layouts,
                "paths": self._paths,
            }
        )


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _collect_source_files(rows: DataFrame) -> list[File]:
    files_df, observation = observe_metrics(
        rows.select("_file"), files="collect_set(_file)"
    )
    files_df.write.format("noop").mode("append").save()
    return observation.get["files"]


def _relative_path(file_path: str) -> str:
    return file_path[file_path.rindex("/write_id=") + 1 :]


def _key_join_condition(layout: Layout, on: Sequence[str]) -> Column:
    return F.expr(
        " AND ".join(
            f"old.`{name}` {'=' if name in layout.required else '<=>'} new.`{name}`"
            for name in on
        )
    )


def _null_checked_expr(layout: Layout, column: str) -> str:
    expr = f"CAST(`{column}` AS {layout.columns[column]})"
    if column in layout.required:
        expr = (
            f"coalesce({expr}, raise_error('{layout.name}.{column} must not be null'))"
        )
    return f"{expr} AS `{column}`"
