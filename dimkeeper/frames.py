"""Helpers for checkpointing, sizing and repartitioning DataFrames.

Intermediate results are written to the shared folder, never to executor storage, so losing an
executor only requires retrying its running tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import AtomicType, StringType, StructField

from dimkeeper.session import BROADCAST_BYTES, UNSLICED_ROWS, new_folder, shared_folder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
# Use a single partition when the row count is below UNSLICED_ROWS divided by this value.
_SINGLE_PARTITION_DIVISOR = 8
# A shuffle is worth its cost if parsing would otherwise use less than this fraction of the cores.
_MIN_BUSY_FRACTION = 0.65


def aggregate(rows: DataFrame, by: Iterable[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expression strings, in the style of ``selectExpr``."""
    return rows.groupBy(*map(expr, by)).agg(*map(expr, aggregates))


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given column names and types that the optimizer knows is empty."""
    null_columns = ", ".join(
        f"CAST(NULL AS {type_name}) AS `{name}`" for name, type_name in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
        ),
        observation,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that multiple consumers can read them without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect bounded-size aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return checkpoint(rows), observation.get


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` as Parquet and collect metrics, like ``checkpoint_with_metrics``.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which a
    self-join squares on every iteration, whereas files report their actual size.
    """
    spark = rows.sparkSession
    output_dir = new_folder(spark, "pass")
    rows, observation = observe_metrics(rows, **metrics)
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir), observation.get


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Measure the smaller side of a join and broadcast it only if it is within the broadcast threshold.

    Otherwise, force a sort-merge join regardless of Spark's size estimate. Because this side is
    checkpointed, it feeds the join through a plain shuffle, the plan shape that adaptive query
    execution needs to split a skewed key on the other side.
    """
    row_size_sql = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, rows.schema)]
    )
    rows, stats = checkpoint_with_metrics(
        rows, bytes=f"coalesce(sum({row_size_sql}), 0)"
    )
    return (
        broadcast(rows)
        if stats["bytes"] <= BROADCAST_BYTES.of(rows.sparkSession)
        else rows.hint("merge")
    )


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType
    ):
        return str(_FIELD_BYTES)
    return f"{_FIELD_BYTES} + coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"


def single_partition_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to one partition if ``row_count`` is small, so that grouping and sorting need no shuffle."""
    return (
        rows.coalesce(1)
        if row_count * _SINGLE_PARTITION_DIVISOR < UNSLICED_ROWS.of(rows.sparkSession)
        else rows
    )


def checkpoint_and_coalesce(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``checkpoint_with_metrics`` on narrow rows, adding a ``rows`` count, and coalesce if the count is small."""
    rows, stats = checkpoint_with_metrics(rows, rows="count(*)", **metrics)
    return single_partition_if_small(rows, stats["rows"]), stats


def ensure_parallelism(pages_df: DataFrame) -> DataFrame:
    """Distribute expensive-to-parse pages across all cores, even if the scan is too small to split."""
    num_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.isStreaming or _has_enough_partitions(pages_df, num_cores):
        return rebalance_if_skewed(pages_df)
    return pages_df.repartition(num_cores, "page_id")


def rebalance_if_skewed(pages_df: DataFrame) -> DataFrame:
    """Repartition an already split scan if its pages are concentrated in a few partitions.

    Pages land in cycle order, so a range of cycles spans only a few files and leaves the other
    partitions empty. Counting the pages doesn't read their bodies from Parquet.
    """
    num_cores = pages_df.sparkSession.sparkContext.defaultParallelism
    if pages_df.isStreaming or not _has_enough_partitions(pages_df, num_cores):
        return pages_df
    partition_counts_df = pages_df.select().groupBy(spark_partition_id()).count()
    total_pages, max_partition_pages = partition_counts_df.selectExpr(
        "sum(count)", "max(count)"
    ).first()
    return (
        pages_df.repartition(num_cores, "page_id")
        if total_pages
        and total_pages < _MIN_BUSY_FRACTION * num_cores * max_partition_pages
        else pages_df
    )


def _has_enough_partitions(df: DataFrame, num_cores: int) -> bool:
    return 2 * df.rdd.getNumPartitions() > num_cores


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all of them, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
