"""DataFrame helpers shared by the corpus operators. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from dimkeeper.frames import single_partition_if_small, observe_metrics
from dimkeeper.sources.files import scratch_folder

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33
_SAMPLE_HASH_RANGE = 1 << 40


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document key that tolerates null or duplicate ids. Keys sort by id, with nulls last.

    Rows with the same id and text share a key.
    """
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("content"),
    )


def wrap_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add each document's ``key`` and nest its columns in ``row`` to avoid collisions with intermediate columns."""
    return docs.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in results.items()}
        ).values()
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Build an ``array<bigint>`` literal without making a JVM call per element."""
    return from_json(lit(str(list(values))), "array<bigint>")


@dataclass(frozen=True)
class Workspace:
    """Intermediate tables in shared storage, which truncate lineage and survive executor loss."""

    folder: str

    def save(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_measuring(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save ``rows`` and evaluate SQL aggregates over them in the same pass."""
        rows, observation = observe_metrics(rows, **metrics)
        return self.save(rows), observation.get

    def save_gathering(
        self, rows: DataFrame, /, **metrics: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Save narrow rows with ``save_measuring``, using one partition if there are few, as in late iterations."""
        rows, metric_values = self.save_measuring(rows, rows="count(*)", **metrics)
        return single_partition_if_small(rows, metric_values["rows"]), metric_values

    def numbered(
        self, rows: DataFrame, order: Sequence[str], weight: str | None = None
    ) -> tuple[DataFrame, int]:
        """Add a zero-based row ``number`` sorted by ``order``, and return the result with its row count.

        If ``weight`` names a column, also add ``offset``, the cumulative weight of all preceding rows.
        Rows are range-partitioned, and only per-partition totals are collected to the driver.
        """
        sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        indexed = self.save(
            sorted_rows.withColumn("number", monotonically_increasing_id())
        )
        partition_id = shiftright("number", _ROW_BITS).cast("int")
        totals = (
            indexed.groupBy(partition_id)
            .agg(F.count("*"), F.sum(weight or lit(0)))
            .collect()
        )
        counts, weights = (
            [0] * (1 + max((row[0] for row in totals), default=0)) for _ in range(2)
        )
        for index, count, total in totals:
            counts[index], weights[index] = count, total

        def partition_offset(sizes: list[int]) -> Column:
            return get(
                long_array_literal(list(accumulate(sizes, initial=0))), partition_id
            )

        if weight:
            running_window = (
                Window.partitionBy("part")
                .orderBy("number")
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            indexed = (
                indexed.withColumn("part", partition_id)
                .repartitionById(len(counts), "part")
                .withColumn(
                    "offset",
                    partition_offset(weights)
                    + F.sum(weight).over(running_window)
                    - col(weight),
                )
                .drop("part")
            )
        return indexed.withColumn(
            "number", partition_offset(counts) + col("number") % (1 << _ROW_BITS)
        ), sum(counts)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a temporary workspace that is deleted on exit. Checkpoint any result that must outlive it."""
    with scratch_folder(spark) as folder:
        yield Workspace(folder)


def sample_by_text_hash(rows: DataFrame, fraction: float) -> DataFrame:
    """Deterministically sample about ``fraction`` of the distinct rows by a hash of ``text``, added as ``draw``."""
    hashed = rows.withColumn("draw", pmod(xxhash64("text"), lit(_SAMPLE_HASH_RANGE)))
    return hashed.where(col("draw") < fraction * _SAMPLE_HASH_RANGE).distinct()


def sample_texts(docs: DataFrame, text_column: str, count: int) -> DataFrame:
    """Sample at most ``count`` distinct texts for training."""
    texts = docs.select(col(text_column).alias("text"))
    return (
        sample_by_text_hash(texts.dropna(), count / max(texts.count(), 1))
        .orderBy("draw")
        .limit(count)
        .drop("draw")
    )
