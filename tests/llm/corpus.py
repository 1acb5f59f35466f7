"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "Ünï ÇÖDE 😀 \u00a0\u2028 İK 漢字",
    "x" * 70_000,
    "a b\x0bc\x1cd\x85e",
]


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's intermediate columns. Each column's value is its name."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in ("key", "row", "a.b", *names))
    )


def generate_text(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    """Generate text from random alphabetic words, with the frequent words shared across seeds."""
    rng = random.Random(seed)
    syllables = ["ta", "ri", "on", "se", "lu", "mo", "ken", "dis", "par", "vi"]
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
