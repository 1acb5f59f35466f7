"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import first
from xxhash import xxh64_intdigest

from dimkeeper.frames import (
    aggregate,
    checkpoint,
    checkpoint_with_metrics,
    broadcast_if_small,
)
from dimkeeper.llm.batches import make_text_udf
from dimkeeper.llm.gray_index import find_spanning_edges
from dimkeeper.llm.tables import document_key, workspace, wrap_rows
from dimkeeper.operators.chains import find_connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Each occurrence of a shingle votes, and
    ties resolve to 0. A text with too few words forms one shingle; null text or text without words gives 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, skip, None)
                    for skip in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * votes > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return make_text_udf(hash_batch, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint``, and the key of the ``first`` document in its group.

    Groups are the connected components of fingerprints linked by a Hamming distance of at most
    ``max_distance``. The first document has the smallest id, with nulls last and ties broken by text
    hash. All texts without words share one group. Duplicate rows are preserved, and empty input produces
    empty output. Only the id and text columns are read, and texts are never truncated.
    """
    fingerprints = docs.select(
        document_key(id_column, text_column).alias("key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, *, page_size: int = 4096
) -> DataFrame:
    """Add ``first``, the smallest key in the connected component, to rows of ``key`` and ``fingerprint``.

    Fingerprints are deduplicated before indexing. Each task searches at most two pages of ``page_size``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63")
    with workspace(df.sparkSession) as scratch:
        df = scratch.save(df)
        distinct = aggregate(df, ["fingerprint"], "min(key) AS key").selectExpr(
            "struct(key, fingerprint) AS node"
        )
        nodes, metrics = scratch.save_measuring(distinct, count="count(*)")
        edges = find_spanning_edges(
            nodes, metrics["count"], max_distance, scratch, page_size
        )
        canonical_keys = nodes.join(
            find_connected_components(edges, []), "node", "left"
        ).selectExpr("node.fingerprint", "coalesce(smallest, node).key AS first")
        return checkpoint(
            df.join(canonical_keys, "fingerprint").select("key", "fingerprint", "first")
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(
        docs,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_column=id_column,
        text_column=text_column,
    )
    duplicate_keys, metrics = checkpoint_with_metrics(
        aggregate(groups, ["key", "key = first AS stays"], "count(*) AS rows").where(
            "NOT stays OR rows > 1"
        ),
        repeated="count_if(stays)",
    )
    flagged = wrap_rows(docs, id_column, text_column).join(
        broadcast_if_small(duplicate_keys), "key", "left"
    )
    deduped = flagged.where("stays IS NULL").select("row")
    if metrics["repeated"]:
        deduped = deduped.union(
            flagged.where("stays")
            .groupBy("key")
            .agg(first("row").alias("row"))
            .select("row")
        )
    return deduped.select("row.*")
