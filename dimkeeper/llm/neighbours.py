"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Rows are hash-partitioned, so shards stay balanced however the vectors cluster. Within a shard, identical
vectors are deduplicated into one node that lists all their ids. Each block of queries searches every
shard. Candidates are reranked by exact, double-precision scores, and Spark selects the top k across shards.

A row is excluded, as both a query and a candidate, if its id is null or its vector is null, empty, zero
or has a null or non-finite component. Only vectors of the same dimension are compared. Rows with the
same id are deduplicated, keeping the highest score. No other column is read.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from dimkeeper.frames import aggregate, checkpoint, checkpoint_with_metrics
from dimkeeper.llm import pruned_graph
from dimkeeper.llm.batches import lists, positions_within_runs

_NODE_SCHEMA = "shard int, length int, node int, vector array<double>, ids array<bigint>, edges array<int>, is_entry boolean"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)
_SCORING_BATCH_SIZE = 128


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index. ``nodes`` is an ordinary DataFrame, so it can be saved and loaded like any table."""

    nodes: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int = 128,
        exclude_self: bool = True,
        block_size: int = 8192,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``id`` and ``score``.

        Ranks start at 1, and ties are broken by ascending id. A wider ``beam`` improves recall but is
        slower. A query with fewer than ``k`` candidates returns all of them, or no rows if it has none.
        Each task processes one shard and about ``block_size`` queries.
        """
        beam_width = max(beam, k + 1)

        def search_graph(
            nodes: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
            return pruned_graph.search(
                vectors,
                _to_matrix(nodes["edges"]),
                entry_points,
                query_vectors,
                beam_width,
            )

        return self._nearest(
            _select_valid_vectors(queries, id_column, vector_column),
            k,
            search_graph,
            exclude_self,
            block_size,
        )

    def recall(
        self,
        queries: DataFrame,
        k: int,
        *,
        beam: int = 128,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> float:
        """Return recall@k of ``search`` against brute force, excluding self-matches; 1 if there are no neighbours."""

        def search_exact(
            _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.vstack(
                [np.argsort(-(vectors @ query))[: k + beam] for query in query_vectors]
            )

        exact = self._nearest(
            _select_valid_vectors(queries, id_column, vector_column),
            k,
            search_exact,
            True,
            1024,
        )
        approximate = self.search(
            queries, k, beam=beam, id_column=id_column, vector_column=vector_column
        )
        joined = exact.join(
            approximate.selectExpr("query_id", "id", "1 AS found"),
            ["query_id", "id"],
            "left",
        )
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        search_fn: Callable[..., np.ndarray],
        exclude_self: bool,
        block_size: int,
    ) -> DataFrame:
        queries, metrics = checkpoint_with_metrics(queries, rows="count(*)")
        num_blocks = max(math.ceil(metrics["rows"] / block_size), 1)

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(nodes) or not len(query_block):
                return _RESULT_SCHEMA.empty_table()
            nodes = nodes.sort_by("node")
            vectors = _rescale(_to_matrix(nodes["vector"]))
            ids = nodes["ids"].combine_chunks()
            query_vectors = _rescale(_to_matrix(query_block["vector"]))
            query_ids = query_block["id"].to_numpy()
            candidates = search_fn(
                nodes, _normalize(vectors), _normalize(query_vectors)
            )
            batches = (
                slice(i, i + _SCORING_BATCH_SIZE)
                for i in range(0, len(query_block), _SCORING_BATCH_SIZE)
            )
            return pa.concat_tables(
                _rerank_top_k(
                    vectors,
                    ids,
                    query_vectors[batch],
                    query_ids[batch],
                    candidates[batch],
                    k,
                    exclude_self,
                )
                for batch in batches
            )

        def group_by_task(df: DataFrame, tasks_expr: str) -> DataFrame:
            replicated = df.selectExpr(
                "*", f"explode({tasks_expr}) AS task"
            ).repartitionById(self.shards * num_blocks, "task")
            return replicated.groupBy("task", "length")

        block_expr = f"int(pmod(xxhash64(id, vector), {num_blocks}))"
        shard_results = (
            group_by_task(
                self.nodes,
                f"sequence(shard * {num_blocks}, shard * {num_blocks} + {num_blocks - 1})",
            )
            .cogroup(
                group_by_task(
                    queries,
                    f"sequence({block_expr}, {self.shards * num_blocks - 1}, {num_blocks})",
                )
            )
            .applyInArrow(search_shard, "query_id bigint, id bigint, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return (
            aggregate(
                shard_results.repartition("query_id"),
                ["query_id", "id"],
                "max(score) AS score",
            )
            .select(
                "query_id", row_number().over(rank_window).alias("rank"), "id", "score"
            )
            .where(col("rank") <= k)
        )


def build_index(
    vectors: DataFrame,
    *,
    degree: int = 32,
    beam: int = 64,
    alpha: float = 1.2,
    shard_size: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> GraphIndex:
    """Index all valid rows in shards of about ``shard_size`` rows. Empty input produces an empty index.

    Each node has at most ``degree`` edges, selected by a beam search of width ``beam``. A larger ``alpha``
    relaxes pruning and keeps more edges.
    """
    valid_df, metrics = checkpoint_with_metrics(
        _select_valid_vectors(vectors, id_column, vector_column), rows="count(*)"
    )
    num_shards = max(math.ceil(metrics["rows"] / shard_size), 1)

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        matrix = _to_matrix(table["vector"])
        unique_vectors, inverse, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        edges, entry_points = pruned_graph.build_graph(
            _normalize(_rescale(unique_vectors)), degree, beam, alpha
        )
        indices = np.arange(len(unique_vectors) + 1, dtype=np.int32)
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(unique_vectors)),
                "length": pa.repeat(key[1], len(unique_vectors)),
                "node": indices[:-1],
                "vector": lists(
                    indices * unique_vectors.shape[1], unique_vectors.ravel()
                ),
                "ids": lists(
                    np.cumsum(np.append(0, counts)),
                    ids[np.lexsort([ids, inverse.ravel()])],
                ),
                "edges": lists(indices * degree, edges.ravel()),
                "is_entry": np.isin(indices[:-1], entry_points),
            }
        )

    sharded_df = valid_df.withColumn(
        "shard", expr(f"int(pmod(xxhash64(id, vector), {num_shards}))")
    )
    by_shard = sharded_df.repartitionById(num_shards, "shard").groupBy(
        "shard", "length"
    )
    return GraphIndex(
        checkpoint(by_shard.applyInArrow(build_shard, _NODE_SCHEMA)), num_shards
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.select(
            col(id_column).cast("bigint").alias("id"),
            col(vector_column).alias("vector"),
        )
        .where("id IS NOT NULL AND exists(vector, x -> x != 0)")
        .where("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .distinct()
        .selectExpr("id", "CAST(vector AS array<double>)", "size(vector) AS length")
    )


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _rerank_top_k(
    vectors: np.ndarray,
    ids: pa.ListArray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Rerank candidate nodes by exact cosine similarity and return each query's top ``k`` ids in this shard."""
    query_idx, candidate_idx = np.nonzero(candidates < len(vectors))
    nodes = candidates[query_idx, candidate_idx]
    scores = (vectors[nodes] * queries[query_idx]).sum(axis=1) / (
        _l2_norms(vectors[nodes]) * _l2_norms(queries)[query_idx]
    )
    # A node's ids are sorted and share one score, so only the first k, excluding a self-match, can be selected.
    offsets = ids.offsets.to_numpy()
    counts = np.minimum(np.diff(offsets)[nodes], k + 1)
    match_ids = ids.values.to_numpy()[
        np.repeat(offsets[nodes], counts) + positions_within_runs(counts)
    ]
    rows = pa.table(
        [np.repeat(query_ids[query_idx], counts), match_ids, np.repeat(scores, counts)],
        schema=_RESULT_SCHEMA,
    )
    if exclude_self:
        rows = rows.filter(match_ids != rows["query_id"].to_numpy())
    rows = rows.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    rows = rows.rename_columns({"score_max": "score"}).select(_RESULT_SCHEMA.names)
    rows = rows.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    return rows.filter(
        positions_within_runs(
            np.unique(rows["query_id"].to_numpy(), return_counts=True)[1]
        )
        < k
    )
