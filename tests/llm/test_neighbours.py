from __future__ import annotations

import math

import numpy as np
import pytest

from dimkeeper.llm import pruned_graph, queries
from dimkeeper.llm.neighbours import build_index
from tests.llm.corpus import read_table_rows, with_conflicting_columns


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def validate_and_compute_recall(
    rows: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks and scores, then return recall@k against brute force. IDs must be row indices of ``vectors``."""
    hits = 0
    for query_id in query_ids:
        cosines = (l2_normalize(vectors) * l2_normalize(vectors)[query_id]).sum(axis=1)
        neighbours = sorted(tuple(row)[1:] for row in rows if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in neighbours] == pytest.approx(
            [cosines[vec_id] for _, vec_id, _ in neighbours], abs=1e-12
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({vec_id for _, vec_id, _ in neighbours} & set(expected_ids))
    assert len(rows) == k * len(query_ids)
    return hits / len(rows)


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_clusters(
    cluster_like,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors[1::6] = (
        vectors[rng.integers(0, 5, 500) * 3 + 2] + rng.normal(size=(500, 24)) / 50
    )
    embeddings_df = create_embeddings_df(cluster_like, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, degree=12, beam=32, shard_size=1000)
    assert index.nodes.selectExpr("sum(size(ids))").first()[0] == 3000
    query_df = embeddings_df.where("vec_id % 20 = 0")
    recall = validate_and_compute_recall(
        index.search(query_df, 5, beam=48, block_size=60).collect(),
        vectors,
        range(0, 3000, 20),
        5,
    )
    assert recall >= 0.95
    assert index.recall(query_df, 5, beam=48) == pytest.approx(recall)


def test_robust_prune_drops_occluded_candidate_unless_alpha_is_relaxed():
    angles = np.radians([0, 10, 40, -50])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune(alpha: float) -> list[int]:
        return pruned_graph.robust_prune(
            points, np.array([0]), np.array([[2, 1, 3, 4]]), 3, alpha
        )[0].tolist()

    assert (prune(1.2), prune(1.5)) == ([1, 3, 4], [1, 3, 2])


def test_graph_is_simple_and_all_nodes_are_reachable():
    points = l2_normalize(np.random.default_rng(1).normal(size=(400, 16))).astype(
        np.float32
    )
    edges, entry_points = pruned_graph.build_graph(points, 3, 8, 1.2)
    for node, row in enumerate(edges.tolist()):
        targets = [target for target in row if target < 400]
        assert node not in targets and len(set(targets)) == len(targets) > 0
    assert sorted(
        pruned_graph.search(points, edges, entry_points, points[:1], 400)[0]
    ) == list(range(400))


def test_handles_edge_case_rows_and_tied_scores(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (3, [1e200, 0.0]),
        (4, [0.0, 1e-200]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [1.0, -math.inf]),
    ]
    rows += [(None, [1.0, 0.0]), (12, [1.0, 0.0, 0.0])]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "id", "vector", "shard", "score"
    )
    result_df = build_index(embeddings_df, shard_size=3).search(
        embeddings_df.where("vec_id NOT IN (3, 4, 9)"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 3, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 4, 0.0),
    ]


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        build_index(empty_df).search(single_row_df, 5).collect()
        == build_index(single_row_df).search(empty_df, 5).collect()
        == []
    )


def test_nearest_neighbours_query_has_high_recall(spark, sample_data):
    rows = sorted(
        read_table_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    assert [row["vec_id"] for row in rows] == list(range(len(rows)))
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = queries.nearest_neighbours(spark, sample_data).collect()
    assert (
        validate_and_compute_recall(neighbours, vectors, range(0, len(rows), 50), 5)
        >= 0.98
    )
