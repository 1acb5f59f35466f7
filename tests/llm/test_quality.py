from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from dimkeeper.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def example(seed: int) -> tuple[str, int]:
    """Return synthetic text and its label: 1 if clean, or 0 if corrupted in one of three ways."""
    words = generate_text(seed, 30 + seed % 100).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:6] * 12),
    ]
    return (corrupted_texts[seed % 9], 0) if seed % 9 < 3 else (" ".join(words), 1)


def test_held_out_accuracy_with_bounded_sample_and_edge_case_rows(spark):
    rows = [
        *map(example, range(600)),
        (None, 0),
        ("", 0),
        ("unlabelled", None),
        ("mislabelled", 7),
        example(3),
    ]
    labelled_df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, label int"), "draw", "features"
    )
    model = quality.train(labelled_df, sample_rows=300)
    texts, labels = zip(*map(example, range(1000, 1200)))
    eval_texts = [*texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000), texts[0]]
    scores = dict(
        make_documents(spark, enumerate(eval_texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in enumerate(labels)]
        )
        >= 0.98
    )
    assert all(0 <= scores[doc_id] <= 1 for doc_id in range(len(eval_texts)))
    assert (
        scores[eval_texts.index(None)] == scores[eval_texts.index("")]
        and scores[0] == scores[len(eval_texts) - 1]
    )


def test_log_count_ratios_use_all_rows_regardless_of_sample_size(spark):
    rows = list(map(example, range(50)))
    counts = np.ones((2, quality.FEATURES))
    for text, label in rows:
        counts[label, quality.extract_binary_features(pa.array([text]))[0]] += 1
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    model = quality.train(
        spark.createDataFrame(rows, "text string, label int"), sample_rows=2
    )
    assert np.allclose(model.arrays.value[0], np.log(frequencies[1] / frequencies[0]))


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    rows = [np.flatnonzero(rng.random(8) < 0.5) for _ in range(40)]
    ratios = rng.normal(size=8)
    labels = rng.integers(0, 2, 40)
    vectors = np.array(
        [
            np.isin(range(8), row) * ratios / (np.linalg.norm(ratios[row]) or 1)
            for row in rows
        ]
    )

    def compute_loss(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + 2
            * np.maximum(
                1 - (2 * labels - 1) * (vectors @ params[:-1] + params[-1]), 0
            ).sum()
        )

    fitted = np.append(
        *quality.dual_coordinate_descent(
            rows, labels, ratios, 2, passes=2000, tolerance=1e-7
        )
    )
    assert all(
        compute_loss(fitted) <= compute_loss(fitted + rng.normal(size=9) / 100) + 1e-4
        for _ in range(500)
    )


def test_score_defaults_to_half_without_labels(spark):
    model = quality.train(make_documents(spark, []).withColumn("label", lit(1)))
    assert make_documents(spark, [(1, "text"), (2, None)]).select(
        model.score("text")
    ).collect() == [(0.5,), (0.5,)]
    assert make_documents(spark, []).select(model.score("text")).collect() == []


def test_quality_scores_query_is_accurate_without_leaking_held_out_labels(
    spark, sample_data, tmp_path
):
    rows = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_data).collect()
    }
    assert sorted(rows) == sorted(
        doc["doc_id"] for doc in read_table_rows(sample_data, "documents")
    )
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(sample_data, "labels")
    }
    assert (
        np.mean(
            [
                rows[doc_id].predicted == label
                for doc_id, label in labels.items()
                if rows[doc_id].held_out
            ]
        )
        >= 0.9
    )

    unlabelled_id = min(
        doc_id
        for doc_id, row in rows.items()
        if doc_id not in labels and not row.held_out
    )
    modified_labels = [
        (doc_id, 1 - label if rows[doc_id].held_out else label)
        for doc_id, label in labels.items()
    ] * 2
    modified_labels += [
        (unlabelled_id, 0),
        (unlabelled_id, 1),
        (None, 0),
        (next(iter(labels)), None),
    ]
    spark.createDataFrame(modified_labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    rerun_rows = queries.quality_scores(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.score for row in rerun_rows} == pytest.approx(
        {doc_id: row.score for doc_id, row in rows.items()}
    )
