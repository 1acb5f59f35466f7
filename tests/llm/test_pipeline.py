from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

BANNER = generate_text(900, 15, 10**6)
QUESTION = generate_text(901, 30, 10**6)


def make_clean_text(seed: int) -> str:
    return "\n".join(generate_text(10 * seed + line, 40, 10**5) for line in range(3))


def write_folder(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    docs = with_conflicting_columns(
        make_documents(spark, rows), "label", "lines", "stays", "contaminated", "tokens"
    )
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    # The pipe-separated texts are synthetic low-quality documents.
    low_quality_texts = {
        100 + n: make_clean_text(100 + n).replace(" ", " | ") for n in range(20)
    }
    long_line = generate_text(902, 5000, 10**5)
    texts = {n: make_clean_text(n) for n in range(40)} | low_quality_texts
    texts |= {
        50: f"{BANNER}\n{make_clean_text(50)}",
        51: f"{BANNER}\n{make_clean_text(51)}",
        52: make_clean_text(1),
    }
    texts |= {
        60: long_line,
        61: f"{long_line} ta",
        70: f"{make_clean_text(70)} {QUESTION}",
    }
    labels = [(n, 1) for n in [*range(30), 60, 61]] + [(n, 0) for n in range(100, 115)]
    data_dir = write_folder(spark, tmp_path, list(texts.items()), labels)
    encoded = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality_texts, [52], [61], [70]]
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        texts |= {51: make_clean_text(51)} if stage_name == "line_dedup" else {}
        stage_df = spark.read.parquet(f"{data_dir}/out/{stage_name}")
        assert stage_df.dtypes == input_dtypes
        assert sorted(
            stage_df.select("doc_id", "text", "n_chars", "lines").collect()
        ) == [
            (doc_id, text, len(text), "lines") for doc_id, text in sorted(texts.items())
        ]
    assert sorted(row.doc_id for row in encoded) == sorted(texts)
    assert all(
        row.round_trip and len(row.token_ids) == 4 * row.n_tokens > 0 for row in encoded
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], set()),
        (
            [(1, None), (2, ""), (None, "no id"), (3, "twice"), (3, "twice")],
            {(1, 0), (None, 2), (3, 2)},
        ),
    ],
)
def test_handles_empty_and_edge_case_input_without_labels(
    spark, tmp_path, rows, expected
):
    encoded = corpus_pipeline.run(
        spark, write_folder(spark, tmp_path, rows, [])
    ).collect()
    assert (
        len(encoded) == len(expected)
        and {(row.doc_id, row.n_tokens) for row in encoded} == expected
    )
