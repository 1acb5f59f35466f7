"""Tests for secret scanning. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import re
import string

import numpy as np
import pytest

from dimkeeper.llm import queries, secret_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE64_ALPHABET = string.ascii_letters + string.digits + "+/"
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONNECTION_RETRIES internationalization
    src/main/resources/templates background-attachment Donaudampfschifffahrtsgesellschaft convert_utf8_to_string
    XMLHttpRequestUpload test_parse_empty_document_2 0000000000000000X0000 ------------------------
"""


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> secret_scan.SecretModel:
    texts = [generate_text(seed, 500, 10**6) for seed in range(30)] + EDGE_CASE_TEXTS
    return secret_scan.train(
        secret_scan.generate_labelled_samples(make_documents(spark, enumerate(texts)))
    )


def test_rules_match_reference_on_edge_case_texts(spark, model):
    rng = random.Random(0)
    parts = ["Token", "api_KEY", "passwd", "toKen", "ſecret", "AKIA"]
    parts += ["=", ": ", '"', " ", "😀", "0123abcd", "QWERTY7", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token=12345",
        "AKIA" + "A" * 13,
        "AKIA" + "A" * 14,
        "f" * 15,
        *["f" * 200_000] * 2,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "spans", "kind"
    )
    rows = docs.select("text", model.find("text")).collect()
    assert len(rows) == len(texts) and {
        span.kind for _, spans in rows for span in spans
    } >= set(secret_scan.RULES)
    for text, spans in rows:
        assert [
            span[:3] for span in spans if span.kind != "random"
        ] == reference_secret_spans(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)


@pytest.mark.parametrize(
    "alphabet", [BASE64_ALPHABET, string.ascii_letters, "0123456789ABCDEF"]
)
def test_held_out_keys_are_classified_as_random(model, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 44))) for _ in range(500)]
    assert np.mean(model.log_ratios(keys) >= secret_scan.THRESHOLD) >= 0.95


@pytest.mark.parametrize("length", [12, 15, 16, 19])
def test_detects_short_keys_without_keyword(spark, model, length):
    rng = random.Random(length)
    texts = [
        f"use {''.join(rng.choices(BASE64_ALPHABET, k=length))} here"
        for _ in range(500)
    ]
    rows = make_documents(spark, enumerate(texts)).select(model.find("text")).collect()
    assert (
        np.mean(
            [
                ("random", 4, 4 + length) in [span[:3] for span in spans]
                for (spans,) in rows
            ]
        )
        >= 0.95
    )


def test_thresholds_scale_with_length_when_per_character_signal_is_weak(spark):
    rng = random.Random(2)
    weights = {True: [1, 1, 4, 4], False: [4, 4, 1, 1]}
    rows = [
        ("".join(rng.choices("wxyz", weights[is_secret], k=40)), is_secret)
        for is_secret in [True, False] * 5000
    ]
    weak_model = secret_scan.train(
        spark.createDataFrame(rows, "value string, is_secret boolean")
    )
    assert (
        0
        < weak_model.thresholds[12]
        < weak_model.thresholds[40]
        == secret_scan.THRESHOLD
    )
    docs = make_documents(spark, [(1, "yzwyzzyxzyyz")])
    adaptive_spans, fixed_spans = docs.select(
        weak_model.find("text"), weak_model.find("text", secret_scan.THRESHOLD)
    ).first()
    assert ([span[:3] for span in adaptive_spans], fixed_spans) == (
        [("random", 0, 12)],
        [],
    )


def test_short_identifiers_and_words_are_not_reported(spark, model):
    text = f"{IDENTIFIERS} StringBuilder DATABASE_URL content-length user_profile {generate_text(99, 500, 10**12)}"
    spans = make_documents(spark, [(1, text)]).select(model.find("text")).first()[0]
    assert [
        text[span.start : span.end] for span in spans if span.kind == "random"
    ] == []


def test_held_out_identifiers_and_words_score_below_threshold(model):
    non_secrets = IDENTIFIERS.split() + generate_text(99, 500, 10**12).split()
    assert [
        word
        for word, ratio in zip(non_secrets, model.log_ratios(non_secrets))
        if ratio >= secret_scan.THRESHOLD
    ] == []


def test_model_detects_key_missed_by_rules(spark, model):
    text = "é calls getElementsByClassName with q7Zx0LpV3mKd9TfWb2RjYh== today"
    (span,) = make_documents(spark, [(1, text)]).select(model.find("text")).first()[0]
    assert (span.kind, text[span.start : span.end]) == (
        "random",
        "q7Zx0LpV3mKd9TfWb2RjYh==",
    )


def test_handles_empty_input_and_unlabelled_samples(spark):
    empty_model = secret_scan.train(
        spark.createDataFrame(
            [(None, True), ("abc", None)], "value string, is_secret boolean"
        )
    )
    assert empty_model.log_ratios(["q7Zx0LpV3mKd9TfWb2RjYh", ""]).tolist() == [0, 0]
    empty_df = make_documents(spark, [])
    assert (
        empty_df.select(
            secret_scan.train(
                secret_scan.generate_labelled_samples(empty_df, words=100)
            ).find("text")
        ).collect()
        == []
    )


def test_secret_findings_query_preserves_rule_spans_and_does_not_flag_clean_documents(
    spark, sample_data, tmp_path
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    texts |= {-1: f'token = "{sha256("made up")[:40]}"', -2: "order 8203917465028374"}
    make_documents(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secret_findings(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    ids_with_hex_keys = {
        doc_id for doc_id, text in texts.items() if re.search("(?i)[0-9a-f]{40}", text)
    }
    assert {row.doc_id for row in rows if "random" in row.spans} == ids_with_hex_keys
    for row in rows:
        spans = reference_secret_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in secret_scan.RULES]
        assert [row.n_assign, row.n_access, row.n_hex, row.base_sha256] == [
            *counts,
            sha256(",".join(serialized_spans)),
        ]
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
        assert spans or not row.spans
