"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from dimkeeper.llm import personal_data, queries
from dimkeeper.llm.boosting import BoostedTrees, find_best_threshold
from dimkeeper.llm.personal_data_examples import generate_labelled_examples
from dimkeeper.llm.spans import redact
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    generate_text,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> personal_data.PersonalDataModel:
    return personal_data.train(
        generate_labelled_examples(
            make_documents(spark, enumerate([generate_text(1, 500), *EDGE_CASE_TEXTS]))
        )
    )


def redact_texts(spark, model, texts: list[str | None]) -> list[str | None]:
    docs = make_documents(spark, enumerate(texts))
    return [
        text
        for _, text in sorted(
            docs.select("doc_id", redact("text", model.find("text"))).collect()
        )
    ]


def test_rules_match_reference_on_edge_case_texts(spark, model):
    rng = random.Random(0)
    parts = [
        "a",
        "@",
        "b.c",
        ".",
        "1.",
        "0255.",
        "256.",
        "7",
        "+1",
        " ",
        "-",
        "(2)",
        "4111",
        "4" + "1" * 15,
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:6],
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+12345678",
        "+12345678",
        "٣.٣.٣.٣",
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "spans", "kind", "value"
    )
    rows = docs.select("text", model.find("text")).collect()
    assert len(rows) == len(texts)
    assert {span.kind for _, spans in rows for span in spans if span.by_rule} == set(
        personal_data.RULES
    )
    for text, spans in rows:
        assert [span[:3] for span in spans if span.by_rule] == reference_pii_spans(text)


def test_handles_long_character_runs_and_many_matches(spark, model):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "x" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "é a@b.org " * 5000,
    ]
    rule_match_count = size(F.filter(model.find("text"), lambda span: span.by_rule))
    counts = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", rule_match_count)
        .collect()
    )
    assert sorted(counts) == list(enumerate([0, 0, 0, 1, 5000]))


def test_redaction_depends_on_format_and_context(spark, model):
    cases = {
        "please call 2125550187 today": "please call [PHONE] today",
        "your order 2125550187 today": "your order 2125550187 today",
        "😀 reach (212) 555-0187 or kim [at] example [dot] org.": "😀 reach [PHONE] or [EMAIL].",
        "pay to DE00 1234 5678 9012 3456 78 soon": "pay to [ID] soon",
        "with SSN 900-12-3456, from 2001:db8:85a3::8a2:7334": "with SSN [ID], from [IP]",
        "card 4111 1111 1111 1111 of kim@example.org, +1 (212) 555-0187": "card [CARD] of [EMAIL], [PHONE]",
        "on 2024-05-17 build 10.0.19041.450 cost 1 250 000": "on 2024-05-17 build 10.0.19041.450 cost 1 250 000",
        "see ISBN 978-3-161-48410-0 and logo@2x": "see ISBN 978-3-161-48410-0 and logo@2x",
        "": "",
        None: None,
    }
    assert redact_texts(spark, model, list(cases)) == list(cases.values())


def test_adjacent_numbers_are_detected_as_separate_spans(spark, model):
    cases = {
        "😀 see 4111111111111111 5555555555554444 now": [
            "4111111111111111",
            "5555555555554444",
        ],
        "card 4111 1111 1111 1111 5555 5555 5555 4444": [
            "4111 1111 1111 1111",
            "5555 5555 5555 4444",
        ],
        "card 4111-1111-1111-1111 09/27 123 thanks": ["4111-1111-1111-1111"],
        "in 2024 4111111111111111 was used": ["4111111111111111"],
        "call (212) 555-0187 (212) 555-0188 today": [
            "(212) 555-0187",
            "(212) 555-0188",
        ],
        "ssn 900-12-3456 900-65-4321": ["900-12-3456", "900-65-4321"],
        "the years 1998 1999 2004 2012 2020 were dry": [],
        "the lot 4111111111111112 has a wrong check digit": [],
    }
    rows = (
        make_documents(spark, enumerate(cases))
        .select("text", model.find("text"))
        .collect()
    )
    assert {
        text: [text[span.start : span.end] for span in spans] for text, spans in rows
    } == cases


def test_held_out_recall_and_false_positive_rate(spark, model):
    examples_df = generate_labelled_examples(
        make_documents(spark, [(1, generate_text(2, 500, 10**5))]), count=1500, seed=1
    )
    rows = examples_df.select("spans", model.find("text")).collect()
    detected = [
        any(
            s.start <= expected[0].start and s.end >= expected[0].end for s in predicted
        )
        for expected, predicted in rows
        if expected
    ]
    false_positives = [
        any(not span.by_rule for span in predicted)
        for expected, predicted in rows
        if not expected
    ]
    assert np.mean(detected) >= 0.95 and np.mean(false_positives) <= 0.03


def test_boosted_trees_learn_feature_interaction_and_spark_matches_numpy(spark):
    features = np.array([(a, b) for a in range(6) for b in range(6)])
    totals = np.full(36, 100)
    positives = np.where((features[:, 0] > 1) != (features[:, 1] > 3), 90, 20)
    trees = BoostedTrees.fit(features, positives, totals, trees=5, depth=2).calibrated(
        features, positives, totals
    )
    assert trees.probabilities(features) == pytest.approx(positives / totals, abs=0.02)
    assert (
        0.2
        < find_best_threshold(trees.probabilities(features), positives, totals, 1)
        < 0.9
    )
    assert (
        find_best_threshold(trees.probabilities(features), positives, totals, 10) < 0.2
    )
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    spark_probs = [
        prob
        for (prob,) in features_df.select(trees.probability(col("features"))).collect()
    ]
    assert spark_probs == pytest.approx(trees.probabilities(features))


def test_model_trained_on_empty_input_applies_only_rules(spark):
    empty_model = personal_data.train(
        generate_labelled_examples(make_documents(spark, []), count=0)
    )
    assert redact_texts(spark, empty_model, ["call 2125550187, kim@example.org"]) == [
        "call 2125550187, [EMAIL]"
    ]
    assert redact_texts(spark, empty_model, []) == []


def test_personal_data_query_preserves_rule_spans_without_shuffle_or_python_udfs(
    spark, sample_data
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    result_df = queries.personal_data_findings(spark, sample_data)
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in personal_data.RULES
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone, row.base_sha256] == [
            *counts,
            sha256(",".join(serialized_spans)),
        ]
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        assert spans or not row.spans or re.search("[0-9]{12}", texts[row.doc_id])
