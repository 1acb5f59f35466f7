from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimkeeper.llm import language_model, queries
from dimkeeper.llm.hash_arrays import serialize_shard, store_tables
from dimkeeper.sources.files import Files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes | str]:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order, self.levels = order, []
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            count_of_counts = Counter(counts.values())
            discounts = [
                0,
                *language_model.estimate_discounts(
                    [count_of_counts[count] for count in (1, 2, 3, 4)]
                ),
            ]
            totals = Counter()
            backoff_mass = defaultdict(float)
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discounts[min(count, 3)]
            self.levels.insert(0, (counts, totals, backoff_mass, discounts))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[offset:] for offset in range(self.order))))

    def probability(self, full_ngram: tuple) -> float:
        prob = 1 / (len(self.words) + 1)
        for size, (counts, totals, backoff_mass, discounts) in enumerate(
            self.levels, 1
        ):
            ngram = full_ngram[-size:]
            if total := totals[ngram[:-1]]:
                prob = (
                    counts[ngram]
                    - discounts[min(counts[ngram], 3)]
                    + backoff_mass[ngram[:-1]] * prob
                ) / total
        return prob

    def scored(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        denominator = self.words.total() + len(self.words) + 1
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        base_score = sum(math.log10((count + 1) / denominator) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            score,
            10 ** (-score / len(counts)),
        )


def assert_scores_match(
    spark, train_texts: list, texts: list, order: int, **options
) -> None:
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(train_texts)), "shard", "data", "size"
    )
    model = language_model.train(docs, order=order, **options)
    reference = ReferenceKneserNeyModel(train_texts, order)
    rows = (
        make_documents(spark, enumerate(texts))
        .select("text", model.score("text"))
        .collect()
    )
    assert len(rows) == len(texts)
    for text, scores in rows:
        assert tuple(scores) == pytest.approx(reference.scored(text), rel=1e-9)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_when_frequent_contexts_are_salted(spark, order):
    train_texts = [generate_text(seed, 300) for seed in range(20)] + [
        "of the " + word for word in generate_text(1, 900).split()
    ]
    train_texts += [*EDGE_CASE_TEXTS, train_texts[0]]
    texts = [
        *EDGE_CASE_TEXTS,
        train_texts[0],
        train_texts[0],
        generate_text(99, 400, 9000).upper(),
        "of the ta",
        "of the unseen",
    ]
    assert_scores_match(spark, train_texts, texts, order, shard_tokens=1000)


def test_probabilities_sum_to_one_in_any_context():
    reference = ReferenceKneserNeyModel(
        [generate_text(seed, 300, 200) for seed in range(20)], 3
    )
    for context in [
        ("start", "start"),
        (b"ri", b"ri"),
        (b"new", b"on"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"new"]
        ) == pytest.approx(1)


def test_estimate_discounts():
    assert language_model.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert language_model.estimate_discounts(
        [5, 0, 0, 0]
    ) == language_model.estimate_discounts([9, 1, 9, 1])


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    assert_scores_match(spark, [], [None, "two words"], 3)


def test_model_is_copied_to_executors_when_shared_folder_is_not_mounted(
    spark, monkeypatch
):
    monkeypatch.setattr(Files, "on_local_disk", False)
    assert_scores_match(spark, ["a b a c", "a b"], ["a b c"], 2)


@pytest.mark.parametrize("remainder", [np.uint32, np.uint64])
def test_memory_mapped_table_matches_only_stored_hashes(spark, remainder):
    random_hashes = np.random.default_rng(0).integers(1, 2**64 - 1, 9999, np.uint64)
    hashes = np.sort(np.append(random_hashes, np.uint64([0, 2**64 - 1])))
    values = np.vstack([np.arange(len(hashes)) + 1, np.full(len(hashes), 2**40)])
    rows = [("table", 3, serialize_shard(hashes[::2], values[:, ::2], remainder))]
    table = store_tables(
        spark.createDataFrame(rows, "name string, shard int, data binary")
    ).open("table", 2)
    values[:, 1::2] = 0
    assert np.array_equal(table.get(np.full(len(hashes), 3), hashes), values)
    assert not table.get(np.zeros(len(hashes), int), hashes).any()


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_data
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_data, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    rows = queries.language_model_scores(spark, sample_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out,
            reference.words.total(),
        )
        scores = row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity
        assert scores == pytest.approx(reference.scored(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
