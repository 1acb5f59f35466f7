from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dimkeeper.llm import queries
from dimkeeper.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_overlap(docs: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    results = Counter()
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in docs):
        hits, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hits.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results[
            doc_id,
            len(words),
            len(hits),
            tuple(sorted(matched_ids)),
            bool(hits) and 20 * len(hits) >= len(words),
        ] += 1
    return results


def create_benchmark_df(spark, items: list[tuple]):
    return make_documents(spark, items).withColumnRenamed("doc_id", "item_id")


def compute_overlap(spark, docs: list[tuple], items: list[tuple]) -> Counter:
    rows = compute_benchmark_overlap(
        make_documents(spark, docs), create_benchmark_df(spark, items)
    ).collect()
    return Counter(
        (row.key.id, row.n_words, row.n_hit, tuple(row["items"]), row.contaminated)
        for row in rows
    )


def test_overlap_matches_brute_force_for_repetitive_texts_and_varied_item_lengths(
    cluster_like,
):
    rng = random.Random(1)
    items = [
        (n, " ".join(rng.choices(["a", "b", f"w{n}"], [5, 1, 1], k=n % 20) + [f"w{n}"]))
        for n in range(40)
    ]
    items += [
        (40, "a " * 30),
        (3, generate_text(1, 40)),
        (None, generate_text(2, 20)),
        *enumerate(EDGE_CASE_TEXTS, 50),
    ]

    def sample_passage() -> str:
        words = (rng.choice(items)[1] or "").split(" ")
        return rng.choice([" ", ", ", "_"]).join(
            words[rng.choice([0, 0, 1, 4]) : rng.choice([None, None, -1])]
        )

    docs = [
        (n, " ".join(sample_passage() for _ in range(rng.randint(1, 4))).swapcase())
        for n in range(300)
    ]
    docs += [
        docs[0],
        (0, generate_text(1, 30)),
        (None, generate_text(2, 20)),
        (300, "a " * 20_000),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    assert compute_overlap(cluster_like, docs, items) == brute_force_overlap(
        docs, items
    )


def test_winnowing_is_sparse_and_covers_every_window():
    tokens = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    positions, _ = winnow(tokens, np.zeros(5000, int), 8, 13)
    assert np.diff(positions).max() <= 6 and len(positions) < 0.32 * 5000


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = " ".join(f"q{n}" for n in range(13))
    rows = [
        (1, item + " z" * 247),
        (2, item + " z" * 248),
        (3, item.removeprefix("q0")),
        (1, None),
        (None, item),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[1]]), "contaminated", "found"
    )
    clean_docs = drop_contaminated(docs, create_benchmark_df(spark, [(0, item)]))
    assert clean_docs.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in clean_docs.collect()) == [
        rows[3],
        rows[1],
        rows[1],
        rows[2],
    ]


def test_empty_tables(spark):
    assert compute_overlap(spark, [(1, "two words")], []) == {(1, 2, 0, (), False): 1}
    assert compute_overlap(spark, [], [(1, "two words")]) == {}


def test_query_matches_brute_force(spark, sample_data):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(sample_data, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_table_rows(sample_data, "benchmark")
    ]
    expected = {
        (
            doc_id,
            n_words,
            n_hit,
            len(matched_ids),
            sha256(",".join(sorted(map(str, matched_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, matched_ids, contaminated in brute_force_overlap(
            docs, items
        )
    }
    assert any(row[-1] for row in expected)
    assert (
        set(map(tuple, queries.benchmark_contamination(spark, sample_data).collect()))
        == expected
    )
