from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from dimkeeper.llm import gray_index, queries
from dimkeeper.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_cluster_ids(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    cluster_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in cluster_ids else [root]
        cluster_ids.setdefault(root, root)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbours = [
                key
                for key in fingerprints
                if key not in cluster_ids
                and (fingerprints[key] ^ current).bit_count() <= max_distance
            ]
            cluster_ids |= dict.fromkeys(neighbours, root)
            frontier += neighbours
    return cluster_ids


def generate_near_duplicate_fingerprints(seed: int, count: int) -> list[int]:
    """Generate shuffled fingerprints, most within Hamming distance 7 of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    fingerprints[0],
                    fingerprints[-1],
                    rng.choice(fingerprints),
                ]
            )
            ^ flip_mask
        )
    rng.shuffle(fingerprints)
    return fingerprints


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C",
        "two shingles tie on bits",
        "again " * 9,
        generate_text(1, 70_000),
    ]
    rows = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", fingerprint("text"))
        .orderBy("doc_id")
        .collect()
    )
    assert [value % 2**64 for _, value in rows] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("count", [2, 5, 700])
def test_tree_search_finds_exactly_the_pairs_within_hamming_distance(count):
    fingerprints = sorted(generate_near_duplicate_fingerprints(count, count))
    positions = np.arange(count)
    pair_batches = gray_index.search(
        np.array(fingerprints, np.uint64),
        positions,
        positions + 1,
        np.full(count, count - 1),
        4,
    )
    assert {pair for a, b in pair_batches for pair in zip(a, b)} == {
        (a, b)
        for b in range(count)
        for a in range(b)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    }


@pytest.mark.parametrize(("distance", "bucket_target"), [(4, 1024), (2, -1)])
def test_groups_match_brute_force_when_buckets_span_many_pages(
    cluster_like, monkeypatch, distance, bucket_target
):
    monkeypatch.setattr(gray_index, "_BUCKET_TARGET", bucket_target)
    monkeypatch.setattr(gray_index, "_MOST_LAYOUTS", 10)
    fingerprints = dict(enumerate(generate_near_duplicate_fingerprints(distance, 500)))
    signed_rows = [
        (key, value - (value >> 63 << 64)) for key, value in fingerprints.items()
    ]
    fingerprints_df = cluster_like.createDataFrame(
        signed_rows, "key int, fingerprint bigint"
    )
    groups_df = group_fingerprints(fingerprints_df, distance, page_size=16)
    assert dict(groups_df.select("key", "first").collect()) == reference_cluster_ids(
        fingerprints, distance
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (7, f"{text} more"),
        (8, text.upper()),
        (None, generate_text(2, 50)),
    ]
    rows += [
        (9, None),
        (10, ""),
        (11, generate_text(3, 50)),
        (11, generate_text(4, 50)),
        *((n, generate_text(3, 50)) for n in range(20, 200)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "first", "stays"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    sorted_rows = deduped_df.orderBy(
        "doc_id", col("text") != generate_text(3, 50)
    ).collect()
    assert [(row.doc_id, row.text, row.stays) for row in sorted_rows] == [
        (*row, "stays")
        for row in [
            (None, generate_text(2, 50)),
            (5, text),
            (9, None),
            (11, generate_text(3, 50)),
            (11, generate_text(4, 50)),
        ]
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, sample_data):
    fingerprints = {
        doc["doc_id"]: plain_fingerprint(doc["text"])
        for doc in read_table_rows(sample_data, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", cluster_id)
        for doc_id, cluster_id in reference_cluster_ids(fingerprints, 4).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_groups(spark, sample_data).collect())
    ) == sorted(expected)
