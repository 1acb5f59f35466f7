from __future__ import annotations

import os
import random
import struct
from itertools import product

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dimkeeper.llm import bpe, queries
from dimkeeper.llm.merge_tree import NO_TOKEN, MergeTree, build_merge_tables
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    physical_plan,
    sha256,
    read_table_rows,
    with_conflicting_columns,
)

BYTES = {bytes([byte]): byte for byte in range(256)}
MERGES = [
    bytes(letters) for size in (2, 3, 4, 5) for letters in product(b"ab", repeat=size)
]


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def encode_with_tree(
    pieces: list[bytes], ranks: dict[bytes, int], leaf_bytes: int
) -> list[int]:
    tree = MergeTree(
        np.frombuffer(b"".join(pieces), np.uint8), ranks, build_merge_tables(ranks)
    )
    bounds = np.cumsum([0, *map(len, pieces)])
    tree.encode(bounds[:-1], bounds[1:], leaf_bytes)
    return tree.tokens[tree.tokens != NO_TOKEN].tolist()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.permutations(MERGES),
    st.integers(0, len(MERGES)),
    st.lists(st.text("ab", min_size=1, max_size=60).map(str.encode), max_size=4),
    st.integers(1, 8),
)
def test_merge_tree_matches_reference_bpe_for_any_ranks(
    merges, n_merges, pieces, leaf_bytes
):
    ranks = BYTES | {token: 256 + rank for rank, token in enumerate(merges[:n_merges])}
    assert encode_with_tree(pieces, ranks, leaf_bytes) == [
        rank for piece in pieces for rank in reference_bpe_encode(piece, ranks)
    ]


@pytest.mark.parametrize("leaf_bytes", [1, 8, 500])
def test_windows_expand_to_cover_cascading_token_shifts(leaf_bytes):
    rng = random.Random(1)
    ranks = BYTES | {
        token: 256 + rank
        for rank, token in enumerate([b"aa", b"ab", b"ba", b"aaaa", b"abab", b"bab"])
    }
    pieces = [b"a" * 203 + b"baa", b"ab" * 101, bytes(rng.choices(b"ab", k=300))]
    assert encode_with_tree(pieces, ranks, leaf_bytes) == [
        rank for piece in pieces for rank in reference_bpe_encode(piece, ranks)
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    rng = random.Random(0)
    alphabet = " \n\t\x1c\x1f\x85\u00a0\u3000'sdtAz09½é漢😀\u0301-_<|>"
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "same",
        "same",
        " " * 999 + "." * 3001,
        "it's  WE'LL 12345\r\n",
    ]
    texts += ["".join(rng.choices(alphabet, k=80)) for _ in range(200)]
    tokenizer = queries.load_tokenizer(spark)
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "ids", "decoded"
    )
    rows = (
        docs.withColumn("tokens", tokenizer.encode("text"))
        .withColumn("back", tokenizer.decode("tokens"))
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert (row.back, row.ids) == ((row.text or "").encode(), "ids")


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    tokenizer = bpe.Tokenizer(spark, BYTES | {b"ab": 300})
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(tokenizer.decode("ids"))
        .first()[0]
        == b""
    )
    with pytest.raises(PythonException, match="not in the vocabulary"):
        spark.sql("SELECT array(97, 299) AS ids").select(
            tokenizer.decode("ids")
        ).collect()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer(spark, {b"a": 0})


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents(spark, [])
        .select(bpe.Tokenizer(spark, BYTES).round_trip("text"))
        .collect()
        == []
    )


def test_query_hashes_match_tiktoken_without_shuffle(spark, sample_data, library):
    expected = set()
    for doc in read_table_rows(sample_data, "documents"):
        ids = library.encode_ordinary(doc["text"])
        expected.add(
            (
                doc["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(doc["text"]),
            )
        )
    result = queries.token_round_trips(spark, sample_data)
    assert "Exchange" not in physical_plan(result)
    assert set(map(tuple, result.collect())) == expected
