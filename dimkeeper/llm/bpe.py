"""Byte-level byte-pair encoding (BPE) and decoding. ``merge_tree`` encodes the pre-tokenized pieces."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from dimkeeper.llm.batches import (
    bytes_and_offsets,
    lists,
    make_struct_array,
    make_text_udf,
)
from dimkeeper.llm.merge_tree import NO_TOKEN, MergeTree, build_merge_tables

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 3 << 20
_PIECES_PER_BATCH = 8192
_LEAF_IDS = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Column functions that encode text and decode token ids using a fixed vocabulary without special tokens.

    The functions are row-wise: they need no shuffle, read only the input column and return identical
    results for duplicate rows. Null text and null id arrays are treated as empty. Text is never truncated.
    Merges of equal rank are applied leftmost first. An empty DataFrame produces an empty result.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        vocab = pa.array(
            map(rank_to_token.get, range(max(rank_to_token) + 1)), pa.binary()
        )
        self._pattern = regex.compile(pattern)
        self._shared = spark.sparkContext.broadcast(
            (dict(ranks), vocab, build_merge_tables(ranks))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        return make_text_udf(self._encode_all, "array<int>", _CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that ids stand for. An id that is null or not in the vocabulary fails the job."""

        def decode_batch(rows: pa.Array) -> pa.Array:
            vocab = self._shared.value[1]
            return pa.array(
                (
                    decode_ids(row.values, vocab) if row.is_valid else b""
                    for row in rows
                ),
                pa.binary(),
            )

        return arrow_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning ``ids`` as little-endian 32-bit integers and the ``decoded`` bytes."""

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            rows = [row.values for row in self._encode_all(texts)]
            vocab = self._shared.value[1]
            packed_ids = pa.array(
                (ids.to_numpy().astype("<u4").tobytes() for ids in rows), pa.binary()
            )
            return make_struct_array(
                ids=packed_ids,
                decoded=pa.array((decode_ids(ids, vocab) for ids in rows), pa.binary()),
            )

        return make_text_udf(
            round_trip_batch, "ids binary, decoded binary", _CHUNK_BYTES
        )(text)

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        """Pre-tokenize the texts, encode each distinct piece once, and reassemble the token ids per text."""
        split_texts = (
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts.to_pylist()
        )
        pieces_per_text = [
            pa.array(pieces, pa.large_string(), from_pandas=False)
            for pieces in split_texts
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        batch_starts = range(0, max(len(pieces.dictionary), 1), _PIECES_PER_BATCH)
        encoded = pa.concat_arrays(
            [
                self._encode_pieces(pieces.dictionary[i : i + _PIECES_PER_BATCH])
                for i in batch_starts
            ]
        )
        ids = encoded.take(pieces.indices)
        return lists(
            ids.offsets.to_numpy()[np.cumsum([0, *map(len, pieces_per_text)])],
            ids.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each piece, skipping BPE merges for pieces that are already in the vocabulary."""
        ranks, _, merge_tables = self._shared.value
        data, offsets = bytes_and_offsets(pieces)
        piece_bytes = pieces.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        piece_ids = np.array(
            [ranks.get(piece, NO_TOKEN) for piece in piece_bytes], np.int32
        )
        tree = MergeTree(data, ranks, merge_tables)
        is_token = piece_ids != NO_TOKEN
        tree.encode(offsets[:-1][~is_token], offsets[1:][~is_token])
        tree.tokens[np.repeat(is_token, np.diff(offsets))] = NO_TOKEN
        tree.tokens[offsets[:-1][is_token]] = piece_ids[is_token]
        token_starts = np.flatnonzero(tree.tokens != NO_TOKEN)
        return lists(np.searchsorted(token_starts, offsets), tree.tokens[token_starts])


def decode_ids(ids: pa.Array, vocab: pa.Array) -> bytes:
    """Decode token ids to bytes, recursively splitting long inputs in half."""
    if len(ids) > _LEAF_IDS:
        middle = len(ids) // 2
        return decode_ids(ids[:middle], vocab) + decode_ids(ids[middle:], vocab)
    tokens = vocab.take(ids)
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    _, offsets, data = tokens.buffers()
    return data[: np.frombuffer(offsets, np.int32)[len(tokens)]].to_pybytes()
