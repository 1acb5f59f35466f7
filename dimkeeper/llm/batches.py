"""Helpers for processing Arrow batches of text with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from xxhash import xxh64_intdigest

WHITESPACE = b" \t\n\x0b\x0c\r"

_CHUNK_BYTES = 1 << 20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunk_ranges(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` each to bound task memory. Texts are never split."""
    sizes = np.diff(bytes_and_offsets(texts)[1]) + 1
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of UTF-8 encoded texts, treating null as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_ranges(texts, chunk_bytes):
                yield func(texts[chunk])

    # Mark as nondeterministic so that the optimizer doesn't duplicate the call in every filter on its result.
    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text: udf(encode_utf8(text))


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as dictionary-encoded words. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, *, lower: bool = True
    ) -> TokenizedTexts:
        """Split texts on runs of the ASCII ``separators``, first lowercasing A-Z if ``lower`` is set."""
        data, text_offsets = bytes_and_offsets(texts)
        text_bytes = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = np.frombuffer(
            text_bytes.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(text_bytes.translate(None, separators)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def chained(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each 64-bit prefix hash in ``hashes`` with its sequence's next element in ``following``."""
    mixed = hashes >> np.uint64(29)
    mixed ^= hashes
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += following
    mixed *= _ODD_MULTIPLIER
    return mixed


def hash_ngrams(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``token_hashes``, indexed by start position."""
    num_ngrams = max(len(token_hashes) - ngram_size + 1, 0)
    hashes = token_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = chained(hashes, token_hashes[offset : offset + num_ngrams])
    return hashes


def argsort_uint64(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of uint64 keys that differ mostly in their high bits.

    This is several times faster than ``np.argsort`` on such keys. It packs each index into its key's low
    bits and runs a plain sort, so the final stable sort gets nearly sorted input.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
