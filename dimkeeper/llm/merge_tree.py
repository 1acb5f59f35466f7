"""Vectorized byte-pair encoding (BPE) of many spans, each computed as a tree reduction.

Encodings form a monoid: combining two gives the encoding of their concatenated bytes, and the empty
encoding is the identity. Each span is recursively split in half until the leaves are short, and the
leaf encodings are combined bottom-up.

Combining doesn't require a full re-encode. A token sequence is the encoding of its bytes if and only
if the same holds for every adjacent pair, because the first merge across a boundary would also occur
for that pair in isolation. So only a window around the boundary is re-encoded. If its first and last
tokens are unchanged, all pairs outside it are unaffected and the result is final. Otherwise the
window doubles on the side that changed.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from dimkeeper.llm.batches import positions_within_runs

# Sentinel for bytes that don't start a token and for pairs that can't merge. Greater than every rank.
NO_TOKEN = np.iinfo(np.int32).max

_LEAF_BYTES = 12
_MAX_VECTORIZED_LENGTH = 48


def build_merge_tables(ranks: Mapping[bytes, int]) -> tuple[np.ndarray, ...]:
    """Build the lookup tables: single-byte ranks, byte-pair ranks, sorted token-pair keys and their merged ranks."""
    merges = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    keys, merged = np.array([*merges, (NO_TOKEN << 32, NO_TOKEN)]).T
    byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
    byte_pair_ranks = [
        ranks.get(byte_pair.to_bytes(2), NO_TOKEN) for byte_pair in range(1 << 16)
    ]
    return (
        np.array(byte_ranks, np.int32),
        np.array(byte_pair_ranks, np.int32),
        keys.copy(),
        merged.astype(np.int32),
    )


class MergeTree:
    """Encodes spans of ``data`` in place. ``tokens`` holds each token id at its first byte, ``NO_TOKEN`` elsewhere."""

    def __init__(
        self,
        data: np.ndarray,
        ranks: Mapping[bytes, int],
        tables: tuple[np.ndarray, ...],
    ) -> None:
        self._data = np.append(data, np.uint8(0))
        self._ranks = ranks
        self._singles, self._doubles, self._pairs, self._merged = tables
        self.tokens = self._singles[data]

    def encode(
        self, starts: np.ndarray, ends: np.ndarray, leaf_bytes: int = _LEAF_BYTES
    ) -> None:
        """Encode non-empty, non-overlapping spans by recursively encoding and combining their halves."""
        is_leaf = ends - starts <= leaf_bytes
        self._merge(starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self.encode(
                np.append(starts, midpoints), np.append(midpoints, ends), leaf_bytes
            )
            self.join(starts, midpoints, ends)

    def join(
        self, starts: np.ndarray, boundaries: np.ndarray, ends: np.ndarray
    ) -> None:
        """Combine the encodings on either side of each boundary in place."""
        old_tokens = self.tokens.copy()
        offsets = np.append(np.flatnonzero(old_tokens != NO_TOKEN), len(old_tokens))
        first, mid, last = (
            np.searchsorted(offsets, positions)
            for positions in (starts, boundaries, ends)
        )
        low, high = mid - 1, mid + 1
        while len(mid):
            self._merge(offsets[low], offsets[high])
            left_changed = (low > first) & (
                self.tokens[offsets[low]] != old_tokens[offsets[low]]
            )
            right_changed = (high < last) & (
                self.tokens[offsets[high - 1]] != old_tokens[offsets[high - 1]]
            )
            low = np.maximum(low - left_changed * (mid - low), first)
            high = np.minimum(high + right_changed * (high - mid), last)
            first, mid, last, low, high = (
                arr[left_changed | right_changed]
                for arr in (first, mid, last, low, high)
            )

    def _merge(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode leaves or windows from raw bytes. Each iteration merges the leftmost lowest-rank pair per span."""
        is_long = ends - starts > _MAX_VECTORIZED_LENGTH
        for start, end in zip(starts[is_long], ends[is_long]):
            self.tokens[start:end] = _merge_by_heap(
                self._data[start:end].tobytes(), self._ranks
            )
        sizes = (ends - starts)[~is_long]
        positions = np.repeat(starts[~is_long], sizes) + positions_within_runs(sizes)
        self.tokens[positions] = self._singles[self._data[positions]]
        # For each token in an unfinished span, track the rank of merging it with the next token.
        pair_ranks = self._doubles[
            self._data[positions].astype(np.int32) << 8 | self._data[positions + 1]
        ]
        pair_ranks[np.cumsum(sizes) - 1] = NO_TOKEN
        while len(sizes):
            offsets = np.cumsum(sizes) - sizes
            best_pairs = np.minimum.reduceat(
                pair_ranks.astype(np.int64) << 32 | np.arange(len(pair_ranks)), offsets
            )
            can_merge = best_pairs >> 32 != NO_TOKEN
            active = np.repeat(can_merge, sizes)
            idx = best_pairs[can_merge] & 0xFFFFFFFF
            offsets = offsets[can_merge]
            sizes = sizes[can_merge]
            self.tokens[positions[idx]], self.tokens[positions[idx + 1]] = (
                pair_ranks[idx],
                NO_TOKEN,
            )
            pair_ranks[idx], active[idx + 1] = NO_TOKEN, False
            for left, gap in (idx[idx > offsets] - 1, 1), (
                idx[idx + 2 < offsets + sizes],
                2,
            ):
                pair_ranks[left] = self._union(
                    self.tokens[positions[left]], self.tokens[positions[left + gap]]
                )
            active = np.flatnonzero(active)
            positions = positions[active]
            pair_ranks = pair_ranks[active]
            sizes = sizes - 1

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, keys)
        return np.where(self._pairs[indices] == keys, self._merged[indices], NO_TOKEN)


def _merge_by_heap(data: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one long window using a heap, since rescanning it for every merge would take quadratic time."""
    size = len(data)
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(data[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        boundary = token_ends[start]
        if not boundary or token_ends[boundary] != end:
            continue
        token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
        for low, high in (prev_starts[start], end), (start, token_ends[end]):
            if (
                low >= 0
                and high <= size
                and (rank := ranks.get(data[low:high])) is not None
            ):
                heapq.heappush(heap, (rank, low, high))
    return [
        ranks[data[start:end]] if end else NO_TOKEN
        for start, end in enumerate(token_ends[:size])
    ]
