"""Detect benchmark contamination by finding word sequences shared by training documents and benchmark items.

Both sides are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003), which selects the
k-gram with the minimum hash from every ``span`` consecutive words. Two texts that share ``span`` words
therefore share a fingerprint at the same offset in that sequence. The fingerprints are joined, and each
match is extended word by word in both directions, so hash collisions cannot affect the result.

Items shorter than a full window are winnowed with a smaller, power-of-two span.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, least, lit, regexp_count

from dimkeeper.frames import aggregate, checkpoint, broadcast_if_small
from dimkeeper.llm.batches import (
    TokenizedTexts,
    hash_ngrams,
    lists,
    positions_within_runs,
    find_run_starts,
    make_struct_array,
    make_text_udf,
)
from dimkeeper.llm.tables import document_key, workspace, wrap_rows

WINDOW_WORDS = 13
CONTAMINATION_DENOMINATOR = 20

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_MAX_FILTER_CELLS = 1 << 21
# A fingerprint's low bits select a Bloom filter cell; the 6-bit fields at these offsets select four bits within it.
_FILTER_SHIFTS = (24, 30, 36, 42)
_FINGERPRINT_SCHEMA = "n_words bigint, prints array<struct<span int, hash bigint, at int, before array<binary>, onward array<binary>>>"


def compute_benchmark_overlap(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    one_hit_in: int = CONTAMINATION_DENOMINATOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``spans``, ``items`` and ``contaminated`` for each row of ``docs_df``.

    ``items_df`` must have ``item_id`` and ``text`` columns. Text is split into words on non-alphanumeric
    ASCII characters, and only A to Z are lowercased. A window is ``window`` consecutive words of an item,
    or the whole item if it is shorter. A document word is a hit if it falls within a matching window.
    ``spans`` holds the word position ranges of the hits, which may overlap. A document is contaminated
    if it has at least one hit and hits make up at least ``1 / one_hit_in`` of its words.

    In both inputs, null or empty text has no words and text is never truncated. Item ids are deduplicated.
    Items with a null id produce hits but are not listed. Duplicate document rows are preserved, and no
    other columns are read. If ``items_df`` is empty, there are no hits.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with workspace(docs_df.sparkSession) as ws:
        min_match_length = least(regexp_count("text", lit(_WORD)), lit(window)).alias(
            "needed"
        )
        items_df = (
            items_df.where("text IS NOT NULL")
            .select("item_id", "text", min_match_length)
            .where("needed > 0")
        )
        items_df = items_df.withColumn(
            "own", expr(f"IF(needed = {window}, needed, 1 << length(bin(needed)) - 1)")
        )
        max_window_by_span = dict(items_df.groupBy("own").max("needed").collect())
        item_fingerprints_df, metrics = ws.save_measuring(
            items_df.select(
                "item_id",
                "needed",
                "own",
                inline(_winnow_text("text", max_window_by_span).prints),
            )
            .where("span = own")
            .selectExpr(
                "span",
                "hash",
                "item_id",
                "needed",
                "before AS item_before",
                "onward AS item_onward",
            )
            .distinct(),
            count="count(*)",
        )
        winnowed = _winnow_text(
            text_column,
            max_window_by_span,
            _build_bloom_filter(item_fingerprints_df, metrics["count"]),
        )
        winnowed_df = docs_df.select(
            document_key(id_column, text_column).alias("key"), winnowed.alias("found")
        )
        winnowed_df = ws.save(winnowed_df.select("key", "found.*"))
        matches_df = _extend_matches(
            winnowed_df.selectExpr("key", "inline(prints)"), item_fingerprints_df
        )
        hit_count_expr = """aggregate(
            spans, named_struct('words', 0L, 'reached', 0),
            (so_far, span) -> named_struct(
                'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reached), 0),
                'reached', greatest(span.end, so_far.reached)
            )
        ).words"""
        return checkpoint(
            winnowed_df.select("key", "n_words")
            .join(ws.save(matches_df), "key", "left")
            .selectExpr(
                "key",
                "n_words",
                "coalesce(spans, array()) AS spans",
                "coalesce(items, array()) AS items",
            )
            .selectExpr(
                "key", "n_words", f"{hit_count_expr} AS n_hit", "spans", "items"
            )
            .withColumn(
                "contaminated", expr(f"n_hit > 0 AND {one_hit_in} * n_hit >= n_words")
            )
        )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    one_hit_in: int = CONTAMINATION_DENOMINATOR,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``compute_benchmark_overlap`` flags as contaminated, preserving all columns."""
    overlap_df = compute_benchmark_overlap(
        docs_df,
        items_df,
        window=window,
        one_hit_in=one_hit_in,
        id_column=id_column,
        text_column=text_column,
    )
    contaminated_df = broadcast_if_small(
        overlap_df.where("contaminated").select("key").distinct()
    )
    return (
        wrap_rows(docs_df, id_column, text_column)
        .join(contaminated_df, "key", "left_anti")
        .select("row.*")
    )


def _extend_matches(
    doc_fingerprints_df: DataFrame, item_fingerprints_df: DataFrame
) -> DataFrame:
    """Extend fingerprint matches and collect, per document, the spans at least one window long and their item ids."""

    def build_prefix_length_expr(column: str) -> str:
        equality_expr = f"zip_with({column}, item_{column}, (a, b) -> a <=> b)"
        return f"int(array_position(array_append({equality_expr}, false), false) - 1)"

    matches_df = doc_fingerprints_df.join(
        item_fingerprints_df, ["span", "hash"]
    ).selectExpr(
        "key",
        "item_id",
        "needed",
        f"at - {build_prefix_length_expr('before')} AS start",
        f"at + {build_prefix_length_expr('onward')} AS end",
    )
    return aggregate(
        matches_df.where("end - start >= needed"),
        ["key"],
        "sort_array(collect_set(struct(start, end))) AS spans",
        "sort_array(collect_set(item_id)) AS items",
    )


def _build_bloom_filter(
    item_fingerprints_df: DataFrame, num_fingerprints: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter of the item fingerprints, capped at 16 MB, and return its membership test."""
    num_cells = min(1 << (4 * num_fingerprints).bit_length(), _MAX_FILTER_CELLS)
    mask_expr = " | ".join(
        f"(1L << int((hash >> {shift}) & 63))" for shift in _FILTER_SHIFTS
    )
    cell_masks = aggregate(
        item_fingerprints_df,
        [f"hash & {num_cells - 1} AS cell"],
        f"bit_or({mask_expr}) AS bits",
    ).toArrow()
    cells = np.zeros(num_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    broadcast_cells = item_fingerprints_df.sparkSession.sparkContext.broadcast(cells)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        cell = broadcast_cells.value[hashes & (num_cells - 1)]
        all_bits_set = np.ones_like(hashes)
        for shift in _FILTER_SHIFTS:
            all_bits_set &= cell >> (hashes >> shift & 63)
        return all_bits_set.astype(bool)

    return might_contain


def _winnow_text(
    text_column: str,
    max_window_by_span: Mapping[int, int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> Column:
    """Return a text's word count and fingerprints, each with the context words needed to extend a match.

    ``max_window_by_span`` maps each span to the longest window winnowed with it. If ``hash_filter``
    is given, only the fingerprints that pass it are returned.
    """

    def winnow_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts, _SEPARATORS)
        token_hashes = words.vocabulary_hashes()[words.codes]
        text_ids = words.owners()
        columns = [np.empty((5, 0), np.int64)]
        for span, window in max_window_by_span.items():
            k = min((span + 3) // 2, span)
            positions, hashes = winnow(token_hashes, text_ids, k, span)
            selected = hash_filter(hashes) if hash_filter else slice(None)
            columns.append(
                np.vstack(
                    np.broadcast_arrays(
                        positions[selected], hashes[selected], span, window - k, window
                    )
                )
            )
        columns = np.hstack(columns)
        positions, hashes, spans, lookbehind, lookahead = columns[
            :, np.argsort(columns[0], kind="stable")
        ]
        text_starts = words.offsets[text_ids[positions]]
        text_ends = words.offsets[text_ids[positions] + 1]

        def get_context_words(
            starts: np.ndarray, direction: int, counts: np.ndarray
        ) -> pa.Array:
            indices = np.repeat(starts, counts) + direction * positions_within_runs(
                counts
            )
            return lists(
                np.cumsum(np.append(0, counts)),
                words.vocabulary.take(words.codes[indices]).cast("binary"),
            )

        fingerprints = make_struct_array(
            span=spans.astype(np.int32),
            hash=hashes,
            at=(positions - text_starts).astype(np.int32),
            before=get_context_words(
                positions - 1, -1, np.minimum(lookbehind, positions - text_starts)
            ),
            onward=get_context_words(
                positions, 1, np.minimum(lookahead, text_ends - positions)
            ),
        )
        return make_struct_array(
            n_words=words.counts,
            prints=lists(np.searchsorted(positions, words.offsets), fingerprints),
        )

    return make_text_udf(winnow_batch, _FINGERPRINT_SCHEMA)(text_column)


def winnow(
    tokens: np.ndarray, text_ids: np.ndarray, k: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams over all windows of ``span`` tokens.

    Ties go to the leftmost k-gram. Windows never cross text boundaries.
    """
    if len(tokens) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = hash_ngrams(tokens, k).view(np.int64)
    window_starts = np.flatnonzero(
        text_ids[: len(text_ids) - span + 1] == text_ids[span - 1 :]
    )
    positions = (
        window_starts
        + sliding_window_view(hashes, span - k + 1).argmin(axis=1)[window_starts]
    )
    positions = positions[find_run_starts(positions)]
    return positions, hashes[positions]
