"""Text quality classifier: a support vector machine over binary n-gram features with naive Bayes scaling (NBSVM).

Each text yields two token streams: words and word shapes. A shape encodes the character classes at
the word's start, middle and end, its length bucket, and whether it starts a phrase repeated in the
text. The n-grams of both streams are hashed into a fixed number of binary features.

Each feature is multiplied by its log-count ratio between high- and low-quality texts (Wang and
Manning, 2012), and each text's vector is L2-normalised. A linear model with hinge loss is then fitted
by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dimkeeper.llm.batches import (
    TokenizedTexts,
    bytes_and_offsets,
    chained,
    chunk_ranges,
    hash_ngrams,
    lists,
    find_run_starts,
    make_text_udf,
    encode_utf8,
)
from dimkeeper.llm.tables import sample_by_text_hash

_FEATURE_BITS = 18
FEATURES = 1 << _FEATURE_BITS

_WORD_ORDERS = (1, 2)
_SHAPE_ORDERS = (1, 2, 3)
_PHRASE_WORDS = 4
_BOUNDARY_HASH = np.uint64(0xED6E)
# Character class per byte: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves.
_CHARACTER_CLASSES = np.arange(256, dtype=np.uint64)
_CHARACTER_CLASSES[ord("a") : ord("z") + 1] = _CHARACTER_CLASSES[128:] = ord("a")
_CHARACTER_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHARACTER_CLASSES[ord("0") : ord("9") + 1] = ord("0")
# A text on the margin of the hinge loss scores about 0.95 or 0.05.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. ``arrays`` holds the log-count ratios and weights, each of length ``FEATURES``."""

    arrays: Broadcast
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1, where 0.5 or above predicts high quality.

        The score depends only on the full text, so duplicate rows get identical scores. Null text is
        treated as empty, and an empty table stays empty.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            ratios, weights = self.arrays.value
            features, offsets = extract_binary_features(texts)
            scaled = ratios[features]
            norms = np.sqrt(np.add.reduceat(scaled * scaled, offsets[:-1]))
            margins = np.add.reduceat(
                scaled * weights[features], offsets[:-1]
            ) / np.where(norms, norms, 1)
            return pa.array(
                0.5 + 0.5 * np.tanh(_SCORE_SLOPE / 2 * (margins + self.bias))
            )

        return make_text_udf(score_batch, "double")(text)


def train(
    labelled_docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "label",
    cost: float = 10.0,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train a model on texts labelled 1 (high quality) or 0. Rows with null or other labels are ignored.

    Log-count ratios are computed over all rows. The linear model is fitted in a single task on a sample
    selected by text hash, capped at ``sample_rows`` rows and roughly ``sample_bytes`` bytes of text.
    ``cost`` is the SVM C parameter, which trades off hinge loss against L2 regularisation.

    Null text is treated as empty. Duplicate rows all count towards the ratios but are deduplicated in the
    sample. No other columns are read. If there are no labelled rows, every text scores 0.5.
    """
    sc = labelled_docs.sparkSession.sparkContext
    examples = labelled_docs.select(
        encode_utf8(text_column).alias("text"),
        col(label_column).cast("int").alias("label"),
    )
    examples = examples.where("label IN (0, 1)")
    ratios, num_rows, num_bytes = _log_count_ratios(examples)
    if not num_rows:
        return QualityModel(sc.broadcast((ratios, np.zeros(FEATURES))), 0.0)

    fraction = min(1, sample_rows / num_rows, sample_bytes / num_bytes)
    features_udf = make_text_udf(
        lambda texts: lists(*reversed(extract_binary_features(texts))), "array<int>"
    )
    sample = (
        sample_by_text_hash(examples, fraction)
        .select("draw", "label", features_udf("text").alias("features"))
        .orderBy("draw", "label")
        .limit(sample_rows)
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [row.values.to_numpy() for row in batch["features"]]
            labels += batch["label"].to_pylist()
        weights, bias = dual_coordinate_descent(rows, labels, ratios, cost)
        yield pa.record_batch({"weights": [weights], "bias": [bias]})

    fitted = sample.mapInArrow(fit, "weights array<double>, bias double").toArrow()
    return QualityModel(
        sc.broadcast((ratios, fitted["weights"][0].values.to_numpy())),
        fitted["bias"][0].as_py(),
    )


def dual_coordinate_descent(
    rows: Sequence[np.ndarray],
    labels: Sequence[int],
    ratios: np.ndarray,
    cost: float,
    *,
    passes: int = 20,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each step solves exactly for one row's dual variable, clipped to ``[0, cost]``. The bias is the weight of
    a constant feature equal to 1.
    """
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(rows)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    rng = np.random.default_rng(0)
    for _ in range(passes):
        max_gradient = 0.0
        for index in rng.permutation(len(rows)):
            row, sign, norm = (
                rows[index].astype(np.intp),
                2 * labels[index] - 1,
                norms[index],
            )
            vector = ratios[row] / (norm or 1)
            gradient = sign * (float(weights[row] @ vector) + bias) - 1
            step = (
                min(max(duals[index] - gradient / (1 + (norm > 0)), 0), cost)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights[row] += step * sign * vector
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights, bias


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets (CSR layout)."""
    words = TokenizedTexts.of(texts, lower=False)
    hashes = words.vocabulary_hashes()[words.codes]
    shapes = _word_shapes(words.vocabulary)[words.codes] << np.uint64(
        1
    ) | _in_repeated_phrase(hashes, words.owners())
    # Pad both ends of each text with a boundary token, so even an empty text has features.
    boundaries = np.repeat(words.offsets, 2)[1:-1]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts + 2)
    keys = []
    for tokens, orders in (hashes, _WORD_ORDERS), (shapes, _SHAPE_ORDERS):
        stream = chained(np.insert(tokens, boundaries, _BOUNDARY_HASH), _BOUNDARY_HASH)
        for order in orders:
            ngrams = hash_ngrams(stream, order) >> np.uint64(64 - _FEATURE_BITS)
            ngram_text_ids = text_ids[: len(ngrams)]
            keys.append(
                (ngram_text_ids << np.uint64(_FEATURE_BITS) | ngrams)[
                    ngram_text_ids == text_ids[order - 1 :]
                ]
            )
    keys = np.sort(
        np.concatenate(keys).astype(np.min_scalar_type(len(texts) << _FEATURE_BITS))
    )
    keys = keys[find_run_starts(keys)]
    text_start_keys = (np.arange(len(texts) + 1) << _FEATURE_BITS).astype(keys.dtype)
    return (keys & (FEATURES - 1)).astype(np.int32), np.searchsorted(
        keys, text_start_keys
    )


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    data, offsets = bytes_and_offsets(vocabulary)
    first, last = offsets[:-1], offsets[1:] - 1
    shapes = np.searchsorted([3, 7], last - first).astype(np.uint64)
    for position in first, (first + last) // 2, last:
        shapes = shapes << np.uint64(8) | _CHARACTER_CLASSES[data[position]]
    return shapes


def _in_repeated_phrase(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    phrase_hashes = hash_ngrams(hashes, _PHRASE_WORDS)
    valid_starts = np.flatnonzero(
        text_ids[: len(phrase_hashes)] == text_ids[_PHRASE_WORDS - 1 :]
    )
    phrase_hashes = chained(
        phrase_hashes[valid_starts], text_ids[valid_starts].astype(np.uint64)
    )
    order = np.argsort(phrase_hashes)
    duplicates = np.flatnonzero(np.diff(phrase_hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[valid_starts[order[duplicates]]] = is_repeated[
        valid_starts[order[duplicates + 1]]
    ] = True
    return is_repeated


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return each feature's smoothed log-count ratio (positive over negative), the row count and the byte count.

    Rows and bytes are counted in the same pass, in two extra slots after the feature counts.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * FEATURES + 2, np.int64)
        for batch in batches:
            counts[-2:] += (
                len(batch),
                len(batch) + bytes_and_offsets(batch["text"])[1][-1],
            )
            for chunk in chunk_ranges(batch["text"]):
                features, offsets = extract_binary_features(batch["text"][chunk])
                labels = np.repeat(batch["label"][chunk].to_numpy(), np.diff(offsets))
                counts += np.bincount(
                    labels * FEATURES + features, minlength=len(counts)
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts[nonzero_indices]}
        )

    totals = (
        examples.mapInArrow(count_features, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(2 * FEATURES + 2, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    neg_counts, pos_counts = 1 + counts[:-2].reshape(2, FEATURES)
    return (
        np.log(pos_counts / pos_counts.sum()) - np.log(neg_counts / neg_counts.sum()),
        *counts[-2:].tolist(),
    )
