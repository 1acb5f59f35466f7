"""An interpolated, modified Kneser-Ney n-gram model, trained in Spark and scored from memory-mapped arrays.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The context
of the first tokens is padded with start tokens. No pruning or sampling is applied.

Training first builds the vocabulary, which assigns compact word ids, and then counts the highest-order
n-grams. Each lower order uses continuation counts: the number of distinct n-grams of the next higher
order per suffix. N-grams are sharded by context, so context totals need no additional shuffle. Contexts
of frequent words are salted across several shards, and their partial totals are summed at lookup time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from dimkeeper.frames import observe_metrics, union
from dimkeeper.llm.batches import (
    TokenizedTexts,
    chunk_ranges,
    positions_within_runs,
    find_run_starts,
    argsort_uint64,
    make_struct_array,
    make_text_udf,
    encode_utf8,
)
from dimkeeper.llm.count_blocks import (
    BLOCK_SCHEMA,
    Counts,
    repartition_by_shard,
    map_shards,
)
from dimkeeper.llm.hash_arrays import (
    StoredTables,
    hash_rows,
    serialize_shard,
    store_tables,
)

_CHUNK_BYTES = 4 << 20
_BYTES_PER_TOKEN = 6
_END_HASH = np.uint64(xxh64_intdigest(b""))
_START_ID, _FIRST_ID = 1, 2
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Vocabulary:
    """The stored id and count of every training token, plus the n-gram sharding scheme.

    ``salts_by_id`` holds the salt counts of frequent words, which have small ids; its last element is the default.
    """

    stored: StoredTables
    shards: int
    size: int
    tokens: int
    salts_by_id: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id and count for each token hash. Both are 0 for unknown tokens."""
        return self.stored.open("words", 2).get(
            _hash_to_shard(hashes, self.shards), hashes
        )

    def salts(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's salt count, taken from its rarest word, which bounds the context's frequency."""
        return self.salts_by_id.take(contexts, mode="clip").min(
            axis=0, initial=self.shards
        )

    def shard_of(
        self, context_hashes: np.ndarray, salt: np.ndarray | int
    ) -> np.ndarray:
        return (_hash_to_shard(context_hashes, self.shards) + salt) % self.shards

    def shards_of_grams(self, grams: np.ndarray) -> np.ndarray:
        return self.shard_of(hash_rows(grams[:-1]), grams[-1] % self.salts(grams[:-1]))

    def blocks(self, grams: np.ndarray) -> pa.RecordBatch:
        """Count n-grams and group the counts into blocks by target shard."""
        ngram_counts = Counts.of(grams)
        return ngram_counts.blocks(self.shards_of_grams(ngram_counts.columns))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``discounts[n - 1]`` holds the discounts for n-grams with counts of 1, 2 and 3+."""

    vocabulary: Vocabulary
    stored: StoredTables
    discounts: Sequence[tuple[float, float, float]]

    def score(self, text: Column | str) -> Column:
        """Return a struct of ``n_tokens``, ``n_known``, the log10 probability ``score``, and ``perplexity``.

        ``base_score`` is a baseline: the log10 probability under a unigram model with add-one smoothing.
        A null or empty text contains only the end token. All unknown words share one extra vocabulary
        entry. Each text is scored independently and without truncation, so duplicate rows get the same
        score, other columns are ignored and empty input produces empty output.
        """
        schema = "n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
        return make_text_udf(self._score_chunk, schema, _CHUNK_BYTES)(text)

    def _score_chunk(self, texts: pa.Array) -> pa.Array:
        vocabulary = self.vocabulary
        hashes, codes, offsets = _tokenize(texts)
        ids, counts = vocabulary.look_up(hashes)
        # Values that depend on a single word are looked up once per distinct word.
        unigrams = np.append(ids, _START_ID).astype(np.uint32)[None]
        ngram_codes = _build_ngrams(codes, offsets, len(self.discounts), start=len(ids))
        uniform_probs = np.full(unigrams.size, 1 / (vocabulary.size + 1))
        unigram_weights = np.broadcast_to(
            self._weights(unigrams[:0, :1]), (2, unigrams.size)
        )
        probs = self._interpolated(unigrams, unigram_weights, uniform_probs)[codes]
        for order in range(2, len(ngram_codes) + 1):
            grams = unigrams[0].take(ngram_codes[-order:])
            weights = (
                self._weights(unigrams).take(ngram_codes[-2], axis=1)
                if order == 2
                else self._weights(grams[:-1])
            )
            probs = self._interpolated(grams, weights, probs)
        base_log_probs = np.log10(
            (counts + 1) / (vocabulary.tokens + vocabulary.size + 1)
        )
        score = np.add.reduceat(np.log10(probs), offsets[:-1])
        return make_struct_array(
            n_tokens=np.diff(offsets),
            n_known=np.add.reduceat((counts > 0)[codes], offsets[:-1], dtype=np.int64),
            base_score=np.add.reduceat(base_log_probs[codes], offsets[:-1]),
            score=score,
            perplexity=10 ** (-score / np.diff(offsets)),
        )

    def _interpolated(
        self, grams: np.ndarray, weights: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolated using its context's ``weights``."""
        table = self.stored.open(f"grams{len(grams)}", 1)
        (count,) = table.get(self.vocabulary.shards_of_grams(grams), hash_rows(grams))
        discounts = np.array([0, *self.discounts[len(grams) - 1]])
        return (count - discounts.take(count, mode="clip")) * weights[
            0
        ] + lower_order_probs * weights[1]

    def _weights(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's discounted-count weight and backoff weight, or 0 and 1 for unseen contexts."""
        order = len(contexts) + 1
        vocabulary = self.vocabulary
        context_hashes = hash_rows(contexts)
        salt_counts = vocabulary.salts(contexts)
        table = self.stored.open(f"contexts{order}", 4)
        totals = table.get(vocabulary.shard_of(context_hashes, 0), context_hashes)
        if len(salted := np.flatnonzero(salt_counts > 1)):
            encoded = pa.array(context_hashes[salted]).dictionary_encode()
            hot_keys = encoded.dictionary.to_numpy()
            inverse = encoded.indices.to_numpy()
            fanout = np.zeros(len(hot_keys), np.int64)
            fanout[inverse] = salt_counts[salted]
            lookup_keys = np.repeat(hot_keys, fanout)
            partial_totals = table.get(
                vocabulary.shard_of(lookup_keys, positions_within_runs(fanout)),
                lookup_keys,
            )
            totals[:, salted] = np.add.reduceat(
                partial_totals, np.cumsum(fanout) - fanout, axis=1
            )[:, inverse]
        total, *counts_of_counts = totals
        count_weight = (total > 0) / np.maximum(total, 1)
        discount_mass = sum(
            discount * count
            for discount, count in zip(self.discounts[order - 1], counts_of_counts)
        )
        return np.vstack([count_weight, discount_mass * count_weight + (total == 0)])


def train(
    docs: DataFrame,
    *,
    order: int = 3,
    text_column: str = "text",
    shard_tokens: int = 1 << 21,
) -> LanguageModel:
    """Train a model on the full text of every row. The model files remain in the shared directory.

    Null texts are treated as empty, and rows are not deduplicated. Only ``text_column`` is read. Empty
    input produces a model in which every token is unknown and has probability 1. ``shard_tokens`` is the
    approximate number of n-grams per task; it determines the shard count and doesn't affect scores.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select(encode_utf8(text_column).alias("text"))
    num_bytes = texts.agg(F.sum(length("text") + 1)).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    vocabulary = _count_words(
        texts,
        max(math.ceil(num_bytes / _BYTES_PER_TOKEN / shard_tokens), cores),
        shard_tokens,
    )

    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, vocabulary, order), BLOCK_SCHEMA
    )
    order_dfs = []
    for _ in range(order):
        blocks = repartition_by_shard(blocks, vocabulary.shards)
        order_dfs.append(
            map_shards(
                blocks,
                _build_ngram_shards,
                "name string, shard bigint, data binary, rare array<bigint>",
            )
        )
        blocks = map_shards(
            blocks, lambda _, grams: vocabulary.blocks(grams.columns[1:]), BLOCK_SCHEMA
        )
    counts_of_counts = {
        str(n): "array("
        + ", ".join(f"sum(IF(name = 'grams{n}', rare[{i}], 0))" for i in range(4))
        + ")"
        for n in range(1, order + 1)
    }
    shards_df, observation = observe_metrics(union(*order_dfs), **counts_of_counts)
    stored = store_tables(shards_df)
    return LanguageModel(
        vocabulary,
        stored,
        [estimate_discounts(observation.get[n]) for n in counts_of_counts],
    )


def estimate_discounts(histogram: Sequence[int | None]) -> tuple[float, float, float]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(histogram):
        return _DEFAULT_DISCOUNTS
    ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
    discounts = tuple(
        count - (count + 1) * ratio * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _count_words(texts: DataFrame, num_shards: int, shard_tokens: int) -> Vocabulary:
    tokens_per_salt = max(shard_tokens // 2, 1)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, codes, _ in map(
            _tokenize, _iter_text_chunks(batches, 4 * _CHUNK_BYTES)
        ):
            hash_halves = hashes.view(np.uint32).reshape(-1, 2).T
            yield Counts(hash_halves, np.bincount(codes)).blocks(
                _hash_to_shard(hashes, num_shards)
            )

    def build_shard(shard: int, words: Counts) -> pa.RecordBatch:
        hashes = np.ascontiguousarray(words.columns.T).view(np.uint64)[:, 0]
        # Frequent words get small ids, which compress well.
        ids = (
            _FIRST_ID
            + shard
            + num_shards * np.argsort(np.argsort(-words.counts, kind="stable"))
        )
        if ids.max() >> 32:
            raise OverflowError("the vocabulary is too large for 32-bit ids")
        values = np.vstack([ids, words.counts])
        order = np.argsort(hashes)
        row = {
            "name": "words",
            "shard": shard,
            "data": serialize_shard(hashes[order], values[:, order], np.uint64),
        }
        frequent = pa.array(
            [values[:, words.counts > tokens_per_salt].T.tolist()],
            pa.list_(pa.list_(pa.int64())),
        )
        stats = {"size": len(ids), "tokens": words.counts.sum()}
        return pa.RecordBatch.from_pylist([row | stats]).append_column(
            "frequent", frequent
        )

    schema = "name string, shard bigint, data binary, size bigint, tokens bigint, frequent array<array<bigint>>"
    shards_df, observation = observe_metrics(
        map_shards(
            repartition_by_shard(
                texts.mapInArrow(count_tokens, BLOCK_SCHEMA), num_shards
            ),
            build_shard,
            schema,
        ),
        size="coalesce(sum(size), 0)",
        tokens="coalesce(sum(tokens), 0)",
        frequent="flatten(collect_list(frequent))",
    )
    stored = store_tables(shards_df)
    # Only a few words per shard can exceed the salting threshold. Always salt the start token: it begins every text.
    ids, counts = np.array(
        [(_START_ID, num_shards * tokens_per_salt), *observation.get["frequent"]]
    ).T
    salts_by_id = np.ones(ids.max() + 2, np.uint32)
    salts_by_id[ids] = np.minimum(np.ceil(counts / tokens_per_salt), num_shards)
    return Vocabulary(
        stored,
        num_shards,
        observation.get["size"],
        observation.get["tokens"],
        salts_by_id,
    )


def _count_highest_order_ngrams(
    vocabulary: Vocabulary, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for hashes, codes, offsets in map(
        _tokenize, _iter_text_chunks(batches, 2 * _CHUNK_BYTES)
    ):
        ids, _ = vocabulary.look_up(hashes)
        yield vocabulary.blocks(_build_ngrams(ids[codes], offsets, order))


def _build_ngram_shards(shard: int, grams: Counts) -> pa.RecordBatch:
    """Build one shard of an order's two tables: n-gram counts, and per-context totals and counts of counts."""
    order, counts = len(grams.columns), grams.counts
    context_hashes = hash_rows(grams.columns[:-1])
    sort_indices = argsort_uint64(context_hashes)
    context_hashes = context_hashes[sort_indices]
    sorted_counts = counts[sort_indices]
    run_starts = find_run_starts(context_hashes)
    stats = sorted_counts, sorted_counts == 1, sorted_counts == 2, sorted_counts > 2
    totals = np.vstack(
        [np.add.reduceat(stat, run_starts, dtype=np.int64) for stat in stats]
    )
    files = {
        f"grams{order}": serialize_shard(hash_rows(grams.columns), counts[None]),
        f"contexts{order}": serialize_shard(context_hashes[run_starts], totals),
    }
    counts_of_counts = np.bincount(counts.clip(max=5), minlength=5)[1:5]
    return pa.RecordBatch.from_pylist(
        [
            {"name": name, "shard": shard, "data": data, "rare": counts_of_counts}
            for name, data in files.items()
        ]
    )


def _iter_text_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Array]:
    return (
        batch["text"][chunk]
        for batch in batches
        for chunk in chunk_ranges(batch["text"], chunk_bytes)
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into those hashes, and the text offsets."""
    tokens = TokenizedTexts.of(texts)
    codes = np.insert(tokens.codes, tokens.offsets[1:], len(tokens.vocabulary))
    return (
        np.append(tokens.vocabulary_hashes(), _END_HASH),
        codes,
        tokens.offsets + np.arange(len(tokens.offsets)),
    )


def _build_ngrams(
    ids: np.ndarray, offsets: np.ndarray, order: int, start: int = _START_ID
) -> np.ndarray:
    """Build the n-gram ending at each token, in columnar layout."""
    grams = np.empty((order, len(ids)), np.uint32)
    grams[-1] = ids
    for column in reversed(range(order - 1)):
        grams[column, 1:] = grams[column + 1, :-1]
        grams[column, offsets[:-1]] = start
    return grams


def _hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map hashes to shards using the low bits. The high bits select the bucket within the shard."""
    return (hashes.astype(np.uint32) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.uint32
    )
