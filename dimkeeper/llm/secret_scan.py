"""Detect secrets in text using regex rules and a character-level likelihood ratio test.

Two second-order Markov models are trained: one on secrets, the other on words and identifiers.
Any run of 12 or more key characters is a candidate, unless it consists only of digits. A candidate
is reported if its log-likelihood ratio (secret model over non-secret model) reaches the threshold
for its length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    pmod,
    regexp_extract_all,
    size,
    split,
    xxhash64,
)

from dimkeeper.frames import aggregate, checkpoint, union
from dimkeeper.llm.batches import make_text_udf
from dimkeeper.llm.tables import sample_texts

# Regex rules. Spans with the same start offset are reported in this order.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{14,})",
    "hex": r"([0-9a-f][0-9a-f]{15,})",
}
MODEL_KIND = "random"
# Default log-ratio threshold for any length. Short keys rarely reach it, so ``train`` calibrates lower ones.
THRESHOLD = 12.0

# Common words in source code identifiers, used to supplement the corpus vocabulary.
_IDENTIFIER_WORDS = """
    abstract access account adapter address application array authentication backup base batch buffer builder cache
    callback certificate check class client column config configuration connection container content context
    controller count create current custom data database default delete description directory document element
    enable encoding environment error event exception execute factory field file filter format function get global
    group handler header http index initialize input instance interface internal item java json key length library
    list listener load local manager max message method model module name network node number object offset option
    output package parameter parser path policy process property provider proxy public query queue read record
    registry request resource response result retry schema server service session set size source src state status
    stream string system table test thread timeout type update url user util validate value version view window write
"""

# 64 letters that approximate the letter frequencies of European languages.
_COMMON_LETTERS = "aaaaabccddeeeeeeeeffgghhhiiiiklllmmnnnnoooopprrrrssssttttuuvwxyz"

_MIN_VALUE_LENGTH = 12
_CANDIDATE = rf"[A-Za-z0-9+/_-]{{{_MIN_VALUE_LENGTH},}}"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Symbol 0 represents start-of-string padding and any character outside the alphabet.
_NUM_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(chr(byte)) + 1 for byte in range(256))
_PRIOR_WEIGHT = 32
_CALIBRATION_FOLDS = 3
_CALIBRATED_LENGTH = 48
_TARGET_FALSE_NEGATIVE_RATE = 0.01
_MAX_FALSE_POSITIVE_RATE = 0.001
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "log_ratio": pa.float64(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """A trained detector. ``table[a, b, c]`` is the log-likelihood ratio of symbol ``c`` after ``a`` and ``b``.

    ``thresholds[n]`` is the minimum log ratio for a secret of length ``n``; the last entry also covers longer ones.
    """

    table: Broadcast
    thresholds: Sequence[float] = (THRESHOLD,)

    def log_ratios(self, values: Sequence[str]) -> np.ndarray:
        """Return each string's natural log-likelihood ratio of secret to non-secret, or 0 if it is empty."""
        return _log_ratios(self.table.value, values)

    def find(self, text: Column | str, threshold: float | None = None) -> Column:
        """Return secrets as spans of ``kind``, ``start`` and ``end`` in code points, ordered by start, then kind.

        Matches of ``RULES`` are always included. The model adds spans of kind ``random`` whose ``log_ratio``
        is at least ``threshold``, which defaults to the model's threshold for their length. Spans of
        different kinds may overlap. Null or empty text has no spans. Each text is scanned in full and no other
        column is read, so duplicate rows get identical results and empty input produces empty output.
        """
        thresholds = np.array(self.thresholds if threshold is None else [threshold])
        rules = {kind: re.compile(pattern, re.ASCII) for kind, pattern in RULES.items()}
        candidate_regex = re.compile(f"(?<![A-Za-z0-9+/_-])({_CANDIDATE})={{0,2}}")

        def scan_batch(batch: pa.Array) -> pa.Array:
            texts = [text.decode(errors="replace") for text in batch.to_pylist()]
            spans = [
                [
                    (kind, *match.span(), None)
                    for kind, rule in rules.items()
                    for match in rule.finditer(text)
                    if len(match[1]) >= _MIN_VALUE_LENGTH
                ]
                for text in texts
            ]
            candidates = [
                (row, match)
                for row, text in enumerate(texts)
                for match in candidate_regex.finditer(text)
            ]
            candidates = [
                (row, match) for row, match in candidates if not match[1].isdigit()
            ]
            ratios = self.log_ratios([match[1] for _, match in candidates])
            lengths = np.array([len(match[1]) for _, match in candidates], int)
            for index in np.flatnonzero(
                ratios >= thresholds.take(lengths, mode="clip")
            ):
                row, match = candidates[index]
                spans[row].append((MODEL_KIND, *match.span(), ratios[index]))
            return pa.array(
                [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
                pa.list_(_SPAN_TYPE),
            )

        return make_text_udf(
            scan_batch,
            "array<struct<kind string, start int, end int, log_ratio double>>",
        )(text)


def train(
    samples: DataFrame,
    *,
    value_column: str = "value",
    label_column: str = "is_secret",
    sample_rows: int = 100_000,
) -> SecretModel:
    """Fit both Markov models on all labelled strings, skipping rows with a null value or label.

    Counts are smoothed towards the next lower-order model. Duplicate rows each contribute to the counts.
    Empty input yields two identical models, which add no spans. Thresholds are calibrated on a held-out
    third of the strings, capped at ``sample_rows``, scored by models fitted on the other two thirds.
    """
    labelled = (
        samples.select(
            col(value_column).alias("value"),
            col(label_column).cast("boolean").alias("is_secret"),
        )
        .dropna()
        .withColumn("held_out", pmod(xxhash64("value"), lit(_CALIBRATION_FOLDS)) == 0)
    )
    symbols_expr = f"transform(split(concat('  ', value), ''), character -> instr('{_ALPHABET}', character))"
    trigram_index_expr = (
        f"(symbols[i] * {_NUM_SYMBOLS} + symbols[i + 1]) * {_NUM_SYMBOLS} + symbol"
    )
    trigrams = labelled.withColumn("symbols", expr(symbols_expr)).selectExpr(
        "2 * int(held_out) + int(is_secret) AS part",
        f"explode(transform(slice(symbols, 3, size(symbols)), (symbol, i) -> {trigram_index_expr})) AS cell",
    )
    sparse_counts = aggregate(
        trigrams, [f"part * {_NUM_SYMBOLS**3} + cell"], "count(*)"
    ).toArrow()
    counts = np.zeros(4 * _NUM_SYMBOLS**3)
    counts[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    counts = counts.reshape(2, 2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)

    held_out = (
        labelled.where(f"held_out AND length(value) >= {_MIN_VALUE_LENGTH}")
        .selectExpr(f"left(value, {_CALIBRATED_LENGTH}) AS value", "is_secret")
        .orderBy(xxhash64("value"), "is_secret")
        .limit(sample_rows)
        .collect()
    )
    table = samples.sparkSession.sparkContext.broadcast(
        _build_log_ratio_table(counts.sum(axis=0))
    )
    return SecretModel(
        table, _calibrate_thresholds(_build_log_ratio_table(counts[0]), held_out)
    )


def _calibrate_thresholds(
    table: np.ndarray, held_out: Sequence[tuple[str, bool]]
) -> list[float]:
    """Lower ``THRESHOLD`` for each length until recall reaches 99% or the false positive rate reaches 0.1%.

    Prefixes of a string serve as samples for shorter lengths. Lengths missing either class keep ``THRESHOLD``.
    """
    thresholds = [THRESHOLD] * (_CALIBRATED_LENGTH + 2)
    for length in range(_MIN_VALUE_LENGTH, _CALIBRATED_LENGTH + 1):
        held_out = [
            (value, is_secret) for value, is_secret in held_out if len(value) >= length
        ]
        negative_scores, positive_scores = (
            _log_ratios(
                table,
                [value[:length] for value, is_secret in held_out if is_secret == label],
            )
            for label in (False, True)
        )
        if len(negative_scores) and len(positive_scores):
            min_threshold = np.nextafter(
                max(np.quantile(negative_scores, 1 - _MAX_FALSE_POSITIVE_RATE), 0),
                np.inf,
            )
            thresholds[length] = float(
                min(
                    THRESHOLD,
                    max(
                        np.quantile(positive_scores, _TARGET_FALSE_NEGATIVE_RATE),
                        min_threshold,
                    ),
                )
            )
    return thresholds


def _log_ratios(table: np.ndarray, values: Sequence[str]) -> np.ndarray:
    padded = "".join(f"  {value}" for value in values).encode("ascii", "replace")
    symbols = np.frombuffer(padded.translate(_BYTE_TO_SYMBOL) + bytes(2), np.uint8)
    scores = table[symbols[:-2], symbols[1:-1], symbols[2:]]
    return np.add.reduceat(
        scores,
        np.cumsum([0, *(len(value) + 2 for value in values)])[:-1],
        dtype=np.float64,
    )


def _build_log_ratio_table(counts: np.ndarray) -> np.ndarray:
    likelihoods = np.full((1, 1, 1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
    for reduced_axes in (1, 2), (1,), ():
        marginals = counts.sum(axis=reduced_axes, keepdims=True)
        likelihoods = (marginals + _PRIOR_WEIGHT * likelihoods) / (
            marginals.sum(axis=3, keepdims=True) + _PRIOR_WEIGHT
        )
    table = np.log(likelihoods[1] / likelihoods[0]).astype(np.float32)
    table[:, :, 0] = 0
    return table


def generate_labelled_samples(
    docs: DataFrame,
    *,
    text_column: str = "text",
    documents: int = 1000,
    words: int = 30_000,
) -> DataFrame:
    """Generate samples for ``train`` from up to ``documents`` texts and ``words`` words of an unlabelled corpus.

    Negative samples are words, identifiers built from three adjacent words in common naming styles,
    pseudo-words that simulate other languages, and placeholders that repeat one character.
    Positive samples are keys matched by ``RULES`` and hashes encoded in common key alphabets.
    """
    texts = checkpoint(sample_texts(docs, text_column, documents))
    tokens = regexp_extract_all("text", lit(r"(?<![\w+/=])[A-Za-z]++(?![\w+/=])"), 0)
    ngram_expr = (
        "explode(transform(tokens, (_, i) -> slice(tokens, i + 1, 3))) AS parts"
    )
    corpus = aggregate(
        texts.select(tokens.alias("tokens")).selectExpr(ngram_expr),
        ["parts[0]"],
        "min(parts) AS parts",
    )
    vocabulary = split(lit(" ".join(_IDENTIFIER_WORDS.split())), " ")
    sampled_words = (
        get(vocabulary, pmod(F.hash("id", lit(part)), size(vocabulary)))
        for part in range(3)
    )
    identifier_parts = docs.sparkSession.range(words // 10).select(
        array(*sampled_words).alias("parts")
    )
    seeds = union(
        corpus.select("parts").orderBy(xxhash64("parts")).limit(words), identifier_parts
    )
    seeds = seeds.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    ).selectExpr(
        "parts",
        "pmod(hash(parts), 5040) AS draw",
        "sha2(string(parts), 512) AS hex",
        r"translate(base64(unhex(sha2(string(parts), 512))), '\r\n=', '') AS base64",
    )
    identifier = """elt(1 + draw % 7,
        concat(lower(parts[0]), replace(initcap(array_join(slice(parts, 2, 2), ' ')), ' ')),
        replace(initcap(array_join(parts, ' ')), ' '),
        lower(array_join(parts, '_')),
        upper(array_join(parts, '_')),
        lower(array_join(parts, '-')),
        lower(array_join(parts, '/')),
        concat(lower(array_join(parts, '_')), elt(1 + draw % 3, '', '_', '_v'), IF(draw % 2 = 0, draw % 9, draw))
    )"""
    key = """left(elt(1 + draw % 7,
        hex, upper(hex), base64, translate(base64, '+/', '-_'), translate(base64, '+/', ''),
        upper(translate(base64, '+/', '')), lower(translate(base64, '+/', ''))
    ), 16 + draw % 33)"""
    synthetic_word = f"""elt(1 + draw % 4,
        upper(parts[0]),
        initcap(parts[0]),
        left(translate(base64, '{_ALPHABET}', '{_COMMON_LETTERS}'), 16),
        repeat(substr('-_/+00xX' || base64, 1 + draw % 13, 1), 4 + draw % 9)
    )"""
    generated = checkpoint(seeds).selectExpr(
        f"stack(4, parts[0], false, {synthetic_word}, false, {identifier}, false, {key}, true) AS (value, is_secret)"
    )
    matched_keys = concat(
        *(regexp_extract_all("text", lit(RULES[kind]), 1) for kind in ("access", "hex"))
    )
    return union(
        generated,
        texts.select(
            explode(matched_keys).alias("value"), lit(True).alias("is_secret")
        ),
    )
