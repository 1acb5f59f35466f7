"""Detect personal data (PII) in text with regex rules and a boosted-tree classifier over loosely matched candidates.

Candidate patterns favour recall, so candidates overlap and most are not PII. The classifier uses
features of a candidate's format and surrounding context. Its output is calibrated to a probability,
and a per-kind threshold selects the spans to redact. Detection runs as a single column expression,
with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dimkeeper.llm.boosting import BoostedTrees, Split, find_best_threshold
from dimkeeper.llm.spans import (
    CONTEXT_CHARS,
    let,
    find_matches,
    prefix_scan,
    with_previous_max_end,
)

# Patterns for rule-based detection. Lookbehinds and possessive quantifiers keep matching linear on long inputs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Patterns for candidate generation. "id" covers national ID, passport and bank account numbers.
CANDIDATE_PATTERNS = {
    "email": r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]++ ?(?:@|[\[(]at[\])]) ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    "ip": r"[0-9a-fA-F](?<!\w\w)[0-9a-fA-F]{0,3}+(?:(?:\.|::?)[0-9a-fA-F]{1,4}+){2,}+",
    "card": r"[0-9](?:[ .-]?[0-9]){11,}+",
    "phone": r"(?=[+(0-9])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+",
    "id": r"(?=[A-Z0-9])(?<!\w)[A-Z]{0,4}+[0-9](?:[ -]?[A-Z]{0,4}+ ?[0-9]){6,}+",
}
KINDS = list(CANDIDATE_PATTERNS)

# Adjacent numbers form a single match, so its subspans with a valid digit count for the kind are candidates too.
_PART_DIGITS = {"card": (12, 19), "phone": (7, 15), "id": (7, 32)}
_GROUP_START = r"(?<=[ )./-])(?=[(0-9A-Z])|(?<=[0-9])(?=\()"

# Keywords that typically precede each kind of PII. The last entry lists those that precede non-PII values.
_CONTEXT_KEYWORDS = (
    "e-?mail|mail|contact|write|courriel|correo",
    "ip|host|client|login|from|address",
    "card|visa|mastercard|amex|payment|karte|kreditkarte|carte|tarjeta",
    "tel|phone|telephone|call|mobile|fax|telefon|handy|portable|llame",
    "ssn|social security|passport|iban|account|tax id|konto|compte|cuenta",
    "order|invoice|tracking|isbn|version|release|build|serial|sku|ref|total|price|date|on|section|install|follow",
)
# Every rule or candidate match contains this pattern, so texts without it can be skipped.
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]|[.:][a-fA-F]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAX_FEATURE_VALUE = 63
# Index of the feature that flags a candidate as directly adjacent to another number.
_ADJACENT_NUMBER_FEATURE = len(KINDS)
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class PersonalDataModel:
    """A PII detector. ``thresholds`` holds the minimum probability to accept a candidate, in ``KINDS`` order."""

    trees: BoostedTrees
    thresholds: Sequence[float]

    def find(self, text: Column | str) -> Column:
        """Return the PII spans in a text, sorted by kind and then start.

        Each span has ``kind``, ``start``, ``end``, ``by_rule`` and ``probability``. Offsets are in code
        points. Spans from ``RULES`` are always included. An accepted candidate is included unless another
        span contains it; ties between identical ranges go to the higher probability, then the earlier
        kind. Null or empty text yields no spans. The result depends only on the full text, so duplicate
        rows get identical results and an empty table stays empty. Use ``spans.redact`` to mask the spans.
        """

        def score_candidate(candidate: Column) -> Column:
            return _make_span(
                candidate.kind,
                candidate.match,
                False,
                let(_extract_features(candidate), self.trees.probability),
            )

        def score_and_filter(candidates: Column) -> Column:
            thresholds = lit(list(self.thresholds))
            return F.filter(
                transform(candidates, score_candidate),
                lambda s: s.probability >= thresholds[s.kind],
            )

        def detect_spans(text: Column) -> Column:
            scanned = with_previous_max_end(
                sort_array(
                    concat(
                        _find_rule_spans(text),
                        _generate_candidates(text, score_and_filter),
                    )
                )
            )
            deduplicated = F.filter(
                scanned,
                lambda entry: entry.span.by_rule | (entry.span.end > entry.reached),
            ).span
            return transform(
                sort_array(
                    transform(deduplicated, lambda span: span.dropFields("precedence"))
                ),
                lambda span: span.withField("kind", lit(KINDS)[span.kind]),
            )

        text = coalesce(text, lit(""))
        return when(text.rlike(_PREFILTER_PATTERN), detect_spans(text)).otherwise(
            array()
        )


def train(
    examples: DataFrame,
    *,
    sample_rows: int = 50_000,
    trees: int = 30,
    depth: int = 4,
    recall_weight: float = 1.0,
) -> PersonalDataModel:
    """Train a model on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

    A candidate is positive if it exactly matches a labelled span. Spark samples up to ``sample_rows``
    candidates by hash and counts them per feature vector. Two thirds of the texts are used to fit the trees.
    The rest are held out to calibrate them and tune each kind's threshold for the best F-score, with recall
    weighted ``recall_weight`` times as much as precision. Null texts yield no candidates and null spans are
    treated as empty. If there are no positive candidates, the model rejects every candidate.
    """
    candidate = col("candidate")
    matches_label = exists(
        "spans",
        lambda span: (span.kind == lit(KINDS)[candidate.kind])
        & (span.start == candidate.match.start)
        & (span.end == candidate.match.end),
    )
    in_calibration_fold = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    feature_counts = (
        examples.select(
            "text",
            "spans",
            explode(_generate_candidates(col("text"))).alias("candidate"),
        )
        .select(
            xxhash64("text", "candidate").alias("draw"),
            in_calibration_fold.alias("held_out"),
            _extract_features(candidate).alias("features"),
            matches_label.eqNullSafe(True).alias("positive"),
        )
        .orderBy("draw")
        .limit(sample_rows)
        .groupBy("held_out", "features")
        .agg(count_if("positive"), count("*"))
        .collect()
    )
    table = np.array(
        sorted(
            [held_out, positive, total, *features]
            for held_out, features, positive, total in feature_counts
        )
    )
    if not len(table) or not table[:, 1].any():
        return PersonalDataModel(BoostedTrees([0.0]), [1.0] * len(KINDS))

    def select_subset(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return table[mask, 3:], table[mask, 1], table[mask, 2]

    held_out = table[:, 0] == 1
    # Fit separate trees: subspans far outnumber standalone values and would dominate the splits of shared trees.
    is_standalone = table[:, 3 + _ADJACENT_NUMBER_FEATURE] == 0
    ensembles = [
        BoostedTrees.fit(
            *select_subset(~held_out & mask), trees=trees, depth=depth
        ).trees
        for mask in (is_standalone, ~is_standalone)
    ]
    classifier = BoostedTrees(
        [Split(_ADJACENT_NUMBER_FEATURE, 0, *pair) for pair in zip(*ensembles)]
    ).calibrated(*select_subset(held_out))
    holdout_by_kind = (
        select_subset(held_out & (table[:, 3 + kind] == 1))
        for kind in range(len(KINDS))
    )
    thresholds = [
        find_best_threshold(classifier.probabilities(rows), *counts, recall_weight)
        for rows, *counts in holdout_by_kind
    ]
    return PersonalDataModel(classifier, thresholds)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 when the check digit is valid."""
    values = transform(
        split(reverse(digits), ""), lambda digit, i: (F.ascii(digit) - 48) * (1 + i % 2)
    )
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc + value - 9 * (value > 9).cast("int")) % 10,
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: lit(True),
    "ip": lambda value: value.rlike(rf"\A(?>{_OCTET}\.){{3}}{_OCTET}\z"),
    "card": lambda value: length(_extract_digits(value)).between(16, 19)
    & (luhn_remainder(_extract_digits(value)) == 0),
    "phone": lambda value: length(_extract_digits(value)).between(8, 15),
}


def _make_span(
    kind: Column, match: Column, by_rule: bool, probability: Column
) -> Column:
    """Build a span struct that sorts before any span it contains."""
    return struct(
        array(match.start, -match.end, lit(int(not by_rule)), -probability).alias(
            "precedence"
        ),
        kind.alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        lit(by_rule).alias("by_rule"),
        probability.alias("probability"),
    )


def _find_rule_spans(text: Column) -> Column:
    def apply_rule(kind: str) -> Column:
        valid_matches = F.filter(
            find_matches(text, RULES[kind]),
            lambda match: _VALIDATORS[kind](match.value),
        )
        return transform(
            valid_matches,
            lambda match: _make_span(lit(KINDS.index(kind)), match, True, lit(1.0)),
        )

    return concat(*map(apply_rule, RULES))


def _generate_candidates(
    text: Column, filter_fn: Callable[[Column], Column] = lambda candidates: candidates
) -> Column:
    """Generate a text's candidates, applying ``filter_fn`` in small batches to limit memory use on long matches."""

    def find_candidates(kind: str) -> Column:
        kind_index = lit(KINDS.index(kind)).alias("kind")
        return transform(
            find_matches(text, CANDIDATE_PATTERNS[kind]),
            lambda match: struct(kind_index, match.alias("match")),
        )

    def expand_subspans(candidate: Column) -> Column:
        def filter_matches(matches: Column) -> Column:
            return filter_fn(
                transform(matches, lambda match: candidate.withField("match", match))
            )

        bounds = array(*(lit(list(_PART_DIGITS.get(kind, (0, 0)))) for kind in KINDS))[
            candidate.kind
        ]
        return let(
            bounds,
            lambda digit_range: _filter_match_and_subspans(
                candidate.match, digit_range[0], digit_range[1], filter_matches
            ),
        )

    return flatten(transform(concat(*map(find_candidates, KINDS)), expand_subspans))


def _filter_match_and_subspans(
    match: Column,
    min_digits: Column,
    max_digits: Column,
    filter_fn: Callable[[Column], Column],
) -> Column:
    """Apply ``filter_fn`` to a match and to its subspans with ``min_digits`` to ``max_digits`` digits.

    A subspan consists of consecutive groups of the match. Subspans made up only of single digits are
    treated as lists rather than numbers and are skipped.
    """

    def filter_subspans(
        groups: Column, char_offsets: Column, digit_offsets: Column
    ) -> Column:
        def concat_groups(first: Column, stop: Column) -> Column:
            return array_join(F.slice(groups, first + 1, stop - first), "")

        def build_subspan(first: Column, stop: Column) -> Column:
            value = rtrim(concat_groups(first, stop), lit(" ()./-"))
            start = match.start + char_offsets[first]
            before = concat(
                match.before,
                concat_groups(greatest(first - CONTEXT_CHARS, lit(0)), first),
            )
            separator = regexp_extract(groups[stop - 1], "[ ()./-]*$", 0)
            after = concat(
                separator, concat_groups(stop, stop + CONTEXT_CHARS), match.after
            )
            return struct(
                value.alias("value"),
                start.alias("start"),
                (start + length(value)).alias("end"),
                right(before, lit(CONTEXT_CHARS)).alias("before"),
                left(after, lit(CONTEXT_CHARS)).alias("after"),
            )

        def filter_subspans_from(_: Column, first: Column) -> Column:
            stops = F.filter(
                sequence(first, least(first + max_digits, size(groups))),
                lambda stop: (digit_offsets[stop] - digit_offsets[first]).between(
                    min_digits, max_digits
                )
                & (
                    stop - first
                    < least(digit_offsets[stop] - digit_offsets[first], size(groups))
                ),
            )
            full_match = array_repeat(match, (first == 0).cast("int"))
            return filter_fn(
                concat(
                    full_match,
                    transform(stops, lambda stop: build_subspan(first, stop)),
                )
            )

        return flatten(transform(groups, filter_subspans_from))

    def compute_offsets(texts: Column) -> Column:
        return prefix_scan(
            array_prepend(transform(texts, lambda text: length(text)), 0),
            lambda a, b: a + b,
        )

    def process_groups(groups: Column) -> Column:
        offsets = array(
            compute_offsets(groups), compute_offsets(transform(groups, _extract_digits))
        )
        return let(
            offsets, lambda offsets: filter_subspans(groups, offsets[0], offsets[1])
        )

    return let(split(match.value, _GROUP_START), process_groups)


def _extract_features(candidate: Column) -> Column:
    """Return a candidate's capped integer features: one-hot kind, adjacent-number flag, format, then context."""
    value = candidate.match.value
    before = lower(candidate.match.before)
    after = lower(candidate.match.after)
    count_patterns = (
        "[0-9]",
        "[0-9]+",
        r"\p{L}",
        "[A-Z]",
        " ",
        "-",
        r"\.",
        ":",
        "/",
        "[()]",
    )
    format_patterns = (
        r"^\+",
        "^0",
        "^[3-6]",
        "^97[89]",
        r"^(19|20)\d\d[-./]\d\d?[-./]\d\d?\b|^\d\d?[-./]\d\d?[-./](19|20)\d\d\b|^(19|20)\d\d-(19|20)\d\d$",
        r"^\d{3}-\d\d-\d{4}$",
        r"^[A-Z]{2}\d\d",
        r"\D\d{4}$",
        r"^\d{1,3}([ .]\d{3})++$",
        r"(\.|[\[(]dot[\])] ?)[A-Za-z]{2,24}$",
        r"\.(png|jpe?g|gif|svg|js)$",
    )
    checks = (
        _VALIDATORS["ip"](value),
        luhn_remainder(_extract_digits(value)) == 0,
        length(regexp_extract(value, "[0-9]+", 0)),
    )
    context_features = (
        *(
            before.rlike(rf"\b({keywords})\b\W*(\w+\W+){{0,2}}[\d ()./-]*\z")
            for keywords in _CONTEXT_KEYWORDS
        ),
        before.rlike(r"[\w#/=-]\z"),
        before.rlike(r"[$€£] ?\z")
        | after.rlike(r"^ ?([$€£%]|(usd|eur|kg|km|bytes|ms)\b)"),
        after.rlike(r"^(\w|[,:/-]\w)"),
        before.rlike(r"\d([./-]|\) ?)\z") | after.rlike(r"^([./-]|\) ?)\d"),
        length(_extract_digits(regexp_extract(reverse(before), r"^[\d ()./-]*", 0))),
        length(_extract_digits(regexp_extract(after, r"^[\d ()./-]*", 0))),
    )
    features = array(
        *((candidate.kind == kind).cast("int") for kind in range(len(KINDS))),
        (before.rlike(r"\d[ ()./-]{1,2}\z") | after.rlike(r"^[ ()./-]{1,2}\d")).cast(
            "int"
        ),
        length(value),
        *(regexp_count(value, lit(pattern)) for pattern in count_patterns),
        *(
            feature.cast("int")
            for feature in (
                *map(value.rlike, format_patterns),
                *checks,
                *context_features,
            )
        ),
    )
    return transform(features, lambda feature: least(feature, lit(_MAX_FEATURE_VALUE)))
