"""Column expressions for locating regex matches and redacting text spans.

All expressions are evaluated per row in the JVM, in near-linear time in the length of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; Spark would otherwise re-evaluate it inside a lambda."""
    return get(transform(F.array(value), lambda bound: body(bound)), 0)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. 0 must be the identity element of ``combine``."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), length(F.bin(size(array))) - 1)

    return let(
        numbers.cast("array<int>"),
        lambda array: aggregate(get_levels(array), array, scan_step),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value``, ``start`` and ``end`` in code points.

    ``before`` and ``after`` hold the surrounding context, stopping at adjacent matches. The pattern must
    not match an empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    value.alias("value"),
                    (ends[i] - length(value)).alias("start"),
                    ends[i].alias("end"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return let(prefix_scan(segment_lengths, lambda a, b: a + b), build_spans)

    def locate_if_matched(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_if_matched)


def with_previous_max_end(spans: Column) -> Column:
    """Pair each ``span`` with ``reached``, the maximum end of all preceding spans. Spans must be sorted by start."""

    def zip_ends(ordered: Column, ends: Column) -> Column:
        return transform(
            ordered,
            lambda span, i: struct(
                span.alias("span"), coalesce(get(ends, i - 1), lit(0)).alias("reached")
            ),
        )

    return let(
        spans,
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: zip_ends(ordered, ends)
        ),
    )


def redact(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null.
    """

    def replace_spans(characters: Column, entries: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(entry: Column) -> Column:
            tag = format_string("[%s]", upper(entry.span.kind))
            return when(
                entry.span.start >= entry.reached,
                concat(slice_text(entry.reached, entry.span.start), tag),
            )

        trailing_text = slice_text(
            coalesce(array_max(entries.span.end), lit(0)), size(characters)
        )
        return concat(array_join(transform(entries, render_segment), ""), trailing_text)

    fields = "start", "end", "kind"
    sorted_spans = sort_array(
        transform(
            spans, lambda span: struct(*(span[name].alias(name) for name in fields))
        )
    )
    return let(
        with_previous_max_end(sorted_spans),
        lambda entries: when(
            size(entries) > 0,
            let(split(text, ""), lambda characters: replace_spans(characters, entries)),
        ).otherwise(coalesce(text)),
    )
