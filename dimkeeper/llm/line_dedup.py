"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence.

Texts are split on line feeds, and lines are matched exactly by their 128-bit digest. Documents are
ordered by id. Everything runs as DataFrame operations.

The input is pruned before the suffix array is built, which doesn't affect the result. A unique line
can't be part of a repeat, so it only separates *segments* of repeated lines. Identical segments are
indexed once, because any run in a later copy already occurs in the earliest one. A group of duplicate
documents of any size therefore contributes the suffixes of only one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    expr,
    length,
    md5,
    monotonically_increasing_id,
    posexplode,
    split,
    unhex,
    when,
)

from dimkeeper.frames import (
    aggregate,
    checkpoint,
    single_partition_if_small,
    broadcast_if_small,
    union,
)
from dimkeeper.llm.suffix_array import find_longest_previous_matches
from dimkeeper.llm.tables import (
    Workspace,
    document_key,
    unwrap_rows,
    workspace,
    wrap_rows,
)

# Deduplicate any non-blank run. Entirely blank runs are formatting, such as paragraph breaks.
MIN_CHARS = 1

# Many lines become unique once duplicate segments are removed, so a second pruning pass is worthwhile.
_PRUNING_PASSES = 2


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from each text, adding ``n_lines``, ``n_removed`` and ``runs``.

    All rows are kept, and other columns pass through unless they have one of these names. A null text
    stays null and has no lines; an empty text has one line. If every line is removed, the text becomes empty.
    """
    return unwrap_rows(
        _with_kept_lines(docs, min_lines, min_chars, id_column, text_column),
        **{text_column: array_join("kept", "\n")},
        n_lines=expr("bigint(coalesce(array_size(lines), 0))"),
        n_removed=expr("bigint(coalesce(array_size(lines) - array_size(kept), 0))"),
        runs=col("runs"),
    )


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``remove_repeated_lines``, but add no columns and drop rows whose lines were all removed."""
    df = _with_kept_lines(docs, min_lines, min_chars, id_column, text_column)
    df = df.selectExpr(
        "row",
        "explode(filter(array(kept), kept -> NOT array_size(kept) <=> 0)) AS kept",
    )
    return unwrap_rows(df, **{text_column: array_join("kept", "\n")})


def find_repeated_runs(
    docs: DataFrame,
    *,
    min_lines: int = 1,
    min_chars: int = MIN_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find maximal runs of lines that have an earlier occurrence in the same or an earlier document.

    Returns the document ``key`` and the zero-based line range from ``start`` to ``end`` (exclusive). Runs
    may overlap each other and their own earlier occurrence. A run must have at least ``min_lines`` lines
    and ``min_chars`` characters in non-blank lines. The defaults exclude only entirely blank runs.

    Null ids sort last, and ties on id are broken by a hash of the text. Rows with the same id and text
    are treated as one document. Texts are never truncated, and empty input produces no rows.
    """
    with workspace(docs.sparkSession) as ws:
        lines, duplicate_dfs = ws.save(_hash_lines(docs, id_column, text_column)), []
        for _ in range(_PRUNING_PASSES):
            segments = ws.save(_find_repeated_segments(lines, ws))
            deduplicated = _deduplicate_segments(segments, ws)
            duplicate_dfs.append(
                segments.join(deduplicated, ["key", "start"], "left_anti").drop(
                    "symbols", "widths"
                )
            )
            lines = _explode_segments(deduplicated)
        runs = union(_find_maximal_runs(lines, ws), *duplicate_dfs)
        return checkpoint(
            runs.where(f"end - start >= {min_lines} AND chars >= {min_chars}").drop(
                "chars"
            )
        )


def _with_kept_lines(
    docs: DataFrame, min_lines: int, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    runs = find_repeated_runs(
        docs,
        min_lines=min_lines,
        min_chars=min_chars,
        id_column=id_column,
        text_column=text_column,
    )
    runs_by_doc = aggregate(
        runs, ["key"], "sort_array(collect_list(struct(start, end))) AS runs"
    )
    # Maximal runs sorted by start are also sorted by end, so the lines to keep are the gaps between adjacent runs.
    gaps_expr = """flatten(transform(
        array_prepend(runs.end, 0),
        (low, i) -> slice(lines, low + 1, greatest(coalesce(get(runs, i).start, size(lines)) - low, 0))
    ))"""
    return (
        wrap_rows(docs, id_column, text_column)
        .join(broadcast_if_small(runs_by_doc), "key", "left")
        .withColumns(
            {
                "lines": split(col("row")[text_column], "\n"),
                "runs": coalesce("runs", array()),
            }
        )
        .withColumn("kept", expr(gaps_expr))
    )


def _hash_lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return one row per ``key`` and ``line`` with its digest (``symbol``) and length (``width``, 0 if blank)."""
    width = when(col("content").rlike(r"(?U)\S"), length("content")).otherwise(0)
    return (
        docs.select(
            document_key(id_column, text_column).alias("key"),
            col(text_column).alias("text"),
        )
        .select("key", posexplode(split("text", "\n")).alias("line", "content"))
        .select(
            "key", "line", unhex(md5("content")).alias("symbol"), width.alias("width")
        )
    )


def _find_repeated_segments(lines: DataFrame, ws: Workspace) -> DataFrame:
    """Return one row per contiguous segment of non-unique lines, with compact line ids in ``symbols``."""
    repeated_symbols = lines.groupBy("symbol").count().where("count > 1")
    ids, _ = ws.save_gathering(
        repeated_symbols.select("symbol", monotonically_increasing_id().alias("id"))
    )
    boundaries = "filter(sequence(0, size(found)), i -> NOT get(found, i).line <=> get(found, i - 1).line + 1)"
    segments = "transform(slice(breaks, 2, size(breaks)), (stop, n) -> slice(found, breaks[n] + 1, stop - breaks[n]))"
    return (
        aggregate(
            lines.join(ids, "symbol"),
            ["key"],
            "sort_array(collect_set(struct(line, id, width))) AS found",
        )
        .selectExpr("key", "found", f"{boundaries} AS breaks")
        .selectExpr("key", f"explode({segments}) AS stretch")
        .selectExpr(
            "key",
            "stretch[0].line AS start",
            "stretch[0].line + size(stretch) AS end",
            "aggregate(stretch.width, 0L, (total, width) -> total + width) AS chars",
            "stretch.id AS symbols",
            "stretch.width AS widths",
        )
    )


def _deduplicate_segments(segments: DataFrame, ws: Workspace) -> DataFrame:
    first_occurrences = aggregate(
        segments, ["symbols", "widths"], "min(struct(key, start, end)) AS place"
    )
    first_occurrences, metrics = ws.save_measuring(
        first_occurrences.select("place.*", "symbols", "widths"),
        lines="coalesce(sum(end - start), 0)",
    )
    return single_partition_if_small(first_occurrences, metrics["lines"])


def _explode_segments(segments: DataFrame) -> DataFrame:
    exploded = segments.selectExpr(
        "key", "start", "end", "posexplode(arrays_zip(symbols, widths)) AS (n, member)"
    )
    return exploded.selectExpr(
        "key",
        "start + n AS line",
        "member.symbols AS symbol",
        "member.widths AS width",
        "end - start - n AS remaining",
        "end - start AS length",
    )


def _find_maximal_runs(lines: DataFrame, ws: Workspace) -> DataFrame:
    """Return the longest match with earlier lines for each end position, with its character count in ``chars``."""
    cumulative_window = (
        Window.partitionBy("key")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines, metrics = ws.save_gathering(
        lines.repartitionByRange("key")
        .withColumn("chars_so_far", F.sum("width").over(cumulative_window))
        .sortWithinPartitions("key", "line")
        .withColumn("position", monotonically_increasing_id()),
        longest="coalesce(max(length), 0)",
    )
    matches = find_longest_previous_matches(lines, metrics["longest"], ws)
    return (
        aggregate(
            matches, ["position + shared - 1 AS last"], "min(position) AS position"
        )
        .join(
            lines.selectExpr(
                "position AS last", "line + 1 AS end", "chars_so_far AS chars_to_end"
            ),
            "last",
        )
        .join(lines, "position")
        .selectExpr(
            "key",
            "line AS start",
            "end",
            "chars_to_end - chars_so_far + width AS chars",
        )
    )
