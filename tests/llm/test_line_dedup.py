from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from dimkeeper.llm import queries
from dimkeeper.llm.line_dedup import (
    drop_repeated_lines,
    remove_repeated_lines,
    find_repeated_runs,
)
from dimkeeper.llm.suffix_array import find_longest_previous_matches
from dimkeeper.llm.tables import workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
    with_conflicting_columns,
)

LONG_LINE = "a line that is long enough to count as a repeat all by itself"


def find_earlier_matches(sequences: list[list]) -> dict[tuple[int, int], int]:
    suffixes_by_symbol, matches = {}, {}
    for sequence_id, sequence in enumerate(sequences):
        for start, symbol in enumerate(sequence):
            earlier_suffixes = suffixes_by_symbol.setdefault(symbol, [])
            if earlier_suffixes:
                matches[sequence_id, start] = max(
                    len(commonprefix([sequence[start:], suffix]))
                    for suffix in earlier_suffixes
                )
            earlier_suffixes.append(sequence[start:])
    return matches


def reference_deduplicate_lines(
    texts: list[str], min_lines: int, min_chars: int
) -> list[str]:
    sequences = [text.split("\n") for text in texts]
    removed = {
        (doc_index, line_index)
        for (doc_index, start), match_length in find_earlier_matches(sequences).items()
        if match_length >= min_lines
        if sum(
            map(
                len,
                filter(str.strip, sequences[doc_index][start : start + match_length]),
            )
        )
        >= min_chars
        for line_index in range(start, start + match_length)
    }
    return [
        "\n".join(x for i, x in enumerate(lines) if (n, i) not in removed)
        for n, lines in enumerate(sequences)
    ]


def test_longest_previous_matches_equal_brute_force(cluster_like):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randint(1, 30)) for _ in range(40)
    ]
    sequences += [sequences[3], [0] * 31, [0] * 23 + [1], [0, 1] * 15]
    # Add thousands of suffixes whose only earlier matches are many blocks away in the suffix array.
    sequences += [
        [7, symbol] for symbol in (100, 5000, *range(2600, 5000), *range(101, 2600))
    ]
    rows = [
        (100 * n + i, symbol, len(s) - i, len(s))
        for n, s in enumerate(sequences)
        for i, symbol in enumerate(s)
    ]
    symbols_df = cluster_like.createDataFrame(
        rows, "position bigint, symbol bigint, remaining int, length int"
    )
    with workspace(cluster_like) as ws:
        actual = dict(
            find_longest_previous_matches(ws.save(symbols_df), 31, ws).collect()
        )
    expected = {
        100 * n + i: length
        for (n, i), length in find_earlier_matches(sequences[:45]).items()
    }
    assert actual == expected | {100 * n: 1 for n in range(45, len(sequences))}


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_pruning_preserves_maximal_runs_in_exact_and_near_duplicates(request, session):
    rng, sequences = random.Random(3), []
    for doc_id in range(120):
        new_lines = [
            rng.choice(["", "common", f"{doc_id}/{line}"])
            for line in range(rng.randint(1, 8))
        ]
        lines = list(rng.choice(sequences)) if doc_id % 4 else new_lines
        if rng.random() < 0.5:
            lines[rng.randrange(len(lines))] = rng.choice(new_lines)
        sequences.append(lines)
    rng.shuffle(sequences)
    matches = find_earlier_matches(sequences)
    expected = [
        (n, i, i + length)
        for (n, i), length in matches.items()
        if matches.get((n, i - 1), 0) <= length
    ]
    docs = make_documents(
        request.getfixturevalue(session), enumerate(map("\n".join, sequences))
    )
    assert (
        sorted(
            find_repeated_runs(docs, min_chars=0)
            .select("key.id", "start", "end")
            .collect()
        )
        == expected
    )


def test_removed_runs_must_meet_min_lines_and_min_chars(spark):
    rng = random.Random(2)
    texts = [
        "\n".join(
            rng.choices(["", "a", "bb", "cccc", f"only {n}"], k=rng.randint(1, 8))
        )
        for n in range(60)
    ]
    result_df = remove_repeated_lines(
        make_documents(spark, enumerate(texts)), min_lines=3, min_chars=6
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == reference_deduplicate_lines(
        texts, 3, 6
    )


def test_deduplicates_short_boilerplate_and_preserves_blank_lines(spark):
    def make_page(n: int, *boilerplate: str) -> str:
        return "\n".join(
            [
                f"title {n}",
                "",
                f"body {n}",
                " \u00a0\r",
                f"more {n}",
                *boilerplate,
                f"end {n}",
            ]
        )

    notices = ["All rights reserved."] * 200 + ["x"] * 2
    deduped_df = drop_repeated_lines(
        make_documents(
            spark, [(n, make_page(n, notice)) for n, notice in enumerate(notices)]
        )
    )
    expected = [
        make_page(n, notice) if n == notices.index(notice) else make_page(n)
        for n, notice in enumerate(notices)
    ]
    assert [text for _, text in sorted(deduped_df.collect())] == expected


def test_handles_edge_case_rows(spark):
    rows = [(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, f"{LONG_LINE}\nunnamed"),
        (1, f"{LONG_LINE}\nok"),
        (1, f"{LONG_LINE}\nok"),
        (2, f"{LONG_LINE}\nok"),
        (3, "ok\nok"),
    ]
    rows += [
        (4, LONG_LINE.upper() + "\nfirst"),
        (4, LONG_LINE.upper() + "\nsecond"),
        (200, "x" * 70_000 + "\n"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "lines", "kept", "n_lines"
    )
    result = remove_repeated_lines(docs).collect()
    assert {(row.key, row["a.b"], row.lines, row.kept) for row in result} == {
        ("key", "a.b", "lines", "kept")
    }
    assert sorted(row.n_removed for row in result if row.doc_id == 4) == [0, 1]
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed)
        for row in result
        if row.doc_id != 4
    ) == Counter(
        [
            (100 + n, text, 0 if text is None else text.count("\n") + 1, 0)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ]
        + [(None, "unnamed", 2, 1), (2, "", 2, 2), (3, "", 2, 2), (200, "", 2, 1)]
        + [(1, f"{LONG_LINE}\nok", 2, 0)] * 2
    )


def test_deduplicates_across_and_within_documents(spark):
    rows = [(n, f"{LONG_LINE}\nend") for n in range(1, 300)] + [
        (0, None),
        (300, "\n".join([LONG_LINE.upper()] * 4)),
    ]
    deduped_df = drop_repeated_lines(make_documents(spark, rows))
    assert sorted(map(tuple, deduped_df.collect())) == [
        (0, None),
        (1, f"{LONG_LINE}\nend"),
        (300, LONG_LINE.upper()),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_deduplicated_lines_query_matches_brute_force(spark, sample_data):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(sample_data, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    rows = queries.deduplicated_lines(spark, sample_data).orderBy("doc_id").collect()
    assert (
        [row.text for row in rows] == reference_deduplicate_lines(texts, 1, 1) != texts
    )
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    assert retained_lines == list(
        dict.fromkeys(
            line for text in texts for line in text.split("\n") if line.strip()
        )
    )
