"""Compare the distributed merge with a sequential reference implementation."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from dimkeeper.operators.merge import merge, compute_merge_outcomes, transitions
from tests.builders import collect_sorted_rows


def apply_changes_sequentially(stored, changes):
    table, transition_log = dict(stored), []
    for ordinal, (key, values) in enumerate(changes):
        old = table.get(key)
        new = (values, False) if values else old and (old[0], True)
        if new != old:
            table[key] = new
            transition_log.append(
                (ordinal, "insert" if old is None else "update" if values else "delete")
            )
    return table, transition_log


def create_merge_input_df(spark, rows):
    records = [
        {
            "customer_id": key % 2 or None,
            "key": {"id": key // 2},
            "dimension": "t",
            **extra_fields,
        }
        | {"attrs": values and {"text": values[0], "ids": list(values[1])}}
        for key, values, extra_fields in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def collect_by_key(df):
    rows = df.selectExpr(
        "2 * key.id + coalesce(customer_id, 0)", "attrs.text", "attrs.ids", "is_deleted"
    ).collect()
    return {
        key: ((text, tuple(ids)), is_deleted) for key, text, ids, is_deleted in rows
    }


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_rows_and_transitions_match_sequential_merge(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(session)
    choices = [("a", (1,)), ("a", (1, None)), ("b", (1,)), ("b", ())]
    stored = {
        key: (rng.choice(choices), rng.random() < 0.3)
        for key in rng.sample(range(900), 400)
    }
    changes = [
        (rng.choice([0, rng.randrange(900)]), rng.choice([*choices, None, None]))
        for _ in range(4000)
    ]
    expected_table, expected_transitions = apply_changes_sequentially(stored, changes)

    stored_df = create_merge_input_df(
        spark,
        [
            (key, values, {"is_deleted": is_deleted})
            for key, (values, is_deleted) in stored.items()
        ],
    )
    changes_df = create_merge_input_df(
        spark,
        [
            (key, values, {"is_deleted": not values, "ordinal": [ordinal]})
            for ordinal, (key, values) in enumerate(changes)
        ],
    )
    merged_df = merge(stored_df, changes_df)
    transitions_df = transitions(stored_df, changes_df)

    assert collect_by_key(merged_df) == expected_table
    assert (
        collect_sorted_rows(transitions_df.selectExpr("ordinal[0]", "transition"))
        == expected_transitions
    )
    results_df = compute_merge_outcomes(stored_df, changes_df).where("is_result")
    assert collect_by_key(results_df) == {
        key: row for key, row in expected_table.items() if row != stored.get(key)
    }
    assert collect_by_key(merge(merged_df, changes_df)) == expected_table
