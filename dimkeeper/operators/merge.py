"""Merge ordered changes into stacked reference rows using soft deletes.

A *change* is a stacked row with an ``ordinal`` that defines when it is applied. An upsert writes its
values and clears the deleted flag. A tombstone (null ``attrs``) soft-deletes an existing row and keeps
its values, so historical records can still resolve its name; for an unknown key it is a no-op. Rows
are never physically deleted.

Changes do not need to be applied sequentially. At any point, a row has the values of the latest upsert
and the deleted flag of the latest change, with the stored row providing the initial state of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, union
from dimkeeper.operators.ordered import (
    FIRST_ORDINAL,
    RunningAggregate,
    latest,
    next_non_null,
    with_running,
)
from dimkeeper.operators.stacking import ROW_KEY

IS_CHANGE = "array_size(ordinal) > 0"
TRANSITION_COUNTS = (
    "count_if(transition = 'insert') AS inserted",
    "count_if(transition = 'update') AS updated",
    "count_if(transition = 'delete') AS deleted",
)


def merge(stored: DataFrame | None, changes: DataFrame, *aggregates: str) -> DataFrame:
    """Return the rows after applying all changes. ``stored`` is None for empty tables.

    This is a single aggregation, so hot keys are partially aggregated before the shuffle.
    ``aggregates`` add columns computed over a key's changes and its stored row; use ``IS_CHANGE``
    to distinguish them.
    """
    return aggregate(
        _union_stored_and_changes(stored, changes),
        ROW_KEY,
        "max_by(attrs, ordinal) FILTER (WHERE attrs IS NOT NULL) AS attrs",
        "max_by(is_deleted, ordinal) AS is_deleted",
        *aggregates,
    ).where("attrs IS NOT NULL")


def compute_change_effects(
    stored: DataFrame | None,
    changes: DataFrame,
    at_most: int | None = None,
    *,
    keys: DataFrame | None = None,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Annotate each change with its effect on the target row.

    ``transition`` is insert, update, delete, or null for a no-op. ``old_attrs`` and ``was_deleted``
    hold the row's state before the change, and ``attrs`` holds its values afterwards.
    ``extra_aggregates`` adds running aggregates over the row's history. ``at_most`` is an upper bound
    on the combined input row count, and ``keys`` is a cheap scan used to detect hot keys; see
    ``with_running``.
    """
    running_aggregates = {
        "old_attrs": latest("attrs"),
        "old_flag": latest("is_deleted"),
        **extra_aggregates,
    }
    with_previous_state = with_running(
        _union_stored_and_changes(stored, changes),
        ROW_KEY,
        "ordinal",
        keys=keys,
        at_most=at_most,
        **running_aggregates,
    )
    return with_previous_state.where(IS_CHANGE).selectExpr(
        "* EXCEPT (attrs, old_flag)",
        "IF(old_attrs IS NULL, NULL, old_flag) AS was_deleted",
        """CASE
            WHEN old_attrs IS NULL THEN IF(is_deleted, NULL, 'insert')
            WHEN is_deleted THEN IF(old_flag, NULL, 'delete')
            WHEN old_flag OR attrs != old_attrs THEN 'update'
        END AS transition""",
        "coalesce(attrs, old_attrs) AS attrs",
    )


def transitions(
    stored: DataFrame | None, changes: DataFrame, *, keys: DataFrame | None = None
) -> DataFrame:
    """Return the output of ``compute_change_effects``, excluding no-op changes."""
    return compute_change_effects(stored, changes, keys=keys).where(
        "transition IS NOT NULL"
    )


def compute_merge_outcomes(
    stored: DataFrame | None,
    changes: DataFrame,
    at_most: int | None = None,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Return the change effects a writer needs: transitions and rows flagged ``is_result``.

    ``is_result`` marks the final state of each row with a net change, so a change that is later
    reverted produces no result row. ``is_new`` is true if the key has no stored row.
    """
    stored_row = latest(f"IF({IS_CHANGE}, NULL, struct(attrs, is_deleted))")
    return (
        compute_change_effects(
            stored,
            changes,
            at_most,
            stored_row=stored_row,
            followed=next_non_null("is_deleted"),
            **extra_aggregates,
        )
        .selectExpr(
            "* EXCEPT (stored_row, followed)",
            "followed IS NULL AND attrs IS NOT NULL AND NOT (struct(attrs, is_deleted) <=> stored_row) AS is_result",
            "stored_row IS NULL AS is_new",
        )
        .where("transition IS NOT NULL OR is_result")
    )


def with_update_counts(stacked: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``updates``, the number of transitions that updated or restored each stacked row."""
    update_counts = aggregate(
        transitions.where("transition = 'update'"), ROW_KEY, "count(*) AS updates"
    )
    return stacked.join(update_counts, ROW_KEY, "left").selectExpr(
        *stacked.columns, "coalesce(updates, 0) AS updates"
    )


def _union_stored_and_changes(
    stored: DataFrame | None, changes: DataFrame
) -> DataFrame:
    return (
        changes
        if stored is None
        else union(changes, stored.selectExpr("*", f"{FIRST_ORDINAL} AS ordinal"))
    )
