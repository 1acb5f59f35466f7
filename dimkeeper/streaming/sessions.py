"""Sessionize audit rows by actor, regardless of arrival order.

Spark's session windows emit a session only once a watermark has closed it, which drops late rows.
Here the output table serves as the state. Each batch is pre-aggregated into short intervals, which are
merged with the stored sessions of the same actors, so a late row can merge two sessions into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.frames import aggregate, union
from dimkeeper.functions.times import MINUTE, floor_div
from dimkeeper.operators.audit import ENTRY_KEY, deduplicate_entries
from dimkeeper.sources.lake import Transaction
from dimkeeper.streaming.runner import LiveTable, upsert_result

SESSION_GAP = 30 * MINUTE

_ACTOR_KEY = ["customer_id", "changed_by"]


def _distinct_actor_entries(audit_rows: DataFrame) -> DataFrame:
    attributed = audit_rows.where("changed_by IS NOT NULL AND changed_at IS NOT NULL")
    return deduplicate_entries(
        attributed, "changed_by", "changed_at", "action = 'DELETE' AS is_delete"
    )


def _extend_sessions(
    table: LiveTable, transaction: Transaction, entries: DataFrame
) -> None:
    # Entries in the same SESSION_GAP-wide time bucket always share a session. Pre-aggregating by bucket
    # leaves at most 48 intervals per actor per day, regardless of volume.
    intervals = aggregate(
        entries,
        [*_ACTOR_KEY, f"{floor_div('unix_micros(changed_at)', SESSION_GAP)} AS slot"],
        "min(changed_at) AS started_at",
        "max(changed_at) AS ended_at",
        "count(*) AS changes",
        "count_if(is_delete) AS deletes",
    ).drop("slot")
    if table.name in transaction.layouts:
        intervals = union(
            intervals,
            transaction.read(table.name).join(
                entries.select(*_ACTOR_KEY).distinct(), _ACTOR_KEY
            ),
        )
    upsert_result(
        transaction,
        table.name,
        merge_session_intervals(intervals),
        table.key,
        on=_ACTOR_KEY,
    )


def merge_session_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each actor's intervals that overlap or are at most ``SESSION_GAP`` apart."""
    window_spec = f"PARTITION BY {', '.join(_ACTOR_KEY)} ORDER BY started_at"
    prev_max_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = intervals.selectExpr(
        "*",
        f"unix_micros(started_at) - unix_micros({prev_max_end}) > {SESSION_GAP} AS after_quiet",
    ).selectExpr("*", f"count_if(after_quiet) OVER ({window_spec}) AS session")
    return aggregate(
        sessionized,
        [*_ACTOR_KEY, "session"],
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(changes) AS changes",
        "sum(deletes) AS deletes",
    ).drop("session")


ACTOR_SESSIONS = LiveTable(
    "actor_session",
    key=[*_ACTOR_KEY, "started_at"],
    source="audit_log",
    reads=[*ENTRY_KEY, "action", "changed_at", "changed_by"],
    updates=_distinct_actor_entries,
    fold=_extend_sessions,
)
