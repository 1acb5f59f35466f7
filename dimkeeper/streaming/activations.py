"""Match incoming changes to the activation that rolls them out.

A stream-stream join emits unmatched rows only after the watermark passes, and pairs every change in a
rollout with every activation attempt. Both sides are stored as tables instead. Each change is written
on arrival, matched or not, and is rematched when an activation for its rollout arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.frames import run_in_parallel, broadcast_if_small, union
from dimkeeper.functions.times import DAY, millis_between
from dimkeeper.operators.audit import ENTRY_KEY, deduplicate_entries
from dimkeeper.operators.ordered import next_non_null, with_running
from dimkeeper.operators.pages import PAIR
from dimkeeper.sources.lake import Layout, Transaction
from dimkeeper.streaming.runner import LiveTable, upsert_result

ACTIVATION_DEADLINE = DAY

_ROLLOUT_KEY = [*PAIR, "activation_id"]
_ACTIVATIONS = "activation"


def _distinct_rollout_entries(audit_rows: DataFrame) -> DataFrame:
    rollout_rows = audit_rows.where(
        "activation_id IS NOT NULL AND changed_at IS NOT NULL"
    )
    return deduplicate_entries(
        rollout_rows,
        "activation_id",
        "changed_at",
        "entity_type = 'ACTIVATION' AS is_activation",
    )


def _match_batch(
    table: LiveTable, transaction: Transaction, arrived: DataFrame
) -> None:
    transaction.create(
        Layout(_ACTIVATIONS, dict(arrived.dtypes), [*_ROLLOUT_KEY, "change_id"])
    )
    entries = arrived
    if table.name in transaction.layouts:
        rollouts = broadcast_if_small(
            arrived.select(*_ROLLOUT_KEY, "is_activation").distinct()
        )
        activations = transaction.read(_ACTIVATIONS).join(
            rollouts, _ROLLOUT_KEY, "left_semi"
        )
        changes = transaction.read(table.name).join(
            rollouts.where("is_activation"), _ROLLOUT_KEY, "left_semi"
        )
        entries = union(
            arrived, activations, changes.selectExpr("*", "false AS is_activation")
        ).select(arrived.columns)
    run_in_parallel(
        transaction.lake.spark,
        lambda: upsert_result(
            transaction, table.name, match_activations(entries), table.key
        ),
        lambda: transaction.append(_ACTIVATIONS, arrived.where("is_activation")),
    )


def match_activations(entries: DataFrame) -> DataFrame:
    """Match each change to its rollout's first activation at or after it, if within ``ACTIVATION_DEADLINE``."""
    sort_key = "array(unix_micros(changed_at), int(is_activation), change_id)"
    next_activation = next_non_null(
        "IF(is_activation, struct(change_id, changed_at), NULL)"
    )
    within_deadline = f"unix_micros(following.changed_at) - unix_micros(changed_at) <= {ACTIVATION_DEADLINE}"
    return (
        with_running(entries, _ROLLOUT_KEY, sort_key, following=next_activation)
        .where("NOT is_activation")
        .selectExpr(
            *ENTRY_KEY,
            "activation_id",
            f"IF({within_deadline}, following.change_id, NULL) AS activation_change_id",
            f"IF({within_deadline}, {millis_between('changed_at', 'following.changed_at')}, NULL) AS delay_ms",
            "changed_at",
        )
    )


ACTIVATION_DELAYS = LiveTable(
    "activation_delay",
    key=ENTRY_KEY,
    source="audit_log",
    reads=[*ENTRY_KEY, "entity_type", "activation_id", "changed_at"],
    updates=_distinct_rollout_entries,
    fold=_match_batch,
)
