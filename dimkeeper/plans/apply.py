"""Merge changes into the lake's reference tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dimkeeper.declarations import Table
from dimkeeper.frames import (
    aggregate,
    checkpoint_and_coalesce,
    run_in_parallel,
    observe_metrics,
)
from dimkeeper.operators.merge import compute_merge_outcomes
from dimkeeper.operators.ordered import latest
from dimkeeper.operators.stacking import ROW_KEY, Stack
from dimkeeper.session import BROADCAST_BYTES, UNSLICED_ROWS
from dimkeeper.sources.lake import File, Scope, Snapshot, Transaction

_TRANSITION_BY_METRIC = {"inserted": "insert", "updated": "update", "deleted": "delete"}
_KEY_HASH = f"xxhash64({', '.join(ROW_KEY)})"
_KEY_HASH_BYTES = 32


@dataclass(frozen=True)
class MergeResult:
    """A merge's ``transitions``, the resulting ``changed_rows``, and transition ``counts`` per table."""

    transitions: DataFrame
    changed_rows: DataFrame
    counts: dict[str, Counter[str]]

    @property
    def any(self) -> bool:
        return any(table_counts.total() for table_counts in self.counts.values())


def apply_changes(
    transaction: Transaction, tables: Stack, changes: DataFrame
) -> MergeResult:
    """Merge ``changes`` into the tables and write the changed rows.

    All tables are merged in one plan. They are then written in declaration order,
    parents before children; tables without changed rows are skipped.
    """
    key_range_exprs = {
        f"range of {table.name}": _key_range_expr(tables, table) for table in tables
    }
    changes, scope, metrics = transaction.checkpoint_scoped(
        changes, tables="collect_set(dimension)", **key_range_exprs
    )
    if not metrics["rows"]:
        empty_df = compute_merge_outcomes(None, changes.limit(0), at_most=0)
        return MergeResult(empty_df, empty_df, {})
    scopes = {
        table.name: scope.within(table.keys[0].name, *metrics[f"range of {table.name}"])
        for table in tables
        if table.name in metrics["tables"]
    }
    stored_df = stored_rows(transaction, tables, scopes, changes, metrics["rows"])
    merge_result, stale_files = _materialize_outcomes(
        compute_merge_outcomes(
            stored_df, changes, 2 * metrics["rows"], file=latest("_file")
        ),
        list(scopes),
    )

    def write_table(name: str) -> None:
        changed_rows = tables.unstack(merge_result.changed_rows, name)
        transaction.replace_rows(
            name, changed_rows, merge_result.counts[name].total(), stale_files[name]
        )

    for batch in _write_order(tables[name] for name in stale_files):
        run_in_parallel(
            transaction.lake.spark, *(partial(write_table, name) for name in batch)
        )
    return merge_result


def stored_rows(
    snapshot: Snapshot,
    tables: Stack,
    scopes: Mapping[str, Scope],
    changes: DataFrame,
    change_count: int,
) -> DataFrame:
    """Read the stored rows that ``changes`` can affect, each with its ``_file``.

    A poll touches few keys of very large tables. Only affected tables are scanned, once and within their
    ``scopes``. Unless there are too many changed keys, a semi join then filters the rows to those keys.
    """
    stored_df = tables.stack(
        lambda name: snapshot.read(name, scopes[name], located=True), scopes, "_file"
    )
    key_hashes = changes.selectExpr(f"{_KEY_HASH} AS key_hash")
    if change_count * _KEY_HASH_BYTES <= BROADCAST_BYTES.of(changes.sparkSession):
        stored_df = stored_df.join(
            broadcast(key_hashes), expr(f"{_KEY_HASH} = key_hash"), "left_semi"
        )
    elif 2 * change_count <= UNSLICED_ROWS.of(changes.sparkSession):
        stored_df = stored_df.join(
            key_hashes, expr(f"{_KEY_HASH} = key_hash"), "left_semi"
        )
    if all(tables[name].per_customer for name in scopes):
        return stored_df
    # A catalogue loaded as is can contain duplicate keys; deduplicate by keeping the maximum row per key.
    return aggregate(
        stored_df, ROW_KEY, "max(struct(attrs, is_deleted, _file)) AS kept"
    ).select(*ROW_KEY, "kept.*")


def count_poison(events: DataFrame) -> dict[str, Counter[str]]:
    """Count poison events as ``skipped``, collecting at most one row per declared table."""
    poison_counts = events.where("kind = 'poison'").groupBy("dimension").count()
    return {table: Counter(skipped=count) for table, count in poison_counts.collect()}


def unprocessed_cycles_predicate(snapshot: Snapshot, *watermark_keys: str) -> str:
    """Return a SQL predicate for cycles after any of the watermarks (each a phase's last committed cycle)."""
    if any(key not in snapshot.marks for key in watermark_keys):
        return "true"
    return f"cycle_id > {min(snapshot.marks[key] for key in watermark_keys)}"


def _write_order(tables: Iterable[Table]) -> list[list[str]]:
    """Batch consecutive tables that can be written in parallel because none references another's key."""
    batches: list[list[Table]] = [[]]
    for table in tables:
        if {key.name for prior_table in batches[-1] for key in prior_table.keys} & {
            column.name for column in table.columns
        }:
            batches.append([])
        batches[-1].append(table)
    return [[table.name for table in batch] for batch in batches]


def _key_range_expr(tables: Stack, table: Table) -> str:
    """Return SQL for the min and max of the first key column in a table's changes; nulls unless it is a bigint."""
    key = tables.first_key(table) if table.keys[0].type == "bigint" else "bigint(NULL)"
    return f"array(min({key}), max({key}))"


def _materialize_outcomes(
    outcomes: DataFrame, table_names: Sequence[str]
) -> tuple[MergeResult, dict[str, list[File]]]:
    """Checkpoint the merge outcomes and collect their counts in the same pass.

    Also returns a mapping from each changed table to the files that currently hold its changed rows.
    """
    metric_exprs = {"changed": "collect_set(IF(is_result, dimension, NULL))"}
    for name in table_names:
        metric_exprs[f"{name}/files"] = (
            f"collect_set(IF(dimension = '{name}' AND is_result, file, NULL))"
        )
        for metric, transition in _TRANSITION_BY_METRIC.items():
            metric_exprs[f"{name}/{metric}"] = (
                f"count_if(dimension = '{name}' AND transition = '{transition}')"
            )
    outcomes, observation = observe_metrics(outcomes, **metric_exprs)
    outcomes, _ = checkpoint_and_coalesce(outcomes.drop("file", "_file"))
    metrics = observation.get
    counts = {
        name: Counter(
            {metric: metrics[f"{name}/{metric}"] for metric in _TRANSITION_BY_METRIC}
        )
        for name in table_names
    }
    merge_result = MergeResult(
        outcomes.where("transition IS NOT NULL"), outcomes.where("is_result"), counts
    )
    return merge_result, {
        name: metrics[f"{name}/files"]
        for name in table_names
        if name in metrics["changed"]
    }
