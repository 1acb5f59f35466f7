"""Queries on list-fed capture: revision checks, cursors, requests and merge results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import aggregate, checkpoint, checkpoint_with_metrics, union
from dimkeeper.operators.cursors import (
    FIRST_OFFSET,
    compute_final_cursors,
    compute_final_list_cursors,
    compute_list_cursor_transitions,
    summarize_pulls,
)
from dimkeeper.operators.cycles import STREAM_ENDPOINTS, Cycles
from dimkeeper.operators.events import list_changes
from dimkeeper.operators.merge import TRANSITION_COUNTS, merge, transitions
from dimkeeper.operators.names import (
    ENTITY_ID,
    NAME,
    PARENT_DIMENSION,
    PARENT_ID,
    catalogue_with_parents,
    flatten_entity_rows,
)
from dimkeeper.operators.ordered import total, with_running
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.layouts import (
    CATALOGUE_CURSOR,
    CATALOGUE_REVISION,
    write_single_value,
)
from dimkeeper.queries.common import (
    GLOBAL_TABLES,
    LIST_TABLES,
    read_accepted_lists,
    open_data,
    open_lake,
    publish,
)


def catalogue_gate_decisions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Determine whether each cycle must pull the global catalogues, and save the final revision.

    Any revision that differs from the saved one triggers a pull, including a lower or unknown revision.
    Cycles whose stream phase failed are excluded.
    """
    data = open_data(spark, data_dir)
    initial_revision = data.mark("schema_revision")
    decisions, metrics = checkpoint_with_metrics(
        Cycles(data.landed()).gate(initial_revision),
        revision="max_by(saved_after, cycle_id)",
    )
    transaction = open_lake(data, lake_dir).begin()
    transaction.create(CATALOGUE_REVISION)
    if (
        revision := (
            initial_revision if metrics["revision"] is None else metrics["revision"]
        )
    ) is not None:
        write_single_value(transaction, CATALOGUE_REVISION, revision)
    transaction.commit()
    return decisions


def catalogue_cursor_advance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Advance each global object type's delta cursor monotonically, with a lookback overlap.

    Returns one row per accepted global list. A type without a valid cursor is pulled in 'snapshot' mode.
    The final cursors are written as ISO-8601 strings.
    """
    data = open_data(spark, data_dir)
    stored_cursors = data.read("catalogue_cursors")
    lists = checkpoint(
        read_accepted_lists(
            data, Cycles(data.landed(), list_tables=GLOBAL_TABLES)
        ).drop("events")
    )
    final_cursors = compute_final_list_cursors(lists, stored_cursors).drop("has_moved")
    publish(
        open_lake(data, lake_dir),
        CATALOGUE_CURSOR.name,
        final_cursors,
        CATALOGUE_CURSOR.key,
    )
    return compute_list_cursor_transitions(lists, stored_cursors).selectExpr(
        "page_id",
        "object_type",
        "IF(updated_since IS NULL, 'snapshot', 'delta') AS mode",
        "updated_since",
        "items AS members",
        "next_updated_since",
    )


def catalogue_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cycle inserts, updates, deletes and skips in each list-fed table.

    Returns one row per cycle and table with an accepted list, including empty lists. ``skipped`` counts
    poison records.
    """
    data = open_data(spark, data_dir)
    lists = checkpoint(
        read_accepted_lists(data, Cycles(data.landed(), list_tables=LIST_TABLES))
    )
    dimension_cases = " ".join(
        f"WHEN '{table.object_type}' THEN '{table.name}'" for table in LIST_TABLES
    )
    list_counts = lists.selectExpr(
        "cycle_id",
        f"CASE object_type {dimension_cases} END AS dimension",
        "items",
        "array_size(filter(events, event -> event.kind = 'poison')) AS poison",
    )
    row_transitions = transitions(
        data.stored_rows(LIST_TABLES), list_changes(lists, LIST_TABLES)
    )
    return aggregate(
        union(
            list_counts, row_transitions.select("cycle_id", "dimension", "transition")
        ),
        ["cycle_id", "dimension"],
        "count(items) AS lists",
        "sum(items) AS members",
        "coalesce(sum(poison), 0) AS skipped",
        *TRANSITION_COUNTS,
    )


def catalogue_change_feed(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish every effective change to a list-fed row, such as a model moving to another provider.

    Writes one row per transition to the ``catalogue_feed`` table. Lists aren't audited, so this is
    the only change history for the lookup and tenant tables.
    """
    data = open_data(spark, data_dir)
    changes = list_changes(
        read_accepted_lists(data, Cycles(data.landed(), list_tables=LIST_TABLES)),
        LIST_TABLES,
    )
    feed = transitions(data.stored_rows(LIST_TABLES), changes).selectExpr(
        "cycle_id",
        "page_id",
        "dimension",
        "customer_id",
        f"{ENTITY_ID} AS entity_id",
        "transition",
        f"old_{NAME} AS old_name",
        f"old_{PARENT_ID} AS old_parent_id",
        "was_deleted",
        f"{NAME} AS new_name",
        f"{PARENT_ID} AS new_parent_id",
    )
    return publish(
        open_lake(data, lake_dir), "catalogue_feed", feed, ["cycle_id", "page_id"]
    )


def catalogue_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active models and tools whose provider or server is missing or soft-deleted after capture.

    Capture doesn't enforce referential integrity, so this report surfaces the broken references.
    """
    data = open_data(spark, data_dir)
    changes = list_changes(
        read_accepted_lists(data, Cycles(data.landed(), list_tables=GLOBAL_TABLES)),
        GLOBAL_TABLES,
    )
    catalogue = checkpoint(
        flatten_entity_rows(merge(data.stored_rows(GLOBAL_TABLES), changes))
    )
    children = union(
        *(
            catalogue_with_parents(catalogue, dimension)
            for dimension in PARENT_DIMENSION
        )
    )
    return children.where(
        "NOT is_deleted AND coalesce(parent_deleted, true)"
    ).selectExpr(
        "dimension",
        "entity_id",
        "name",
        "parent_id",
        "IF(parent_deleted, 'parent_deleted', 'parent_missing') AS problem",
        "parent_name",
    )


def tenant_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected tenant snapshots (one per cycle) with landed snapshots for each known pair.

    A pair is known once it has a cursor; ``known_since_cycle_id`` is null if it had one from the start.
    """
    data = open_data(spark, data_dir)
    cycles = Cycles(data.landed(), list_tables=LIST_TABLES)
    responses = cycles.accepted_lists().selectExpr(*PAIR, "cycle_id AS answered_in")
    pairs = compute_final_cursors(
        union(summarize_pulls(cycles), responses),
        data.read("change_cursors"),
        f"min(cycle_id) FILTER (WHERE pull_end > {FIRST_OFFSET}) AS first_move",
        "count(answered_in) AS answers",
        "max(answered_in) AS last_answer_cycle_id",
    )
    known_pairs = pairs.where("has_cursor").selectExpr(
        "*", "IF(old_offset IS NULL, first_move, NULL) AS cycle_id"
    )
    # Order pairs and successful cycles on one timeline, then count one expected request per subsequent cycle.
    successful_cycles = cycles.summaries(STREAM_ENDPOINTS).where(
        "polled AND NOT stream_failed"
    )
    timeline = union(known_pairs, successful_cycles.selectExpr("cycle_id", "1 AS due"))
    timeline = with_running(
        timeline, [], "array(cycle_id, due)", due_ahead=total("due", ahead=True)
    )
    return timeline.where("due IS NULL").selectExpr(
        *PAIR,
        "cycle_id AS known_since_cycle_id",
        "coalesce(due_ahead, 0) AS requests_due",
        "answers",
        "last_answer_cycle_id",
    )
