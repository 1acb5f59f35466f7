"""Poll the API from the saved cursors, write every response to the landing zone, and ingest the landed pages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame

from dimkeeper.declarations import DEFAULT_TABLES, DeclarationError, Declarations
from dimkeeper.frames import (
    checkpoint,
    checkpoint_with_metrics,
    broadcast_if_small,
    create_empty_df,
    union,
)
from dimkeeper.functions.times import iso_text
from dimkeeper.operators.cursors import (
    get_advanced_pairs,
    plan_pulls,
    get_registry_start_offset,
    parse_saved_list_cursors,
)
from dimkeeper.operators.cycles import STREAM_ENDPOINTS, Cycles
from dimkeeper.operators.ordered import total, with_running
from dimkeeper.operators.pages import PAIR
from dimkeeper.plans.catalogue_phase import run_catalogue_phase
from dimkeeper.plans.layouts import (
    CATALOGUE_CURSOR,
    CATALOGUE_MARK,
    CATALOGUE_REVISION,
    CHANGE_CURSOR,
    REGISTRY_CURSOR,
    STREAM_MARK,
    read_single_value,
)
from dimkeeper.plans.maintenance import merge_small_files
from dimkeeper.plans.report import PhaseReport, SyncReport
from dimkeeper.plans.stream_phase import run_stream_phase
from dimkeeper.plans.sync import build_sync_cycles
from dimkeeper.sources.api import Api
from dimkeeper.sources.lake import Lake, Snapshot
from dimkeeper.sources.landed import CHANGES, LIST, PAGE_COLUMNS, REGISTRY, LandedPages
from dimkeeper.sources.landing import LandingBatch, Landing

log = logging.getLogger(__name__)

POLL_INTERVAL_SECONDS = 30

# Above this size, response bodies are excluded from the window that assigns page ids.
_SMALL_CYCLE_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Poller:
    """Ingests changes from ``api`` into an initialized lake.

    The list endpoint requires a customer and a tenant even for global types, so those requests use
    ``global_pair``. Small files are compacted every ``merge_every`` commits.
    """

    lake: Lake
    api: Api
    landing: Landing
    declarations: Declarations = DEFAULT_TABLES
    global_pair: tuple[int, int] = (1, 1)
    clock: Callable[[], datetime] = partial(datetime.now, UTC)
    merge_every: int = 100

    def __post_init__(self) -> None:
        if not self.declarations.streams:
            raise DeclarationError(
                "polling needs a stream-fed table: the change stream is what makes pairs known"
            )

    def poll(self) -> SyncReport:
        """Run one cycle. A failed answer is landed too, and voids its phase: the next cycle asks again."""
        snapshot = self.lake.snapshot()
        delivery = LandingBatch(self.landing)
        try:
            report = self._poll_into(delivery, snapshot)
        finally:
            delivery.publish()
        if (
            self.lake.latest_version() // self.merge_every
            > snapshot.version // self.merge_every
        ):
            merge_small_files(self.lake)
        return report

    def _poll_into(self, delivery: LandingBatch, snapshot: Snapshot) -> SyncReport:
        last_cycle_id = max(
            snapshot.marks.get(key, 0) for key in (STREAM_MARK, CATALOGUE_MARK)
        )
        land_pages = partial(
            _land_responses, delivery, *self.landing.start_cycle(after=last_cycle_id)
        )
        cycle = build_sync_cycles(
            LandedPages.nothing(self.lake.spark), self.declarations
        )

        start_offset = get_registry_start_offset(
            read_single_value(snapshot, REGISTRY_CURSOR)
        )
        cycle = land_pages(
            cycle, REGISTRY, self.api.registry(start_offset), "array(request_offset)"
        )
        (registry_stats,) = cycle.tallies([REGISTRY])
        if registry_stats.items and not registry_stats.failed:
            head_offsets_df = get_advanced_pairs(cycle.pages(REGISTRY)).select(
                *PAIR, "head", "pull_rank"
            )
            pulls_df = checkpoint(
                plan_pulls(head_offsets_df, snapshot.read(CHANGE_CURSOR.name))
            )
            cycle = land_pages(
                cycle,
                CHANGES,
                self.api.changes(pulls_df),
                "array(pull_rank, request_offset)",
            )
        stream_report = run_stream_phase(self.lake, cycle)
        if (
            stream_failed := cycle.any_failed(STREAM_ENDPOINTS)
        ) or not self.declarations.lists:
            return SyncReport(stream_report, PhaseReport(), stream_failed)

        started_at_expr = f"TIMESTAMP '{self.clock().isoformat()}' AS fetched_at"
        lists_df = self.api.lists(self._list_requests(self.lake.snapshot(), cycle))
        cycle = land_pages(
            cycle,
            LIST,
            lists_df.selectExpr("* EXCEPT (fetched_at)", started_at_expr),
            f"array({', '.join(PAIR)})",
        )
        return SyncReport(
            stream_report,
            run_catalogue_phase(self.lake, cycle),
            cycle.any_failed([LIST]),
        )

    def _list_requests(self, snapshot: Snapshot, cycle: Cycles) -> DataFrame:
        """Build requests for each known pair's per-tenant snapshots, plus global types if the revision gate is open."""
        revision_gate = cycle.gate(
            read_single_value(snapshot, CATALOGUE_REVISION)
        ).first()
        customer_id, tenant_id = map(int, self.global_pair)
        tenant_requests_df = snapshot.read(CHANGE_CURSOR.name).selectExpr(
            self._object_types(per_tenant=True), *PAIR
        )
        global_requests_df = (
            self.lake.spark.sql(f"SELECT {self._object_types(per_tenant=False)}")
            .where(str(revision_gate is None or revision_gate["gate_open"]))
            .join(
                parse_saved_list_cursors(snapshot.read(CATALOGUE_CURSOR.name)),
                "object_type",
                "left",
            )
            .selectExpr(
                "object_type",
                f"{customer_id}L AS customer_id",
                f"{tenant_id}L AS tenant_id",
                f"{iso_text('saved_since')} AS updated_since",
            )
        )
        return union(global_requests_df, tenant_requests_df)

    def _object_types(self, *, per_tenant: bool) -> str:
        types = sorted(
            {
                repr(table.object_type)
                for table in self.declarations.lists
                if table.per_tenant == per_tenant
            }
        )
        return (
            f"explode(CAST(array({', '.join(types)}) AS array<string>)) AS object_type"
        )


def run_polling_loop(
    cycle: Callable[[], object],
    interval: float = POLL_INTERVAL_SECONDS,
    stop_event: Event | None = None,
) -> None:
    """Run ``cycle`` until ``stop_event`` is set, waiting ``interval`` seconds between runs, or once if ``interval <= 0``.

    When looping, failures are logged and the next attempt resumes from the unchanged cursors.
    """
    if interval <= 0:
        cycle()
        return
    stop_event = stop_event or Event()
    while not stop_event.is_set():
        try:
            cycle()
        except Exception:
            log.exception("cycle failed; trying again in %s seconds", interval)
        stop_event.wait(interval)


def _land_responses(
    delivery: LandingBatch,
    cycle_id: int,
    first_page_id: int,
    cycle: Cycles,
    endpoint: str,
    answers: DataFrame,
    order: str,
) -> Cycles:
    """Assign page ids in the order the responses must be applied, write the pages, and add them to the cycle."""
    # Checkpoint so that each API request is executed only once.
    answers, metrics = checkpoint_with_metrics(
        answers.selectExpr("*", "monotonically_increasing_id() AS answer_id"),
        rows="count(*)",
        bytes="coalesce(sum(octet_length(body)), 0)",
    )
    with_rank = partial(
        with_running, by=[], order=order, at_most=metrics["rows"], earlier=total("1")
    )
    if is_small := metrics["bytes"] <= _SMALL_CYCLE_BYTES:
        answers = with_rank(answers)
    else:
        answers = answers.join(
            broadcast_if_small(
                with_rank(answers.drop("body")).select("answer_id", "earlier")
            ),
            "answer_id",
        )
    pages_df = answers.selectExpr(
        "*",
        f"'{endpoint}' AS endpoint",
        f"{cycle_id}L AS cycle_id",
        f"{first_page_id}L + coalesce(earlier, 0) AS page_id",
    )
    pages_df = union(create_empty_df(cycle.spark, PAGE_COLUMNS), pages_df)
    return cycle.with_pages(endpoint, delivery.add(pages_df, rebalance=not is_small))
