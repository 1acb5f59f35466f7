"""Parse landed pages and filter out those from failed cycles.

A cycle is atomic. A failed registry or change page invalidates its stream phase, and a failed page
of any kind invalidates its lists. Readable pages from the remaining cycles are *accepted*.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from dimkeeper.declarations import ListTable, StreamTable
from dimkeeper.frames import (
    aggregate,
    checkpoint_with_metrics,
    rebalance_if_skewed,
    single_partition_if_small,
    run_in_parallel,
    broadcast_if_small,
    union,
)
from dimkeeper.functions.values import is_one_of
from dimkeeper.operators.ordered import latest, with_running
from dimkeeper.operators.pages import FAILED, GONE, READABLE, parse_registry_pages
from dimkeeper.operators.shred import shred_change_pages, shred_list_pages
from dimkeeper.operators.stacking import Stack
from dimkeeper.sources.landed import CHANGES, LIST, REGISTRY, LandedPages

log = logging.getLogger(__name__)

STREAM_ENDPOINTS = (REGISTRY, CHANGES)
ALL_ENDPOINTS = (REGISTRY, CHANGES, LIST)

_LISTED_FAILURES = 1000
_FAILURE_MESSAGE_SQL = "format_string('cycle %d, page %d: %s, status %s', cycle_id, page_id, verdict, status)"


def has_object_type(tables: Iterable[ListTable]) -> str:
    """Build a SQL predicate matching lists whose object type belongs to one of ``tables``."""
    return is_one_of("object_type", (table.object_type for table in tables))


@dataclass(frozen=True)
class PageMetrics:
    """Metrics collected while parsing one endpoint's pages.

    ``failed_in`` counts failed pages per cycle, using a sketch that is exact below ``_LISTED_FAILURES`` failures.
    """

    pages: int
    failed: int
    failed_in: list[tuple[int | None, int]]
    gone: int
    items: int
    last_cycle_id: int | None
    last_failure: str | None


class Cycles:
    """Parsed pages of complete cycles. Each endpoint is parsed lazily and only once.

    Only the verdicts, ``entry_fields`` and events for the given tables are retained, so the
    checkpoint is a fraction of the size of the raw response bodies.
    """

    def __init__(
        self,
        landed: LandedPages,
        *,
        stream_tables: Stack[StreamTable] | None = None,
        list_tables: Stack[ListTable] | None = None,
        entry_fields: Sequence[str] = (),
    ) -> None:
        self.landed = landed
        self.spark = landed.registry.sparkSession
        self.stream_tables = stream_tables or Stack([])
        self.list_tables = list_tables or Stack([])
        self._entry_fields = entry_fields
        self._source = landed
        self._parsed: dict[str, tuple[DataFrame, PageMetrics]] = {}
        self._failed: dict[Sequence[str], DataFrame] = {}
        self._chosen = "true"

    def where(self, predicate: str) -> Cycles:
        """Filter cycles by a predicate on ``cycle_id``. The result shares this instance's parsed pages."""
        filtered = copy(self)
        filtered.landed = self.landed.where(predicate)
        filtered._chosen = f"{self._chosen} AND ({predicate})"
        return filtered

    def with_pages(self, endpoint: str, pages: DataFrame) -> Cycles:
        """Return a copy with newly landed ``pages`` for ``endpoint``. Other endpoints are not reparsed."""
        extended = copy(self)
        extended._source = self._source.with_pages(endpoint, pages)
        extended.landed = extended._source.where(self._chosen)
        extended._parsed = {
            name: parsed for name, parsed in self._parsed.items() if name != endpoint
        }
        extended._failed = {
            names: failed
            for names, failed in self._failed.items()
            if endpoint not in names
        }
        return extended

    def pages(self, endpoint: str) -> DataFrame:
        """Return all parsed pages for an endpoint, regardless of page verdict or cycle failure."""
        self.tallies([endpoint])
        return self._parsed[endpoint][0].where(self._chosen)

    def tallies(self, endpoints: Sequence[str]) -> list[PageMetrics]:
        """Return each endpoint's metrics, parsing it if needed. ``where`` filters do not affect the metrics."""
        run_in_parallel(
            self.spark,
            *(
                partial(self._parse, name)
                for name in endpoints
                if name not in self._parsed
            ),
        )
        return [self._parsed[name][1] for name in endpoints]

    def page_count(self, endpoints: Sequence[str]) -> int:
        """Return an upper bound on the number of pages, and therefore cycles, for the endpoints."""
        return sum(metrics.pages for metrics in self.tallies(endpoints))

    def any_failed(self, endpoints: Sequence[str]) -> bool:
        return any(metrics.failed for metrics in self.tallies(endpoints))

    def log_trouble(self, endpoints: Sequence[str]) -> None:
        """Log a warning for each endpoint that has failed pages."""
        for endpoint, metrics in zip(endpoints, self.tallies(endpoints), strict=True):
            if metrics.failed:
                log.warning(
                    "%d failed %s pages void their cycles; last %s",
                    metrics.failed,
                    endpoint,
                    metrics.last_failure,
                )

    def last_cycle_id(self, endpoints: Sequence[str]) -> int | None:
        """Return the highest cycle id parsed for the endpoints."""
        return max(
            (
                metrics.last_cycle_id
                for metrics in self.tallies(endpoints)
                if metrics.pages
            ),
            default=None,
        )

    def failed_cycles(self, endpoints: Sequence[str] = STREAM_ENDPOINTS) -> DataFrame:
        """Return ``cycle_id`` and ``cycle_failed`` for cycles with a failed page at any of the endpoints."""
        if endpoints not in self._failed:
            self.tallies(endpoints)
            failures = union(
                *(
                    self._parsed[name][0].where(FAILED).select("cycle_id")
                    for name in endpoints
                )
            )
            self._failed[endpoints] = broadcast_if_small(
                failures.distinct().selectExpr("cycle_id", "true AS cycle_failed")
            )
        return self._failed[endpoints]

    def without_failed(
        self, df: DataFrame, endpoints: Sequence[str] = STREAM_ENDPOINTS
    ) -> DataFrame:
        """Drop rows that belong to ``failed_cycles``."""
        endpoint_metrics = self.tallies(endpoints)
        if any(metrics.failed >= _LISTED_FAILURES for metrics in endpoint_metrics):
            return df.join(self.failed_cycles(endpoints), "cycle_id", "left_anti")
        failed_ids = {
            f"{cycle_id}L"
            for metrics in endpoint_metrics
            for cycle_id, _ in metrics.failed_in
            if cycle_id is not None
        }
        return (
            df.where(f"cycle_id NOT IN ({', '.join(sorted(failed_ids))})")
            if failed_ids
            else df
        )

    def surviving(self, endpoint: str) -> DataFrame:
        """Return an endpoint's accepted and ``GONE`` pages from cycles that did not fail."""
        required_endpoints = ALL_ENDPOINTS if endpoint == LIST else STREAM_ENDPOINTS
        self.tallies(required_endpoints)
        return self.without_failed(self.pages(endpoint), required_endpoints)

    def accepted_changes(self) -> DataFrame:
        return self.surviving(CHANGES).where(READABLE)

    def accepted_lists(self, revision_checks: DataFrame | None = None) -> DataFrame:
        """Return lists of the declared types from cycles that did not fail.

        Global lists are included only if ``revision_checks`` (see ``gate``) is provided, and are
        dropped for cycles where ``gate_open`` is false.
        """
        lists = self.surviving(LIST)
        tenant_lists = lists.where(
            has_object_type(table for table in self.list_tables if table.per_tenant)
        )
        if revision_checks is None:
            return tenant_lists
        global_lists = lists.where(
            has_object_type(table for table in self.list_tables if not table.per_tenant)
        )
        return union(
            tenant_lists,
            global_lists.join(
                revision_checks.where("NOT gate_open"), "cycle_id", "left_anti"
            ),
        )

    def summaries(self, endpoints: Sequence[str] = ALL_ENDPOINTS) -> DataFrame:
        """Aggregate the pages of the given endpoints into one row per cycle.

        ``polled`` indicates whether a registry page landed. ``registry_rows``, ``registry_end`` and
        ``revision`` come from the readable registry pages.
        """
        self.tallies(endpoints)
        registry_columns = [
            "page_id",
            "array_size(entries) AS valid_entries",
            "end_offset",
            "revision",
        ]
        pages = union(
            *(
                self.pages(name).selectExpr(
                    "cycle_id",
                    f"'{name}' AS endpoint",
                    "verdict",
                    *(registry_columns if name == REGISTRY else []),
                )
                for name in endpoints
            )
        )
        return aggregate(
            pages,
            ["cycle_id"],
            f"bool_or(endpoint = '{REGISTRY}') AS polled",
            f"bool_or({FAILED} AND endpoint != '{LIST}') AS stream_failed",
            f"bool_or({FAILED} AND endpoint = '{LIST}') AS list_failed",
            "coalesce(sum(valid_entries), 0) AS registry_rows",
            "max_by(end_offset, page_id) AS registry_end",
            "max_by(revision, page_id) FILTER (WHERE revision IS NOT NULL) AS revision",
        )

    def gate(self, saved_revision: int | None) -> DataFrame:
        """Check whether global lists must be pulled, for each polled cycle whose stream phase succeeded.

        ``gate_open`` is false while the registry reports the last saved revision. A cycle saves its
        revision unless one of its lists failed. A cycle missing from the result has no known
        revision and is treated as if ``gate_open`` were true.
        """
        cycles = self.summaries().where("polled AND NOT stream_failed")
        cycles = cycles.selectExpr(
            "cycle_id", "revision", "IF(list_failed, NULL, revision) AS saves"
        )
        initial_revision = (
            f"bigint({'NULL' if saved_revision is None else saved_revision})"
        )
        max_cycles = self.page_count([REGISTRY])
        return with_running(
            cycles,
            [],
            "array(cycle_id)",
            at_most=max_cycles,
            saved_earlier=latest("saves"),
        ).selectExpr(
            "cycle_id",
            "revision",
            f"coalesce(saved_earlier, {initial_revision}) AS saved_before",
            "coalesce(revision != saved_before, true) AS gate_open",
            "coalesce(saves, saved_before) AS saved_after",
        )

    def _parse(self, endpoint: str) -> None:
        parsers = {
            REGISTRY: lambda: parse_registry_pages(
                rebalance_if_skewed(self._source.registry)
            ),
            CHANGES: lambda: shred_change_pages(
                self._source.changes, self._entry_fields, self.stream_tables
            ),
            LIST: lambda: shred_list_pages(
                rebalance_if_skewed(self._source.lists), self.list_tables
            ),
        }
        pages, metrics = checkpoint_with_metrics(
            parsers[endpoint](),
            pages="count(*)",
            failed=f"count_if({FAILED})",
            failed_in=f"approx_top_k(IF({FAILED}, cycle_id, NULL), {_LISTED_FAILURES}, {_LISTED_FAILURES})",
            gone=f"count_if({GONE})",
            items="coalesce(sum(items), 0)",
            last_cycle_id="max(cycle_id)",
            last_failure=f"max_by({_FAILURE_MESSAGE_SQL}, IF({FAILED}, cycle_id, NULL))",
        )
        pages = single_partition_if_small(pages, metrics["pages"] + metrics["items"])
        self._parsed[endpoint] = pages, PageMetrics(**metrics)
