"""Detect late-arriving pages, which land after a phase has committed their cycle.

A phase reads only cycles after its watermark, so it would silently skip such pages. To distinguish
them from redelivered pages, each commit records the pages it has read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from dimkeeper.frames import (
    aggregate,
    checkpoint,
    checkpoint_and_coalesce,
    checkpoint_with_metrics,
    broadcast_if_small,
    union,
)
from dimkeeper.functions.values import is_one_of
from dimkeeper.operators.cycles import STREAM_ENDPOINTS, Cycles
from dimkeeper.operators.shred import IDENTIFYING_FIELDS
from dimkeeper.plans.audit_append import new_audit_rows
from dimkeeper.plans.layouts import CAPTURED_PAGE, CATALOGUE_MARK, STREAM_MARK
from dimkeeper.sources.lake import Lake, Snapshot, Transaction
from dimkeeper.sources.landed import LIST, LandedPages

log = logging.getLogger(__name__)

_ENDPOINTS = {STREAM_MARK: STREAM_ENDPOINTS, CATALOGUE_MARK: (LIST,)}
_ROW_BYTES = 16


class LatePageError(RuntimeError):
    """Raised when a page precedes already committed changes and can't be applied in order."""


def advance_watermark(
    transaction: Transaction, watermark_key: str, cycles: Cycles, last_cycle_id: int
) -> None:
    """Record the pages a phase read from ``cycles`` and advance its watermark to ``last_cycle_id``."""
    endpoints = _ENDPOINTS[watermark_key]
    pages = (
        cycles.pages(name).selectExpr("cycle_id", f"'{name}' AS endpoint", "page_id")
        for name in endpoints
    )
    transaction.create(CAPTURED_PAGE)
    transaction.append(
        CAPTURED_PAGE.name,
        union(*pages),
        size=_ROW_BYTES * cycles.page_count(endpoints),
    )
    transaction.marks[watermark_key] = last_cycle_id


def check_late_pages(
    lake: Lake, landed: LandedPages, watermark_key: str, *, skip: bool = False
) -> None:
    """Raise ``LatePageError`` if ``landed`` has late pages for a phase; with ``skip``, warn once and ignore them.

    A page is late if its cycle was captured without it. Cycles that changed nothing are never recorded,
    so an entirely unknown cycle is late only if it has entries missing from the audit log.
    """
    transaction = lake.begin()
    if (
        watermark_key not in transaction.marks
        or CAPTURED_PAGE.name not in transaction.layouts
    ):
        return
    join_keys = list(CAPTURED_PAGE.columns)
    in_phase = is_one_of("endpoint", _ENDPOINTS[watermark_key])
    candidate_pages = (
        landed.where(f"cycle_id <= {transaction.marks[watermark_key]}")
        .combined()
        .where(in_phase)
    )
    digests, metrics = checkpoint_and_coalesce(
        _cycle_digests(candidate_pages), first="min(cycle_id)"
    )
    if not metrics["rows"]:
        return
    # Compare pages only for cycles whose digests differ; usually there are none.
    captured_pages = transaction.read(CAPTURED_PAGE.name).where(
        f"cycle_id >= {metrics['first']}"
    )
    mismatched_cycles = digests.join(
        _cycle_digests(captured_pages.where(in_phase)), digests.columns, "left_anti"
    ).select("cycle_id")
    if (mismatched_cycles := broadcast_if_small(mismatched_cycles)).isEmpty():
        return
    candidate_pages, captured_pages = (
        pages.join(mismatched_cycles, "cycle_id", "semi")
        for pages in (candidate_pages, captured_pages)
    )
    uncaptured_pages = checkpoint(
        candidate_pages.select(*join_keys).join(captured_pages, join_keys, "left_anti")
    )
    affected_cycles = captured_pages.select("cycle_id")
    if watermark_key == STREAM_MARK:
        affected_cycles = affected_cycles.union(
            _cycles_with_new_entries(
                transaction,
                candidate_pages.join(
                    broadcast_if_small(uncaptured_pages), join_keys, "semi"
                ),
            )
        )
    late_pages, metrics = checkpoint_with_metrics(
        uncaptured_pages.join(affected_cycles, "cycle_id", "semi"),
        pages="count(*)",
        first=f"min(struct({', '.join(join_keys)}))",
    )
    if not metrics["pages"]:
        return
    message = "{} pages landed after their cycles were captured; the first is in cycle {}: {} page {}"
    message = message.format(metrics["pages"], *metrics["first"])
    if not skip:
        raise LatePageError(
            f"{message}. Append them to the audit log and rebuild the tables, and then skip them."
        )
    log.warning("skipping them for good: %s", message)
    transaction.append(CAPTURED_PAGE.name, late_pages)
    transaction.commit()


def _cycle_digests(pages: DataFrame) -> DataFrame:
    return aggregate(
        pages,
        ["cycle_id"],
        "count(*) AS pages",
        "bit_xor(xxhash64(endpoint, page_id)) AS digest",
    )


def _cycles_with_new_entries(snapshot: Snapshot, pages: DataFrame) -> DataFrame:
    _, new_rows = new_audit_rows(
        snapshot, Cycles(LandedPages.split(pages), entry_fields=IDENTIFYING_FIELDS)
    )
    return new_rows.per_cycle().where("appended > 0").select("cycle_id")
