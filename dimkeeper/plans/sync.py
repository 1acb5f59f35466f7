"""Run the full capture pipeline once over landed cycles."""

from __future__ import annotations

from dimkeeper.declarations import DEFAULT_TABLES, Declarations
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.shred import IDENTIFYING_FIELDS
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.apply import unprocessed_cycles_predicate
from dimkeeper.plans.catalogue_phase import run_catalogue_phase
from dimkeeper.plans.late_pages import check_late_pages
from dimkeeper.plans.layouts import CATALOGUE_MARK, STREAM_MARK
from dimkeeper.plans.report import PhaseReport, SyncReport
from dimkeeper.plans.stream_phase import run_stream_phase
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import LandedPages


def build_sync_cycles(landed: LandedPages, declarations: Declarations) -> Cycles:
    """Build ``Cycles`` that parse the landed pages with the tables and fields both phases need."""
    return Cycles(
        landed,
        stream_tables=Stack(declarations.streams),
        list_tables=Stack(declarations.lists),
        entry_fields=IDENTIFYING_FIELDS if declarations.streams else (),
    )


def sync(
    lake: Lake,
    landed: LandedPages,
    declarations: Declarations = DEFAULT_TABLES,
    *,
    skip_late: bool = False,
) -> SyncReport:
    """Run the stream phase and then the catalogue phase over complete cycles.

    The phases commit separately, so a failure in the second doesn't roll back the first. Each commit
    records its last cycle as a watermark, and cycles up to it are skipped, so reruns are idempotent,
    including after a crash. Cycles must arrive complete and in ascending order. A late-arriving page
    raises ``LatePageError``, or is skipped if ``skip_late`` is set.
    """
    tables_by_watermark = {
        STREAM_MARK: declarations.streams,
        CATALOGUE_MARK: declarations.lists,
    }
    watermark_keys = [key for key, tables in tables_by_watermark.items() if tables]
    for key in watermark_keys:
        check_late_pages(lake, landed, key, skip=skip_late)
    unprocessed_filter = unprocessed_cycles_predicate(lake.snapshot(), *watermark_keys)
    cycles = build_sync_cycles(landed.where(unprocessed_filter), declarations)
    return SyncReport(
        run_stream_phase(lake, cycles) if declarations.streams else PhaseReport(),
        run_catalogue_phase(lake, cycles) if declarations.lists else PhaseReport(),
    )
