"""Fetch, land and validate API pages before any changes are applied."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import (
    aggregate,
    checkpoint_with_metrics,
    broadcast_if_small,
    union,
)
from dimkeeper.functions.times import utc_day
from dimkeeper.operators.cursors import FIRST_OFFSET
from dimkeeper.operators.cycles import ALL_ENDPOINTS, Cycles
from dimkeeper.operators.ordered import latest, next_non_null, with_running
from dimkeeper.operators.pages import FAILED, GONE, HTTP_OK, PAGE_SIZE, PAIR
from dimkeeper.operators.shred import shred_change_pages
from dimkeeper.queries.common import open_data, open_lake, publish
from dimkeeper.sources.landed import CHANGES, LIST, REGISTRY
from dimkeeper.sources.landing import Landing
from dimkeeper.sources.recorded import RecordedApi

log = logging.getLogger(__name__)

# Pages may come from an external poller that caps each pull at this many pages. This library's poller doesn't.
_COMMON_PAGE_CAP = 10_000


def landed_files_load(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land all responses as JSON Lines by endpoint and day, read them back, and summarize each partition.

    Pages that have already landed are skipped. Lines that don't match the schema are written to the
    ``rejected_line`` table.
    """
    data = open_data(spark, data_dir)
    lake = open_lake(data, lake_dir)
    landing_zone = Landing.inside(lake)
    landing_zone.land(data.landed().combined())

    lines, metrics = checkpoint_with_metrics(
        landing_zone.lines().selectExpr(
            "* EXCEPT (body)", "octet_length(body) AS body_size"
        ),
        rejected="count(rejected_line)",
    )
    if metrics["rejected"]:
        log.warning(
            "%d landed lines don't fit the schema; see table rejected_line",
            metrics["rejected"],
        )
        publish(
            lake,
            "rejected_line",
            lines.select("file", "rejected_line").dropna(),
            ["file"],
        )
    return aggregate(
        lines.where("rejected_line IS NULL"),
        ["endpoint", f"{utc_day('fetched_at')} AS day"],
        "count(*) AS pages",
        "count(DISTINCT cycle_id) AS cycles",
        f"count_if(status = {HTTP_OK}) AS ok_pages",
        "count_if(body_size IS NULL) AS null_bodies",
        "coalesce(sum(body_size), 0) AS body_bytes",
        "min(page_id) AS first_page_id",
        "max(page_id) AS last_page_id",
    )


def paged_source_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each pair's recorded change stream from its saved offset, and report where and why it stops.

    Returns one row per pair. The stop reason is 'caught_up', or 'hole' if later pages were recorded but
    are unreachable. Use ``RecordedApi.changes`` to read the pages themselves.
    """
    data = open_data(spark, data_dir)
    start_offsets = aggregate(
        union(data.read("change_cursors"), data.read("change_pages").select(*PAIR)),
        PAIR,
        f"coalesce(max(next_change_offset), {FIRST_OFFSET}) AS from_offset",
    )
    return aggregate(
        RecordedApi(data.landed(lists=False)).walk(start_offsets),
        PAIR,
        "min(offset) AS start_offset",
        "max(offset) AS end_offset",
        "count_if(step = 'read') AS pages",
        "sum(items) AS entries",
        "count_if(step = 'skip') AS skips",
        "IF(bool_or(step = 'hole'), 'hole', 'caught_up') AS stop_reason",
    )


def page_validation(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the status, body and pagination header of every landed response, and quarantine failures.

    Returns one row per page; see ``operators.pages`` for the verdicts. Failed pages are written to the
    ``page_quarantine`` table with their raw bodies.
    """
    data = open_data(spark, data_dir)
    cycles = Cycles(data.landed())
    validation_results = _union_endpoint_pages(cycles)
    failed_pages = broadcast_if_small(
        validation_results.where(FAILED).select("endpoint", "page_id", "verdict")
    )
    quarantined = cycles.landed.combined().join(failed_pages, ["endpoint", "page_id"])
    publish(
        open_lake(data, lake_dir),
        "page_quarantine",
        quarantined,
        ["endpoint", "page_id"],
    )
    return validation_results.select(
        "endpoint", "page_id", "cycle_id", "verdict", "items", "next_offset", "has_more"
    )


def pull_paging_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pagination progress, stop reason and offset discontinuities for each pair in each cycle.

    Returns one row per cycle and pair, including failed cycles. A chain break is a request whose offset
    differs from the previous page's end offset, which indicates a missing page.
    """
    pull_key = ["cycle_id", *PAIR]
    pages = shred_change_pages(open_data(spark, data_dir).read("change_pages"))
    stop_reason_expr = f"""CASE
        WHEN {FAILED} THEN 'failed'
        WHEN {GONE} THEN 'gone'
        WHEN end_offset = request_offset THEN 'no_progress'
        WHEN NOT has_more THEN 'complete'
    END"""
    return aggregate(
        with_running(
            pages, pull_key, "array(page_id)", previous=latest("struct(end_offset)")
        ),
        pull_key,
        "count(*) AS pages",
        "coalesce(sum(items), 0) AS entries",
        f"count_if(items >= {PAGE_SIZE}) AS full_pages",
        "min_by(request_offset, page_id) AS first_offset",
        "count_if(request_offset != previous.end_offset) AS chain_breaks",
        f"""coalesce(
            max_by({stop_reason_expr}, page_id), IF(count(*) >= {_COMMON_PAGE_CAP}, 'page_cap', 'unfinished')
        ) AS stop_reason""",
    )


def failed_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed cycles with the failing page, the discarded item count and the cycle that recovered.

    The failing page is the first to fail in polling order. A failed list invalidates only the 'catalogue'
    phase; any other failure invalidates the 'stream' phase and therefore the whole cycle.
    """
    endpoint_order = f"array_position(array{ALL_ENDPOINTS}, endpoint)"
    cycles = aggregate(
        _union_endpoint_pages(Cycles(open_data(spark, data_dir).landed())),
        ["cycle_id"],
        f"min_by(struct(endpoint, page_id, status), array({endpoint_order}, page_id)) FILTER (WHERE {FAILED}) AS fault",
        f"bool_or(endpoint = '{REGISTRY}') AS polled",
        f"sum(items) FILTER (WHERE endpoint = '{CHANGES}') AS entries",
        f"sum(items) FILTER (WHERE endpoint = '{LIST}') AS members",
    ).selectExpr("*", f"coalesce(fault.endpoint != '{LIST}', false) AS stream_failed")
    cycles_with_recovery = with_running(
        cycles,
        [],
        "array(cycle_id)",
        next_stream=next_non_null("IF(polled AND NOT stream_failed, cycle_id, NULL)"),
        next_catalogue=next_non_null("IF(polled AND fault IS NULL, cycle_id, NULL)"),
    )
    return cycles_with_recovery.where("fault IS NOT NULL").selectExpr(
        "cycle_id",
        "IF(stream_failed, 'stream', 'catalogue') AS phase",
        "fault.endpoint",
        "fault.page_id AS failed_page_id",
        "fault.status",
        "coalesce(IF(stream_failed, entries, members), 0) AS discarded_items",
        "IF(stream_failed, next_stream, next_catalogue) AS recovered_cycle_id",
    )


def _union_endpoint_pages(cycles: Cycles) -> DataFrame:
    cycles.tallies(ALL_ENDPOINTS)
    return union(
        *(
            cycles.pages(endpoint).selectExpr(f"'{endpoint}' AS endpoint", "*")
            for endpoint in ALL_ENDPOINTS
        )
    )
