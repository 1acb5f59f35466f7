"""Streaming change data capture over incoming pages.

``pages`` is a stream of ``PAGE_SCHEMA`` rows whose micro-batches contain complete cycles in ascending
order, as delivered by a landing folder. Each micro-batch runs the same code as a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimkeeper.declarations import DEFAULT_TABLES, Declarations
from dimkeeper.plans.audit_append import append_to_audit_log
from dimkeeper.plans.polling import POLL_INTERVAL_SECONDS
from dimkeeper.plans.sync import sync
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import LandedPages
from dimkeeper.streaming.runner import start_stream


def start_capture(
    pages: DataFrame,
    lake: Lake,
    declarations: Declarations = DEFAULT_TABLES,
    interval: float = POLL_INTERVAL_SECONDS,
    *,
    skip_late: bool = False,
) -> StreamingQuery:
    """Start a stream that syncs all declared tables. Replaying a batch is safe, as its cycles are already committed."""

    def sync_batch(batch_df: DataFrame, _: int) -> None:
        sync(lake, LandedPages.split(batch_df), declarations, skip_late=skip_late)

    return start_stream(pages, lake, "capture", sync_batch, interval)


def start_audit_append(
    pages: DataFrame, lake: Lake, interval: float = POLL_INTERVAL_SECONDS
) -> StreamingQuery:
    """Start a stream that only appends to the audit log.

    Ids are deduplicated against the log itself, so duplicates of any age are detected.
    """
    return start_stream(
        pages,
        lake,
        "audit",
        lambda df, _: append_to_audit_log(lake, LandedPages.split(df)),
        interval,
    )
