"""Job metrics and commit status, returned to the caller and logged."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from dimkeeper.sources.lake import Transaction

log = logging.getLogger(__name__)

Counts = Mapping[str, Mapping[str, int]]


class PhaseReport:
    """Per-table ``inserted``, ``updated``, ``deleted`` and ``skipped`` row counts, and the commit status.

    For the audit log, ``inserted`` counts appended entries and ``skipped`` counts entries missing an id,
    a type or an action.
    """

    def __init__(self, *partial_counts: Counts) -> None:
        self.committed = False
        self.counts: dict[str, Counter[str]] = defaultdict(Counter)
        for counts_by_table in partial_counts:
            for table, counts in counts_by_table.items():
                self.counts[table].update(counts)

    def commit(self, transaction: Transaction, job_name: str) -> PhaseReport:
        """Commit the transaction and log this report under ``job_name``."""
        self.committed = transaction.commit()
        log.info("%s: %s", job_name, self)
        if skipped_counts := {
            table: counts["skipped"]
            for table, counts in self.counts.items()
            if counts["skipped"]
        }:
            log.warning(
                "%s skipped entries with missing or malformed fields: %s",
                job_name,
                skipped_counts,
            )
        return self

    def __str__(self) -> str:
        table_summaries = [
            " ".join(
                [
                    table,
                    *(f"{metric}={count}" for metric, count in counts.items() if count),
                ]
            )
            for table, counts in self.counts.items()
            if counts.total()
        ]
        return "; ".join(
            ["committed" if self.committed else "nothing to commit", *table_summaries]
        )


@dataclass(frozen=True)
class SyncReport:
    """Both phases. For a poll, ``voided`` says that a failed answer cost it at least one of them."""

    stream: PhaseReport
    catalogue: PhaseReport
    voided: bool = False

    @property
    def counts(self) -> dict[str, Counter[str]]:
        """Combined row counts of both phases, which write to disjoint tables."""
        return self.stream.counts | self.catalogue.counts
