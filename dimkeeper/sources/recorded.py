"""Replay landed change pages to catch up from a cursor without calling the source API again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimkeeper.frames import checkpoint, broadcast_if_small, union
from dimkeeper.operators.chains import find_path_nodes
from dimkeeper.operators.cursors import summarize_pulls
from dimkeeper.operators.cycles import Cycles
from dimkeeper.operators.ordered import running_max, next_non_null, with_running
from dimkeeper.operators.pages import GONE, PAIR
from dimkeeper.sources.api import RESPONSE_COLUMNS
from dimkeeper.sources.landed import CHANGES, LandedPages


class RecordedApi:
    """Serves change streams from the pages of recorded cycles, excluding failed cycles."""

    def __init__(self, recorded: LandedPages) -> None:
        self._recorded = recorded
        self._cycles = Cycles(recorded)

    def changes(self, pulls: DataFrame) -> DataFrame:
        """Return the pages that ``walk`` visits for each pair."""
        pages = broadcast_if_small(
            self.walk(pulls).select(*PAIR, "page_id").join(pulls, PAIR)
        )
        return (
            self._recorded.changes.drop(*PAIR)
            .join(pages, "page_id")
            .select(*pulls.columns, *RESPONSE_COLUMNS)
        )

    def walk(self, start_offsets: DataFrame) -> DataFrame:
        """Traverse each pair's stream from its ``from_offset`` until no recorded response advances the offset.

        Returns one row per ``offset`` visited. ``step`` is 'read' if a page covers the offset (the one
        with the highest end offset is used), or 'skip' if a ``GONE`` response at exactly that offset
        advanced the pull. On the last row it is 'hole' if later recorded pages exist, else 'caught_up'.
        ``page_id`` and ``items`` describe the page used.
        """
        steps = checkpoint(self._steps(start_offsets))
        edges = steps.where("target IS NOT NULL").withColumnRenamed("offset", "node")
        visited = find_path_nodes(
            edges, start_offsets.selectExpr(*PAIR, "from_offset AS node"), PAIR
        )
        return steps.join(
            visited.withColumnRenamed("node", "offset"), [*PAIR, "offset"], "left_semi"
        ).drop("target")

    def _steps(self, start_offsets: DataFrame) -> DataFrame:
        """Compute the step type and target offset for every offset that a traversal could reach."""
        accepted_pages = self._cycles.accepted_changes().selectExpr(
            *PAIR,
            "request_offset",
            "struct(end_offset, cycle_id, page_id, items) AS page",
        )
        gone_pages = (
            self._cycles.surviving(CHANGES)
            .where(GONE)
            .join(
                broadcast_if_small(summarize_pulls(self._cycles).where("has_gap")),
                ["cycle_id", *PAIR],
            )
            .where("pull_end > request_offset")
            .selectExpr(
                *PAIR,
                "request_offset",
                "struct(request_offset, pull_end, page_id) AS skip",
            )
        )
        offsets = union(
            start_offsets.selectExpr(*PAIR, "from_offset AS offset"),
            accepted_pages.selectExpr(*PAIR, "page.end_offset AS offset"),
            gone_pages.selectExpr(*PAIR, "skip.pull_end AS offset"),
        ).distinct()
        # When sorted by offset, every response usable at an offset precedes that offset's row.
        candidates = with_running(
            union(accepted_pages, gone_pages, offsets),
            PAIR,
            "IF(offset IS NULL, array(request_offset, 0), array(offset, 1))",
            best_page=running_max("page"),
            last_skip=running_max("skip"),
            later_page=next_non_null("page.page_id"),
        )
        return candidates.where("offset IS NOT NULL").selectExpr(
            *PAIR,
            "offset",
            """CASE
                WHEN best_page.end_offset > offset THEN 'read'
                WHEN last_skip.request_offset = offset THEN 'skip'
                WHEN later_page IS NOT NULL THEN 'hole'
                ELSE 'caught_up'
            END AS step""",
            "CASE step WHEN 'read' THEN best_page.end_offset WHEN 'skip' THEN last_skip.pull_end END AS target",
            "CASE step WHEN 'read' THEN best_page.page_id WHEN 'skip' THEN last_skip.page_id END AS page_id",
            "CASE step WHEN 'read' THEN best_page.items ELSE 0 END AS items",
        )
