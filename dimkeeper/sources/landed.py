"""Landed API responses: one row per request, with the HTTP status and raw body."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import create_empty_df, union

REGISTRY = "registry"
CHANGES = "changes"
LIST = "list"

# Unified schema for all three endpoints. For list pages, ``fetched_at`` is when the cycle started fetching lists.
PAGE_COLUMNS = {
    "endpoint": "string",
    "page_id": "bigint",
    "cycle_id": "bigint",
    "object_type": "string",
    "customer_id": "bigint",
    "tenant_id": "bigint",
    "request_offset": "bigint",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}
PAGE_SCHEMA = ", ".join(
    f"{name} {type_name}" for name, type_name in PAGE_COLUMNS.items()
)

# The columns that identify a request to each endpoint. They are never null in that endpoint's pages.
REQUEST_COLUMNS = {
    REGISTRY: ("request_offset",),
    CHANGES: ("customer_id", "tenant_id", "request_offset"),
    LIST: ("object_type", "customer_id", "tenant_id"),
}


@dataclass(frozen=True)
class LandedPages:
    """API responses for a set of complete cycles. A cycle is one poll of the three endpoints."""

    registry: DataFrame
    changes: DataFrame
    lists: DataFrame

    @classmethod
    def nothing(cls, spark: SparkSession) -> LandedPages:
        return cls.split(create_empty_df(spark, PAGE_COLUMNS))

    @classmethod
    def split(cls, pages: DataFrame) -> LandedPages:
        """Split a DataFrame with ``PAGE_SCHEMA`` by endpoint."""

        def select_endpoint(
            endpoint: str, timestamp_expr: str = "fetched_at"
        ) -> DataFrame:
            columns = [
                "page_id",
                "cycle_id",
                *REQUEST_COLUMNS[endpoint],
                timestamp_expr,
                "status",
                "body",
            ]
            return pages.where(f"endpoint = '{endpoint}'").selectExpr(*columns)

        return cls(
            select_endpoint(REGISTRY),
            select_endpoint(CHANGES),
            select_endpoint(LIST, "fetched_at AS started_at"),
        )

    def combined(self) -> DataFrame:
        """Union all pages into one DataFrame with ``PAGE_SCHEMA``."""
        return union(
            self.registry.selectExpr(f"'{REGISTRY}' AS endpoint", "*"),
            self.changes.selectExpr(f"'{CHANGES}' AS endpoint", "*"),
            self.lists.selectExpr(
                f"'{LIST}' AS endpoint", "*", "started_at AS fetched_at"
            ),
        ).select(*PAGE_COLUMNS)

    def with_pages(self, endpoint: str, pages: DataFrame) -> LandedPages:
        """Return a copy with one endpoint's pages replaced by those in ``pages``, which must have ``PAGE_SCHEMA``."""
        field = {REGISTRY: "registry", CHANGES: "changes", LIST: "lists"}[endpoint]
        return replace(self, **{field: getattr(LandedPages.split(pages), field)})

    def where(self, predicate: str) -> LandedPages:
        """Filter the cycles by a predicate on ``cycle_id``."""
        return LandedPages(
            self.registry.where(predicate),
            self.changes.where(predicate),
            self.lists.where(predicate),
        )
