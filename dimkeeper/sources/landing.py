"""The landing zone: raw API responses stored as JSON Lines, so that any cycle can be replayed.

Pages land in batches, one per ``delivery`` partition. Each batch is staged and then renamed into place,
so readers never see a partially written cycle::

    <root>/pages/delivery=<id>/endpoint=<endpoint>/day=<UTC day>/part-*.json
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.frames import create_empty_df
from dimkeeper.functions.documents import (
    matches_schema,
    parse_json_strict,
    get_parsed_value,
)
from dimkeeper.functions.times import utc_day
from dimkeeper.sources.files import Files, file_stream_reader
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import PAGE_COLUMNS, REQUEST_COLUMNS

LANDING_IN_LAKE = "_landing"

_LINE_FIELDS = {
    name: type_name for name, type_name in PAGE_COLUMNS.items() if name != "endpoint"
}
_LINE_SCHEMA = f"struct<{', '.join(f'{name}: {type_name}' for name, type_name in _LINE_FIELDS.items())}>"
_PAGE_IDS_PER_CYCLE = 10**10
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class Landing:
    """Reads and writes landed pages as DataFrames with ``PAGE_SCHEMA``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = Files(spark, root)

    @classmethod
    def inside(cls, lake: Lake) -> Landing:
        """Return the landing zone at its default location in ``lake``, which is where reports read pages from."""
        return cls(lake.spark, f"{lake.root}/{LANDING_IN_LAKE}")

    def start_cycle(self, after: int) -> tuple[int, int]:
        """Reserve a cycle ID above ``after`` and all earlier reservations, and return it with its first page ID.

        IDs are not derived from the system clock, which can stall or move backwards.
        """
        claim_count = self.files.count_numbered(_claim_path)
        cycle_id = (
            max(
                after,
                (
                    int(self.files.read_text(_claim_path(claim_count)))
                    if claim_count
                    else 0
                ),
            )
            + 1
        )
        self.files.publish_text(_claim_path(claim_count + 1), str(cycle_id))
        return cycle_id, (claim_count + 1) * _PAGE_IDS_PER_CYCLE

    def land(self, pages: DataFrame) -> None:
        """Write ``pages`` as one batch, skipping any that have already landed."""
        batch = LandingBatch(self)
        batch.add(pages.join(self.read(), ["endpoint", "page_id"], "left_anti"))
        batch.publish()

    def lines(self) -> DataFrame:
        """Parse every line as a page. Invalid lines have their raw text in ``rejected_line`` and path in ``file``."""
        return _parse_lines(self.read_text("pages"))

    def read(self) -> DataFrame:
        return extract_pages(self.lines())

    def read_stream(self) -> DataFrame:
        """Read the pages as a stream. Files per trigger are not capped, since that could split a landing batch."""
        self.files.make_folder("pages")
        raw_df = file_stream_reader(self.spark).text(f"{self.files.root}/pages")
        endpoint_expr = "regexp_extract(_metadata.file_path, '/endpoint=([a-z]+)/day=[^/]+/[^/]+$') AS endpoint"
        return extract_pages(
            _parse_lines(
                raw_df.selectExpr("value", endpoint_expr, "_metadata.file_path AS file")
            )
        )

    def read_text(self, directory: str) -> DataFrame:
        """Read the raw lines under a landing zone directory, with ``endpoint`` and ``file`` columns."""
        if not self.files.any_match(f"{directory}/*=*"):
            return create_empty_df(
                self.spark, {"value": "string", "endpoint": "string", "file": "string"}
            )
        raw_df = self.spark.read.text(f"{self.files.root}/{directory}")
        return raw_df.selectExpr("value", "endpoint", "_metadata.file_path AS file")


class LandingBatch:
    """A batch of pages that is published to the landing zone atomically."""

    def __init__(self, landing: Landing) -> None:
        self._landing = landing
        self._id = uuid.uuid4().hex
        self._draft = f"drafts/{self._id}"

    def add(self, pages: DataFrame, *, rebalance: bool = True) -> DataFrame:
        """Stage pages, in evenly sized files by default, and read back all pages staged in this batch."""
        pages = pages.selectExpr(*PAGE_COLUMNS, f"{utc_day('fetched_at')} AS day")
        pages = pages.hint("rebalance", "endpoint", "day") if rebalance else pages
        (
            pages.write.mode("append")
            .partitionBy("endpoint", "day")
            .options(timestampFormat=_TIME_FORMAT, timeZone="UTC")
            .json(f"{self._landing.files.root}/{self._draft}")
        )
        return extract_pages(_parse_lines(self._landing.read_text(self._draft)))

    def publish(self) -> None:
        files = self._landing.files
        if files.any_match(f"{self._draft}/endpoint=*"):
            files.make_folder("pages")
            files.publish(self._draft, f"pages/delivery=d{self._id}")


def extract_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the valid pages from parsed lines, dropping rejected lines."""
    return parsed_df.where("rejected_line IS NULL").select(*PAGE_COLUMNS)


def _claim_path(number: int) -> str:
    return f"cycles/{number:012d}"


def _parse_lines(raw_df: DataFrame) -> DataFrame:
    page = get_parsed_value("sealed")
    not_null_cases = " ".join(
        f"WHEN '{endpoint}' THEN "
        + " AND ".join(
            f"{page}.{name} IS NOT NULL"
            for name in ("page_id", "cycle_id", "fetched_at", *request_cols)
        )
        for endpoint, request_cols in REQUEST_COLUMNS.items()
    )
    is_valid = (
        f"{matches_schema('sealed')} AND CASE endpoint {not_null_cases} ELSE false END"
    )
    return raw_df.selectExpr(
        "*", f"explode(array({parse_json_strict('value', _LINE_SCHEMA)})) AS sealed"
    ).selectExpr(
        "endpoint",
        *(f"{page}.{name} AS {name}" for name in _LINE_FIELDS),
        f"IF({is_valid}, NULL, value) AS rejected_line",
        f"IF({is_valid}, NULL, file) AS file",
    )
