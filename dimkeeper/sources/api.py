"""Fetch pages from the live API on the executors.

Each request is a DataFrame row, so all customer/tenant pairs are fetched in parallel. Pages within a
stream are fetched sequentially, because each holds the offset of the next, and are yielded as they arrive.
"""

from __future__ import annotations

import http.client
import json
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import cache, partial
from typing import Any, Protocol
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimkeeper.frames import create_empty_df
from dimkeeper.operators.pages import HTTP_OK, PAGE_SIZE, PAIR

CONNECT_TIMEOUT_SECONDS = 10
READ_TIMEOUT_SECONDS = 30
RESPONSE_COLUMNS = {
    "request_offset": "bigint",
    "fetched_at": "timestamp",
    "status": "int",
    "body": "string",
}

Response = tuple[int | None, str | None]
Transport = Callable[[str], Response]
Request = Mapping[str, Any]

_OFFSET_PATTERN = re.compile(r"\+?[0-9]{1,19}")
_MAX_OFFSET = 2**63 - 1
_TRUTHY_STRINGS = {"true", "t", "yes", "y", "1"}


class Api(Protocol):
    """Interface for fetching API pages.

    Each method returns one row per response, with the request columns followed by
    ``RESPONSE_COLUMNS``. Failed requests are also returned as rows.
    """

    def registry(self, start_offset: int) -> DataFrame:
        """Fetch all registry pages starting at ``start_offset``."""

    def changes(self, pulls: DataFrame) -> DataFrame:
        """Fetch the change pages for each pair in ``pulls``, from its ``from_offset`` until past its ``head``."""

    def lists(self, requests: DataFrame) -> DataFrame:
        """Fetch the list for each ``object_type`` and pair, incrementally where ``updated_since`` is not null."""


class _ReadTimeoutMixin:
    """Switches the socket to the longer read timeout once connected."""

    def connect(self) -> None:
        super().connect()
        self.sock.settimeout(READ_TIMEOUT_SECONDS)


class _HttpConnection(_ReadTimeoutMixin, http.client.HTTPConnection):
    pass


class _HttpsConnection(_ReadTimeoutMixin, http.client.HTTPSConnection):
    pass


class _TimeoutHandler(urllib.request.HTTPSHandler, urllib.request.HTTPHandler):
    def http_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
        return self.do_open(_HttpConnection, request)

    def https_open(self, request: urllib.request.Request) -> http.client.HTTPResponse:
        return self.do_open(_HttpsConnection, request)


@cache
def _build_opener() -> urllib.request.OpenerDirector:
    return urllib.request.build_opener(_TimeoutHandler)


def http_get(url: str) -> Response:
    """Send a GET request and return its status and body, or ``(None, None)`` if there is no usable response."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        try:
            response = _build_opener().open(request, timeout=CONNECT_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


class HttpApi:
    """Client for the API at ``base_url``, with at most ``connections`` concurrent requests.

    ``transport`` sends a single request; override it to add credentials. Requests are read-only, so
    failed tasks are safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        transport: Transport = http_get,
        connections: int | None = None,
    ) -> None:
        self._spark = spark
        self._connections = connections or spark.sparkContext.defaultParallelism
        self._get = partial(_get, transport, base_url.rstrip("/"))

    def registry(self, start_offset: int) -> DataFrame:
        return self._answer(
            self._spark.sql(f"SELECT {int(start_offset)}L AS from_offset"),
            _fetch_registry_pages,
        )

    def changes(self, pulls: DataFrame) -> DataFrame:
        return self._answer(
            pulls.repartition(self._connections, *PAIR), _fetch_change_pages
        )

    def lists(self, requests: DataFrame) -> DataFrame:
        return self._answer(
            requests.repartition(self._connections, "object_type", *PAIR),
            _fetch_list_page,
        )

    def _answer(
        self, requests: DataFrame, fetch: Callable[..., Iterable[Request]]
    ) -> DataFrame:
        schema = StructType(
            [*requests.schema, *create_empty_df(self._spark, RESPONSE_COLUMNS).schema]
        )
        return requests.mapInArrow(
            partial(_fetch_batches, partial(fetch, self._get), to_arrow_schema(schema)),
            schema,
        )


def _fetch_batches(
    fetch: Callable[[Request], Iterable[Request]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for request in batch.to_pylist():
            for response in fetch(request):
                yield pa.RecordBatch.from_pylist([{**request, **response}], schema)


def _get(
    transport: Transport, base_url: str, path: str, **parameters: Any
) -> dict[str, Any]:
    query = urlencode(
        {name: value for name, value in parameters.items() if value is not None}
    )
    fetched_at = datetime.now(UTC)
    status, body = transport(f"{base_url}/{path}?{query}")
    return {"fetched_at": fetched_at, "status": status, "body": body}


def _fetch_registry_pages(
    get: Callable[..., Request], request: Request
) -> Iterator[Request]:
    return paginate(partial(get, "cursors"), request["from_offset"])


def _fetch_change_pages(
    get: Callable[..., Request], request: Request
) -> Iterator[Request]:
    pair_params = {
        "customerId": request["customer_id"],
        "tenantId": request["tenant_id"],
    }
    return paginate(
        partial(get, "changes", **pair_params, view="BOTH"),
        request["from_offset"],
        request["head"],
    )


def _fetch_list_page(
    get: Callable[..., Request], request: Request
) -> Iterator[Request]:
    pair_params = {
        "customerId": request["customer_id"],
        "tenantId": request["tenant_id"],
    }
    yield get(
        f"{request['object_type']}/list",
        **pair_params,
        updatedSince=request["updated_since"],
    )


def paginate(
    get: Callable[..., Request], offset: int, head: int = _MAX_OFFSET
) -> Iterator[Request]:
    """Yield responses from ``offset`` until no pages remain, or the next offset fails to advance or exceeds ``head``.

    ``head`` bounds the pull for a stream that keeps growing. No data is lost, because the registry lists
    a pair again for every change past the head offset it last reported.
    """
    while True:
        response = get(startOffset=offset, limit=PAGE_SIZE)
        yield {**response, "request_offset": offset}
        next_offset = _parse_next_offset(response)
        if next_offset is None or not offset < next_offset <= head:
            return
        offset = next_offset


def _parse_next_offset(response: Request) -> int | None:
    """Return the next page's offset, or None to stop. Full response validation is left to the capture step."""
    try:
        payload = json.loads(response["body"])
        next_offset = str(payload["nextOffset"])
        has_more = str(payload["hasMore"]).lower()
    except (ValueError, TypeError, KeyError):
        return None
    has_next = (
        response["status"] == HTTP_OK
        and has_more in _TRUTHY_STRINGS
        and _OFFSET_PATTERN.fullmatch(next_offset)
    )
    return int(next_offset) if has_next else None
