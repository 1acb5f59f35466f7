"""Test polling against stubbed HTTP responses."""

from __future__ import annotations

import io
import socket
import urllib.error
import urllib.request
from dataclasses import dataclass
from functools import partial
from threading import Event
from unittest.mock import Mock
from urllib.parse import parse_qs, urlparse

import pytest

from dimkeeper import cli
from dimkeeper.declarations import DEFAULT_TABLES
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.polling import Poller, run_polling_loop
from dimkeeper.plans.setup import initialize_tables
from dimkeeper.plans.sync import sync
from dimkeeper.plans.views import register_views
from dimkeeper.sources.api import HttpApi, http_get, paginate
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import Lake
from dimkeeper.sources.landed import LandedPages
from dimkeeper.sources.landing import Landing
from dimkeeper.sources.recorded import RecordedApi
from tests.builders import (
    NOON,
    DataFolderBuilder,
    list_body,
    paged_body,
    registry_body,
    collect_sorted_rows,
    make_user_entry,
)

BASE_URL = "https://source.example/api"
GLOBAL_TYPES = [
    table.object_type for table in DEFAULT_TABLES.lists if not table.per_tenant
]
TENANT_LISTS = {
    f"tenant/list?customerId=1&tenantId={tenant}": list_body(
        {"tenantId": tenant, "name": name}
    )
    for tenant, name in ((2, "east"), (3, "west"))
}


def registry_url(offset):
    return f"cursors?startOffset={offset}&limit=1000"


def changes_url(tenant, offset):
    return f"changes?customerId=1&tenantId={tenant}&view=BOTH&startOffset={offset}&limit=1000"


# Expected requests per cycle, each mapped to a response body or an HTTP status code.
CYCLES = {
    "first contact": {
        registry_url(1): registry_body([(1, 3, 1)], 4, revision=7, has_more=True),
        registry_url(4): registry_body([(1, 2, 2)], 6),
        changes_url(3, 1): paged_body(
            [make_user_entry(1, "CREATE", 10, "pulled first")], 2
        ),
        changes_url(2, 1): paged_body(
            [make_user_entry(1, "UPDATE", 10, "page one")], 2, has_more=True
        ),
        changes_url(2, 2): paged_body(
            [make_user_entry(2, "UPDATE", 10, "page two") | {"entityId": "10"}], 3
        ),
        **{
            f"{object_type}/list?customerId=1&tenantId=1": "{}"
            for object_type in GLOBAL_TYPES
        },
        "providercatalogue/list?customerId=1&tenantId=1": list_body(
            {"providerCatalogueId": 1, "name": "maker"}
        ),
        **TENANT_LISTS,
    },
    "idle": {registry_url(6): registry_body([], 6, revision=7), **TENANT_LISTS},
    "registry down": {registry_url(6): 503},
    "changes down": {
        registry_url(6): registry_body([(1, 2, 9)], 7, revision=8),
        changes_url(2, 3): 503,
    },
    "pruned": {
        registry_url(6): registry_body([(1, 2, 9), (1, 3, 1)], 8, revision=8),
        changes_url(2, 3): 410,
        **{
            f"{object_type}/list?customerId=1&tenantId=1": "{}"
            for object_type in GLOBAL_TYPES[1:]
        },
        "providercatalogue/list?customerId=1&tenantId=1&updatedSince=2026-03-10T11%3A59%3A00Z": "{}",
        **TENANT_LISTS,
    },
}


@dataclass(frozen=True)
class FakeTransport:
    by_url: dict[str, str | int]

    def __call__(self, url):
        response = self.by_url[url.removeprefix(f"{BASE_URL}/")]
        return (200, response) if isinstance(response, str) else (response, "")


@pytest.fixture(scope="module")
def polled(spark, tmp_path_factory):
    """Run all cycles and return the landing zone and the lake snapshot taken after each cycle."""
    folder = tmp_path_factory.mktemp("polling")
    lake = Lake(spark, f"{folder}/lake")
    landing = Landing(spark, f"{folder}/landing")
    initialize_tables(lake, capture_layouts(DEFAULT_TABLES))
    snapshots = {}
    for name, responses in CYCLES.items():
        Poller(
            lake,
            HttpApi(spark, f"{BASE_URL}/", FakeTransport(responses), connections=2),
            landing,
            clock=lambda: NOON,
        ).poll()
        snapshots[name] = lake.snapshot()
    return landing, snapshots


def test_each_cycle_sends_only_expected_requests_and_lands_all_responses(polled):
    cycle_counts = collect_sorted_rows(polled[0].read().groupBy("cycle_id").count())
    assert [count for _, count in cycle_counts] == [
        len(responses) for responses in CYCLES.values()
    ]


def test_initial_poll_pulls_in_registry_order_and_resolves_names(spark, polled):
    snapshot = polled[1]["first contact"]
    assert collect_sorted_rows(snapshot.read("user")) == [(1, 10, "page two", False)]
    assert collect_sorted_rows(snapshot.read("change_cursor")) == [(1, 2, 3), (1, 3, 2)]
    register_views(snapshot)
    assert collect_sorted_rows(
        spark.table("audit_named"), "tenant_name", "entity_name"
    ) == [
        ("east", None),
        ("east", "page two"),
        ("west", None),
    ]


def test_idle_and_failed_cycles_commit_nothing(polled):
    assert {
        polled[1][name].version
        for name in ("first contact", "idle", "registry down", "changes down")
    } == {3}


def test_pruned_offset_advances_cursor_to_head(polled):
    snapshot = polled[1]["pruned"]
    assert collect_sorted_rows(snapshot.read("change_cursor")) == [
        (1, 2, 10),
        (1, 3, 2),
    ]
    assert (
        collect_sorted_rows(snapshot.read("registry_cursor"))
        == collect_sorted_rows(snapshot.read("catalogue_revision"))
        == [(8,)]
    )


def test_replaying_landing_zone_reproduces_lake(spark, tmp_path, polled):
    landing, snapshots = polled
    lake = Lake(spark, str(tmp_path))
    table_names = initialize_tables(lake, capture_layouts(DEFAULT_TABLES))
    sync(lake, LandedPages.split(landing.read()))
    assert {name: collect_sorted_rows(lake.read(name)) for name in table_names} == {
        name: collect_sorted_rows(snapshots["pruned"].read(name))
        for name in table_names
    }


def test_recorded_api_serves_pages_starting_at_cursor(spark, tmp_path):
    builder = (
        DataFolderBuilder()
        .cycle((1, 2, 1))
        .changes(1, 2, make_user_entry(1, "CREATE", 9, "read before"))
    )
    builder.cycle((1, 2, 2)).changes(2, 3, make_user_entry(2, "CREATE", 10, "unread"))
    api = RecordedApi(DataFolder(spark, builder.write(tmp_path)).landed())
    pages_df = api.changes(
        spark.sql("SELECT 1L AS customer_id, 2L AS tenant_id, 2L AS from_offset")
    )
    assert collect_sorted_rows(pages_df, "request_offset", "body") == [
        (2, paged_body([make_user_entry(2, "CREATE", 10, "unread")], 3))
    ]


@pytest.mark.parametrize(
    ("status", "body_at", "pages"),
    [
        (200, lambda offset: paged_body([], offset + 1, has_more=offset < 3), 3),
        (200, lambda offset: paged_body([], offset, has_more=True), 1),
        (200, lambda offset: paged_body([], offset + 1, has_more=True), 12_000),
        (200, lambda offset: paged_body([], 2**63, has_more=True), 1),
        (500, lambda offset: paged_body([], offset + 1, has_more=True), 1),
        *(
            (200, lambda _, body=body: body, 1)
            for body in (None, "", "[]", "<html>", '{"hasMore":true}')
        ),
    ],
)
def test_pagination_terminates(status, body_at, pages):
    responses = paginate(
        lambda **query: {"status": status, "body": body_at(query["startOffset"])},
        1,
        head=12_000,
    )
    assert [response["request_offset"] for response in responses] == list(
        range(1, pages + 1)
    )


@pytest.mark.parametrize(
    ("error", "answer"),
    [
        (
            urllib.error.HTTPError(
                BASE_URL, 410, "Gone", {}, io.BytesIO("élagué".encode())
            ),
            (410, "élagué"),
        ),
        (urllib.error.URLError("refused"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_failed_request_returns_response_instead_of_raising(monkeypatch, error, answer):
    def raise_error(opener, request, timeout):
        assert request.get_header("Accept") == "application/json"
        raise error

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_error)
    assert http_get(BASE_URL) == answer


def test_connect_timeout_is_10s_and_read_timeout_is_30s(monkeypatch):
    connect = Mock()
    connect.return_value.makefile.return_value = io.BytesIO(
        b"HTTP/1.1 200 OK\r\n\r\n{}"
    )
    monkeypatch.setattr(socket, "create_connection", connect)
    assert http_get("http://source.example/api") == (200, "{}")
    assert connect.call_args.args[1] == 10
    connect.return_value.settimeout.assert_called_once_with(30)


def endless_stream(url):
    """Simulate an unbounded feed with one change per page and a registry head of 10,005."""
    offset = int(parse_qs(urlparse(url).query)["startOffset"][0])
    if "/cursors" in url:
        return 200, registry_body([(1, 2, 10_005)], 2)
    return 200, paged_body(
        [make_user_entry(offset, "CREATE", offset, "someone")],
        offset + 1,
        has_more=True,
    )


def test_poll_ingests_up_to_registry_head_regardless_of_page_count(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    tables = DEFAULT_TABLES.only("user")
    initialize_tables(lake, capture_layouts(tables))
    Poller(
        lake, HttpApi(spark, BASE_URL, endless_stream), Landing.inside(lake), tables
    ).poll()
    assert lake.read("user").count() == lake.read("audit").count() == 10_005
    assert collect_sorted_rows(lake.read("change_cursor")) == [(1, 2, 10_006)]


def test_poller_compacts_small_files(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), buckets=1)
    tables = DEFAULT_TABLES.only("user")
    initialize_tables(lake, capture_layouts(tables))
    for offset in (1, 2):
        responses = {
            registry_url(offset): registry_body([(1, 2, offset)], offset + 1),
            changes_url(2, offset): paged_body(
                [make_user_entry(offset, "CREATE", offset, "someone")], offset + 1
            ),
        }
        Poller(
            lake,
            HttpApi(spark, BASE_URL, FakeTransport(responses)),
            Landing.inside(lake),
            tables,
            merge_every=3,
        ).poll()
    assert [
        len(lake.snapshot(version).read("audit").inputFiles()) for version in (3, 4)
    ] == [2, 1]
    assert collect_sorted_rows(lake.read("audit"), "change_id") == [(1,), (2,)]


@pytest.mark.parametrize("interval", [0, -1])
def test_non_positive_interval_runs_once_and_propagates_errors(interval):
    with pytest.raises(ZeroDivisionError):
        run_polling_loop(lambda: 1 / 0, interval)


def test_single_poll_raises_when_source_is_unavailable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        cli,
        "HttpApi",
        partial(HttpApi, transport=FakeTransport({registry_url(1): 503})),
    )
    with pytest.raises(ConnectionError, match="failed answer"):
        cli.main(
            ["poll", "--lake", str(tmp_path), "--api", BASE_URL, "--interval", "0"],
            spark,
        )
    assert collect_sorted_rows(
        Landing.inside(Lake(spark, str(tmp_path))).read(), "status"
    ) == [(503,)]


def test_polling_loop_continues_after_failure():
    stop_event = Event()
    outcomes = [OSError("source down"), None]

    def run_cycle():
        if error := outcomes.pop(0):
            raise error
        stop_event.set()

    run_polling_loop(run_cycle, 0.01, stop_event)
    assert not outcomes
