"""Test that every exact query returns the same result as its equivalent SQL."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from dimkeeper.queries import QUERIES, equivalent_sql
from tests.comparison import assert_matches_sql
from tests.messy import generate_messy_recording

QUERIES_WITH_EQUIVALENT_SQL = [name for name in QUERIES if equivalent_sql(name)]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cluster_like, sample_data, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since each leaves most cores idle on small data."""
    datasets = {
        "sample": (spark, sample_data),
        "messy": (
            cluster_like,
            generate_messy_recording(seed=1).write(tmp_path_factory.mktemp("messy")),
        ),
    }

    def compare(name: str, data: str) -> None:
        session, folder = datasets[data]
        assert_matches_sql(QUERIES[name](session, folder), name, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_EQUIVALENT_SQL)
@pytest.mark.parametrize("data", ["sample", "messy"])
def test_query_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parent.parent / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(QUERIES)
