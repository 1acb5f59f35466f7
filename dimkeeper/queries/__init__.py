"""Named jobs and reports that run against a data folder or a lake.

Each takes a SparkSession and the folder path and returns a DataFrame. Jobs that write also accept
an optional ``lake_dir``, which defaults to a new lake in the shared folder.

``sql/<name>.sql`` is an independent DuckDB implementation of the same query, over views named
after the folder's tables. Shared SQL definitions are in ``sql/_terms.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from dimkeeper.queries import (
    auditing,
    capture,
    catalogue,
    declared,
    estimates,
    history,
    identity,
    landing,
    merging,
    progress,
    quality,
    shredding,
    streams,
    usage,
)

MODULES = (
    capture,
    declared,
    landing,
    shredding,
    quality,
    merging,
    progress,
    catalogue,
    auditing,
    history,
    usage,
    identity,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(query_name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if the query's result is approximate."""
    sql_dir = files(__package__).joinpath("sql")
    sql_file = sql_dir.joinpath(f"{query_name}.sql")
    if not sql_file.is_file():
        return None
    shared_sql = sql_dir.joinpath("_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
