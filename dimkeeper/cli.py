"""The command line: ``python -m dimkeeper <command>``, or ``spark-submit`` with ``__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dimkeeper.declarations import DEFAULT_TABLES, Declarations, load_declarations
from dimkeeper.operators.stacking import Stack
from dimkeeper.plans.layouts import capture_layouts
from dimkeeper.plans.maintenance import compact_audit_log, merge_small_files, rebuild
from dimkeeper.plans.polling import POLL_INTERVAL_SECONDS, Poller, run_polling_loop
from dimkeeper.plans.setup import (
    estimate_bucket_count,
    validate_filters,
    initialize_tables,
)
from dimkeeper.plans.sync import sync
from dimkeeper.plans.views import register_views
from dimkeeper.queries import QUERIES
from dimkeeper.session import build_session
from dimkeeper.sources.api import HttpApi
from dimkeeper.sources.data_folder import DataFolder
from dimkeeper.sources.lake import DEFAULT_BUCKETS, Lake
from dimkeeper.sources.landing import Landing
from dimkeeper.streaming.capture import start_capture

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Check the arguments and the table declarations, and only then run the command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dimkeeper").setLevel(logging.INFO)
    spark = spark or build_session()
    if "tables" in arguments:
        validate_filters(spark, arguments.tables)
    arguments.run(spark, arguments)


def _setup(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Create the tables that the lake lacks, empty or loaded from an export."""
    export = DataFolder(spark, arguments.load) if arguments.load else None
    buckets = arguments.buckets or (
        estimate_bucket_count(export) if export else DEFAULT_BUCKETS
    )
    initialize_tables(
        Lake(spark, arguments.lake, buckets), capture_layouts(arguments.tables), export
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Capture pages that have been landed already."""
    lake = _prepare_lake(spark, arguments)

    def from_tables() -> None:
        landed = DataFolder(spark, arguments.data).landed(
            lists=bool(arguments.tables.lists)
        )
        sync(lake, landed, arguments.tables, skip_late=arguments.skip_late)

    def from_landing() -> None:
        pages = Landing(spark, arguments.landing).read_stream()
        stream = start_capture(
            pages,
            lake,
            arguments.tables,
            arguments.interval,
            skip_late=arguments.skip_late,
        )
        stream.awaitTermination()

    run_polling_loop(
        from_tables if arguments.data else from_landing, arguments.interval
    )


def _poll(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Poll the API, land its answers and capture them."""
    lake = _prepare_lake(spark, arguments)
    api = HttpApi(spark, arguments.api, connections=arguments.connections)
    landing = (
        Landing(spark, arguments.landing) if arguments.landing else Landing.inside(lake)
    )
    poller = Poller(lake, api, landing, arguments.tables, tuple(arguments.global_pair))

    def cycle() -> None:
        if poller.poll().voided:
            raise ConnectionError(
                f"{arguments.api} gave a failed answer; it is kept in {landing.files.root}"
            )

    run_polling_loop(cycle, arguments.interval)


def _rebuild(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fill stream-fed tables from the lake's audit log."""
    rebuild(
        Lake(spark, arguments.lake),
        Stack(Declarations(arguments.tables.streams).only(*arguments.table).streams),
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the small files that many commits leave."""
    lake = Lake(spark, arguments.lake)
    if arguments.whole_audit_log:
        compact_audit_log(lake)
    merge_small_files(lake, *arguments.table)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a Spark SQL query over one version of the lake's tables and the view audit_named."""
    register_views(Lake(spark, arguments.lake).snapshot(arguments.version))
    _write_or_show(spark.sql(arguments.statement), arguments.out)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a named job or report over a data folder."""
    query = QUERIES[arguments.name]
    options = (
        {"lake_dir": arguments.lake}
        if "lake_dir" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(spark, arguments.data, **options), arguments.out)


def _prepare_lake(spark: SparkSession, arguments: argparse.Namespace) -> Lake:
    lake = Lake(spark, arguments.lake)
    initialize_tables(lake, capture_layouts(arguments.tables))
    return lake


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=40)


def _declarations(path: str) -> Declarations:
    try:
        return load_declarations(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dimkeeper", description="Keep reference tables current from a change API."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    shared = {
        "--lake": {"required": True, "help": "folder of the lake"},
        "--tables": {
            "type": _declarations,
            "default": DEFAULT_TABLES,
            "help": "TOML file of table declarations",
        },
        "--interval": {
            "type": float,
            "default": POLL_INTERVAL_SECONDS,
            "help": "seconds between cycles (default %(default)s); zero or less runs once and exits",
        },
        "--out": {
            "help": "new folder for the whole result as Parquet; without it, the first rows are shown"
        },
    }

    def add(run: Command, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for option in options:
            command.add_argument(option, **shared[option])
        return command

    command = add(_setup, "--lake", "--tables")
    command.add_argument(
        "--load", metavar="DATA", help="data folder with the stored rows to start from"
    )
    command.add_argument(
        "--buckets", type=_positive, help="number of customer buckets of a new lake"
    )

    command = add(_sync, "--lake", "--tables", "--interval")
    command.add_argument(
        "--skip-late",
        action="store_true",
        help="give up pages of captured cycles instead of failing",
    )
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="data folder with the three page tables")
    source.add_argument("--landing", help="landing folder to follow as a stream")

    command = add(_poll, "--lake", "--tables", "--interval")
    command.add_argument(
        "--api",
        required=True,
        help="URL below which cursors, changes and <type>/list are served",
    )
    command.add_argument(
        "--landing", help="folder that keeps every answer (default: inside the lake)"
    )
    command.add_argument(
        "--connections",
        type=_positive,
        help="most requests in flight (default: one per core)",
    )
    command.add_argument(
        "--global-pair",
        type=int,
        nargs=2,
        default=(1, 1),
        metavar="ID",
        help="customer and tenant for global lists",
    )

    add(_rebuild, "--lake", "--tables").add_argument("table", nargs="+")

    command = add(_compact, "--lake")
    command.add_argument("table", nargs="*", help="default: all tables")
    command.add_argument(
        "--whole-audit-log",
        action="store_true",
        help="also rewrite it in key order, without repeats",
    )

    command = add(_sql, "--lake", "--out")
    command.add_argument("statement")
    command.add_argument(
        "--version", type=_positive, help="commit to read (default: the latest)"
    )

    command = add(_query, "--out")
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("--data", required=True, help="data folder or lake to read")
    command.add_argument(
        "--lake", help="lake of its own for a job that writes (default: a new one)"
    )
    return parser
