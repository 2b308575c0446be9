"""Sessions, funnels and attribution for clickstream data, on Apache Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from clickloom.analytics.quality import source_freshness, run_source_tests
from clickloom.config import SessionMode
from clickloom.jobs import Options, all_jobs, run_job
from clickloom.operators.checks import DataQualityError, require_tests_passed
from clickloom.plans.incremental import RefreshStrategy
from clickloom.plans.loading import compact_table
from clickloom.plans.runs import run_staging
from clickloom.plans.staging import ALL_TABLES
from clickloom.runtime import FAST_PLANNING_CONFIG
from clickloom.sources import Exports
from clickloom.sources.schemas import TRACKER_SOURCES
from clickloom.streaming import CONSUMERS

_INPUT_HELP = "the folder of the tracker's exports, or catalog:<database>"
_TIME_OPTIONS = (
    "first_load",
    "first_migrations",
    "checked_at",
    "trained_before",
    "returns_from",
)

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit status 1 if the settings, the exports or a stored table fail validation."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (DataQualityError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _list_jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: Namespace) -> None:
    """Run a job and show its first rows. With --output, all rows are stored as the table <job>_result."""
    options = _load_options(arguments)
    spark = _get_spark_session(arguments.job)
    result = run_job(arguments.job, spark, arguments.input_dir, options)
    if options.output_dir:
        result = options.warehouse(spark).store(f"{arguments.job}_result", result)
    result.show(arguments.rows)


def _check(arguments: Namespace) -> None:
    """Validate export schemas and keys, failing on any violation, and warn about exports that are over a day old."""
    exports = Exports(_get_spark_session("check"), arguments.input_dir).validate(
        TRACKER_SOURCES
    )
    for stale in (
        source_freshness(exports, arguments.checked_at)
        .where("status = 'warn'")
        .collect()
    ):
        logger.warning(
            "%s is stale: its newest row is from %s",
            stale.source_table,
            stale.newest_time,
        )
    require_tests_passed(run_source_tests(exports))


def _run_staging(arguments: Namespace) -> None:
    """Build the three staging tables, refresh them, or resume an interrupted run."""
    options = _load_options(arguments)
    tables = run_staging(
        _get_spark_session("staging"),
        arguments.input_dir,
        options.output_dir,
        environment=options.environment,
        session_mode=arguments.session_mode,
        funnel=options.funnel,
        full_refresh=arguments.full_refresh,
        rules=options.rules,
        tables=arguments.tables,
        select=arguments.select,
        source_for_funnel_events_only=arguments.funnel_sources_only,
        refresh_by=arguments.refresh_by,
        lateness=timedelta(hours=arguments.lateness_hours),
    )
    for name in tables.runnable(arguments.select):
        table = tables.table(name)
        print(f"{table.path}: {table.row_count} rows")


def _run_stream(arguments: Namespace) -> None:
    """Update a table from a stream of export files. Without --every, process the available files and exit."""
    options = _load_options(arguments)
    spark = _get_spark_session(arguments.table)
    exports = Exports(spark, arguments.input_dir)
    warehouse = options.warehouse(spark)
    consumer = CONSUMERS[arguments.table](
        exports, warehouse, options.funnel, options.rules
    )
    trigger_interval = (
        None if arguments.every is None else timedelta(seconds=arguments.every)
    )
    consumer.start(trigger_interval, arguments.max_batch_bytes).awaitTermination()


def _compact_tables(arguments: Namespace) -> None:
    """Compact tables into a few sorted files and list their unused folders."""
    warehouse = _load_options(arguments).warehouse(_get_spark_session("compact"))
    for name in arguments.tables or warehouse.table_names():
        table = compact_table(warehouse, name)
        if arguments.register:
            warehouse.register(name)
        for folder in table.unused_folders():
            print(folder)


def _get_spark_session(app_suffix: str) -> SparkSession:
    return (
        SparkSession.builder.appName(f"clickloom {app_suffix}")
        .config(map=FAST_PLANNING_CONFIG)
        .getOrCreate()
    )


def _load_options(arguments: Namespace) -> Options:
    """Load options from the settings file, if any, and apply command-line overrides."""
    options = (
        Options.from_toml(arguments.settings.read_text(encoding="utf-8"))
        if arguments.settings
        else Options()
    )
    overrides = {
        name: getattr(arguments, name, None)
        for name in ("output_dir", "environment", *_TIME_OPTIONS)
    }
    return replace(
        options,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str,
        command: Callable[[Namespace], None],
        needs_input: bool = True,
        needs_output: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if needs_input:
            subparser.add_argument(
                "--input", dest="input_dir", required=True, help=_INPUT_HELP
            )
        subparser.add_argument(
            "--output",
            dest="output_dir",
            required=needs_output,
            help="the folder of the warehouse",
        )
        subparser.add_argument(
            "--environment",
            help="prod writes to the namespace staging, any other to default",
        )
        subparser.add_argument(
            "--settings",
            type=Path,
            help="a TOML file with the funnel and the session rules",
        )
        return subparser

    run = add_command("run", _run_job, needs_output=False)
    run.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="one of those that the list command shows",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")
    for name in _TIME_OPTIONS:
        run.add_argument(
            f"--{name.replace('_', '-')}", type=datetime.fromisoformat, metavar="TIME"
        )

    check = subparsers.add_parser(
        "check", help=_check.__doc__, description=_check.__doc__
    )
    check.set_defaults(command=_check)
    check.add_argument("--input", dest="input_dir", required=True, help=_INPUT_HELP)
    check.add_argument(
        "--checked-at", type=datetime.fromisoformat, required=True, metavar="TIME"
    )

    staging = add_command("staging", _run_staging)
    staging.add_argument(
        "--session-mode", choices=list(SessionMode), default=SessionMode.GENERATED
    )
    staging.add_argument(
        "--refresh-by",
        choices=list(RefreshStrategy),
        default=RefreshStrategy.EVENT_TIME,
    )
    staging.add_argument(
        "--lateness-hours", type=float, default=0, help="how far to lower the watermark"
    )
    staging.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild everything instead of refreshing",
    )
    staging.add_argument(
        "--tables",
        nargs="+",
        choices=ALL_TABLES,
        default=ALL_TABLES,
        help="the tables to store",
    )
    staging.add_argument(
        "--select",
        nargs="+",
        choices=ALL_TABLES,
        help="run only these, and leave the others alone",
    )
    staging.add_argument(
        "--funnel-sources-only",
        action="store_true",
        help="store a source on funnel events only",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("table", choices=CONSUMERS)
    stream.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, and look for files this often",
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="how much of a source one batch may hold"
    )

    compact = add_command("compact", _compact_tables, needs_input=False)
    compact.add_argument(
        "tables", nargs="*", help="by default, all tables of the namespace"
    )
    compact.add_argument(
        "--register",
        action="store_true",
        help="also point tables of Spark's catalog at them",
    )
    return parser
