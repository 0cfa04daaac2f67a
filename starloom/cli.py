"""Load, repair and report on a bank's star schema."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starloom.errors import ConfigurationError, StarloomError
from starloom.jobs import JOBS
from starloom.plans.backfill import backfill, restate
from starloom.plans.daily_run import DAILY_JOBS, RunReport, run_day, get_run_report
from starloom.plans.dimensions.erasure import erase_customers
from starloom.plans.dimensions.recovery import repair_late_rows, roll_back
from starloom.plans.dimensions.specs import DIMENSION_JOBS
from starloom.plans.facts.balance import get_fact_table, load_fact, exclude_dates
from starloom.plans.retention import archive_before
from starloom.scratch import releasing_results
from starloom.session import build_session
from starloom.sources.catalog import ExtractedSources, ParquetSources, Sources
from starloom.sources.current_state import CurrentStateSources, read_mapping
from starloom.sources.database import (
    DEFAULT_RANGES,
    SETTINGS_PREFIX,
    Database,
    DatabaseSources,
    jdbc_scan,
)
from starloom.sources.warehouse import Warehouse

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_REFUSED = 2
EXIT_UNFINISHED = 3

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSION_JOBS.values()}


def _database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise ConfigurationError(
            f"give --sources, or name a database in {SETTINGS_PREFIX}url"
        )
    return database


def _build_sources(spark: SparkSession, arguments: argparse.Namespace) -> Sources:
    if arguments.sources:
        return ParquetSources(spark, arguments.sources)
    db_sources = DatabaseSources(
        _database(spark), arguments.table_prefix, arguments.connections
    )
    return ExtractedSources(db_sources)


def _build_current_state_sources(
    spark: SparkSession, arguments: argparse.Namespace
) -> Sources:
    def read_parquet(name: str) -> DataFrame:
        return spark.read.parquet(f"{arguments.sources}/{name}.parquet")

    def read_jdbc(name: str) -> DataFrame:
        table = arguments.table_prefix + name
        return jdbc_scan(
            database, table, database.schema(table).names[0], arguments.connections
        )

    mapping = read_mapping(arguments.mapping) if arguments.mapping else None
    if arguments.sources:
        return CurrentStateSources(read_parquet, arguments.date, mapping)
    database = _database(spark)
    return ExtractedSources(CurrentStateSources(read_jdbc, arguments.date, mapping))


def _print_report(report: RunReport) -> int:
    for name, status in report.statuses.items():
        print(f"{name:<28}{status or 'not started'}")
    if report.succeeded:
        return EXIT_OK
    return EXIT_FAILED if report.failed else EXIT_UNFINISHED


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run one day's loads, by default skipping those that have already succeeded."""
    use_current_state = arguments.current_state or arguments.mapping
    sources = (_build_current_state_sources if use_current_state else _build_sources)(
        spark, arguments
    )
    warehouse = Warehouse(spark, arguments.warehouse)
    jobs = arguments.jobs or DAILY_JOBS
    return _print_report(
        run_day(warehouse, sources, arguments.date, jobs, again=arguments.again)
    )


def _show_status(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show the status of one day's loads from the run log."""
    warehouse = Warehouse(spark, arguments.warehouse)
    return _print_report(
        get_run_report(warehouse, arguments.date, arguments.jobs or DAILY_JOBS)
    )


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill dates missing from the dimensions or fact table, optionally up to a given date."""
    backfill(
        Warehouse(spark, arguments.warehouse),
        _build_sources(spark, arguments),
        arguments.date,
    )


def _reload_fact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Reload the balance fact table for a date or date range."""
    warehouse = Warehouse(spark, arguments.warehouse)
    load_fact(
        warehouse, _build_sources(spark, arguments), arguments.date, arguments.through
    )


def _clear_fact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Clear a date from the balance fact table and exclude it from future backfills."""
    exclude_dates(
        get_fact_table(Warehouse(spark, arguments.warehouse)), [arguments.date]
    )


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Apply late-arriving rows to the fact and its dimensions, and list restated report dates."""
    warehouse = Warehouse(spark, arguments.warehouse)
    for report_date in restate(
        warehouse, _build_sources(spark, arguments), arguments.date
    ):
        print(report_date)


def _archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive balances before a date (except month ends) and unused dimension versions."""
    live = Warehouse(spark, arguments.warehouse)
    archive = Warehouse(spark, arguments.archive)
    archive_before(live, archive, arguments.date)


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase customer names and list the superseded directories that must then be deleted."""
    customers = spark.read.parquet(arguments.customers)
    for folder in erase_customers(Warehouse(spark, arguments.warehouse), customers):
        print(folder)


def _roll_back(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Roll back a dimension's loads after a given date."""
    roll_back(
        Warehouse(spark, arguments.warehouse), arguments.dimension, arguments.date
    )


def _repair_late(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Repair a dimension with late-arriving source rows received since a given date."""
    dimension = _DIMENSIONS[arguments.dimension]
    sources = _build_sources(spark, arguments)
    repair_late_rows(
        Warehouse(spark, arguments.warehouse), dimension, sources, arguments.date
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a table's small files and list the directories it no longer references."""
    table = Warehouse(spark, arguments.warehouse).open(arguments.table).compact()
    for folder in table.unused_folders():
        print(folder)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a registered job on a source directory and show or save its result."""
    job = JOBS[arguments.name]
    options = {"warehouse_dir": arguments.warehouse, "day": arguments.date}
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    unsupported = set(job_kwargs) - set(inspect.signature(job).parameters)
    if unsupported:
        raise ConfigurationError(
            f"{arguments.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    result = job(spark, arguments.sources, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output, mode="errorifexists")
    else:
        result.orderBy(result.columns).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        return command

    def add_warehouse_command(
        name: str, handler: Command, reads_sources: bool
    ) -> argparse.ArgumentParser:
        command = add_command(name, handler)
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )
        if handler in (_run_daily, _show_status):
            command.add_argument(
                "--date", type=date.fromisoformat, default=date.today()
            )
        else:
            required = handler not in (_run_backfill, _restate)
            command.add_argument("--date", type=date.fromisoformat, required=required)
        if reads_sources:
            command.add_argument(
                "--sources", help="folder of source tables, if not a database"
            )
            command.add_argument(
                "--table-prefix", default="", help="schema in it, as 'core.'"
            )
            command.add_argument("--connections", type=int, default=DEFAULT_RANGES)
        return command

    daily = add_warehouse_command("daily", _run_daily, reads_sources=True)
    daily.add_argument(
        "--again", action="store_true", help="also run jobs that have succeeded"
    )
    daily.add_argument(
        "--current-state", action="store_true", help="the sources have no dates"
    )
    daily.add_argument(
        "--mapping", help="JSON file with such sources' table and column names"
    )
    for command in (
        daily,
        add_warehouse_command("status", _show_status, reads_sources=False),
    ):
        command.add_argument("jobs", nargs="*", help="by default all daily jobs")
    add_warehouse_command("backfill", _run_backfill, reads_sources=True)
    reload_fact = add_warehouse_command("reload-fact", _reload_fact, reads_sources=True)
    reload_fact.add_argument("--through", type=date.fromisoformat)
    add_warehouse_command("clear-fact", _clear_fact, reads_sources=False)
    add_warehouse_command("restate", _restate, reads_sources=True)
    add_warehouse_command("archive", _archive, reads_sources=False).add_argument(
        "archive"
    )
    add_warehouse_command("roll-back", _roll_back, reads_sources=False).add_argument(
        "dimension"
    )
    repair_late = add_warehouse_command("repair-late", _repair_late, reads_sources=True)
    repair_late.add_argument("dimension", choices=_DIMENSIONS)

    compact = add_command("compact", _compact)
    compact.add_argument("table")
    erase = add_command("erase", _erase)
    erase.add_argument("customers", help="Parquet table with the column cst_id")
    for command in (compact, erase):
        command.add_argument(
            "--warehouse", required=True, help="folder of the stored tables"
        )

    job = add_command("job", _run_job)
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("--sources", required=True, help="folder of source tables")
    job.add_argument("--warehouse", help="where to keep the tables that the job stores")
    job.add_argument("--date", type=date.fromisoformat)
    job.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return EXIT_OK
    try:
        with releasing_results():
            return arguments.run(build_session(), arguments) or EXIT_OK
    except (StarloomError, FileNotFoundError, AnalysisException) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return EXIT_REFUSED
