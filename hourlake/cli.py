"""Command-line interface: `python -m hourlake <command> ...`. A failed command exits with status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from hourlake.functions.time import days_between
from hourlake.models import queries as model_queries
from hourlake.plans import (
    audits,
    landing,
    loading,
    maintenance,
    marts,
    purging,
    quality,
    runs,
)
from hourlake.plans import queries as plan_queries
from hourlake.plans.adoption import adopt_files
from hourlake.plans.derived import refresh_derived
from hourlake.plans.dictionary import build_data_dictionary, published_relations
from hourlake.plans.ledger import STORED, Ledger
from hourlake.plans.payload_tables import field_summary, publish_payload_tables
from hourlake.plans.repair import repair_lake, repair_report
from hourlake.plans.staging import publish_staging
from hourlake.reports import queries as report_queries
from hourlake.session import build_session
from hourlake.sources.lake import Lake
from hourlake.sources.locking import LeaseLost
from hourlake.sources.transfer import get_archive
from hourlake.sources.warehouse import Warehouse
from hourlake.streaming import ingest
from hourlake.streaming.marts import stream_to_marts

log = logging.getLogger(__name__)

_OPTIONS = {
    "archive": {
        "required": True,
        "help": "folder, bucket or base URL that offers the hourly files",
    },
    "lake": {"required": True, "help": "root folder of the lake"},
    "warehouse": {"required": True, "help": "root folder of the tables"},
    "name": {"default": "events", "help": "prefix of the catalog namespaces"},
    "run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day after the data day",
    },
    "first-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first data day",
    },
    "last-day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last data day, inclusive",
    },
    "budget": {
        "type": int,
        "default": loading.MALFORMED_LINE_BUDGET,
        "help": "malformed lines allowed per day",
    },
    "incremental": {
        "action": "store_true",
        "help": "correct the marts and checks by what the load changed",
    },
    "retention-days": {
        "type": int,
        "default": landing.RETENTION_DAYS,
        "help": "age at which an object expires",
    },
    "every": {"help": 'keep running at this interval, such as "5 minutes"'},
    "query": {"required": True, "help": "name of the query"},
    "data": {
        "required": True,
        "help": "folder that holds the tables as <table>.parquet",
    },
    "output": {
        "help": "write the rows to this new Parquet folder instead of printing them"
    },
    "listing": {
        "required": True,
        "help": "Parquet table of the source's file_name, size_bytes and sha256",
    },
    "logins": {"required": True, "help": "Parquet table with the column actor_login"},
    "since": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "leave the files of earlier days alone",
    },
    "field": {
        "required": True,
        "nargs": 2,
        "action": "append",
        "metavar": ("PATH", "TYPE"),
        "help": "a field to add",
    },
}
_RANGE = ("first-day", "last-day")
_TABLES = ("warehouse", "name")


class CommandFailed(RuntimeError):
    """Raised when part of a command's work failed, after it has completed as much as it could."""


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def registered_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that can run against a data folder, keyed by name."""
    return discover_queries(plan_queries, report_queries, model_queries)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _build_daily_job(spark: SparkSession, args: argparse.Namespace) -> runs.DailyJob:
    data_stores = (
        get_archive(args.archive),
        Lake(spark, args.lake),
        _build_warehouse(spark, args),
    )
    return runs.DailyJob(*data_stores, args.budget, incremental=args.incremental)


def _get_date_range(args: argparse.Namespace) -> list[date]:
    return days_between(args.first_day, args.last_day)


def _print_or_write(df: DataFrame, output: str | None = None) -> None:
    """Print all rows tab-separated, fetching one partition at a time, or write them to `output` as Parquet."""
    if output:
        df.write.parquet(output)
        return
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def _raise_on_failed_loads(loads: Sequence[loading.DayLoad]) -> None:
    failed = [
        f"{load.source_date} ({load.status})"
        for load in loads
        if load.status != loading.LOADED
    ]
    if failed:
        raise CommandFailed(f"Not loaded: {', '.join(failed)}")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land, load, build and check the data for the day before the run date."""
    job = _build_daily_job(spark, args)
    result = job.run(args.run_date)
    _print_or_write(runs.run_report(job.warehouse, result))
    _print_or_write(result.checks)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and load a date range, then build the marts and run the checks once."""
    job = _build_daily_job(spark, args)
    result = job.backfill(args.first_day, args.last_day)
    _print_or_write(runs.run_report(job.warehouse, result))
    _print_or_write(result.checks)
    _raise_on_failed_loads(result.loads)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the hourly files that are missing from the lake."""
    hourly_df = landing.land_files(
        get_archive(args.archive), Lake(spark, args.lake), _get_date_range(args)
    )
    daily_pivot = hourly_df.groupBy("source_date", "day_ok").pivot(
        "status", [landing.EXISTING, landing.COPIED, landing.MISSING]
    )
    _print_or_write(daily_pivot.count().fillna(0).orderBy("source_date"))
    if not hourly_df.filter("NOT day_ok").isEmpty():
        raise CommandFailed("Some days have no file")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a date range in the raw table from its landed files."""
    table = _build_warehouse(spark, args).raw_table()
    _raise_on_failed_loads(
        loading.load_days(
            Lake(spark, args.lake), table, _get_date_range(args), args.budget
        )
    )


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register already loaded files in the ledger, so the stream does not ingest them again."""
    report_df = adopt_files(
        Lake(spark, args.lake),
        _build_warehouse(spark, args).raw_table(),
        _get_date_range(args),
    )
    _print_or_write(report_df)
    if mismatched_dates := [
        str(row.source_date) for row in report_df.collect() if not row.adopted
    ]:
        raise CommandFailed(
            f"The stored rows do not match the lake's files: {', '.join(mismatched_dates)}"
        )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the staging view and rebuild the marts."""
    warehouse = _build_warehouse(spark, args)
    table = warehouse.raw_table()
    with table.exclusively():
        marts.build_marts(warehouse, table.name)
    _print_or_write(marts.published_totals(warehouse))


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data quality checks on the staging view and the marts."""
    warehouse = _build_warehouse(spark, args)
    publish_staging(warehouse, warehouse.raw_table().name)
    _print_or_write(quality.run_checks(warehouse))


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write malformed lines from landed files to the quarantine table for inspection."""
    table = audits.quarantine_bad_lines(
        _build_warehouse(spark, args),
        Lake(spark, args.lake).read_lines(_get_date_range(args)),
    )
    _print_or_write(
        table.read()
        .groupBy("source_date", "reason")
        .count()
        .orderBy("source_date", "reason")
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the raw table's fragmented partitions."""
    table = _build_warehouse(spark, args).raw_table()
    _print_or_write(
        maintenance.compaction_report(table, maintenance.compact(table)).orderBy(
            "event_date"
        )
    )


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-fetch lake objects that differ from the source listing, and reload the affected days."""
    job = _build_daily_job(spark, args)
    result = repair_lake(job, spark.read.parquet(args.listing))
    _print_or_write(
        repair_report(job, result).orderBy("source_date", "source_hour"), args.output
    )
    _raise_on_failed_loads(result.loads)


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the listed accounts from the raw and derived tables, and block them from future loads."""
    warehouse = _build_warehouse(spark, args)
    table = warehouse.raw_table()
    deleted = purging.purge(warehouse, table, spark.read.parquet(args.logins))
    _print_or_write(
        purging.purge_report(warehouse, table, deleted).orderBy("event_date")
    )


def payloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the raw table's payloads as typed tables."""
    warehouse = _build_warehouse(spark, args)
    publish_payload_tables(warehouse, warehouse.raw_table().name)
    _print_or_write(field_summary(warehouse).orderBy("event_type", "field"))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the marts and all other derived tables in the warehouse."""
    warehouse = _build_warehouse(spark, args)
    refresh_derived(warehouse, warehouse.raw_table())
    _print_or_write(marts.published_totals(warehouse))


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the load history, one row per load and day, oldest first."""
    history_df = Ledger(_build_warehouse(spark, args).raw_table()).history()
    _print_or_write(
        history_df.drop("blocked_by_date").orderBy("started_at", "source_date"),
        args.output,
    )


def unloaded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the files that loads found to be corrupt or skipped for another reason."""
    files_df = Ledger(_build_warehouse(spark, args).raw_table()).files()
    _print_or_write(
        files_df.filter(f"NOT intact OR status != '{STORED}'").orderBy("lake_path"),
        args.output,
    )


def widen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add fields to the raw table's schema. Future loads populate them; existing files are not rewritten."""
    table = _build_warehouse(spark, args).raw_table()
    try:
        table.add_fields(dict(args.field))
    except ValueError as exc:
        raise CommandFailed(exc) from exc
    table.read().printSchema()


def dictionary(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the columns, types, checks and descriptions of the raw table, staging view and marts."""
    warehouse = _build_warehouse(spark, args)
    publish_staging(warehouse, raw_table := warehouse.raw_table().name)
    _print_or_write(
        build_data_dictionary(spark, published_relations(warehouse, raw_table)).orderBy(
            "relation", "column_name"
        ),
        args.output,
    )


def expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the lake objects that have reached the retention age, oldest first."""
    expired_df = landing.expired_files(
        Lake(spark, args.lake).listing(), datetime.now(UTC), args.retention_days
    )
    _print_or_write(expired_df.orderBy("created_at", "lake_path"), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest hourly files as they land and keep the marts up to date, resuming from the previous run."""
    warehouse = _build_warehouse(spark, args)
    stream_to_marts(
        Lake(spark, args.lake), warehouse, every=args.every, first_day=args.since
    ).awaitTermination()
    _print_or_write(ingest.summarize_ingestion(warehouse).orderBy("source_date"))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a data folder."""
    queries = registered_queries()
    if args.query not in queries:
        raise CommandFailed(
            f"No query {args.query!r}; there are: {', '.join(sorted(queries))}"
        )
    _print_or_write(queries[args.query](spark, args.data), args.output)


_COMMANDS = {
    run: ("run-date", "archive", "lake", *_TABLES, "budget", "incremental"),
    backfill: (*_RANGE, "archive", "lake", *_TABLES, "budget", "incremental"),
    land: (*_RANGE, "archive", "lake"),
    load: (*_RANGE, "lake", *_TABLES, "budget"),
    adopt: (*_RANGE, "lake", *_TABLES),
    build: _TABLES,
    check: _TABLES,
    quarantine: (*_RANGE, "lake", *_TABLES),
    compact: _TABLES,
    repair: ("listing", "archive", "lake", *_TABLES, "budget", "incremental", "output"),
    purge: ("logins", *_TABLES),
    payloads: _TABLES,
    refresh: _TABLES,
    history: (*_TABLES, "output"),
    unloaded: (*_TABLES, "output"),
    widen: ("field", *_TABLES),
    dictionary: (*_TABLES, "output"),
    expired: ("lake", "retention-days", "output"),
    stream: ("lake", *_TABLES, "every", "since"),
    query: ("query", "data", "output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourlake", description="Land, load, check and analyse hourly event files."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourlake").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (CommandFailed, LeaseLost, runs.DayFailed, quality.ChecksFailed) as exc:
        log.error("%s", exc)
        return 1
    return 0
