"""Command-line interface to load and query a warehouse, or run any job on a folder of extracts."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from arrears.jobs import get_job_registry
from arrears.plans.bucketed_ledger import BucketedLedger
from arrears.plans.debtor_lookup import first_debtors
from arrears.plans.publish import PUBLISHED_REPORTS, load_and_publish
from arrears.plans.report_sources import WarehouseSource
from arrears.plans.search import SORT_COLUMNS, SORT_ORDERS, Search, one_page
from arrears.session import build_session
from arrears.sources.csv_extracts import ExtractError, read_csv_extracts
from arrears.sources.csv_lines import quarantine_rejected, scan_folder
from arrears.sources.extracts import CERTIFICATE_FIELDS, Extracts
from arrears.sources.json_records import to_json_lines, write_json_records
from arrears.sources.parquet_tables import replace_table
from arrears.sources.scratch import release_scratch
from arrears.streaming.csv_intake import CsvIngestion, stream_landing_files
from arrears.warehouse.append import AppendValidationError, append_new_certificates
from arrears.warehouse.changes import merge_extracts, reload_changes
from arrears.warehouse.database import Database, compute_control_totals
from arrears.warehouse.database_constraints import DatabaseLoadRefused, load_constrained
from arrears.warehouse.refresh import LoadValidationError, refresh, validate
from arrears.warehouse.schema import StarSchema
from arrears.warehouse.store import IncompleteLoadError, Warehouse


class CommandError(Exception):
    """Raised when a command cannot produce a result."""


def main(argv: Sequence[str] | None = None) -> int:
    """Build a Spark session, run one command and return its exit code."""
    arguments = parser().parse_args(argv)
    spark = build_session(
        arguments.master, dict(setting.split("=", 1) for setting in arguments.conf)
    )
    try:
        return execute(spark, arguments)
    finally:
        release_scratch(spark)


def execute(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a parsed command. Errors the user can fix are printed to stderr and return exit code 1."""
    try:
        arguments.command(spark, arguments)
    except (
        AppendValidationError,
        CommandError,
        DatabaseLoadRefused,
        ExtractError,
        IncompleteLoadError,
        LoadValidationError,
    ) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def parser() -> argparse.ArgumentParser:
    root_parser = argparse.ArgumentParser(prog="arrears", description=__doc__)
    root_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    root_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_warehouse_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        return subparser

    def add_query_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--warehouse", help="the folder of the stored tables")
        source_group.add_argument(
            "--url", help="the JDBC URL of a database that holds them"
        )
        return subparser

    load_parser = add_warehouse_command("load", _load)
    load_parser.add_argument(
        "--input", required=True, help="the folder of the seven CSV extracts"
    )
    load_parser.add_argument(
        "--reports", help="a folder to publish the summary reports to afterwards"
    )
    load_parser.add_argument(
        "--violations",
        help="a folder to write the offending rows to if the load is refused",
    )
    load_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only validate; store and publish nothing",
    )

    for name, handler in (("append", _append), ("diff", _diff), ("merge", _merge)):
        subparser = add_warehouse_command(name, handler)
        subparser.add_argument(
            "--input", required=True, help="the folder of the Parquet extracts"
        )
        if handler is _diff:
            subparser.add_argument(
                "--output", help="a folder to store every difference in"
            )
    add_warehouse_command("catalog", _register_tables).add_argument(
        "--database", default="default", help="where the names go"
    )
    add_query_command("report", _report).add_argument("name", choices=PUBLISHED_REPORTS)
    add_query_command("debtor", _debtor).add_argument(
        "number", type=int, help="the certificate number"
    )
    add_warehouse_command("to-database", _export_to_database).add_argument(
        "--url", required=True, help="a JDBC URL"
    )

    search_parser = add_query_command("search", _search)
    for option in (
        "--number",
        "--min-year",
        "--max-year",
        "--limit",
        "--offset",
        "--as-of-year",
    ):
        search_parser.add_argument(option, type=int)
    for option in ("--min-balance", "--max-balance"):
        search_parser.add_argument(option, type=float)
    search_parser.add_argument("--nature", help="text to find in the nature name")
    search_parser.add_argument("--sort-by", choices=SORT_COLUMNS)
    search_parser.add_argument("--sort-order", choices=SORT_ORDERS)

    for csv_parser in (
        add_command("scan-csv", _scan_csv),
        add_command("take-csv", _ingest_csv),
    ):
        csv_parser.add_argument(
            "--input", required=True, help="the folder of the CSV files"
        )
        csv_parser.add_argument(
            "--output",
            required=True,
            help="the folder for the records and the rejected lines",
        )

    bucket_parser = add_command("bucket", _bucket)
    bucket_parser.add_argument(
        "--input", required=True, help="the folder of the Parquet extracts"
    )
    bucket_parser.add_argument(
        "--output", required=True, help="the folder for the tables"
    )
    bucket_parser.add_argument(
        "--prefix", default="ledger", help="what the tables' names begin with"
    )

    jobs_help = "\n".join(
        f"  {name:30}{job.__doc__}" for name, job in get_job_registry().items()
    )
    run_parser = subparsers.add_parser(
        "run",
        help=_run.__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument("job", choices=get_job_registry(), metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="the folder of the Parquet extracts"
    )
    run_parser.add_argument(
        "--output",
        help="a folder to store the result in; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--location",
        help="where a job keeps its own tables and checkpoints; by default OUTPUT/JOB",
    )
    run_parser.add_argument(
        "--as-of-year", type=int, help="the year that a job reports on"
    )
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that a job measures to"
    )
    run_parser.set_defaults(command=_run)
    return root_parser


def _provided_options(arguments: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(arguments, name)
        for name in names
        if getattr(arguments, name) is not None
    }


def _print_json_lines(df: DataFrame) -> int:
    """Print a report or a page of results as JSON Lines and return the row count."""
    lines = to_json_lines(df).collect()
    for (line,) in lines:
        print(line)
    return len(lines)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Validate the CSV extracts and run a full refresh of the warehouse."""
    warehouse = Warehouse(spark, arguments.warehouse)
    try:
        if arguments.dry_run:
            result = validate(warehouse, read_csv_extracts(spark, arguments.input))
        elif arguments.reports:
            result = load_and_publish(warehouse, arguments.input, arguments.reports)
        else:
            result = refresh(warehouse, arguments.input)
    except LoadValidationError as error:
        if arguments.violations:
            write_json_records(
                error.result.violations, arguments.violations, "violations"
            )
        raise
    _print_json_lines(result.summary())


def _require_loaded_warehouse(
    spark: SparkSession, arguments: argparse.Namespace
) -> Warehouse:
    warehouse = Warehouse(spark, arguments.warehouse)
    if not warehouse.is_loaded():
        raise CommandError(f"No load into {arguments.warehouse} has finished.")
    return warehouse


def _read_star_schema(spark: SparkSession, arguments: argparse.Namespace) -> StarSchema:
    return (
        Database(spark, arguments.url).read()
        if arguments.url
        else _require_loaded_warehouse(spark, arguments).read()
    )


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Count the inserts, deletes and updates a full reload would make, without applying them."""
    changes_df = reload_changes(
        _require_loaded_warehouse(spark, arguments),
        Extracts.from_parquet(spark, arguments.input),
    )
    if arguments.output:
        changes_df = replace_table(changes_df, arguments.output, "reload_changes")
    _print_json_lines(
        changes_df.groupBy("table_name", "change_type")
        .count()
        .orderBy("table_name", "change_type")
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a new full extract into the warehouse, preserving existing keys and unchanged facts."""
    warehouse = _require_loaded_warehouse(spark, arguments)
    merge_extracts(warehouse, Extracts.from_parquet(spark, arguments.input))
    _print_json_lines(compute_control_totals(warehouse.read()))


def _register_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Register the five tables as persistent catalog tables that later loads keep up to date."""
    _require_loaded_warehouse(spark, arguments).add_to_catalog(arguments.database)


def _append(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Append new certificates from the update feed to the warehouse."""
    appended_df = append_new_certificates(
        _require_loaded_warehouse(spark, arguments),
        Extracts.from_parquet(spark, arguments.input),
    )
    _print_json_lines(appended_df.selectExpr("count(*) AS appended_facts"))


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print one of the summary reports."""
    _print_json_lines(
        PUBLISHED_REPORTS[arguments.name].records(
            WarehouseSource(_read_star_schema(spark, arguments))
        )
    )


def _search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print one page of the debt records that match the filters."""
    try:
        search = Search(
            **_provided_options(arguments, [field.name for field in fields(Search)])
        )
    except ValueError as error:
        raise CommandError(error) from error
    _print_json_lines(
        one_page(
            WarehouseSource(_read_star_schema(spark, arguments)),
            search,
            arguments.as_of_year,
        )
    )


def _debtor(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the first-listed debtor of a certificate."""
    if not _print_json_lines(
        first_debtors(_read_star_schema(spark, arguments), arguments.number)
    ):
        raise CommandError(
            f"Certificate {arguments.number} is unknown or has no debtor."
        )


def _export_to_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Export the warehouse to a relational database with key constraints, and print the target's control totals."""
    database = Database(spark, arguments.url)
    load_constrained(database, _require_loaded_warehouse(spark, arguments).read())
    _print_json_lines(compute_control_totals(database.read()))


def _scan_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Parse certificate files with varying layouts and quarantine invalid lines."""
    scanned_df = scan_folder(spark, arguments.input, CERTIFICATE_FIELDS)
    records_df = replace_table(
        quarantine_rejected(scanned_df, arguments.output), arguments.output, "records"
    )
    _print_json_lines(
        records_df.selectExpr("count(*) AS records", "count_if(rejected) AS rejected")
    )


def _ingest_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Ingest the certificate files that have landed since the last run, exactly once."""
    lines_df = CsvIngestion(spark, arguments.output).catch_up(
        stream_landing_files(spark, arguments.input)
    )
    _print_json_lines(lines_df.groupBy("outcome").count().orderBy("outcome"))


def _bucket(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write the deduplicated extracts as bucketed catalog tables that join without a shuffle."""
    BucketedLedger.store(
        Extracts.from_parquet(spark, arguments.input),
        arguments.output,
        arguments.prefix,
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a job on Parquet extracts; 'run --help' lists the jobs."""
    job = get_job_registry()[arguments.job]
    options = _provided_options(arguments, ["location", "as_of_year", "as_of"])
    job_params = inspect.signature(job).parameters
    if "location" in job_params and arguments.output:
        options.setdefault("location", f"{arguments.output}/{arguments.job}")
    unsupported_options = sorted(set(options) - set(job_params))
    if unsupported_options:
        raise CommandError(
            f"{arguments.job} takes no {' or '.join(unsupported_options)}."
        )
    result_df = job(spark, arguments.input, **options)
    if arguments.output:
        replace_table(result_df, arguments.output, f"{arguments.job}.parquet")
    else:
        result_df.show(truncate=60)
