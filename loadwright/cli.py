"""Command-line interface. A TABLE is a catalog name, or a path if it contains a slash."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans.indicators.build import (
    build_indicators,
    load_users_and_indicators,
)
from loadwright.plans.localities.fetch import Endpoint, fetch_places, refresh_localities
from loadwright.plans.localities.load import load_localities
from loadwright.plans.migration.report import build_report_for_tables
from loadwright.plans.migration.transfer import Export, import_exports
from loadwright.plans.payments.fields import FILE_NAME
from loadwright.plans.payments.intake import Intake, run_intake
from loadwright.plans.payments.polling import generate_poll_times, watch_file
from loadwright.plans.users.crawl import crawl_users
from loadwright.plans.users.fetch import fetch_pages
from loadwright.plans.users.load import load_users
from loadwright.session import get_session
from loadwright.sinks.tables import Table, open_table
from loadwright.sources.http import CallPolicy, Service
from loadwright.sources.inbox import Inbox
from loadwright.sources.tables import SCHEMAS, scan_table
from loadwright.streaming.payment_files import route_files
from loadwright.streaming.runtime import AVAILABLE_NOW, POLL_INTERVAL

MAX_DISPLAY_ROWS = 50

_DOMAINS = ("users", "localities", "indicators", "payments", "migration")
_QUERY_MODULES = (
    *(
        f"plans.{domain}.{module}"
        for domain in _DOMAINS
        for module in ("queries", "steps")
    ),
    "streaming.queries",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("loadwright").setLevel(logging.INFO)
    spark = get_session()
    result_df = args.run(spark, args)
    if result_df is not None and args.output:
        open_table(spark, args.output).replace(result_df)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all functions that run a job or step on a dataset folder, keyed by name."""
    modules = [import_module(f"loadwright.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("loadwright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option, metavar in required_options.items():
            subparser.add_argument(
                "--" + option.replace("_", "-"), required=True, metavar=metavar
            )
        if handler.__annotations__["return"] is DataFrame:
            subparser.add_argument(
                "--output", metavar="TABLE", help="store the result, don't show it"
            )
        subparser.set_defaults(run=handler)
        return subparser

    response_options = {"state_responses": "TABLE", "city_responses": "TABLE"}
    url_options = {"states_url": "URL", "cities_url": "URL"}
    location_options = {"countries": "TABLE", **url_options, **response_options}
    for fetch_parser, default_retries in (
        (add_command("fetch-users", _fetch_users, pages="TABLE", responses="TABLE"), 3),
        (
            add_command(
                "crawl-users", _crawl_users, directories="TABLE", responses="TABLE"
            ),
            0,
        ),
        (add_command("fetch-places", _fetch_places, **location_options), 0),
        (
            add_command(
                "refresh-localities",
                _refresh_localities,
                **location_options,
                table="TABLE",
                rejects="TABLE",
            ),
            0,
        ),
    ):
        fetch_parser.add_argument(
            "--run-no",
            type=int,
            default=1,
            help="a new one asks afresh, the same resumes",
        )
        fetch_parser.add_argument(
            "--timeout", type=float, default=CallPolicy.timeout_s, metavar="SECONDS"
        )
        fetch_parser.add_argument(
            "--max-in-flight", type=int, default=CallPolicy.max_in_flight
        )
        fetch_parser.add_argument("--retries", type=int, default=default_retries)

    user_load_options = {"responses": "TABLE", "users": "TABLE", "rejects": "TABLE"}
    add_command("load-users", _load_users, **user_load_options).add_argument(
        "--pulls", type=int, nargs="+"
    )
    add_command(
        "load-localities",
        _load_localities,
        **response_options,
        table="TABLE",
        rejects="TABLE",
    )
    add_command(
        "build-indicators", _build_indicators, users="TABLE", indicators="TABLE"
    )
    add_command(
        "users-to-indicators",
        _users_to_indicators,
        **user_load_options,
        indicators="TABLE",
    )

    ingest_parser = add_command(
        "take-payments", _take_payments, folder="PATH", table="TABLE"
    )
    ingest_parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="by default, now"
    )
    watch_parser = add_command(
        "watch-payments",
        _watch_payments,
        inbox="PATH",
        table="TABLE",
        archive_base="PATH",
        unreadable="TABLE",
        checkpoint="PATH",
    )
    watch_parser.add_argument(
        "--drain", action="store_true", help="take what has arrived, then stop"
    )
    poll_parser = add_command(
        "poll-payments", _poll_payments, folder="PATH", table="TABLE"
    )
    poll_parser.add_argument("--once", action="store_true", help="poll now, then stop")
    for subparser in (ingest_parser, watch_parser, poll_parser):
        subparser.add_argument("--file-name", default=FILE_NAME)

    migration_options = {"source": "TABLE", "target": "TABLE"}
    add_command(
        "import-exports",
        _import_exports,
        source_csv="PATH",
        target_csv="PATH",
        **migration_options,
    )
    add_command("reconcile", _reconcile, **migration_options)

    query_parser = add_command("query", _query, data_dir="PATH")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _policy(args: argparse.Namespace) -> CallPolicy:
    return CallPolicy(args.timeout, args.max_in_flight, args.retries)


def _open_append_table(spark: SparkSession, name_or_path: str) -> Table:
    return open_table(spark, name_or_path, in_parts=True)


def _build_location_endpoints(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Endpoint, Endpoint]:
    return (
        Endpoint(
            args.states_url, Service(), _open_append_table(spark, args.state_responses)
        ),
        Endpoint(
            args.cities_url, Service(), _open_append_table(spark, args.city_responses)
        ),
    )


def _fetch_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """GET each listed page from the live users API and store the raw responses."""
    pages_df = scan_table(spark, args.pages)
    responses_table = _open_append_table(spark, args.responses)
    responses_df = fetch_pages(
        pages_df, Service(), responses_table, _policy(args), args.run_no
    )
    return responses_df.groupBy("pull_id", "status").count()


def _crawl_users(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch and store the missing pages of the listed directories, and list those still incomplete."""
    directories_df = scan_table(spark, args.directories)
    responses_table = _open_append_table(spark, args.responses)
    return crawl_users(
        directories_df, Service(), args.run_no, responses_table, _policy(args)
    )


def _fetch_places(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """POST to the live places API for each country's states and cities, and store the raw responses."""
    countries_df = scan_table(spark, args.countries)
    return fetch_places(
        countries_df,
        *_build_location_endpoints(spark, args),
        _policy(args),
        args.run_no,
    )


def _refresh_localities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refetch states and cities, reload the localities table, and list the rejected countries."""
    countries_df = scan_table(spark, args.countries)
    rejects_table = _open_append_table(spark, args.rejects)
    endpoints = _build_location_endpoints(spark, args)
    report = refresh_localities(
        countries_df, *endpoints, args.run_no, args.table, rejects_table, _policy(args)
    )
    return report.rejected_countries


def _load_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the users table with each valid pull, in order."""
    users_table = open_table(spark, args.users)
    rejects_table = _open_append_table(spark, args.rejects)
    load_users(
        scan_table(spark, args.responses), users_table, rejects_table, args.pulls
    )


def _load_localities(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the localities of each valid country, and list the rejected countries."""
    response_dfs = scan_table(spark, args.state_responses), scan_table(
        spark, args.city_responses
    )
    tables = _open_append_table(spark, args.table), _open_append_table(
        spark, args.rejects
    )
    return load_localities(*response_dfs, *tables).rejected_countries


def _build_indicators(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create the indicator table from a users table if it does not already exist."""
    return build_indicators(spark, args.users, args.indicators)


def _users_to_indicators(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the users, then build the indicators."""
    tables = (
        open_table(spark, args.users),
        _open_append_table(spark, args.rejects),
        open_table(spark, args.indicators),
    )
    return load_users_and_indicators(scan_table(spark, args.responses), *tables)


def _take_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the payments file once: into the table on weekdays, into the archive on weekends."""
    run_time = args.run_time or datetime.now()
    result = run_intake(spark, args.folder, args.file_name, args.table, run_time)
    print(
        f"{result.archive_name or result.outcome}: {result.rows_read or 0} records taken"
    )


def _poll_payments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest each new version of a payments file that is overwritten in place."""
    poll_times = [datetime.now()] if args.once else generate_poll_times()
    return watch_file(spark, args.folder, args.file_name, args.table, poll_times)


def _watch_payments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest every payments file that arrives in a subfolder of the inbox."""
    inbox = Inbox(spark, args.inbox, args.file_name)
    intake = Intake(open_table(spark, args.table), args.archive_base, args.file_name)
    unreadable_table = _open_append_table(spark, args.unreadable)
    trigger = AVAILABLE_NOW if args.drain else POLL_INTERVAL
    route_files(
        inbox, intake, unreadable_table, args.checkpoint, trigger
    ).awaitTermination()


def _import_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the source and migrated applications from their CSV exports."""
    source = Export(args.source_csv, SCHEMAS["application_source"], args.source)
    target = Export(args.target_csv, SCHEMAS["application_target"], args.target)
    import_exports(spark, [source, target])


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile a migrated table against its source."""
    report_df = build_report_for_tables(spark, args.source, args.target)
    return report_df.orderBy(
        report_df.check_name == "income_factor", "check_name", "category", "factor"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a dataset folder."""
    return discover_queries()[args.name](spark, args.data_dir)
