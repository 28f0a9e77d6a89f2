"""Command-line interface for loading feeds, reading loaded tables and running built-in queries."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.catalogue import TOPICS, get_all_queries, get_topic_queries
from skyledger.loads.prepared import create_tables
from skyledger.loads.runs import RunResult, load_feeds, resume_load
from skyledger.loads.store import MissingTableError, Store
from skyledger.loads.targets import DELAYED_FLIGHTS, TARGETS
from skyledger.session import build_session
from skyledger.sinks.database import Database, credentials_from_environment

_TARGETS_BY_NAME = {target.name: target for target in TARGETS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    database_parser = argparse.ArgumentParser(add_help=False)
    database_parser.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="one of Spark's JDBC options, such as driver, batchsize or numPartitions; may be repeated",
    )
    store_parser = argparse.ArgumentParser(add_help=False, parents=[database_parser])
    store_parser.add_argument(
        "--store", required=True, help="folder of the loaded tables"
    )
    store_parser.add_argument("--jdbc-url", help="database that also holds them")
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="new folder for all result rows; without it, the first rows are shown",
    )
    output_parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="format of --output",
    )
    output_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to show"
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("create-tables", _handle_create_tables, database_parser).add_argument(
        "--jdbc-url", required=True, help="the database"
    )
    load_parser = add_command("load", _handle_load, store_parser)
    load_parser.add_argument(
        "--positions",
        required=True,
        help="JSON file, folder or pattern of position reports",
    )
    load_parser.add_argument(
        "--schedule",
        required=True,
        help="JSON file, folder or pattern of flight records",
    )
    add_command("resume", _handle_resume, store_parser).add_argument("run_id")
    results_parser = add_command(
        "results", _handle_results, store_parser, output_parser
    )
    results_parser.add_argument(
        "--table", default=DELAYED_FLIGHTS.name, choices=list(_TARGETS_BY_NAME)
    )
    query_parser = add_command("query", _handle_query, output_parser)
    query_parser.add_argument("name", choices=list(get_all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the archived tables"
    )
    add_command("list", _handle_list)
    return parser


def _parse_key_value(option: str) -> tuple[str, str]:
    name, separator, value = option.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _handle_create_tables(arguments: argparse.Namespace) -> int:
    """Create the five target tables in a database, using unquoted identifiers."""
    create_tables(build_session(), _build_database(arguments))
    return 0


def _handle_load(arguments: argparse.Namespace) -> int:
    """Append both JSON feeds to the five target tables."""
    return _report_run_result(
        load_feeds(_build_store(arguments), arguments.positions, arguments.schedule)
    )


def _handle_resume(arguments: argparse.Namespace) -> int:
    """Resume an interrupted load."""
    return _report_run_result(resume_load(_build_store(arguments), arguments.run_id))


def _handle_results(arguments: argparse.Namespace) -> int:
    """Read a loaded table, by default the delay counts."""
    try:
        return _output_results(
            _build_store(arguments).read(_TARGETS_BY_NAME[arguments.table]), arguments
        )
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return 1


def _handle_query(arguments: argparse.Namespace) -> int:
    """Run a query over the archived tables."""
    return _output_results(
        get_all_queries()[arguments.name](build_session(), arguments.data), arguments
    )


def _handle_list(_: argparse.Namespace) -> int:
    """List the available queries."""
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _build_database(arguments: argparse.Namespace) -> Database:
    return Database(
        arguments.jdbc_url, credentials_from_environment() | dict(arguments.jdbc_option)
    )


def _build_store(arguments: argparse.Namespace) -> Store:
    return Store(
        build_session(),
        arguments.store,
        _build_database(arguments) if arguments.jdbc_url else None,
    )


def _report_run_result(result: RunResult) -> int:
    print(
        json.dumps(
            {"success": result.success, "run_id": result.run_id, "error": result.error}
        )
    )
    return 0 if result.success else 1


def _output_results(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        df.write.save(arguments.output, arguments.format, header=True)
    else:
        df.show(arguments.show, truncate=False)
    return 0
