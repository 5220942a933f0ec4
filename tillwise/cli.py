"""Command-line interface. The exit status is 0 only if the command completed."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillwise.jobs.publishing import get_report_table
from tillwise.plans.catalog import Query, all_queries
from tillwise.sources.inputs import SchemaMismatch
from tillwise.sources.versioned import VerificationFailed

_log = logging.getLogger("tillwise")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI for the retail queries and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail transaction analytics"
    )
    return run_command(parser, all_queries(), argv, default="full_analytics_run")


def run_command(
    parser: argparse.ArgumentParser,
    queries: Mapping[str, Query],
    argv: Sequence[str] | None,
    default: str | None = None,
) -> int:
    """List the given queries or run one of them, and return the exit status."""
    _add_subcommands(parser, queries, default)
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = [
            f"{name:32} {inspect.getdoc(q).splitlines()[0]}\n"
            for name, q in queries.items()
        ]
        print("".join(lines), end="")
        return 0

    query_params = inspect.signature(queries[args.query]).parameters
    if args.strict and "strict" not in query_params:
        parser.error(f"{args.query} has no strict mode")
    options = {"output_dir": args.output, "strict": args.strict}
    options = {name: value for name, value in options.items() if name in query_params}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillwise {args.query}").getOrCreate()
    try:
        result_df = queries[args.query](spark, args.input, **options)
        if args.output:
            table = get_report_table(spark, args.output, args.query)
            table.replace(result_df)
            _log.info("Stored %s in %s", args.query, table.plain_path())
            result_df = table.read()
        result_df.show(args.rows, truncate=40)
    except (SchemaMismatch, VerificationFailed, PySparkException) as exc:
        _log.error("%s failed: %s", args.query, exc)
        return 1
    return 0


def _add_subcommands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Query], default: str | None
) -> None:
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")
    run_parser = subparsers.add_parser("run", help="run one query")
    query_kwargs = (
        {"nargs": "?", "default": default, "help": f"default: {default}"}
        if default
        else {}
    )
    run_parser.add_argument("query", choices=queries, metavar="query", **query_kwargs)
    run_parser.add_argument(
        "--input", required=True, help="folder with the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the result, its companions and any job state"
    )
    run_parser.add_argument(
        "--rows", type=int, default=30, help="rows of the result to print"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed timestamp"
    )
