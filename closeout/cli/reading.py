"""Read-only commands."""

from __future__ import annotations

from argparse import Namespace
from inspect import signature
from types import ModuleType

from pyspark.sql import SparkSession

from closeout import models, rehearsals, reports
from closeout.cli.common import (
    Commands,
    Handler,
    add_command,
    add_output_options,
    open_store,
    output,
    typed_assignment,
)
from closeout.errors import CloseoutError
from closeout.jobs.audit import diff_versions
from closeout.operators.changes import explode_cell_diffs
from closeout.reports.run_logs import summarize_runs
from closeout.reports.summaries import compare_counts
from closeout.schema import LINE_ID
from closeout.sources.run_log import read_run_logs


def add_commands(commands: Commands) -> None:
    _add_catalog_command(commands, "report", report, reports, "source")
    _add_catalog_command(commands, "rehearse", rehearse, rehearsals, "data")
    _add_catalog_command(commands, "model", model, models, "source")

    parser = add_command(commands, "verify", verify, "source")
    parser.add_argument("--line", type=int, help="only the line with this id")
    parser.add_argument(
        "--order", type=int, help="only the lines of the order with this id"
    )
    add_output_options(parser)

    parser = add_command(commands, "sql", sql, "source")
    parser.add_argument("select", help="a query in which :NAME stands for a parameter")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=typed_assignment,
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--version",
        type=int,
        help="version of the store to read (default: the current one)",
    )
    add_output_options(parser)

    parser = add_command(commands, "table", table, "store")
    parser.add_argument(
        "name", help="a table of the current version, such as one that a stream keeps"
    )
    add_output_options(parser)

    parser = add_command(commands, "diff", diff, "store")
    parser.add_argument("old", type=int, help="number of the earlier version")
    parser.add_argument("new", type=int, help="number of the later version")
    add_output_options(parser)

    add_output_options(add_command(commands, "runs", past_runs, "store"))


def report(spark: SparkSession, args: Namespace) -> None:
    """Show a report."""
    _run_catalog_query(reports, spark, args.source, args)


def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a scratch store and show what it published."""
    _run_catalog_query(rehearsals, spark, args.data, args)


def model(spark: SparkSession, args: Namespace) -> None:
    """Fit a model and show its scores."""
    _run_catalog_query(models, spark, args.source, args)


def verify(spark: SparkSession, args: Namespace) -> None:
    """Show the finalization state of lines. With --order, also check that order's counter."""
    output(
        reports.verify_lines(spark, args.source, args.line, args.order).orderBy(
            LINE_ID
        ),
        args,
    )
    if args.order is not None:
        reports.verify_orders(spark, args.source, args.order).show(truncate=False)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc read-only SQL query on the three core tables."""
    output(
        reports.run_parameterized_query(
            spark, args.source, args.select, dict(args.set), args.version
        ),
        args,
    )


def table(spark: SparkSession, args: Namespace) -> None:
    """Show a table from the store's current version."""
    output(open_store(spark, args).current().read_named(args.name), args)


def diff(spark: SparkSession, args: Namespace) -> None:
    """Compare two versions of a store, showing summary counts and cell-level differences."""
    old, new = map(open_store(spark, args).version, (args.old, args.new))
    compare_counts(old, new).orderBy("metric").show(truncate=False)
    output(explode_cell_diffs(diff_versions(old, new)), args)


def past_runs(spark: SparkSession, args: Namespace) -> None:
    """List the runs recorded in a store's logs, latest first."""
    output(
        summarize_runs(read_run_logs(spark, f"{args.store}/logs")).orderBy(
            "started_at", ascending=False
        ),
        args,
    )


def _add_catalog_command(
    commands: Commands, name: str, handler: Handler, package: ModuleType, place: str
) -> None:
    parser = add_command(commands, name, handler, place)
    parser.add_argument(
        "name", choices=package.__all__, metavar="name", help=", ".join(package.__all__)
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=typed_assignment,
        metavar="ARGUMENT=VALUE",
    )
    add_output_options(parser)


def _run_catalog_query(
    package: ModuleType, spark: SparkSession, location: str, args: Namespace
) -> None:
    query = getattr(package, args.name)
    kwargs = dict(args.set)
    try:
        signature(query).bind(spark, location, **kwargs)
    except TypeError as error:
        raise CloseoutError(f"{args.name}: {error}") from None
    output(query(spark, location, **kwargs), args)
