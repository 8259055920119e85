"""Argument parsing and console I/O helpers shared by the commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace, _SubParsersAction
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from closeout.errors import CloseoutError
from closeout.jobs.confirmation import ask_confirmation
from closeout.sources.locations import LIVE_DATABASE
from closeout.sources.store import Store

Commands = _SubParsersAction
Handler = Callable[[SparkSession, Namespace], None]

_PATH_ARG_HELP = {
    "store": "folder of the store",
    "data": "data folder or store to read",
    "source": f"data folder or store to read, or {LIVE_DATABASE} for the source database",
}


def add_command(
    commands: Commands, name: str, handler: Handler, *path_args: str
) -> ArgumentParser:
    """Register a subcommand with the positional arguments `path_args`, using the handler's docstring as help text."""
    parser = commands.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for path_arg in path_args:
        parser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
    return parser


def add_safety_options(parser: ArgumentParser, dry_run: bool = True) -> None:
    if dry_run:
        parser.add_argument(
            "--dry-run",
            action="store_true",
            help="say what would happen and change nothing",
        )
    parser.add_argument(
        "--no-confirm", action="store_true", help="do not ask before changing anything"
    )


def add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print without --out (default: 50)"
    )


def open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store)


def ask(question: str) -> str:
    try:
        return input(question)
    except EOFError:
        raise CloseoutError(
            "Nobody can confirm this here; pass --no-confirm to run unattended"
        ) from None


def is_confirmed(args: Namespace, message: str) -> bool:
    return args.no_confirm or ask_confirmation(ask, message)


def output(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


def assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def typed_assignment(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, converting VALUE to a boolean, number or datetime if possible. Single quotes force a string."""
    name, value = assignment(text)
    if len(value) > 1 and value[0] == value[-1] == "'":
        return name, value[1:-1]
    for parse in (
        {"true": True, "false": False}.__getitem__,
        int,
        Decimal,
        datetime.fromisoformat,
    ):
        try:
            return name, parse(value)
        except (KeyError, ValueError, ArithmeticError):
            continue
    return name, value
