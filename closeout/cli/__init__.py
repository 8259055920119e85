"""Command-line interface. `closeout --help` lists the commands."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

import closeout
from closeout.cli import reading, recovery, runs, upkeep
from closeout.cli.common import assignment
from closeout.errors import CloseoutError
from closeout.session import start_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="closeout", description=closeout.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=assignment,
        metavar="SPARK_SETTING=VALUE",
    )
    parser.add_argument(
        "--verbose",
        action="store_true",
        help="report the progress of runs on standard error",
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    for group in (upkeep, runs, reading, recovery):
        group.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a job rejected its input or rolled back."""
    args = build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger(closeout.__name__).setLevel(logging.INFO)
    try:
        args.handler(start_session(dict(args.conf)), args)
    except (CloseoutError, FileNotFoundError) as error:
        print(f"closeout: {error}", file=sys.stderr)
        return 1
    return 0
