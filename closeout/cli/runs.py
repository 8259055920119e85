"""Commands that apply a single planned change to the purchasing tables."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from closeout.cli.common import (
    Commands,
    Handler,
    add_command,
    add_safety_options,
    ask,
    open_store,
)
from closeout.errors import CloseoutError
from closeout.jobs.audit import record_audit
from closeout.jobs.confirmation import confirm_with_preview, show_preview
from closeout.jobs.runner import run
from closeout.jobs.write_back import run_in_database
from closeout.plans.catch_up import ChangeLogMerge, ReceiptPosting
from closeout.plans.change import PlannedChange
from closeout.plans.finalization import RULES, FullReceiptRule, PlaceholderRule
from closeout.plans.remediation import Remediation
from closeout.plans.repairs import CounterRepair, LinkCleanup
from closeout.schema import INVENTORY_LOG
from closeout.sources.database import Database
from closeout.sources.locations import LIVE_DATABASE, open_source


def add_commands(commands: Commands) -> None:
    parser = _add_run_command(commands, "finalize", finalize, in_database=True)
    parser.add_argument(
        "--rule",
        choices=RULES,
        default=PlaceholderRule.rule,
        help="how lines are selected",
    )
    parser.add_argument(
        "--order", type=int, help="only the lines of the order with this id"
    )
    parser.add_argument(
        "--limit", type=int, help="only the first so many selected lines"
    )
    parser.add_argument(
        "--include-partial",
        action="store_true",
        help="full-receipt rule: close short lines too",
    )

    parser = _add_run_command(commands, "remediate", remediate, in_database=True)
    parser.add_argument("--line", type=int, help="only the line with this id")

    _add_run_command(commands, "cleanup", cleanup)
    _add_run_command(commands, "recount", recount)
    for parser in (
        _add_run_command(commands, "merge", merge),
        _add_run_command(commands, "post-receipts", post_receipts),
    ):
        parser.add_argument(
            "--since",
            type=datetime.fromisoformat,
            required=True,
            help="when the snapshot was taken",
        )


def finalize(spark: SparkSession, args: Namespace) -> None:
    """Finalize received lines."""
    if args.include_partial and args.rule != FullReceiptRule.rule:
        raise CloseoutError(
            f"--include-partial goes with --rule {FullReceiptRule.rule}"
        )
    options = {"include_partial": True} if args.include_partial else {}
    _run(
        spark,
        args,
        RULES[args.rule](
            dry_run=args.dry_run, order_id=args.order, limit=args.limit, **options
        ),
    )


def remediate(spark: SparkSession, args: Namespace) -> None:
    """Reopen lines that were finalized with quantity still on order."""
    has_log = open_source(spark, args.store).has(INVENTORY_LOG)
    _run(
        spark,
        args,
        Remediation(dry_run=args.dry_run, line_id=args.line, use_inventory_log=has_log),
    )


def cleanup(spark: SparkSession, args: Namespace) -> None:
    """Complete partially applied finalizations."""
    _run(spark, args, LinkCleanup(dry_run=args.dry_run))


def recount(spark: SparkSession, args: Namespace) -> None:
    """Recompute order counters that have drifted."""
    _run(spark, args, CounterRepair(dry_run=args.dry_run))


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the change logs into lines and inventory."""
    _run(spark, args, ChangeLogMerge(dry_run=args.dry_run, since=args.since))


def post_receipts(spark: SparkSession, args: Namespace) -> None:
    """Post the ledger's new receipts to lines and placeholders."""
    _run(spark, args, ReceiptPosting(dry_run=args.dry_run, since=args.since))


def _add_run_command(
    commands: Commands, name: str, handler: Handler, in_database: bool = False
) -> ArgumentParser:
    parser = add_command(commands, name, handler, "store")
    add_safety_options(parser)
    parser.add_argument(
        "--audit",
        action="store_true",
        help="record every changed value in the store's audit table",
    )
    if in_database:
        parser.epilog = f"With {LIVE_DATABASE} in place of a store, the run changes the source database itself."
        parser.add_argument(
            "--logs", help="folder for the log of a run in the database"
        )
    return parser


def _run(spark: SparkSession, args: Namespace, change: PlannedChange) -> None:
    confirm = None if args.no_confirm else confirm_with_preview(ask, print)
    if args.store != LIVE_DATABASE:
        store = open_store(spark, args)
        result = run(store, change, confirm)
        if args.audit and result.published:
            record_audit(store, result)
    elif getattr(args, "logs", None) and not args.audit:
        result = run_in_database(
            Database.from_settings(spark), change, args.logs, confirm
        )
    else:
        raise CloseoutError(
            "Only finalize and remediate run in the database, with --logs and without --audit"
        )
    if change.dry_run:
        show_preview(result, print)
    print(
        *result.summary(),
        f"Plan: {result.plan.path}",
        f"Log: {result.log.path}",
        sep="\n",
    )
