"""Backup, restore and point-in-time recovery commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import SparkSession

from closeout.cli.common import (
    Commands,
    add_command,
    add_safety_options,
    is_confirmed,
    open_store,
)
from closeout.jobs.audit import diff_versions
from closeout.jobs.backup import (
    export_backup,
    prove_backup,
    recover_to,
    restore_backup,
    restore_version,
)
from closeout.jobs.database import restore_database
from closeout.schema import CHANGE_LOGS, CORE_TABLES, DATABASE_TABLES
from closeout.sources.database import Database
from closeout.sources.locations import open_source
from closeout.sources.scratch import WriteResult, new_output_path
from closeout.sources.sql_dump import read_dump
from closeout.sources.store import Store, open_snapshot


def add_commands(commands: Commands) -> None:
    parser = add_command(commands, "backup", backup, "source")
    parser.add_argument("--to", required=True, help="folder of backups")
    parser.add_argument(
        "--all",
        action="store_true",
        help="also the inventory links, the ledger and the change logs",
    )
    parser.add_argument(
        "--prove",
        action="store_true",
        help="restore the backup on the side, and compare all values",
    )

    add_command(commands, "versions", versions, "store")
    add_command(commands, "restore-version", go_back, "store").add_argument(
        "version", type=int
    )
    _add_backup_options(
        add_command(commands, "restore", restore, "store"), dry_run=True
    )
    _add_backup_options(
        add_command(commands, "restore-database", restore_whole), dry_run=False
    )

    parser = add_command(commands, "recover", recover, "store", "data")
    _add_backup_options(parser, dry_run=False)
    parser.add_argument(
        "--taken-at",
        type=datetime.fromisoformat,
        required=True,
        help="when the backup was taken",
    )
    parser.add_argument(
        "--to", type=datetime.fromisoformat, required=True, help="the moment to recover"
    )


def backup(spark: SparkSession, args: Namespace) -> None:
    """Export the tables as a SQL dump to a new backup directory."""
    source = open_source(spark, args.source)
    backup_dir = export_backup(
        source, args.to, DATABASE_TABLES if args.all else CORE_TABLES, packed=args.all
    )
    if args.prove:
        prove_backup(source, backup_dir, Store.scratch(spark))
    print(backup_dir)


def versions(spark: SparkSession, args: Namespace) -> None:
    """List the published versions."""
    for version, action in open_store(spark, args).history():
        print(version, action)


def go_back(spark: SparkSession, args: Namespace) -> None:
    """Restore the tables to an earlier version."""
    print(
        f"Published version {restore_version(open_store(spark, args), args.version).version}"
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the three core tables from a SQL backup."""
    store = open_store(spark, args)
    dump = read_dump(spark, args.backup)
    if not (args.dry_run or is_confirmed(args, "This replaces all three tables.")):
        return
    current = store.current()
    restored = restore_backup(store, dump, args.dry_run)
    _print_row_counts(restored.row_counts, restored.rejected)
    if args.dry_run and all(map(current.keeps, CORE_TABLES)):
        diff_versions(current, restored.tables).groupBy(
            "table_name", "change"
        ).count().sort("table_name").show()
    print(
        "Dry run: nothing was published"
        if args.dry_run
        else f"Published version {restored.tables.version}"
    )


def restore_whole(spark: SparkSession, args: Namespace) -> None:
    """Restore a full dump, including its DDL, into the source database."""
    database = Database.from_settings(spark)
    dump = read_dump(spark, args.backup)
    if is_confirmed(
        args,
        "This runs the dump's statements on the source database and overwrites its tables.",
    ):
        restored = restore_database(
            database, dump, new_output_path(spark, "rejected-inserts")
        )
        _print_row_counts(restored.row_counts, restored.rejected)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Recover lines and inventory to a point in time, from a backup and the change logs in a data directory."""
    dump = read_dump(spark, args.backup)
    source = open_snapshot(spark, args.data)
    if is_confirmed(args, "This replaces lines and inventory."):
        change_logs = {
            table: source.read(log_table) for table, log_table in CHANGE_LOGS.items()
        }
        recovered = recover_to(
            open_store(spark, args), dump, change_logs, args.taken_at, args.to
        )
        _print_row_counts(recovered.row_counts, recovered.rejected)
        print(f"Published version {recovered.tables.version}")


def _add_backup_options(parser: ArgumentParser, dry_run: bool) -> None:
    parser.add_argument("--backup", required=True, help="SQL file, or folder of them")
    add_safety_options(parser, dry_run)


def _print_row_counts(row_counts: Mapping[str, int], rejected: WriteResult) -> None:
    for table_name, row_count in row_counts.items():
        print(f"{table_name}: {row_count} rows")
    print(f"Inserts set aside: {rejected.count}, in {rejected.path}")
