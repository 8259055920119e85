"""Commands for store setup and unattended maintenance."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from closeout.cli.common import Commands, add_command, open_store
from closeout.errors import CloseoutError
from closeout.jobs.backfill import backfill
from closeout.jobs.batches import BATCHED_LINES, work_off_backlog
from closeout.jobs.compaction import compact
from closeout.jobs.concurrent import finalize_approved
from closeout.jobs.database import import_database
from closeout.jobs.log_ingest import ingest_logs
from closeout.jobs.maintenance import run_maintenance
from closeout.jobs.validation import check_primary_keys, validate
from closeout.schema import INVENTORY_LOG, LINE_LOG, RUN_LOG_LINES
from closeout.sources.database import Database
from closeout.sources.run_log import read_run_logs
from closeout.sources.store import Store, open_snapshot
from closeout.streaming.inventory_feed import (
    ContinuousFinalizationJob,
    OverduePlaceholdersJob,
)
from closeout.streaming.ledger_feed import ReceiptStatusJob, ReceivingSessionsJob
from closeout.streaming.line_feed import (
    OrderCountersJob,
    PrematureFinalizationAlertsJob,
)
from closeout.streaming.run_log_feed import RunActivityJob

STREAMING_JOBS = {
    job.name: job
    for job in (
        ContinuousFinalizationJob,
        OrderCountersJob,
        OverduePlaceholdersJob,
        PrematureFinalizationAlertsJob,
        ReceiptStatusJob,
        ReceivingSessionsJob,
        RunActivityJob,
    )
}


def add_commands(commands: Commands) -> None:
    add_command(commands, "init", init, "store", "data")
    add_command(commands, "import", import_tables, "store")
    parser = add_command(commands, "validate", validate_tables, "data")
    parser.add_argument(
        "--findings", required=True, help="new folder for the table of findings"
    )
    add_command(commands, "maintain", maintenance, "store")
    parser = add_command(commands, "finalize-batches", finalize_batches, "store")
    parser.add_argument(
        "--batches", type=int, default=5, help="number of runs to aim for (default: 5)"
    )
    parser = add_command(commands, "finalize-approved", finalize_plan, "store")
    parser.add_argument(
        "--plan", required=True, help="plan folder that a dry run printed"
    )
    parser = add_command(commands, "ingest-logs", ingest, "store")
    parser.add_argument("--logs", required=True, help="folder of text logs")
    add_command(commands, "backfill", backfill_log, "store", "data")
    add_command(commands, "compact", compact_table, "store").add_argument(
        "name", help="a table of the current version"
    )

    parser = add_command(commands, "stream", stream, "store", "data")
    parser.add_argument("--job", required=True, choices=STREAMING_JOBS)
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )
    parser.add_argument("--max-files", type=int, help="most feed files per micro-batch")
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="when the snapshot was taken, for finalizing",
    )


def init(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from a directory of Parquet tables, leaving the files in place."""
    check_primary_keys(open_snapshot(spark, args.data))
    print(f"Created {Store.create(spark, args.store, args.data).root}")


def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import the three core tables from the source database as a new version."""
    print(
        f"Published version {import_database(Database.from_settings(spark), open_store(spark, args)).version}"
    )


def validate_tables(spark: SparkSession, args: Namespace) -> None:
    """Validate schemas and keys, and report rows that violate a data quality rule."""
    findings = validate(open_snapshot(spark, args.data), args.findings)
    findings.rows.groupBy("table_name", "rule_name").count().orderBy(
        "table_name", "rule_name"
    ).show(truncate=False)


def maintenance(spark: SparkSession, args: Namespace) -> None:
    """Back up, finalize, remediate and recount, or resume an interrupted cycle."""
    store = open_store(spark, args)
    cycle = run_maintenance(store, use_inventory_log=store.current().has(INVENTORY_LOG))
    print(
        f"Backup: {cycle.backup}",
        *[f"{name}: version {stage.version}" for name, stage in cycle.stages.items()],
        sep="\n",
    )


def finalize_batches(spark: SparkSession, args: Namespace) -> None:
    """Finalize a large backlog in batches."""
    batched_lines = work_off_backlog(open_store(spark, args), args.batches).read(
        BATCHED_LINES
    )
    batched_lines.groupBy("batch_no").count().orderBy("batch_no").show(args.batches)


def finalize_plan(spark: SparkSession, args: Namespace) -> None:
    """Finalize the lines from an earlier dry run that still qualify, allowing for concurrent writers."""
    result = finalize_approved(open_store(spark, args), spark.read.parquet(args.plan))
    print(*result.summary(), f"Log: {result.log.path}", sep="\n")


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load text logs into a typed table."""
    print(
        f"The table holds {ingest_logs(open_store(spark, args), read_run_logs(spark, args.logs)).count()} lines"
    )


def backfill_log(spark: SparkSession, args: Namespace) -> None:
    """Backfill a copy of the order line change log from the run logs. Use a dedicated store."""
    source = open_snapshot(spark, args.data)
    appended = backfill(
        open_store(spark, args), source.read(LINE_LOG), source.read(RUN_LOG_LINES)
    )
    print(f"Added {appended.count} entries")


def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a table that has accumulated many small files."""
    print(f"Published version {compact(open_store(spark, args), args.name).version}")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class = STREAMING_JOBS[args.job]
    if (job_class is ContinuousFinalizationJob) != (args.since is not None):
        raise CloseoutError(
            f"--since and --job {ContinuousFinalizationJob.name} go together"
        )
    options = {} if args.since is None else {"since": args.since}
    job_class(open_store(spark, args), args.data, **options).start(
        args.every, args.max_files
    ).awaitTermination()
