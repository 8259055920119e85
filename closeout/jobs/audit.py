"""Audit table recording the old and new value of every cell changed by a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from closeout.jobs.runner import RunResult
from closeout.operators.changes import explode_cell_diffs, diff_rows
from closeout.operators.frames import union_by_name
from closeout.schema import BIGINT, CORE_TABLES, DATE, INT, TEXT, Table, declare_table
from closeout.sources.scratch import write_table
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import Store

AUDIT = declare_table(
    "audit",
    5,
    run_date=DATE,
    run_no=INT,
    table_name=TEXT,
    row_id=BIGINT,
    column_name=TEXT,
    change=TEXT,
    old_value=TEXT,
    new_value=TEXT,
)


def diff_versions(old: Snapshot, new: Snapshot) -> DataFrame:
    """Compare two versions of the core tables with `diff_rows`, covering every column in either schema.

    Data files shared by both versions are skipped.
    """

    def diff_table(declared_table: Table) -> DataFrame:
        fields = {
            field.name: field
            for snapshot in (old, new)
            for field in snapshot.whole(declared_table).schema
        }
        table = declared_table.stored_as(StructType(list(fields.values())))
        return diff_rows(
            table, old.read_unshared(table, new), new.read_unshared(table, old)
        )

    return union_by_name(map(diff_table, CORE_TABLES))


def record_audit(store: Store, result: RunResult) -> DataFrame:
    """Append a run's changes to the store's audit table, partitioned by run date and number, and return them.

    Changes are derived by diffing all columns of the two versions rather than from the plan, so
    unintended changes are captured too.
    """
    changes = explode_cell_diffs(diff_versions(result.before, result.after))
    partition = f"run_date={result.log.run_date}/run_no={result.log.run_no}"
    return write_table(changes, f"{store.root}/{AUDIT.name}/{partition}").rows


def read_audit(store: Store) -> DataFrame:
    """Read the audit rows of all runs. Filtering on `run_date` or `run_no` enables partition pruning."""
    return store.spark.read.schema(AUDIT.schema).parquet(f"{store.root}/{AUDIT.name}")
