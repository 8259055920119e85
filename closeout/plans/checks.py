"""Post-write validation checks shared by several changes.

Each check returns one row per `problem`. Its `row_id` identifies the failing plan row, if any.
Full-table comparisons skip the files shared by both versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.operators.edits import TableEdit
from closeout.operators.frames import row_hash, union_by_name
from closeout.operators.joins import lookup
from closeout.schema import BIGINT, FINALIZED_COUNTER, LINE_ID, ORDER_ID, ORDERS, Table
from closeout.sources.snapshot import Snapshot

OK = "OK"


def get_line_failures(verdicts: DataFrame) -> DataFrame:
    """Return a failure for each line whose `verdict` is not OK."""
    problem = F.format_string("PO Item %d - %s", LINE_ID, "verdict")
    return verdicts.filter(F.col("verdict") != OK).select(
        F.col(LINE_ID).alias("row_id"), problem.alias("problem")
    )


def to_table_failures(df: DataFrame, problem: Column) -> DataFrame:
    """Convert each row of `df` to a table-level failure with a null `row_id`."""
    return df.select(F.lit(None).cast(BIGINT).alias("row_id"), problem.alias("problem"))


def check_counters(
    before: Snapshot, after: Snapshot, lines: DataFrame, step: int
) -> DataFrame:
    """Report missing, added or duplicated orders, and counters that did not change by `step` per row of `lines`."""
    counter_dfs = [
        before.read_unshared(ORDERS, after).selectExpr(
            ORDER_ID, f"{FINALIZED_COUNTER} AS old", "1 AS old_rows"
        ),
        after.read_unshared(ORDERS, before).selectExpr(
            ORDER_ID, f"{FINALIZED_COUNTER} AS new", "1 AS new_rows"
        ),
        lines.selectExpr(ORDER_ID, f"{step} AS step"),
    ]
    expected_delta = "coalesce(sum(step), 0)"
    is_valid = f"count(old_rows) = 1 AND count(new_rows) = 1 AND max(new) <=> max(old) + {expected_delta}"
    compared = (
        union_by_name(counter_dfs)
        .groupBy(ORDER_ID)
        .agg(F.expr(f"{is_valid} AS is_right"), F.expr(f"{expected_delta} AS shift"))
    )
    problem = F.format_string("PO %d - Counter did not move by %d", ORDER_ID, "shift")
    return to_table_failures(compared.filter("NOT is_right"), problem)


def check_row_counts(
    before: Snapshot,
    after: Snapshot,
    tables: Sequence[Table],
    *,
    added: Mapping[Table, DataFrame] | None = None,
    removed: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Report tables whose change in row count does not reconcile with the `added` and `removed` rows."""
    signed_dfs = [
        *[(table, after.read_unshared(table, before), 1) for table in tables],
        *[(table, before.read_unshared(table, after), -1) for table in tables],
        *[(table, df, -1) for table, df in (added or {}).items()],
        *[(table, df, 1) for table, df in (removed or {}).items()],
    ]
    signed_rows = union_by_name(
        df.selectExpr(f"'{table.name}' AS name", f"{sign} AS sign")
        for table, df, sign in signed_dfs
    )
    mismatches = (
        signed_rows.groupBy("name")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )
    return to_table_failures(
        mismatches, F.format_string("%s - Row count is off by %d", "name", "surplus")
    )


def check_unintended_changes(
    before: Snapshot, after: Snapshot, edit: TableEdit
) -> DataFrame:
    """Report the edited table if any row or column outside the scope of `edit` changed.

    Values that must not change are hashed per row in both versions, and the two checksums must match.
    """
    table = before.whole(edit.table)
    unedited_fields = [
        field
        for field in table.schema
        if field.name not in (edit.columns or table.columns)
    ]
    hash_columns = [
        row_hash(table.schema).alias("whole"),
        (row_hash(unedited_fields) if unedited_fields else F.lit(0)).alias("others"),
    ]
    dfs_by_sign = {
        +1: after.read_unshared(table, before),
        -1: before.read_unshared(table, after),
    }
    hashed = union_by_name(
        df.select(*table.key, *hash_columns, F.lit(sign).alias("sign"))
        for sign, df in dfs_by_sign.items()
    )
    flagged = lookup(
        hashed,
        edit.added if edit.keys is None else edit.keys,
        table.key,
        found="planned",
    )
    mismatches = flagged.selectExpr(
        "sum(sign * IF(planned, others, whole)) AS imbalance"
    ).filter("imbalance != 0")
    return to_table_failures(
        mismatches, F.lit(f"{table.name} - Values outside the plan have changed")
    )
