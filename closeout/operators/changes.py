"""Apply change logs to tables and diff two snapshots of a table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.functions.feeds import (
    CHANGE_METADATA_COLUMNS,
    CHANGE_ORDER_COLUMNS,
    is_change,
    is_delete,
    timestamp_literal,
)
from closeout.operators.edits import TableEdit
from closeout.operators.frames import to_comparable_sql, quoted, union_by_name
from closeout.operators.joins import join
from closeout.operators.ordering import last_per_key
from closeout.schema import Table

WHOLE_ROW = "*"


def get_latest_changes(
    change_log: DataFrame,
    table: Table,
    since: datetime | None,
    until: datetime | None = None,
) -> DataFrame:
    """Return the latest change per key in [`since`, `until`), regardless of duplicates or arrival order."""
    entries = change_log.filter(is_change())
    if since is not None:
        entries = entries.filter(F.col("changedat") >= timestamp_literal(since))
    if until is not None:
        entries = entries.filter(F.col("changedat") < timestamp_literal(until))
    return last_per_key(entries, table.key, CHANGE_ORDER_COLUMNS)


def get_logged_columns(table: Table, changes: DataFrame) -> list[str]:
    """Return the non-key columns of `table` that the change log captures."""
    return [
        name
        for name in changes.columns
        if name not in (*table.key, *CHANGE_METADATA_COLUMNS)
    ]


def apply_changes(df: DataFrame, table: Table, changes: DataFrame) -> DataFrame:
    """Upsert or delete one row per change from `get_latest_changes`. Unlogged columns keep their values."""
    return _join_and_apply_changes(df, table, changes, "full")


def build_merge_edit(table: Table, changes: DataFrame) -> TableEdit:
    """Build `apply_changes` as an edit to a stored table. Reads its ids twice so small batches avoid a table shuffle."""
    key = list(table.key)

    def apply(df: DataFrame) -> DataFrame:
        inserts = join(
            changes.filter(~is_delete()),
            join(df, changes, key, "left_semi"),
            key,
            "left_anti",
        )
        return union_by_name(
            [
                _join_and_apply_changes(df, table, changes, "left"),
                inserts.drop(*CHANGE_METADATA_COLUMNS),
            ]
        )

    return TableEdit(table, changes.select(*key), apply)


def diff_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per id that differs between two snapshots of `table`, using null-safe equality.

    `change` is 'deleted', 'inserted' or 'updated'. For an updated row, `cells` lists the differing
    columns in schema order, each with its old and new value as strings.
    """
    fields = [field for field in table.schema if field.name not in table.key]
    values_sql = ", ".join(
        f"{to_comparable_sql(field)} AS value_{index}"
        for index, field in enumerate(fields)
    )
    changed_cells = [
        _cell_diff(field.name, f"value_{index}") for index, field in enumerate(fields)
    ]

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        return df.selectExpr(
            f"{table.id_column} AS row_id", f"struct({values_sql}) AS {side}"
        )

    change_type = (
        F.when(F.col("new").isNull(), "deleted")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    cells = F.when(change_type == "updated", F.array_compact(F.array(*changed_cells)))
    return (
        pack_values(old_df, "old")
        .join(pack_values(new_df, "new"), "row_id", "full")
        .filter("NOT old <=> new")
        .select(
            F.lit(table.name).alias("table_name"),
            "row_id",
            change_type.alias("change"),
            cells.alias("cells"),
        )
    )


def explode_cell_diffs(row_diffs: DataFrame) -> DataFrame:
    """Explode `diff_rows` output into one row per changed value, and one per deleted or inserted row."""
    return row_diffs.select(
        "table_name", "row_id", "change", F.inline_outer("cells")
    ).fillna(WHOLE_ROW, ["column_name"])


def _join_and_apply_changes(
    df: DataFrame, table: Table, changes: DataFrame, how: str
) -> DataFrame:
    logged_columns = get_logged_columns(table, changes)
    is_unchanged = F.isnull("changetype")
    entries = changes.select(
        *table.key, "changetype", F.struct(*logged_columns).alias("_entry")
    )
    new_values = {
        name: F.when(is_unchanged, F.col(name)).otherwise(F.col(f"_entry.{name}"))
        for name in logged_columns
    }
    merged = join(df, entries, list(table.key), how).filter(is_unchanged | ~is_delete())
    return merged.withColumns(new_values).select(*map(quoted, df.columns))


def _cell_diff(column_name: str, value_field: str) -> Column:
    string_values = [
        F.expr(f"CAST({side}.{value_field} AS STRING) AS {side}_value")
        for side in ("old", "new")
    ]
    return F.when(
        F.expr(f"NOT old.{value_field} <=> new.{value_field}"),
        F.struct(F.lit(column_name).alias("column_name"), *string_values),
    )
