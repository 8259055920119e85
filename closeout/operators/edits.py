"""Set-based INSERT, DELETE and UPDATE, expressed as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.operators.frames import conform_to_schema, union_by_name
from closeout.operators.joins import join, unmatched
from closeout.schema import Table


@dataclass(frozen=True)
class TableEdit:
    """A change to `table`.

    `keys` holds the distinct keys of the stored rows that may change, or is None if none can. `apply`
    takes any subset of the table that includes those rows and returns its replacement.

    An update lists the `columns` it may modify, and an insert lists its new keys in `added`; a run verifies
    that everything else is unchanged. `within` is a cheap predicate that all rows identified by `keys` satisfy.
    """

    table: Table
    keys: DataFrame | None
    apply: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...] | None = None
    added: DataFrame | None = None
    within: Column | None = None


def insert_rows(table: Table, new_rows: DataFrame) -> TableEdit:
    """Build an edit that appends `new_rows` without modifying existing rows."""
    return TableEdit(
        table,
        None,
        lambda df: union_by_name([df, conform_to_schema(new_rows, table.schema)]),
        added=new_rows.select(*table.key),
    )


def delete_rows(
    table: Table, keys: DataFrame, prefilter: Column | None = None
) -> TableEdit:
    """Build an edit that deletes the rows matching `keys`, joining on all columns of `keys`."""
    return TableEdit(
        table, keys, lambda df: unmatched(df, keys, keys.columns), within=prefilter
    )


def update_rows(
    table: Table, changes: DataFrame, assignments: Mapping[str, Column]
) -> TableEdit:
    """Build an edit that applies `assignments` to rows matching `changes`, whose non-key columns they may reference."""

    def apply(df: DataFrame) -> DataFrame:
        # Temporarily rename undeclared columns so they cannot collide with columns of `changes` in the join.
        temp_names = {
            name: f"_stored_{index}"
            for index, name in enumerate(df.columns)
            if name not in table.columns
        }
        flagged_changes = changes.withColumn("_changed", F.lit(True))
        joined = join(
            df.withColumnsRenamed(temp_names), flagged_changes, list(table.key), "left"
        )
        new_values = {
            name: F.when(F.col("_changed"), value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        return (
            joined.withColumns(new_values)
            .select(*[temp_names.get(name, name) for name in df.columns])
            .toDF(*df.columns)
        )

    return TableEdit(
        table, changes.select(*table.key), apply, columns=tuple(assignments)
    )
