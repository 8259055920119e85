"""Refresh the list of finalization candidates between snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions.feeds import is_upsert
from closeout.operators.changes import get_latest_changes, get_logged_columns
from closeout.operators.joins import join
from closeout.plans.selection import TableState, TableFrames, find_candidates
from closeout.schema import (
    CHANGE_LOGS,
    INVENTORY,
    ITEM_ID,
    LINE_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDER_ID,
    Table,
)
from closeout.sources.scratch import write_table
from closeout.sources.snapshot import Snapshot


def update_candidate_list(
    snapshot: Snapshot, since: datetime, output_dir: str
) -> DataFrame:
    """Apply the change logs and write the resulting candidates to the new directory `output_dir`.

    Returns every previous or current candidate with its `movement`: 'added', 'removed' or 'kept'.
    """
    lines, inventory = (
        _apply_change_log(snapshot, table, since) for table in (LINES, INVENTORY)
    )
    current_candidates = write_table(
        _listed(TableFrames(snapshot.orders, lines, inventory)), output_dir
    ).rows
    previous_candidates = _listed(snapshot).toDF(LINE_ID, "former_order", "former_item")
    change_type = (
        F.when(F.isnull("former_item"), "added")
        .when(F.isnull(ITEM_ID), "removed")
        .otherwise("kept")
    )
    return current_candidates.join(previous_candidates, LINE_ID, "full").select(
        LINE_ID,
        change_type.alias("movement"),
        F.coalesce(ORDER_ID, "former_order").alias(ORDER_ID),
        F.coalesce(ITEM_ID, "former_item").alias(ITEM_ID),
    )


def _listed(state: TableState) -> DataFrame:
    return find_candidates(state).select(
        LINE_ID, ORDER_ID, F.col(LINKED_ITEM_ID).alias(ITEM_ID)
    )


def _apply_change_log(snapshot: Snapshot, table: Table, since: datetime) -> DataFrame:
    """Return the key and logged columns of `table` with its change log applied.

    Using a union allows downstream filters to be pushed down to the scan.
    """
    changes = get_latest_changes(snapshot.read(CHANGE_LOGS[table]), table, since)
    columns = [*table.key, *get_logged_columns(table, changes)]
    unchanged = join(snapshot.read(table), changes, table.id_column, "left_anti")
    return unchanged.select(*columns).unionByName(
        changes.filter(is_upsert()).select(*columns)
    )
