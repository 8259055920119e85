"""Backfill the order line change log.

The workstation tools bypassed the application when updating lines, so many of their finalizations
are missing from the change log. Those entries can be reconstructed from the tools' run logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions.lines import is_finalized
from closeout.operators.frames import conform_to_schema
from closeout.operators.joins import join, require
from closeout.operators.ordering import last_per_key, add_row_number
from closeout.operators.totals import global_aggregate
from closeout.schema import LINE_ID, LINE_LOG, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.logged_runs import get_logged_finalizations
from closeout.sources.scratch import WriteResult, materialize
from closeout.sources.store import Store


def backfill(store: Store, change_log: DataFrame, run_logs: DataFrame) -> WriteResult:
    """Append the missing entries to the store's own copy of the change log, and return them.

    The first run creates the copy from `change_log`, which is never modified. Use a dedicated store,
    since other jobs on it would read the copy instead of the live feed.
    """
    draft = store.draft("backfill")
    log_copy = (
        draft.base.read(LINE_LOG)
        if draft.base.keeps(LINE_LOG)
        else draft.put(LINE_LOG, change_log).rows
    )
    appended = draft.append(LINE_LOG, find_missing_entries(log_copy, run_logs))
    if appended.count or not draft.base.keeps(LINE_LOG):
        draft.publish()
    return appended


def find_missing_entries(change_log: DataFrame, run_logs: DataFrame) -> DataFrame:
    """Build an update entry for each line finalized by a committed run but never marked finalized in `change_log`.

    Each entry takes its timestamp from the run log and its other values from the line's latest change
    as of that time. New log IDs start above the current maximum.
    """
    finalizations = (
        get_logged_finalizations(run_logs)
        .groupBy(LINE_ID)
        .agg(F.min("stamp").alias("finalized_at"))
        .dropna()
    )
    captured_ids = change_log.filter(is_finalized()).select(LINE_ID).distinct()
    missing = materialize(join(finalizations, captured_ids, LINE_ID, "left_anti")).rows

    prior_changes = require(change_log, missing, LINE_ID).filter(
        "changedat <= finalized_at"
    )
    prior_values = prior_changes.select(
        LINE_ID, *feeds.CHANGE_ORDER_COLUMNS, ORDER_ID, "quantity", "quantityreceived"
    )
    latest_values = last_per_key(
        prior_values, [LINE_ID], feeds.CHANGE_ORDER_COLUMNS
    ).drop(*feeds.CHANGE_ORDER_COLUMNS)

    numbered = add_row_number(
        join(missing, latest_values, LINE_ID, "left"),
        ["finalized_at", LINE_ID],
        "number",
    )
    entries = numbered.withColumns(
        {
            "logid": F.col("number")
            + global_aggregate(change_log, F.coalesce(F.max("logid"), F.lit(0))),
            "changetype": F.lit("U"),
            "changedat": F.col("finalized_at"),
            LINKED_ITEM_ID: F.lit(None),
            "finalized": F.lit(1),
        }
    )
    return conform_to_schema(entries, LINE_LOG.schema)
