"""Repairs for inconsistencies left by interrupted or manual finalizations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.operators.edits import TableEdit, delete_rows, update_rows
from closeout.operators.joins import join, lookup, matching
from closeout.plans import checks, selection
from closeout.plans.change import PlannedChange, mark_none_skipped
from closeout.plans.counters import with_line_counts
from closeout.plans.finalization import find_failed_finalizations
from closeout.plans.item_ids import build_item_id_properties
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    ITEM_ID,
    LINE_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDER_ID,
    ORDERS,
)
from closeout.sources.scratch import WriteResult
from closeout.sources.snapshot import Snapshot


@dataclass(frozen=True, kw_only=True)
class LinkCleanup(PlannedChange):
    """Clear the links of half-finalized lines, and delete their placeholders unless another line references them."""

    name: ClassVar[str] = "cleanup"
    verb: ClassVar[str] = "clean up"

    def plan(self, before: Snapshot) -> DataFrame:
        half_finalized = selection.find_half_finalized_lines(before).select(
            LINE_ID, ORDER_ID, LINKED_ITEM_ID
        )
        linked_lines = selection.join_zero_placeholders(before.lines, before.inventory)
        referenced_ids = (
            join(linked_lines, half_finalized, LINE_ID, "left_anti")
            .select(LINKED_ITEM_ID)
            .distinct()
        )
        return mark_none_skipped(
            lookup(half_finalized, referenced_ids, LINKED_ITEM_ID, found="still_needed")
        ).withColumnRenamed(LINKED_ITEM_ID, ITEM_ID)

    def edits(self, plan: DataFrame) -> list[TableEdit]:
        return [
            update_rows(LINES, plan.select(LINE_ID), {LINKED_ITEM_ID: F.lit(None)}),
            delete_rows(INVENTORY, _get_deletable_item_ids(plan)),
        ]

    def failures(
        self, plan: DataFrame, before: Snapshot, after: Snapshot
    ) -> Iterator[DataFrame]:
        expected = plan.select(
            LINE_ID, F.when(~F.col("still_needed"), F.col(ITEM_ID)).alias(ITEM_ID)
        )
        deleted_ids = _get_deletable_item_ids(plan)
        orphaned_lines = matching(
            after.lines, deleted_ids.toDF(LINKED_ITEM_ID), LINKED_ITEM_ID
        )
        lines = join(after.lines, plan, LINE_ID, "left_semi")
        undeleted_items = join(after.inventory, deleted_ids, ITEM_ID, "left_semi")
        yield checks.get_line_failures(
            find_failed_finalizations(expected, lines, undeleted_items)
        )
        yield checks.to_table_failures(
            orphaned_lines,
            F.format_string("PO Item %d - Lost its placeholder", LINE_ID),
        )
        yield checks.check_row_counts(
            before, after, [LINES, INVENTORY], removed={INVENTORY: deleted_ids}
        )

    def measures(self) -> dict[str, Column]:
        return {"highest_unlinked": F.max(ITEM_ID)}

    def properties(self, plan: WriteResult, before: Snapshot) -> dict[str, Any]:
        return build_item_id_properties(before, plan.measures["highest_unlinked"])


@dataclass(frozen=True, kw_only=True)
class CounterRepair(PlannedChange):
    """Set every null or drifted counter to the number of finalized lines on its order."""

    name: ClassVar[str] = "recount"
    verb: ClassVar[str] = "recount"

    def plan(self, before: Snapshot) -> DataFrame:
        return mark_none_skipped(
            _find_counter_mismatches(before).select(ORDER_ID, "finalized_lines")
        )

    def edits(self, plan: DataFrame) -> list[TableEdit]:
        return [
            update_rows(ORDERS, plan, {FINALIZED_COUNTER: F.col("finalized_lines")})
        ]

    def failures(
        self, plan: DataFrame, before: Snapshot, after: Snapshot
    ) -> Iterator[DataFrame]:
        problem = F.format_string(
            "PO %d - Counter is %s, expected %d",
            ORDER_ID,
            FINALIZED_COUNTER,
            "finalized_lines",
        )
        yield _find_counter_mismatches(after).select(
            F.col(ORDER_ID).alias("row_id"), problem.alias("problem")
        )
        yield checks.check_row_counts(before, after, [ORDERS])


def _get_deletable_item_ids(plan: DataFrame) -> DataFrame:
    return plan.filter("NOT still_needed").select(ITEM_ID).distinct()


def _find_counter_mismatches(snapshot: Snapshot) -> DataFrame:
    return with_line_counts(snapshot.orders, snapshot.lines).filter(
        f"NOT {FINALIZED_COUNTER} <=> finalized_lines"
    )
