"""Finalize approved lines under concurrent writes, using optimistic concurrency control."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.jobs.runner import RunResult, run
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, lookup
from closeout.plans import selection
from closeout.plans.change import is_not_skipped
from closeout.plans.finalization import (
    NOT_FOUND,
    FinalizationRule,
    PlaceholderRule,
    get_plan_rule,
)
from closeout.schema import ITEM_ID, LINE_ID, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.scratch import materialize
from closeout.sources.store import Store, retry_on_conflict


@dataclass(frozen=True, kw_only=True)
class ApprovedLines(FinalizationRule):
    """Finalize the lines of an earlier plan (e.g. a dry run) that still satisfy `own_rule` with the same placeholder.

    Each line is revalidated and counted against its current order. Lines that no longer qualify are
    skipped, with the conflicting change as the skip reason.
    """

    own_rule: FinalizationRule
    approved: DataFrame = field(repr=False, compare=False)

    rule = property(lambda self: self.own_rule.rule)
    line_order = property(lambda self: self.own_rule.line_order)
    success = property(lambda self: self.own_rule.success)

    def eligible(self, state: selection.TableState) -> DataFrame:
        return join(
            self.own_rule.eligible(state),
            self._claims(),
            [LINE_ID, LINKED_ITEM_ID],
            "left_semi",
        )

    def assess(self, selected: DataFrame, state: selection.TableState) -> DataFrame:
        """Assess the lines that are still selected, and mark the rest as skipped with their original placeholder."""
        selected = materialize(selected).rows
        stale_lines = join(self._claims(), selected, LINE_ID, "left_anti")
        stale_lines = lookup(
            stale_lines,
            state.lines.withColumnRenamed(LINKED_ITEM_ID, "present_link"),
            LINE_ID,
            found="has_line",
        )
        stale_lines = lookup(
            stale_lines,
            state.orders.select(ORDER_ID, "ponumber"),
            ORDER_ID,
            found="has_order",
        )
        is_placeholder_rule = isinstance(self.own_rule, PlaceholderRule)
        reason = (
            F.when(~F.col("has_line"), "Line was deleted")
            .when(~line.is_open(), "Line was closed by another writer")
            .when(
                F.expr(f"NOT {LINKED_ITEM_ID} <=> present_link"),
                "Line has another placeholder",
            )
            .when(~F.col("has_order"), "Order no longer exists")
            .when(~F.col("has_placeholder"), NOT_FOUND)
            .otherwise(
                "Placeholder is no longer at zero"
                if is_placeholder_rule
                else "Receipts no longer meet the rule"
            )
        )
        assessed = self.own_rule.assess(selected, state)
        skipped = selection.add_placeholder_columns(
            stale_lines, state.inventory
        ).withColumn("skip_reason", reason)
        return union_by_name([assessed, skipped]).select(*assessed.columns)

    def identity(self) -> dict[str, str | bool]:
        return self.own_rule.identity()

    def line_messages(self) -> list[Column]:
        return self.own_rule.line_messages()

    def resume_key(self) -> None:
        return None

    def _claims(self) -> DataFrame:
        return self.approved.filter(is_not_skipped()).select(
            LINE_ID, F.col(ITEM_ID).alias(LINKED_ITEM_ID)
        )


def finalize_approved(store: Store, approved: DataFrame) -> RunResult:
    """Run `ApprovedLines`. On a write conflict, revalidate against the latest version and retry."""
    change = ApprovedLines(own_rule=get_plan_rule(approved), approved=approved)
    return retry_on_conflict(lambda: run(store, change))
