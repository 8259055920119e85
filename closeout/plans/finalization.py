"""Line finalization: delete the placeholder, close the line and increment the order's counter.

Three rules select the lines to finalize. Prefer `PlaceholderRule`. The two legacy receipt rules
remain for closing lines based on their receipts and for reproducing earlier runs.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.functions import lines as line
from closeout.functions import messages as say
from closeout.operators.edits import TableEdit, delete_rows, update_rows
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, lookup, matching
from closeout.operators.ordering import get_top_rows
from closeout.plans import checks, selection
from closeout.plans.change import PlannedChange, mark_none_skipped, is_not_skipped
from closeout.plans.counters import compute_counter_deltas, apply_counter_deltas
from closeout.plans.item_ids import build_item_id_properties
from closeout.schema import INVENTORY, ITEM_ID, LINE_ID, LINES, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.run_log import format_log_section
from closeout.sources.scratch import WriteResult, materialize
from closeout.sources.snapshot import Snapshot
from closeout.sources.source import Source

# Skip reasons and verification results. The wording matches what operators know from the run logs.
NOT_FOUND = "Inventory item not found"
NOT_ON_ORDER = "Inventory item OnOrder != 1"
HAS_QUANTITY = say.MessageTemplate("Inventory has Qty={inventory_quantity}")
NOT_FINALIZED = "Not properly finalized"
STILL_EXISTS = "Inventory item still exists"


def verify_finalizations(
    expected: DataFrame, lines: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Verify that each line in `expected` was finalized and its placeholder `itemid` deleted, adding a `verdict`."""
    finalized = lines.filter(line.is_properly_finalized()).select(LINE_ID)
    checked = lookup(expected, finalized, LINE_ID, found="_closed")
    checked = lookup(checked, inventory.select(ITEM_ID), ITEM_ID, found="_present")
    verdict = (
        F.when(~F.col("_closed"), NOT_FINALIZED)
        .when(F.col("_present"), STILL_EXISTS)
        .otherwise(checks.OK)
    )
    return checked.select(*expected.columns, verdict.alias("verdict"))


def find_failed_finalizations(
    expected: DataFrame, lines: DataFrame, undeleted_items: DataFrame
) -> DataFrame:
    """Return only the rows that would fail `verify_finalizations`, given the expected deletions still in inventory.

    After a successful run `undeleted_items` is empty, so `expected` does not need a second pass.
    """
    finalized = lines.filter(line.is_properly_finalized()).select(LINE_ID)
    still_open = join(expected, finalized, LINE_ID, "left_anti").withColumn(
        "verdict", F.lit(NOT_FINALIZED)
    )
    failed_deletes = join(
        matching(expected, undeleted_items, ITEM_ID), finalized, LINE_ID, "left_semi"
    )
    return still_open.unionByName(
        failed_deletes.withColumn("verdict", F.lit(STILL_EXISTS))
    )


def count_lines_by_order_number(lines: DataFrame) -> DataFrame:
    """Count lines per `ponumber`. Orders that share a number are grouped together."""
    return lines.groupBy("ponumber").agg(F.count("*").alias("line_count"))


@dataclass(frozen=True, kw_only=True)
class FinalizationRule(PlannedChange):
    """Base class for finalization rules.

    `order_id` restricts a run to one order. `limit` restricts it to the first lines in the rule's sort
    order; it applies before any line is skipped, so fewer may be finalized.
    """

    name: ClassVar[str] = "finalization"
    verb: ClassVar[str] = "finalize"
    rule: ClassVar[str]
    line_order: ClassVar[tuple[str, str]]
    success: ClassVar[say.MessageTemplate]

    order_id: int | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 0:
            raise CloseoutError(f"The limit cannot be negative: {self.limit}")

    @abstractmethod
    def eligible(self, state: selection.TableState) -> DataFrame:
        """Return all lines eligible under this rule."""

    @abstractmethod
    def assess(self, selected: DataFrame, state: selection.TableState) -> DataFrame:
        """Return the selected lines with their placeholder columns and a `skip_reason`."""

    @abstractmethod
    def line_messages(self) -> list[Column]:
        """Return the header and detail log messages for a plan row. Null messages are omitted from the log."""

    def plan(self, before: selection.TableState) -> DataFrame:
        state = selection.filter_to_scope(before, self.order_id)
        assessed = self.assess(self._select(state), state).withColumnRenamed(
            LINKED_ITEM_ID, ITEM_ID
        )
        return assessed.withColumns(
            {name: F.lit(value) for name, value in self.identity().items()}
        )

    def identity(self) -> dict[str, str | bool]:
        """Return the values that identify this rule. They are stored with the plan and read by `get_plan_rule`."""
        return {"rule": self.rule, "include_partial": False}

    def edits(self, plan: DataFrame) -> list[TableEdit]:
        lines_to_finalize = plan.filter(is_not_skipped())
        return [
            apply_counter_deltas(compute_counter_deltas(lines_to_finalize, +1)),
            update_rows(
                LINES,
                lines_to_finalize.select(LINE_ID),
                {"finalized": F.lit(1), LINKED_ITEM_ID: F.lit(None)},
            ),
            delete_rows(INVENTORY, _get_deleted_item_ids(lines_to_finalize)),
        ]

    def failures(
        self, plan: DataFrame, before: Snapshot, after: Snapshot
    ) -> Iterator[DataFrame]:
        lines_to_finalize = plan.filter(is_not_skipped())
        deleted_ids = _get_deleted_item_ids(lines_to_finalize)
        undeleted_items = join(after.inventory, deleted_ids, ITEM_ID, "left_semi")
        yield checks.get_line_failures(
            find_failed_finalizations(
                lines_to_finalize, after.read_unshared(LINES, before), undeleted_items
            )
        )
        yield checks.check_counters(before, after, lines_to_finalize, +1)
        yield checks.check_row_counts(
            before, after, [LINES, INVENTORY], removed={INVENTORY: deleted_ids}
        )

    def measures(self) -> dict[str, Column]:
        return {"highest_deleted": F.max(F.when(is_not_skipped(), F.col(ITEM_ID)))}

    def properties(self, plan: WriteResult, before: Snapshot) -> dict[str, Any]:
        return build_item_id_properties(before, plan.measures["highest_deleted"])

    def preview(self, plan: DataFrame, before: Source) -> DataFrame:
        """Count selected and excluded lines per `ponumber`, and sum the excluded lines' remaining quantity."""
        lines = union_by_name(
            [
                plan.select("ponumber"),
                self.left_out(before).select("ponumber", "remaining"),
            ]
        )
        return lines.groupBy("ponumber").agg(
            F.count_if(F.isnull("remaining")).alias("selected_lines"),
            F.count("remaining").alias("partial_lines"),
            line.sum_or_zero("remaining").alias("partial_remaining"),
        )

    def left_out(self, state: selection.TableState) -> DataFrame:
        """Return the partially received lines that the rule intentionally excludes, with their `remaining` quantity."""
        received = selection.find_received_open_lines(
            selection.filter_to_order(state, self.order_id)
        )
        is_excluded = line.is_partly_received() & F.lit(self._leaves_out_partials())
        return received.filter(is_excluded).withColumn(
            "remaining", line.remaining_quantity()
        )

    def preview_sections(self, plan: WriteResult, before: Source) -> list[DataFrame]:
        counts_section = format_log_section(
            count_lines_by_order_number(plan.rows),
            ["ponumber"],
            say.ORDER_LINE_COUNT.render(),
        )
        if not self._leaves_out_partials():
            return [counts_section]
        return [
            format_log_section(
                self.left_out(before), self.line_order, say.PARTIAL_EXCLUDED.render()
            ),
            counts_section,
        ]

    def log_sections(self, plan: WriteResult) -> list[DataFrame]:
        return [
            format_log_section(
                plan.rows,
                self.line_order,
                *self.line_messages(),
                *self._step_messages(),
            )
        ]

    def resume_key(self) -> str | None:
        return f"{self.rule} {super().resume_key()}"

    def _leaves_out_partials(self) -> bool:
        return False

    def _select(self, state: selection.TableState) -> DataFrame:
        lines = self.eligible(state).drop(*_NON_PLAN_COLUMNS)
        return (
            lines
            if self.limit is None
            else get_top_rows(lines, self.line_order, self.limit)
        )

    def _step_messages(self) -> list[Column]:
        if self.dry_run:
            finalize_message = say.WOULD_FINALIZE.render(
                rest=F.lit(", OnOrderInventoryItemID=NULL")
            )
            messages = [
                say.WOULD_DELETE.render(),
                finalize_message,
                say.WOULD_INCREMENT.render(),
            ]
        else:
            messages = [
                template.render()
                for template in (
                    say.DELETING,
                    say.UPDATING,
                    say.INCREMENTING,
                    self.success,
                )
            ]
        return [F.when(is_not_skipped(), message) for message in messages]


@dataclass(frozen=True, kw_only=True)
class PlaceholderRule(FinalizationRule):
    """Finalize every open line with a zero-quantity placeholder, including lines that share one."""

    rule: ClassVar[str] = "placeholder"
    line_order: ClassVar[tuple[str, str]] = ("ponumber", LINE_ID)
    success: ClassVar[say.MessageTemplate] = say.PLACEHOLDER_SUCCESS

    def eligible(self, state: selection.TableState) -> DataFrame:
        return selection.find_candidates(state)

    def assess(self, selected: DataFrame, state: selection.TableState) -> DataFrame:
        return mark_none_skipped(selected).withColumn("on_order_note", _not_on_order())

    def line_messages(self) -> list[Column]:
        return [
            say.PLACEHOLDER_START.render(),
            say.QUANTITIES.render(),
            F.when(F.col("on_order_note"), say.ON_ORDER_NOTE.render()),
        ]


@dataclass(frozen=True, kw_only=True)
class AnyReceiptRule(FinalizationRule):
    """Finalize lines with any receipt, regardless of their placeholder's quantity.

    This loses track of quantity that is still on order; `plans.remediation` undoes that.
    """

    rule: ClassVar[str] = "any-receipt"
    line_order: ClassVar[tuple[str, str]] = (ORDER_ID, LINE_ID)
    success: ClassVar[say.MessageTemplate] = say.RECEIPT_SUCCESS

    def eligible(self, state: selection.TableState) -> DataFrame:
        return selection.find_received_open_lines(state)

    def assess(self, selected: DataFrame, state: selection.TableState) -> DataFrame:
        """Validate each line's placeholder.

        Lines are applied in `line_order`, so when several share a deletable placeholder, all but the
        first are skipped as not found. A dry run deletes nothing, so they all find it.
        """
        placeholders = selection.select_placeholder_columns(state.inventory)
        already_deleted = F.lit(False)
        if not self.dry_run:
            selected = materialize(selected).rows
            sort_key = F.struct(*self.line_order)
            placeholders = join(
                placeholders,
                selected.groupBy(LINKED_ITEM_ID).agg(F.min(sort_key).alias("_first")),
                LINKED_ITEM_ID,
            )
            already_deleted = sort_key != F.col("_first")
        skip_reason = (
            F.when(~F.col("_found"), NOT_FOUND)
            .when(_not_on_order(), NOT_ON_ORDER)
            .when(self._blocked_by_quantity(), HAS_QUANTITY.render())
            .when(already_deleted, NOT_FOUND)
        )
        assessed = lookup(
            selected, placeholders, LINKED_ITEM_ID, found="_found"
        ).withColumn("skip_reason", skip_reason)
        warnings = {
            "partial_warning": line.null_as_false(line.is_partly_received()),
            "quantity_warning": is_not_skipped() & _may_hold_quantity(),
        }
        return assessed.withColumns(warnings).drop("_found", "_first")

    def line_messages(self) -> list[Column]:
        return [
            say.LINE_START.render(),
            say.QUANTITIES.render(),
            F.when(
                F.col("partial_warning"),
                say.PARTIAL_WARNING.render(remaining=line.remaining_quantity()),
            ),
            F.when(
                ~F.col("skip_reason").eqNullSafe(NOT_FOUND),
                say.INVENTORY_FOUND.render(),
            ),
            F.when(F.col("quantity_warning"), say.QUANTITY_WARNING.render()),
            F.when(~is_not_skipped(), say.SKIPPED.render()),
        ]

    def _blocked_by_quantity(self) -> Column:
        return F.lit(False)


@dataclass(frozen=True, kw_only=True)
class FullReceiptRule(AnyReceiptRule):
    """Finalize fully received lines whose placeholder has no quantity left.

    `include_partial` also closes partially received lines: both quantity checks become warnings.
    """

    rule: ClassVar[str] = "full-receipt"

    include_partial: bool = False

    def eligible(self, state: selection.TableState) -> DataFrame:
        lines = super().eligible(state)
        return lines if self.include_partial else lines.filter(line.is_covered())

    def identity(self) -> dict[str, str | bool]:
        return {**super().identity(), "include_partial": self.include_partial}

    def _leaves_out_partials(self) -> bool:
        return not self.include_partial

    def _blocked_by_quantity(self) -> Column:
        return F.lit(False) if self.include_partial else _may_hold_quantity()


RULES = {rule.rule: rule for rule in (PlaceholderRule, AnyReceiptRule, FullReceiptRule)}

_NON_PLAN_COLUMNS = ("shapeid", "gradeid", "sizeid", "jobnumber", "dimensionstring")


def get_plan_rule(plan: DataFrame) -> FinalizationRule:
    """Return the rule that produced `plan`, configured as a live run with no limit. An empty plan matches any rule."""
    rule_name, include_partial = plan.select("rule", "include_partial").first() or (
        PlaceholderRule.rule,
        False,
    )
    return (
        FullReceiptRule(include_partial=True) if include_partial else RULES[rule_name]()
    )


def _get_deleted_item_ids(lines_to_finalize: DataFrame) -> DataFrame:
    return lines_to_finalize.select(ITEM_ID).distinct()


def _not_on_order() -> Column:
    return F.expr("NOT onorder <=> 1")


def _may_hold_quantity() -> Column:
    return F.expr("inventory_quantity > 0 OR inventory_quantity IS NULL")
