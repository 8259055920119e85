"""Order line filters and joins shared by changes and reports.

Returned lines keep all of their original columns. Functions that require the order to exist add
`ponumber`, and those that join the placeholder add `inventory_quantity` and `onorder`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.joins import join, lookup, require
from closeout.schema import ITEM_ID, LINE_ID, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.scratch import materialize
from closeout.sources.source import Source


class TableFrames(NamedTuple):
    """The three tables as plain DataFrames, for a state that is not backed by storage."""

    orders: DataFrame
    lines: DataFrame
    inventory: DataFrame


TableState = Source | TableFrames


def filter_to_order(state: TableState, order_id: int | None) -> TableState:
    """Filter orders and lines to `order_id` with predicate pushdown. Return `state` unchanged if `order_id` is None."""
    if order_id is None:
        return state
    is_target = F.col(ORDER_ID) == order_id
    return TableFrames(
        state.orders.filter(is_target), state.lines.filter(is_target), state.inventory
    )


def filter_to_scope(
    state: TableState, order_id: int | None, line_id: int | None = None
) -> TableState:
    """Filter to one order or line and its linked inventory. Return `state` unchanged if neither id is given.

    The linked ids are materialized first so that Spark knows their size and avoids shuffling all of inventory.
    """
    if order_id is None and line_id is None:
        return state
    order_state = filter_to_order(state, order_id)
    lines = (
        order_state.lines
        if line_id is None
        else order_state.lines.filter(F.col(LINE_ID) == line_id)
    )
    linked_ids = materialize(
        lines.select(F.col(LINKED_ITEM_ID).alias(ITEM_ID)).distinct()
    ).rows
    return TableFrames(
        order_state.orders,
        lines,
        join(state.inventory, linked_ids, ITEM_ID, "left_semi"),
    )


def select_placeholder_columns(inventory: DataFrame) -> DataFrame:
    """Select the placeholder columns from inventory, aliased for joining to lines."""
    return inventory.select(
        F.col(ITEM_ID).alias(LINKED_ITEM_ID),
        F.col("quantity").alias("inventory_quantity"),
        "onorder",
    )


def zero_rows(inventory: DataFrame) -> DataFrame:
    """Return inventory rows whose quantity is exactly zero. Null and negative quantities are excluded."""
    return inventory.filter("quantity = 0")


def with_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the lines whose order exists."""
    return require(lines, orders.select(ORDER_ID, "ponumber"), ORDER_ID)


def add_order_flag(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a `has_order` flag to every line."""
    return lookup(lines, orders.select(ORDER_ID), ORDER_ID, found="has_order")


def add_placeholder_columns(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add a `has_placeholder` flag and the placeholder columns (null if unmatched) to every line."""
    return lookup(
        lines,
        select_placeholder_columns(inventory),
        LINKED_ITEM_ID,
        found="has_placeholder",
    )


def join_zero_placeholders(lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the lines linked to a zero-quantity placeholder."""
    return require(
        lines, select_placeholder_columns(zero_rows(inventory)), LINKED_ITEM_ID
    )


def find_candidates(state: TableState) -> DataFrame:
    """Return lines that are ready to finalize: open, on an existing order, and with a zero-quantity placeholder."""
    return with_order(
        join_zero_placeholders(state.lines.filter(line.is_open()), state.inventory),
        state.orders,
    )


def find_half_finalized_lines(state: TableState) -> DataFrame:
    """Return lines flagged as finalized that still link to an existing zero-quantity placeholder."""
    return with_order(
        join_zero_placeholders(
            state.lines.filter(line.is_finalized()), state.inventory
        ),
        state.orders,
    )


def find_received_open_lines(state: TableState) -> DataFrame:
    """Return candidates for the receipt rules: flagged open, linked, on an existing order and with a receipt."""
    return with_order(
        state.lines.filter(line.is_pending_finalization() & line.is_linked()),
        state.orders,
    )


def find_short_finalized_lines(state: TableState) -> DataFrame:
    """Return lines that were finalized and unlinked while part of their quantity was still on order."""
    return with_order(
        state.lines.filter(line.is_properly_finalized() & line.is_partly_received()),
        state.orders,
    )
