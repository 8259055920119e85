"""Helpers for maintaining each order's finalized-line counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.functions.lines import is_finalized
from closeout.operators.edits import TableEdit, update_rows
from closeout.operators.joins import join
from closeout.schema import FINALIZED_COUNTER, ORDER_ID, ORDERS


def compute_counter_deltas(lines: DataFrame, step: int) -> DataFrame:
    """Compute each order's counter delta as its row count in `lines` times `step`."""
    return lines.groupBy(ORDER_ID).agg((F.count("*") * step).alias("shift"))


def apply_counter_deltas(deltas: DataFrame) -> TableEdit:
    """Build an edit that adds the deltas from `compute_counter_deltas` to the counters. A null counter stays null."""
    return update_rows(
        ORDERS, deltas, {FINALIZED_COUNTER: F.col(FINALIZED_COUNTER) + F.col("shift")}
    )


def with_line_counts(
    orders: DataFrame, lines: DataFrame, **conditions: Column
) -> DataFrame:
    """Add `line_count`, `finalized_lines` and a line count per extra condition to each order."""
    conditions = {
        "line_count": F.lit(True),
        "finalized_lines": is_finalized(),
        **conditions,
    }
    counts = lines.groupBy(ORDER_ID).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return join(orders, counts, ORDER_ID, "left").fillna(0, list(conditions))
