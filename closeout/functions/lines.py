"""Order line status expressions over the columns `finalized`, `quantity` and `quantityreceived`.

Predicates follow SQL null semantics: a comparison with null is null, which a filter or `when` treats
as false. Wrap a predicate in `null_as_false` when using it as an output column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closeout.schema import LINKED_ITEM_ID, QUANTITY_TOTAL


def null_as_false(condition: Column) -> Column:
    """Return `condition` with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


def is_open() -> Column:
    """Match unfinalized lines. The application leaves the flag null on many new lines, so null also means open."""
    return F.expr("finalized = 0 OR finalized IS NULL")


def is_flagged_open() -> Column:
    """Match lines explicitly flagged open, excluding null flags. Used by the receipt rules and backlog reports."""
    return F.expr("finalized = 0")


def is_finalized() -> Column:
    return F.expr("finalized = 1")


def is_linked() -> Column:
    return F.isnotnull(LINKED_ITEM_ID)


def is_properly_finalized() -> Column:
    """Match finalized lines whose inventory link has been cleared."""
    return is_finalized() & F.isnull(LINKED_ITEM_ID)


def has_receipt() -> Column:
    return F.expr("quantityreceived > 0")


def is_covered() -> Column:
    """Match lines that received at least the ordered quantity, including when both quantities are zero."""
    return F.expr("quantityreceived >= quantity")


def is_fully_received() -> Column:
    return has_receipt() & is_covered()


def is_partly_received() -> Column:
    return has_receipt() & F.expr("quantityreceived < quantity")


def has_receipt_mismatch() -> Column:
    """Match lines whose received quantity is positive and differs from the ordered quantity."""
    return has_receipt() & F.expr("quantityreceived != quantity")


def is_pending_finalization() -> Column:
    """Match lines that have a receipt but are still flagged open. Reports count these as the backlog."""
    return is_flagged_open() & has_receipt()


def remaining_quantity() -> Column:
    """Return ordered minus received quantity, which is negative for an over-receipt."""
    return F.expr("quantity - quantityreceived")


def outstanding_quantity() -> Column:
    """Return the quantity still due, floored at 0. A null received quantity counts as 0."""
    shortfall = F.expr("quantity - coalesce(quantityreceived, 0)")
    return F.when(shortfall < 0, 0).otherwise(shortfall)


def receive_status(received_col: str = "quantityreceived") -> Column:
    return (
        F.when(F.col(received_col) >= F.col("quantity"), "Fully Received")
        .when(F.col(received_col) > 0, "Partially Received")
        .otherwise("Not Received")
    )


def total(quantity_col: Column | str) -> Column:
    """Sum quantities and cast to the wider `QUANTITY_TOTAL` type. Returns null if there are no non-null values."""
    return F.sum(quantity_col).cast(QUANTITY_TOTAL)


def sum_or_zero(quantity_col: Column | str) -> Column:
    return F.coalesce(F.sum(quantity_col), F.lit(0)).cast(QUANTITY_TOTAL)
