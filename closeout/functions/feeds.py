"""Column expressions for the change logs and the stock ledger. All timestamps are wall-clock times with no time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from closeout.schema import TIMESTAMP_NTZ

# Log IDs follow arrival order, not event time, so they only break ties between entries for the same row.
CHANGE_ORDER_COLUMNS = ("changedat", "logid")
CHANGE_METADATA_COLUMNS = (*CHANGE_ORDER_COLUMNS, "changetype")


def timestamp_literal(timestamp: datetime | str) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return F.lit(str(timestamp)).cast(TIMESTAMP_NTZ)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds, truncated towards zero."""
    return (end - start).cast("bigint")


def is_upsert() -> Column:
    """Match insert and update entries, which hold the row's after image."""
    return F.expr("changetype IN ('I', 'U')")


def is_delete() -> Column:
    """Match delete entries, which hold the row's before image."""
    return F.expr("changetype = 'D'")


def is_change() -> Column:
    return is_upsert() | is_delete()


def is_receipt() -> Column:
    return F.expr("transactiontype = 'RECEIVE'")


def is_receipt_or_return() -> Column:
    """Match ledger rows whose signed quantity counts towards a line's received quantity."""
    return F.expr("transactiontype IN ('RECEIVE', 'RETURN') AND quantity IS NOT NULL")


def movement_time() -> Column:
    """Return the transaction time of a stock movement, falling back to its posting time."""
    return F.coalesce("transactedat", "postedat")
