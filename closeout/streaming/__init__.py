"""Streaming jobs over the feeds. Each `stream_` function runs one job on all available data in a scratch store."""

from closeout.streaming.inventory_feed import (
    stream_finalize_placeholders,
    stream_overdue_placeholders,
)
from closeout.streaming.ledger_feed import (
    stream_receipt_status,
    stream_receiving_sessions,
)
from closeout.streaming.line_feed import (
    stream_order_counters,
    stream_premature_finalization_alerts,
)
from closeout.streaming.run_log_feed import stream_run_activity

__all__ = [
    "stream_finalize_placeholders",
    "stream_order_counters",
    "stream_overdue_placeholders",
    "stream_premature_finalization_alerts",
    "stream_receipt_status",
    "stream_receiving_sessions",
    "stream_run_activity",
]
