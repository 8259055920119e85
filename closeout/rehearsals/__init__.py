"""Rehearsals run a real job against a scratch store and return its published output.

Each takes a SparkSession and a data directory or store, which it never modifies.
"""

from closeout.rehearsals.catch_up import (
    incremental_candidates,
    merge_line_changes,
    post_receipts,
)
from closeout.rehearsals.finalization import (
    finalize_any_receipt_run,
    finalize_beside_live_writers,
    finalize_dry_run,
    finalize_forced_partial_run,
    finalize_full_receipt_run,
    finalize_in_batches,
    finalize_limited_run,
    finalize_run,
    finalize_run_summary,
    finalize_single_order_run,
    finalize_with_confirmation,
)
from closeout.rehearsals.records import (
    backfill_line_log,
    finalize_change_audit,
    load_and_validate_snapshot,
    run_log_ingest,
    write_run_log,
)
from closeout.rehearsals.repairs import (
    cleanup_incomplete_finalizations,
    finalize_then_remediate,
    maintenance_cycle,
    remediate_before_after,
    remediate_partial_run,
    repair_order_counters,
)

__all__ = [
    "backfill_line_log",
    "cleanup_incomplete_finalizations",
    "finalize_any_receipt_run",
    "finalize_beside_live_writers",
    "finalize_change_audit",
    "finalize_dry_run",
    "finalize_forced_partial_run",
    "finalize_full_receipt_run",
    "finalize_in_batches",
    "finalize_limited_run",
    "finalize_run",
    "finalize_run_summary",
    "finalize_single_order_run",
    "finalize_then_remediate",
    "finalize_with_confirmation",
    "incremental_candidates",
    "load_and_validate_snapshot",
    "maintenance_cycle",
    "merge_line_changes",
    "post_receipts",
    "remediate_before_after",
    "remediate_partial_run",
    "repair_order_counters",
    "run_log_ingest",
    "write_run_log",
]
