"""Read-only reports. Each takes a SparkSession and a data directory and returns a DataFrame."""

from closeout.reports.ad_hoc import run_parameterized_query
from closeout.reports.diagnosis import (
    candidate_funnel_report,
    finalized_pattern_report,
    incomplete_finalizations,
    inventory_exclusion_reasons,
    orphan_zero_inventory,
    properly_finalized_lines,
    state_diagnosis_report,
    state_examples,
)
from closeout.reports.impact import (
    deletion_impact_reach,
    deletion_impact_report,
    linked_inventory_groups,
)
from closeout.reports.previews import (
    finalize_candidates,
    finalize_full_receipt_dry_run,
    finalize_preview_by_order_number,
    partial_receipts,
    receipt_rule_candidates,
    remediate_dry_run,
    restore_preview_diff,
    rule_comparison,
    safe_to_delete_check,
    top_order_numbers_to_finalize,
)
from closeout.reports.profiles import (
    approx_column_cardinality,
    approx_reference_overlap,
    column_profile,
    describe_columns,
    discover_tables_by_name,
    explore_tables,
    finalized_column_contrast,
    inventory_reference_discovery,
    key_uniqueness_check,
    table_samples,
)
from closeout.reports.receipts import (
    receipt_reconciliation,
    top_receipt_mismatches,
    untracked_on_order_report,
    wrongly_finalized_lines,
)
from closeout.reports.run_logs import (
    deleted_ids_from_logs,
    logged_nonzero_deletions,
    preview_versus_live,
    run_history,
    verify_logged_runs,
)
from closeout.reports.summaries import (
    before_after_report,
    overall_summary,
    top_orders_affected,
)
from closeout.reports.trends import (
    approx_busiest_orders,
    approx_finalization_lag,
    weekly_backlog,
)
from closeout.reports.verification import (
    change_log_reconciliation,
    counter_reconciliation,
    dangling_links,
    one_to_one_check,
    open_lines_with_placeholders,
    verify_lines,
    verify_orders,
)

__all__ = [
    "approx_busiest_orders",
    "approx_column_cardinality",
    "approx_finalization_lag",
    "approx_reference_overlap",
    "before_after_report",
    "candidate_funnel_report",
    "change_log_reconciliation",
    "column_profile",
    "counter_reconciliation",
    "dangling_links",
    "deleted_ids_from_logs",
    "deletion_impact_reach",
    "deletion_impact_report",
    "describe_columns",
    "discover_tables_by_name",
    "explore_tables",
    "finalize_candidates",
    "finalize_full_receipt_dry_run",
    "finalize_preview_by_order_number",
    "finalized_column_contrast",
    "finalized_pattern_report",
    "incomplete_finalizations",
    "inventory_exclusion_reasons",
    "inventory_reference_discovery",
    "key_uniqueness_check",
    "linked_inventory_groups",
    "logged_nonzero_deletions",
    "one_to_one_check",
    "open_lines_with_placeholders",
    "orphan_zero_inventory",
    "overall_summary",
    "partial_receipts",
    "preview_versus_live",
    "properly_finalized_lines",
    "receipt_reconciliation",
    "receipt_rule_candidates",
    "remediate_dry_run",
    "restore_preview_diff",
    "rule_comparison",
    "run_history",
    "run_parameterized_query",
    "safe_to_delete_check",
    "state_diagnosis_report",
    "state_examples",
    "table_samples",
    "top_order_numbers_to_finalize",
    "top_orders_affected",
    "top_receipt_mismatches",
    "untracked_on_order_report",
    "verify_lines",
    "verify_logged_runs",
    "verify_orders",
    "weekly_backlog",
    "wrongly_finalized_lines",
]
