"""Rehearsals of the jobs that repair data left incorrect by earlier finalization runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.jobs.maintenance import run_maintenance
from closeout.jobs.runner import run
from closeout.operators.frames import combine_aggregates, union_by_name
from closeout.operators.joins import join
from closeout.plans.change import is_not_skipped
from closeout.plans.finalization import AnyReceiptRule
from closeout.plans.remediation import Remediation
from closeout.plans.repairs import CounterRepair, LinkCleanup
from closeout.rehearsals.published import (
    mark_present,
    with_line_values,
    with_placeholder_quantity,
)
from closeout.reports.summaries import (
    compare_counts,
    sum_counters,
    compute_summary_counts,
)
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    ITEM_ID,
    LINE_ID,
    LINKED_ITEM_ID,
    ORDER_ID,
)
from closeout.sources.store import Store


def remediate_partial_run(
    spark: SparkSession, data_dir: str, line_id: int | None = None
) -> DataFrame:
    """Reopen lines finalized before full receipt and return each with its new placeholder."""
    result = run(
        Store.scratch(spark, data_dir),
        Remediation(line_id=line_id, use_inventory_log=True),
    )
    lines = with_line_values(result.plan.rows.select(LINE_ID), result.after)
    reopened = lines.select(
        LINE_ID, "finalized", FINALIZED_COUNTER, F.col(LINKED_ITEM_ID).alias(ITEM_ID)
    )
    new_items = result.after.read_unshared(INVENTORY, result.before)
    return join(reopened, new_items, ITEM_ID).select(
        LINE_ID, "finalized", FINALIZED_COUNTER, *INVENTORY.columns
    )


def remediate_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen lines finalized before full receipt and compare summary counts before and after the run."""
    result = run(Store.scratch(spark, data_dir), Remediation())
    return compare_counts(result.before, result.after)


def finalize_then_remediate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the any-receipt rule followed by remediation and return the lines changed by either run."""
    store = Store.scratch(spark, data_dir)
    finalized_lines = run(store, AnyReceiptRule()).plan.rows.filter(is_not_skipped())
    result = run(store, Remediation())
    changed_lines = (
        finalized_lines.selectExpr(LINE_ID, "true AS was_finalized")
        .join(
            result.plan.rows.selectExpr(LINE_ID, "true AS was_reopened"),
            LINE_ID,
            "full",
        )
        .fillna(False)
    )
    lines = with_placeholder_quantity(
        with_line_values(changed_lines, result.after), result.after
    )
    return lines.select(
        *changed_lines.columns, "finalized", "placeholder_quantity", FINALIZED_COUNTER
    )


def cleanup_incomplete_finalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up incomplete finalizations and return each affected line with its former placeholder."""
    result = run(Store.scratch(spark, data_dir), LinkCleanup())
    lines = with_line_values(result.plan.rows.select(LINE_ID, ITEM_ID), result.after)
    return mark_present(lines, result.after).select(
        LINE_ID, ITEM_ID, LINKED_ITEM_ID, "placeholder_present", FINALIZED_COUNTER
    )


def repair_order_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the finalized counters and return each order with its old and new values."""
    result = run(Store.scratch(spark, data_dir), CounterRepair())
    previous_counters = result.before.orders.select(
        ORDER_ID, F.col(FINALIZED_COUNTER).alias("counter_before")
    )
    orders = join(result.after.orders, previous_counters, ORDER_ID)
    return orders.withColumn(
        "repaired", F.expr(f"NOT {FINALIZED_COUNTER} <=> counter_before")
    )


def maintenance_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run periodic maintenance and return summary counts at the start and after each stage."""
    stages = run_maintenance(Store.scratch(spark, data_dir)).stages
    metric_columns = [
        "finalized_lines",
        "linked_lines",
        "inventory_rows",
        "zero_rows",
        "counter_sum",
    ]
    return union_by_name(
        combine_aggregates(
            compute_summary_counts(snapshot), sum_counters(snapshot)
        ).select(F.lit(stage).alias("stage"), *metric_columns)
        for stage, snapshot in stages.items()
    )
