"""Finalization runs under each rule."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.jobs.batches import BATCHED_LINES, work_off_backlog
from closeout.jobs.concurrent import finalize_approved
from closeout.jobs.confirmation import confirm_with_preview
from closeout.jobs.runner import run
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join
from closeout.plans import selection
from closeout.plans.catch_up import ClientWrites
from closeout.plans.change import is_not_skipped
from closeout.plans.counters import with_line_counts
from closeout.plans.finalization import (
    NOT_FOUND,
    RULES,
    AnyReceiptRule,
    FinalizationRule,
    FullReceiptRule,
    PlaceholderRule,
    count_lines_by_order_number,
)
from closeout.rehearsals.published import mark_present, with_counter, with_line_values
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    ITEM_ID,
    LINE_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDER_ID,
    ORDERS,
)
from closeout.sources.scratch import materialize
from closeout.sources.store import Store


def finalize_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize every line with a zero-quantity placeholder and return all published lines."""
    outcome = run(Store.scratch(spark, data_dir), PlaceholderRule())
    finalized = outcome.plan.rows.selectExpr(LINE_ID, f"{ITEM_ID} AS cleared_link")
    lines = join(outcome.after.lines, finalized, LINE_ID, "left").selectExpr(
        "*",
        "cleared_link IS NOT NULL AS finalized_now",
        f"coalesce(cleared_link, {LINKED_ITEM_ID}) AS {ITEM_ID}",
    )
    return mark_present(with_counter(lines, outcome.after), outcome.after).select(
        LINE_ID,
        ORDER_ID,
        "finalized",
        LINKED_ITEM_ID,
        "finalized_now",
        "placeholder_present",
        FINALIZED_COUNTER,
    )


def finalize_dry_run(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Log a dry run and return the three changes that a live run would make for each line."""
    plan = run(
        Store.scratch(spark, data_dir), PlaceholderRule(dry_run=True, limit=limit)
    ).plan.rows
    steps = [("delete", INVENTORY), ("update", LINES), ("increment", ORDERS)]
    step_structs = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(operation).alias("operation"),
            F.lit(table.name).alias("target_table"),
            F.col(table.id_column).alias("target_id"),
        )
        for step_no, (operation, table) in enumerate(steps, start=1)
    ]
    return plan.select(
        LINE_ID, F.inline(F.array(*step_structs)), "ponumber", "on_order_note"
    )


def finalize_limited_run(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Finalize only the first `limit` candidates and return the outcome for every candidate.

    A line is 'stranded' if it was not selected but shared its placeholder with a line that was.
    """
    outcome = run(Store.scratch(spark, data_dir), PlaceholderRule(limit=limit))
    candidates = selection.find_candidates(outcome.before).select(
        LINE_ID, "ponumber", F.col(LINKED_ITEM_ID).alias(ITEM_ID)
    )
    status = (
        F.when(line.is_finalized(), "finalized")
        .when(F.col("placeholder_present"), "waiting")
        .otherwise("stranded")
    )
    return mark_present(
        with_line_values(candidates, outcome.after), outcome.after
    ).select(
        LINE_ID,
        "ponumber",
        status.alias("outcome"),
        "finalized",
        LINKED_ITEM_ID,
        FINALIZED_COUNTER,
    )


def finalize_in_batches(
    spark: SparkSession, data_dir: str, num_batches: int = 5
) -> DataFrame:
    """Process all candidates in batches and return each line's batch number, or null if the line was orphaned."""
    store = Store.scratch(spark, data_dir)
    candidates = selection.find_candidates(store.current()).select(LINE_ID)
    after = work_off_backlog(store, num_batches)
    batched = join(candidates, after.read(BATCHED_LINES), LINE_ID, "left")
    return with_line_values(batched, after).selectExpr(
        LINE_ID, "batch_no AS round_no", "finalized", LINKED_ITEM_ID, FINALIZED_COUNTER
    )


def finalize_any_receipt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the any-receipt rule and return each selected line with the on-order quantity that was deleted."""
    outcome = run(Store.scratch(spark, data_dir), AnyReceiptRule())
    status = F.when(is_not_skipped(), "finalized").when(
        F.col("skip_reason") == NOT_FOUND, "not_found"
    )
    selected = outcome.plan.rows.select(
        LINE_ID,
        status.otherwise("not_on_order").alias("outcome"),
        F.when(is_not_skipped(), F.col("inventory_quantity")).alias("deleted_quantity"),
    )
    return with_line_values(selected, outcome.after).select(
        *selected.columns, "finalized", LINKED_ITEM_ID, FINALIZED_COUNTER
    )


def finalize_full_receipt_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full-receipt rule, and show each selected line with the reason if it was skipped."""
    outcome = run(Store.scratch(spark, data_dir), FullReceiptRule())
    selected = outcome.plan.rows.select(LINE_ID, "skip_reason")
    return with_line_values(selected, outcome.after).select(
        *selected.columns, "finalized", LINKED_ITEM_ID, FINALIZED_COUNTER
    )


def finalize_run_summary(
    spark: SparkSession, data_dir: str, rule: str = FullReceiptRule.rule
) -> DataFrame:
    """Run a rule and return its found, processed and verified line counts, plus skipped counts per reason."""
    outcome = run(Store.scratch(spark, data_dir), RULES[rule]())
    metrics = {
        "found": outcome.found,
        "processed": outcome.processed,
        "verified": outcome.verified,
    }
    totals = spark.range(1).select(
        *[F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()]
    )
    skipped = outcome.skip_reasons().selectExpr(
        "'skipped' AS metric", "skip_reason", "count AS line_count"
    )
    return union_by_name(
        [skipped, totals.unpivot([], list(metrics), "metric", "line_count")]
    )


def finalize_forced_partial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force-finalize partially received lines and return the warnings that replace the quantity checks."""
    outcome = run(Store.scratch(spark, data_dir), FullReceiptRule(include_partial=True))
    selected = outcome.plan.rows.select(
        LINE_ID, "skip_reason", "partial_warning", "quantity_warning"
    )
    return with_line_values(selected, outcome.after).select(
        *selected.columns, "finalized", FINALIZED_COUNTER
    )


def finalize_single_order_run(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Run the full-receipt rule on one order, by default the one it affects most, and show all orders."""
    store = Store.scratch(spark, data_dir)
    if order_id is None:
        eligible_counts = (
            FullReceiptRule().eligible(store.current()).groupBy(ORDER_ID).count()
        )
        (order_id,) = eligible_counts.agg(
            F.min_by(ORDER_ID, F.struct(-F.col("count"), ORDER_ID))
        ).first()
    outcome = run(store, FullReceiptRule(order_id=order_id))
    is_target = F.col(ORDER_ID).eqNullSafe(F.lit(order_id))
    return with_line_counts(outcome.after.orders, outcome.after.lines).select(
        ORDER_ID,
        is_target.alias("is_target"),
        F.when(is_target, outcome.processed)
        .otherwise(0)
        .cast("bigint")
        .alias("finalized_now"),
        F.when(is_target, outcome.skipped).otherwise(0).cast("bigint").alias("skipped"),
        FINALIZED_COUNTER,
        "finalized_lines",
    )


def finalize_with_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decline a full-receipt run with a lower-case 'yes', and then confirm an ordinary run.

    Shows each run's recorded preview per printed order number, beside the lines that it did finalize.
    """
    store = Store.scratch(spark, data_dir)

    def run_with_answer(run_no: int, rule: FinalizationRule, answer: str) -> DataFrame:
        outcome = run(
            store,
            rule,
            confirm_with_preview(
                lambda prompt: answer, logging.getLogger(__name__).info
            ),
        )
        before, after = outcome.before, store.current()
        previously_open = before.read_unshared(LINES, after).filter(line.is_open())
        finalized = join(
            after.read_unshared(LINES, before).filter(line.is_finalized()),
            previously_open,
            LINE_ID,
            "left_semi",
        )
        finalized_counts = count_lines_by_order_number(
            selection.with_order(finalized, after.orders)
        ).toDF("number", "finalized_lines")
        compared = join(
            outcome.preview.rows,
            finalized_counts,
            F.expr("ponumber <=> number"),
            "left",
        ).drop("number")
        return compared.select(F.lit(run_no).alias("run_no"), "*").fillna(
            0, ["finalized_lines"]
        )

    return union_by_name(
        [
            run_with_answer(1, FullReceiptRule(), "yes"),
            run_with_answer(2, PlaceholderRule(), "YES"),
        ]
    )


def finalize_beside_live_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan against the snapshot, apply other clients' later writes, and finalize the lines that still qualify.

    Return each planned line as published, with a skip reason if it conflicted with a concurrent write.
    """
    store = Store.scratch(spark, data_dir)
    approved = materialize(PlaceholderRule().plan(store.current())).rows
    run(store, ClientWrites())
    outcome = finalize_approved(store, approved)
    planned = outcome.plan.rows.select(
        LINE_ID, ITEM_ID, is_not_skipped().alias("finalized_now"), "skip_reason"
    )
    return mark_present(
        with_line_values(planned, outcome.after, "left"), outcome.after
    ).select(
        *planned.columns,
        ORDER_ID,
        "finalized",
        LINKED_ITEM_ID,
        "placeholder_present",
        FINALIZED_COUNTER,
    )
