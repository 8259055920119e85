"""Dry-run reports that preview changes without modifying any table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.changes import diff_rows
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, require
from closeout.operators.ordering import rank_top_rows
from closeout.operators.totals import global_aggregate, with_global_aggregates
from closeout.plans import selection
from closeout.plans.counters import compute_counter_deltas
from closeout.plans.finalization import FullReceiptRule, count_lines_by_order_number
from closeout.plans.remediation import Remediation
from closeout.schema import (
    BACKUP_DUMP,
    CORE_TABLES,
    FINALIZED_COUNTER,
    INVENTORY_LINKS,
    ITEM_ID,
    LEDGER,
    LINE_ID,
    LINKED_ITEM_ID,
    ORDER_ID,
)
from closeout.sources.locations import open_source
from closeout.sources.scratch import materialize
from closeout.sources.source import Source
from closeout.sources.sql_dump import dumped_rows


def finalize_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that are ready to finalize, each with its placeholder and PO number."""
    return selection.find_candidates(open_source(spark, data_dir)).select(
        LINE_ID,
        ORDER_ID,
        "finalized",
        F.col("quantity").alias("ordered_quantity"),
        "quantityreceived",
        F.col(LINKED_ITEM_ID).alias(ITEM_ID),
        "inventory_quantity",
        "onorder",
        "ponumber",
    )


def finalize_preview_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines a run would finalize per PO number, with overall totals on every row."""
    line_counts = count_lines_by_order_number(
        selection.find_candidates(open_source(spark, data_dir))
    )
    return with_global_aggregates(
        line_counts, total_lines=F.sum("line_count"), total_numbers=F.count("*")
    )


def top_order_numbers_to_finalize(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return the PO numbers with the most lines ready to finalize."""
    line_counts = count_lines_by_order_number(
        selection.find_candidates(open_source(spark, data_dir))
    )
    return rank_top_rows(line_counts, [F.desc("line_count"), "ponumber"], size)


def receipt_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the any-receipt rule selects; `fully_received` marks the full-receipt rule's share."""
    return selection.find_received_open_lines(open_source(spark, data_dir)).select(
        LINE_ID,
        ORDER_ID,
        "ponumber",
        LINKED_ITEM_ID,
        "quantity",
        "quantityreceived",
        "jobnumber",
        "dimensionstring",
        line.null_as_false(line.is_covered()).alias("fully_received"),
    )


def partial_receipts(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """The partly received open lines that the full-receipt rule leaves out, with what is still on order."""
    excluded_lines = FullReceiptRule(order_id=order_id).left_out(
        open_source(spark, data_dir)
    )
    return excluded_lines.select(
        LINE_ID,
        ORDER_ID,
        LINKED_ITEM_ID,
        "quantity",
        "quantityreceived",
        "ponumber",
        "remaining",
    )


def finalize_full_receipt_dry_run(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """How many lines the full-receipt rule would finalize, and how many it would skip for each reason."""
    plan = FullReceiptRule(order_id=order_id, dry_run=True).plan(
        open_source(spark, data_dir)
    )
    outcome = F.coalesce("skip_reason", F.lit("Would finalize")).alias("outcome")
    outcome_counts = plan.groupBy(outcome).agg(F.count("*").alias("line_count"))
    return with_global_aggregates(outcome_counts, total_found=F.sum("line_count"))


def remediate_dry_run(
    spark: SparkSession, data_dir: str, line_id: int | None = None
) -> DataFrame:
    """Return the lines remediation would reopen, with projected order counters and the quantity to restore."""
    source = open_source(spark, data_dir)
    selected = Remediation(line_id=line_id).select(source)
    lines_to_reopen = materialize(
        selected.select(LINE_ID, ORDER_ID, "ponumber", "remaining")
    ).rows
    counters = join(
        source.orders, compute_counter_deltas(lines_to_reopen, -1), ORDER_ID
    )
    projected_counters = counters.select(
        ORDER_ID, (F.col(FINALIZED_COUNTER) + F.col("shift")).alias("counter_after")
    )
    total_remaining = global_aggregate(lines_to_reopen, line.total("remaining")).alias(
        "total_remaining"
    )
    return require(lines_to_reopen, projected_counters, ORDER_ID).select(
        LINE_ID, ORDER_ID, "ponumber", "remaining", "counter_after", total_remaining
    )


def rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all lines by receipt status and by which of the three rules would finalize them."""
    source = open_source(spark, data_dir)
    lines = selection.add_placeholder_columns(
        selection.add_order_flag(source.lines, source.orders), source.inventory
    )
    any_receipt = line.is_pending_finalization() & (F.col("onorder") == 1)
    rules = {
        "by_placeholder": line.is_open() & (F.col("inventory_quantity") == 0),
        "by_any_receipt": any_receipt,
        "by_full_receipt": any_receipt
        & line.is_covered()
        & (F.col("inventory_quantity") <= 0),
    }
    rule_flags = [
        line.null_as_false(F.col("has_order") & condition).alias(name)
        for name, condition in rules.items()
    ]
    return lines.groupBy(
        *rule_flags, line.receive_status().alias("receive_status")
    ).agg(F.count("*").alias("line_count"))


def safe_to_delete_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply four safety checks to each placeholder that a run would delete.

    A placeholder is safe to delete if it is flagged as on order, belongs to exactly one line, is
    fully received, and is not referenced by an inventory link or the ledger.
    """
    source = open_source(spark, data_dir)
    linked_lines = selection.add_order_flag(
        selection.join_zero_placeholders(source.lines, source.inventory), source.orders
    )
    placeholder_checks = linked_lines.groupBy(F.col(LINKED_ITEM_ID).alias(ITEM_ID)).agg(
        F.bool_or(line.is_open() & F.col("has_order")).alias("to_delete"),
        F.bool_and(F.expr("onorder <=> 1")).alias("is_placeholder"),
        (F.count("*") == 1).alias("single_line"),
        F.bool_and(line.null_as_false(line.is_covered())).alias("fully_received"),
    )
    linked_ids = source.read(INVENTORY_LINKS).select(
        F.explode(F.array(ITEM_ID, "linkeditemid")).alias(ITEM_ID)
    )
    referenced_ids = (
        union_by_name([linked_ids, source.read(LEDGER).select(ITEM_ID)])
        .distinct()
        .withColumn("named", F.lit(True))
    )
    return (
        join(placeholder_checks.filter("to_delete"), referenced_ids, ITEM_ID, "left")
        .select(
            ITEM_ID,
            "is_placeholder",
            "single_line",
            "fully_received",
            F.isnull("named").alias("unreferenced"),
        )
        .withColumn(
            "is_safe",
            F.expr(
                "is_placeholder AND single_line AND fully_received AND unreferenced"
            ),
        )
    )


def restore_preview_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that restoring the SQL backup would delete, reinsert or overwrite."""
    source = open_source(spark, data_dir)
    return compute_restore_diff(source, source.read(BACKUP_DUMP))


def compute_restore_diff(source: Source, dump: DataFrame) -> DataFrame:
    """Diff the core tables against the given SQL dump. See `restore_preview_diff`."""
    differences = union_by_name(
        diff_rows(table, source.read(table), dumped_rows(dump, table))
        for table in CORE_TABLES
    )
    return differences.selectExpr(
        "table_name",
        "row_id",
        "CASE change WHEN 'deleted' THEN 'lost' WHEN 'inserted' THEN 'revived' ELSE 'overwritten' END AS effect",
        "array_join(cells.column_name, ',') AS changed_columns",
    )
