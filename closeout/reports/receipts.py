"""Reports that reconcile received quantities against orders, placeholders and the inventory ledger."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.ordering import rank_top_rows
from closeout.operators.totals import with_global_aggregates
from closeout.plans.selection import with_order
from closeout.schema import (
    LEDGER,
    LINE_ID,
    LINKED_ITEM_ID,
    QUANTITY_TOTAL,
    SNAPSHOT_TIME,
)
from closeout.sources.locations import open_source
from closeout.sources.source import Source


def wrongly_finalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return under-received ('partial') and over-received ('over') finalized lines, with the total shortfall."""
    mismatches = _find_receipt_mismatches(open_source(spark, data_dir)).filter(
        line.is_finalized()
    )
    has_shortfall = F.col("remaining") > 0
    receipt_class = (
        F.when(has_shortfall, "partial").otherwise("over").alias("receipt_class")
    )
    report = mismatches.select(
        LINE_ID,
        "ponumber",
        "quantity",
        "quantityreceived",
        LINKED_ITEM_ID,
        "remaining",
        receipt_class,
    )
    return with_global_aggregates(
        report,
        total_remaining=line.sum_or_zero(F.when(has_shortfall, F.col("remaining"))),
    )


def top_receipt_mismatches(
    spark: SparkSession, data_dir: str, size: int = 20
) -> DataFrame:
    """Return the top `size` lines with a receipt mismatch, ranking open lines first, then by largest shortfall."""
    lines = _find_receipt_mismatches(open_source(spark, data_dir))
    report = lines.select(
        LINE_ID, "ponumber", "finalized", "quantity", "quantityreceived", "remaining"
    )
    return rank_top_rows(report, ["finalized", F.desc("remaining"), LINE_ID], size)


def untracked_on_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs and materials whose on-order quantity differs between placeholders and order lines."""
    source = open_source(spark, data_dir)
    group_columns = ["job", "shapeid", "gradeid", "sizeid"]
    quantity_columns = ["open_remaining", "finalized_remaining", "tracked"]
    expected = source.lines.withColumnRenamed("jobnumber", "job").select(
        *group_columns,
        F.when(line.is_open(), line.outstanding_quantity()).alias("open_remaining"),
        F.when(
            line.is_finalized() & line.is_partly_received(), line.remaining_quantity()
        ).alias("finalized_remaining"),
    )
    tracked = source.inventory.filter("onorder = 1").select(
        *group_columns, F.col("quantity").alias("tracked")
    )
    return (
        union_by_name([expected, tracked])
        .filter(F.coalesce(*quantity_columns) != 0)
        .groupBy(*group_columns)
        .agg(*[line.sum_or_zero(name).alias(name) for name in quantity_columns])
        .withColumn(
            "untracked",
            F.expr("open_remaining + finalized_remaining - tracked").cast(
                QUANTITY_TOTAL
            ),
        )
        .filter("untracked != 0")
    )


def receipt_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return line ids whose received quantity differs from the sum of ledger receipts and returns before `as_of`."""
    source = open_source(spark, data_dir)
    is_in_scope = (
        feeds.is_receipt_or_return()
        & F.isnotnull(LINE_ID)
        & (feeds.movement_time() < feeds.timestamp_literal(as_of))
    )
    movements = (
        source.read(LEDGER)
        .filter(is_in_scope)
        .select("transactionid", LINE_ID, "quantity")
        .distinct()
    )
    lines = source.lines.select(
        LINE_ID, "quantityreceived", F.lit(True).alias("is_line")
    )
    return (
        union_by_name([lines, movements])
        .groupBy(LINE_ID)
        .agg(
            (F.count("is_line") > 0).alias("line_exists"),
            F.max("quantityreceived").alias("quantityreceived"),
            line.sum_or_zero("quantity").alias("ledger_quantity"),
            F.count("transactionid").alias("ledger_rows"),
        )
        .withColumn(
            "difference",
            F.expr("coalesce(quantityreceived, 0) - ledger_quantity").cast(
                QUANTITY_TOTAL
            ),
        )
        .filter("difference != 0")
    )


def _find_receipt_mismatches(source: Source) -> DataFrame:
    lines = with_order(source.lines.filter(line.has_receipt_mismatch()), source.orders)
    return lines.withColumn("remaining", line.remaining_quantity())
