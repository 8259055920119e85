"""Consistency checks for lines, placeholders and counters, for use before and after a run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.changes import get_latest_changes, get_logged_columns
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, require, unmatched
from closeout.plans import selection
from closeout.plans.counters import with_line_counts
from closeout.schema import (
    CHANGE_LOGS,
    FINALIZED_COUNTER,
    LINE_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDER_ID,
    SNAPSHOT_TIME,
    Table,
)
from closeout.sources.locations import open_source


def verify_lines(
    spark: SparkSession,
    data_dir: str,
    line_id: int | None = None,
    order_id: int | None = None,
) -> DataFrame:
    """Return the finalization status of each line on an order, and whether its placeholder still exists."""
    state = selection.filter_to_scope(open_source(spark, data_dir), order_id, line_id)
    link_state = (
        F.when(F.isnull(LINKED_ITEM_ID), "NONE")
        .when(F.col("has_placeholder"), "EXISTS")
        .otherwise("DELETED")
    )
    return selection.add_placeholder_columns(
        selection.with_order(state.lines, state.orders), state.inventory
    ).select(
        LINE_ID,
        ORDER_ID,
        "ponumber",
        "quantity",
        "quantityreceived",
        F.when(line.is_finalized(), "FINALIZED")
        .otherwise("NOT FINALIZED")
        .alias("status"),
        link_state.alias("link_state"),
        "onorder",
        "inventory_quantity",
        line.null_as_false(line.is_properly_finalized()).alias("properly_finalized"),
    )


def verify_orders(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """Check each order's counter against its lines and count valid and dangling links. A null counter never matches."""
    state = selection.filter_to_scope(open_source(spark, data_dir), order_id)
    orders = with_line_counts(
        state.orders,
        selection.add_placeholder_columns(state.lines, state.inventory),
        existing_links=F.col("has_placeholder"),
        missing_links=line.is_linked() & ~F.col("has_placeholder"),
    )
    verdict = F.when(
        F.col(FINALIZED_COUNTER) == F.col("finalized_lines"), "COUNT MATCHES"
    ).otherwise("COUNT MISMATCH")
    return orders.withColumn("verdict", verdict)


def counter_reconciliation(
    spark: SparkSession, data_dir: str, drift_only: bool = False
) -> DataFrame:
    """Return stored and actual counts for orders with drift and, unless `drift_only`, those with finalized lines."""
    source = open_source(spark, data_dir)
    orders = with_line_counts(source.orders, source.lines).withColumnRenamed(
        "finalized_lines", "actual_finalized"
    )
    comparison = orders.withColumn(
        "drift", F.col(FINALIZED_COUNTER) - F.col("actual_finalized")
    )
    return comparison.filter(
        "drift != 0" if drift_only else "drift != 0 OR actual_finalized > 0"
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that reference an inventory row that does not exist."""
    source = open_source(spark, data_dir)
    lines = unmatched(
        source.lines.filter(line.is_linked()),
        selection.select_placeholder_columns(source.inventory),
        LINKED_ITEM_ID,
    )
    return lines.select(
        LINE_ID, ORDER_ID, LINKED_ITEM_ID, "finalized", "quantity", "quantityreceived"
    )


def open_lines_with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line flagged open to its placeholder and compare the inventory and outstanding quantities."""
    source = open_source(spark, data_dir)
    lines = require(
        source.lines.filter(line.is_flagged_open()),
        selection.select_placeholder_columns(source.inventory),
        LINKED_ITEM_ID,
    )
    return lines.select(
        LINE_ID,
        "quantityreceived",
        F.col(LINKED_ITEM_ID).alias("itemid"),
        "onorder",
        "inventory_quantity",
        line.outstanding_quantity().alias("expected_quantity"),
        line.null_as_false(
            F.col("inventory_quantity") == line.outstanding_quantity()
        ).alias("agrees"),
    )


def one_to_one_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lines pending finalization in one row, including whether they map one-to-one to placeholders."""
    source = open_source(spark, data_dir)
    per_link = (
        source.lines.filter(line.is_pending_finalization())
        .groupBy(LINKED_ITEM_ID)
        .agg(
            F.count("*").alias("lines"),
            *[F.sum(name).alias(name) for name in ("quantity", "quantityreceived")],
        )
    )
    placeholders = selection.select_placeholder_columns(source.inventory).withColumn(
        "resolves", F.lit(True)
    )
    linked_line_count = F.when(F.col("resolves"), F.col("lines"))
    totals = (
        join(per_link, placeholders, LINKED_ITEM_ID, "left")
        .agg(
            F.sum("lines").alias("line_count"),
            line.total("quantity").alias("total_quantity"),
            line.total("quantityreceived").alias("total_received"),
            F.sum(linked_line_count).alias("linked_lines"),
            F.count(linked_line_count).alias("placeholders"),
            F.max(linked_line_count).alias("max_lines_per_placeholder"),
        )
        .fillna(0, ["line_count", "linked_lines", "max_lines_per_placeholder"])
    )
    return totals.withColumn(
        "one_to_one",
        F.expr("line_count = linked_lines AND linked_lines = placeholders"),
    )


def change_log_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return line and inventory ids whose latest change log entry before `as_of` does not match the stored row.

    Rows with no log entry are reported only for lines, since the inventory log does not cover the full history.
    """
    source = open_source(spark, data_dir)

    def reconcile_table(table: Table, log_table: Table) -> DataFrame:
        latest_changes = get_latest_changes(source.read(log_table), table, None, as_of)
        common_columns = [
            name
            for name in table.columns
            if name in get_logged_columns(table, latest_changes)
        ]
        stored_rows = source.read(table).select(
            table.id_column, F.struct(*common_columns).alias("stored")
        )
        changed_columns = F.concat_ws(
            ",",
            *[
                F.when(F.expr(f"NOT {name} <=> stored.{name}"), name)
                for name in common_columns
            ],
        )
        finding = (
            F.when(feeds.is_upsert() & F.isnull("stored"), "unlogged_delete")
            .when(feeds.is_delete() & F.isnotnull("stored"), "deleted_but_present")
            .when(feeds.is_upsert() & (changed_columns != ""), "unlogged_change")
            .when(F.isnull("changetype") & F.lit(table == LINES), "never_logged")
        )
        return stored_rows.join(latest_changes, table.id_column, "full").select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id_column).alias("row_id"),
            finding.alias("finding"),
            "logid",
            "changedat",
            F.when(finding == "unlogged_change", changed_columns).alias(
                "changed_columns"
            ),
        )

    return union_by_name(
        reconcile_table(table, log_table) for table, log_table in CHANGE_LOGS.items()
    ).filter("finding IS NOT NULL")
