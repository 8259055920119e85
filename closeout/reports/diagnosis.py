"""Diagnostic reports that explain zero-quantity inventory rows and validate the selection rule."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join
from closeout.plans import selection
from closeout.schema import ITEM_ID, LINE_ID, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.locations import open_source
from closeout.sources.source import Source


def candidate_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts from zero-quantity rows to candidates, with on-order and receipt status breakdowns."""
    source = open_source(spark, data_dir)
    item_counts = selection.zero_rows(source.inventory).groupBy("onorder").count()
    line_counts = (
        _find_zero_placeholder_lines(source)
        .groupBy(
            line.is_open().alias("is_open"),
            "has_order",
            line.receive_status().alias("status"),
        )
        .count()
    )

    def build_label(section: str, label: Column | str) -> Column:
        return F.struct(
            F.lit(section).alias("report_section"), F.lit(label).alias("label")
        )

    stages = {
        name: build_label("funnel", name)
        for name in ("zero_rows", "linked_lines", "open_lines", "with_order")
    }
    item_labels = [
        stages["zero_rows"],
        build_label("on_order", F.expr("coalesce(string(onorder), 'NULL')")),
    ]
    line_labels = [
        stages["linked_lines"],
        F.when(F.col("is_open"), stages["open_lines"]),
        F.when(F.col("is_open") & F.col("has_order"), stages["with_order"]),
        F.when(F.col("is_open"), build_label("receive_status", F.col("status"))),
    ]
    return _sum_counts_by_label(
        spark, [(item_counts, item_labels), (line_counts, line_labels)], stages.values()
    ).select("label.*", "row_count")


def state_diagnosis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the remaining zero-quantity rows by the finalization state of their lines, including orphans."""
    source = open_source(spark, data_dir)
    incomplete_label, orphan_label, complete_label = map(
        F.lit, ("incomplete_finalizations", "orphan_zero_rows", "properly_finalized")
    )
    lines = selection.add_order_flag(
        source.lines.filter(line.is_linked() | line.is_finalized()), source.orders
    )
    link_counts = lines.groupBy(LINKED_ITEM_ID, "finalized", "has_order").count()
    joined = link_counts.join(
        selection.zero_rows(source.inventory),
        F.col(LINKED_ITEM_ID) == F.col(ITEM_ID),
        "full",
    )
    group_columns = [
        "finalized",
        "has_order",
        line.is_linked().alias("is_linked"),
        F.isnotnull(ITEM_ID).alias("at_zero"),
    ]
    state_counts = joined.groupBy(*group_columns).agg(
        F.sum(F.coalesce("count", F.lit(1))).alias("count")
    )

    is_finalized_with_order = line.is_finalized() & F.col("has_order")
    labels = [
        F.when(
            F.expr("at_zero AND is_linked"),
            F.format_string("linked_finalized_%s", "finalized"),
        ),
        F.when(F.expr("at_zero AND NOT is_linked"), orphan_label),
        F.when(is_finalized_with_order & F.col("at_zero"), incomplete_label),
        F.when(is_finalized_with_order & ~F.col("is_linked"), complete_label),
    ]
    return _sum_counts_by_label(
        spark,
        [(state_counts, labels)],
        [incomplete_label, orphan_label, complete_label],
    ).withColumnRenamed("label", "finding")


def finalized_pattern_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate receipts and inventory links by `finalized` value to show how finalization affects lines."""
    source = open_source(spark, data_dir)
    return (
        selection.add_placeholder_columns(source.lines, source.inventory)
        .groupBy("finalized")
        .agg(
            F.when(line.is_finalized(), "Finalized")
            .otherwise("Not Finalized")
            .alias("status"),
            F.count("*").alias("line_count"),
            line.total("quantityreceived").alias("total_received"),
            F.count_if(~line.is_linked()).alias("null_links"),
            F.count(LINKED_ITEM_ID).alias("set_links"),
            F.count_if("has_placeholder").alias("existing_links"),
        )
    )


def inventory_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each inventory row with its exclusion reason, or 'candidate' if a full run would delete it."""
    source = open_source(spark, data_dir)
    line_stats = (
        selection.add_order_flag(source.lines.filter(line.is_linked()), source.orders)
        .groupBy(F.col(LINKED_ITEM_ID).alias(ITEM_ID))
        .agg(
            F.count("*").alias("linked_lines"),
            F.bool_or(line.is_open()).alias("open"),
            F.bool_or(line.is_open() & F.col("has_order")).alias("open_on_order"),
            F.bool_or(line.is_open() & line.is_partly_received()).alias(
                "partly_received"
            ),
            F.bool_or(line.is_open() & ~line.null_as_false(line.has_receipt())).alias(
                "not_received"
            ),
        )
    )
    zero_quantity_reason = (
        F.when(F.col("open_on_order"), "candidate")
        .when(F.col("open"), "no_order")
        .when(F.col("linked_lines") > 0, "already_finalized")
        .otherwise("unlinked_zero")
    )
    reason = (
        F.when(F.isnull("quantity"), "unknown_quantity")
        .when(F.col("quantity") == 0, zero_quantity_reason)
        .when(F.col("linked_lines") == 0, "unlinked_stock")
        .when(F.col("partly_received"), "partly_received")
        .when(F.col("not_received"), "not_received")
        .otherwise("other_linked")
    )
    items = join(source.inventory, line_stats, ITEM_ID, "left").fillna(
        0, ["linked_lines"]
    )
    return items.select(ITEM_ID, "linked_lines", reason.alias("reason"))


def orphan_zero_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-quantity inventory rows that no line references, so finalization will never delete them."""
    row_kind = (
        F.when(F.col("onorder") == 1, "placeholder")
        .otherwise("real inventory")
        .alias("row_kind")
    )
    return _find_orphaned_items(open_source(spark, data_dir)).select(
        ITEM_ID, "onorder", "job", "dimensionstring", row_kind
    )


def incomplete_finalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized lines that still link to an existing zero-quantity placeholder."""
    lines = selection.find_half_finalized_lines(open_source(spark, data_dir))
    return lines.select(
        LINE_ID, ORDER_ID, "ponumber", F.col(LINKED_ITEM_ID).alias(ITEM_ID), "onorder"
    )


def properly_finalized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines in the expected end state: finalized, unlinked and belonging to an existing order."""
    lines = _find_properly_finalized_lines(open_source(spark, data_dir))
    status = line.receive_status().alias("receive_status")
    return lines.select(
        LINE_ID, ORDER_ID, "ponumber", "quantity", "quantityreceived", status
    )


def state_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample for inspection: the first few lines by ID in each state of interest."""
    source = open_source(spark, data_dir)
    samples = {
        "received_open": (source.lines.filter(line.is_pending_finalization()), 10),
        "finalized_received": (
            source.lines.filter(line.is_finalized() & line.has_receipt()),
            5,
        ),
        "properly_finalized": (_find_properly_finalized_lines(source), 5),
        "incomplete": (selection.find_half_finalized_lines(source), 10),
    }
    output_columns = [
        LINE_ID,
        ORDER_ID,
        LINKED_ITEM_ID,
        "finalized",
        "quantity",
        "quantityreceived",
        "jobnumber",
        "dimensionstring",
    ]
    return union_by_name(
        lines.select(F.lit(state).alias("state_name"), *output_columns)
        .orderBy(LINE_ID)
        .limit(size)
        for state, (lines, size) in samples.items()
    )


def _find_zero_placeholder_lines(source: Source) -> DataFrame:
    return selection.add_order_flag(
        selection.join_zero_placeholders(source.lines, source.inventory), source.orders
    )


def _find_orphaned_items(source: Source) -> DataFrame:
    linked_ids = source.lines.select(F.col(LINKED_ITEM_ID).alias(ITEM_ID)).distinct()
    return join(selection.zero_rows(source.inventory), linked_ids, ITEM_ID, "left_anti")


def _find_properly_finalized_lines(source: Source) -> DataFrame:
    return selection.with_order(
        source.lines.filter(line.is_properly_finalized()), source.orders
    )


def _sum_counts_by_label(
    spark: SparkSession,
    groups: list[tuple[DataFrame, list[Column]]],
    required_labels: Iterable[Column],
) -> DataFrame:
    """Sum `count` for each non-null label across groups. Labels in `required_labels` appear even if their count is 0."""
    default_group = (spark.range(1).selectExpr("0L AS count"), list(required_labels))
    label_counts = union_by_name(
        counts.select(F.explode(F.array(*labels)).alias("label"), "count")
        for counts, labels in [*groups, default_group]
    )
    return (
        label_counts.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.sum("count").alias("row_count"))
    )
