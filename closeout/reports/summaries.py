"""Summary counts for the current tables and their projected state after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.frames import combine_aggregates, union_by_name
from closeout.operators.joins import join
from closeout.operators.ordering import rank_top_rows
from closeout.plans.selection import TableState, find_candidates
from closeout.schema import FINALIZED_COUNTER, LINKED_ITEM_ID, ORDER_ID
from closeout.sources.locations import open_source

_LINE_COUNTS = (
    "finalized_lines",
    "open_lines",
    "null_flag_lines",
    "needing_finalization",
)


def compute_summary_counts(state: TableState) -> DataFrame:
    """Return a single row of line and inventory counts, scanning each table once."""
    line_conditions = {
        "finalized_lines": line.is_finalized(),
        "open_lines": line.is_flagged_open(),
        "null_flag_lines": F.isnull("finalized"),
        "needing_finalization": line.is_pending_finalization(),
        "linked_lines": line.is_linked(),
    }
    return combine_aggregates(
        state.lines.agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in line_conditions.items()
            ]
        ),
        state.inventory.selectExpr(
            "count(*) AS inventory_rows",
            "count_if(onorder = 1) AS on_order_rows",
            "count_if(onorder = 0) AS stock_rows",
            "count_if(quantity = 0) AS zero_rows",
            "count_if(NOT quantity <=> 0) AS nonzero_rows",
        ),
    )


def sum_counters(state: TableState) -> DataFrame:
    return state.orders.selectExpr(
        f"coalesce(sum({FINALIZED_COUNTER}), 0) AS counter_sum"
    )


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line and inventory counts to compare before and after every run."""
    counts = compute_summary_counts(open_source(spark, data_dir))
    return counts.select(
        *_LINE_COUNTS, "inventory_rows", "on_order_rows", "stock_rows", "zero_rows"
    )


def before_after_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary count before and after a full run, projected from the finalization candidates."""
    source = open_source(spark, data_dir)
    per_placeholder = (
        find_candidates(source)
        .groupBy(LINKED_ITEM_ID, "onorder")
        .agg(
            F.count("*").alias("finalized_lines"),
            (-F.count_if(line.is_flagged_open())).alias("open_lines"),
            (-F.count_if(F.isnull("finalized"))).alias("null_flag_lines"),
            (-F.count_if(line.is_pending_finalization())).alias("needing_finalization"),
        )
    )
    differences = per_placeholder.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in _LINE_COUNTS],
        "-count(*) AS inventory_rows",
        "-count_if(onorder = 1) AS on_order_rows",
        "-count(*) AS zero_rows",
        "0L AS nonzero_rows",
    )
    comparison = _unpivot_metrics(
        value_before=compute_summary_counts(source), difference=differences
    )
    return comparison.selectExpr(
        "metric",
        "value_before",
        "value_before + difference AS value_after",
        "difference",
    )


def compare_counts(before: TableState, after: TableState) -> DataFrame:
    """Compare the summary counts of two table states, such as two versions of a store."""
    comparison = _unpivot_metrics(
        value_before=compute_summary_counts(before),
        value_after=compute_summary_counts(after),
    )
    return comparison.withColumn(
        "difference", F.col("value_after") - F.col("value_before")
    )


def top_orders_affected(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the orders with the most lines pending finalization, along with their current counters."""
    source = open_source(spark, data_dir)
    backlog = (
        source.lines.filter(line.is_pending_finalization())
        .groupBy(ORDER_ID)
        .agg(F.count("*").alias("line_count"))
    )
    return rank_top_rows(
        join(source.orders, backlog, ORDER_ID), [F.desc("line_count"), ORDER_ID], size
    )


def _unpivot_metrics(**counts: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames of counts into one row per metric, with one value column per input."""
    metrics = [
        *_LINE_COUNTS,
        "inventory_rows",
        "on_order_rows",
        "zero_rows",
        "nonzero_rows",
    ]
    unpivoted = union_by_name(
        df.unpivot([], metrics, "metric", name) for name, df in counts.items()
    )
    return unpivoted.groupBy("metric").agg(
        *[F.max(name).alias(name) for name in counts]
    )
