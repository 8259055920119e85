"""Trend reports on the line change log, used to decide when and how often to finalize."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.joins import matching
from closeout.operators.ordering import last_per_key
from closeout.operators.totals import global_aggregate
from closeout.schema import DATE, LINE_ID, LINE_LOG, ORDER_ID
from closeout.sources.locations import open_source

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# Minimum fraction of all line changes for an order to count as busy.
BUSY_SHARE = 0.0015


def weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finalized, ready-to-finalize and partially received lines at the end of each Monday-to-Sunday week.

    Each line contributes a state delta only to the weeks in which it changed, and a running sum gives the
    totals. Both windows process at most one row per week in each partition, regardless of data skew.
    """
    changes = open_source(spark, data_dir).read(LINE_LOG).filter(feeds.is_change())
    states = {
        "finalized_lines": line.is_finalized(),
        "ready_lines": line.is_open() & line.is_fully_received(),
        "partial_lines": line.is_open() & line.is_partly_received(),
    }
    flagged = changes.select(
        LINE_ID,
        F.trunc(F.col("changedat").cast(DATE), "week").alias("week_start"),
        *feeds.CHANGE_ORDER_COLUMNS,
        *[
            line.null_as_false(feeds.is_upsert() & condition).cast("int").alias(name)
            for name, condition in states.items()
        ],
    )
    line_window = Window.partitionBy(LINE_ID).orderBy("week_start")
    deltas = last_per_key(
        flagged, [LINE_ID, "week_start"], feeds.CHANGE_ORDER_COLUMNS
    ).select(
        "week_start",
        *[
            (F.col(name) - F.lag(name, default=0).over(line_window)).alias(name)
            for name in states
        ],
    )
    week_range = flagged.agg(
        F.sequence(
            F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS")
        ).alias("weeks")
    )
    calendar = week_range.select(F.explode("weeks").alias("week_start"))
    per_week = (
        union_by_name([deltas, calendar])
        .groupBy("week_start")
        .agg(*[F.sum(name).alias(name) for name in states])
    )
    return per_week.withColumns(
        {name: F.sum(name).over(Window.orderBy("week_start")) for name in states}
    )


def approx_finalization_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the seconds from full receipt to finalization, by month of finalization."""
    milestones = (
        open_source(spark, data_dir)
        .read(LINE_LOG)
        .filter(feeds.is_upsert() & (line.is_fully_received() | line.is_finalized()))
        .groupBy(LINE_ID)
        .agg(
            F.min(F.when(line.is_fully_received(), F.col("changedat"))).alias(
                "received_at"
            ),
            F.min(F.when(line.is_finalized(), F.col("changedat"))).alias(
                "finalized_at"
            ),
        )
    )
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    lag_seconds = feeds.seconds_between(F.col("received_at"), F.col("finalized_at"))
    per_month = (
        milestones.filter("finalized_at >= received_at")
        .groupBy(
            F.trunc(F.col("finalized_at").cast(DATE), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                lag_seconds, list(percentiles.values()), PERCENTILE_ACCURACY
            ).alias("lags"),
        )
    )
    return per_month.withColumns(
        {name: F.col("lags")[index] for index, name in enumerate(percentiles)}
    ).drop("lags")


def approx_busiest_orders(
    spark: SparkSession, data_dir: str, share: float = BUSY_SHARE
) -> DataFrame:
    """Return orders with roughly `share` or more of all line changes, where write conflicts are most likely.

    Deduplicating the entire log would require a full shuffle. Instead, a HyperLogLog sketch estimates its distinct
    count, raw counts (including duplicates) prune low-activity orders, and only the rest are counted exactly.
    """
    changes = (
        open_source(spark, data_dir)
        .read(LINE_LOG)
        .select("logid", ORDER_ID)
        .filter(F.isnotnull(ORDER_ID))
    )
    threshold = global_aggregate(
        changes, F.hll_sketch_estimate(F.hll_sketch_agg("logid", 14)) * share
    )
    candidate_orders = (
        changes.groupBy(ORDER_ID).count().filter(F.col("count") >= threshold)
    )
    exact_counts = (
        matching(changes, candidate_orders, ORDER_ID)
        .distinct()
        .groupBy(ORDER_ID)
        .count()
    )
    return exact_counts.filter(F.col("count") >= threshold).withColumnRenamed(
        "count", "change_estimate"
    )
