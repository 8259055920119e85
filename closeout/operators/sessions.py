"""Sessionize events per key without sorting all events of a hot key in one task.

Time is split into buckets as wide as the session gap. Events in a bucket always share a session, and
a session spans consecutive buckets. Sessions can therefore be computed from one summary row per
bucket, so the rows to sort are bounded by the time range regardless of event volume.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout.functions.feeds import timestamp_literal, seconds_between
from closeout.operators.joins import require


def time_slot(time_column: str, gap: timedelta) -> Column:
    """Return the time bucket index for `time_column`. `gap` must be a whole number of seconds."""
    return F.floor(
        seconds_between(timestamp_literal(datetime.min), F.col(time_column))
        / int(gap.total_seconds())
    )


def with_session_start(
    events: DataFrame, key: str, time_column: str, gap: timedelta
) -> DataFrame:
    """Add `session_start` to each event. Inactivity longer than `gap` starts a new session; exactly `gap` does not."""
    bucketed = events.withColumn("_slot", time_slot(time_column, gap))
    bucket_bounds = bucketed.groupBy(key, "_slot").agg(
        F.min(time_column).alias("first"), F.max(time_column).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("first") - F.lag("last").over(window) <= F.lit(gap)
    session_start = F.max(F.when(is_same_session, None).otherwise(F.col("first"))).over(
        window
    )
    return require(
        bucketed,
        bucket_bounds.select(key, "_slot", session_start.alias("session_start")),
        [key, "_slot"],
    ).drop("_slot")
