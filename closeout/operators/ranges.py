"""Convert a small set of keys into range filters so Parquet predicate pushdown skips most of a large table.

Ids and dates increase over time, and files written in key order each cover a narrow range of them.
The keys in a batch are mostly recent, with a few old outliers. A single range would extend back to
the oldest outlier, so several ranges are used instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.schema import DATE, TEXT

MAX_RANGES = 32


def compute_key_ranges(df: DataFrame, key: str) -> list[tuple[Any, Any]]:
    """Return up to `MAX_RANGES` inclusive ranges covering every non-null value of an integer, date or string column."""
    keys = df.select(key).dropna()
    data_type = df.schema[key].dataType
    if data_type == TEXT:
        # Bucket by the prefix before the date: names that share it, such as one workstation's logs, sort by date.
        bucket = F.pmod(
            F.xxhash64(F.regexp_replace(key, r"(?s)\d{4}.*", "")), F.lit(MAX_RANGES)
        )
    else:
        numeric_key = (F.unix_date(key) if data_type == DATE else F.col(key)).cast(
            "double"
        )
        low, high = (
            keys.agg(agg_func(numeric_key)).scalar() for agg_func in (F.min, F.max)
        )
        bucket = F.width_bucket(numeric_key, low, high, MAX_RANGES - 1)
    bucket_bounds = (
        keys.withColumn("cell", bucket).groupBy("cell").agg(F.min(key), F.max(key))
    )
    return [(min_key, max_key) for _, min_key, max_key in bucket_bounds.collect()]


def overlaps_ranges(
    ranges: Sequence[tuple[Any, Any]], start_column: str, end_column: str
) -> Column:
    """Return whether the interval [`start_column`, `end_column`] overlaps any of `ranges`."""
    predicate = F.lit(False)
    for low, high in ranges:
        predicate |= (F.col(end_column) >= low) & (F.col(start_column) <= high)
    return predicate


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate on `key` that matches all of its non-null values in `df`, with few false positives."""
    return overlaps_ranges(compute_key_ranges(df, key), key, key)
