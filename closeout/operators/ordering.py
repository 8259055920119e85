"""Order-dependent operations that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout.operators.frames import quoted, union_by_name
from closeout.sources.scratch import materialize

SortOrder = Sequence[str | Column]

# Maximum k for a top-k query. Its final task receives up to this many rows from every partition.
MAX_TOP_K = 1_000

# Number of consecutive positions in a group that one task sorts during a forward fill.
FILL_BUCKET_SIZE = 65_536


def add_row_number(rows: DataFrame, order: SortOrder, output_column: str) -> DataFrame:
    """Add `output_column` with a 1-based row number by `order`, which must have no ties.

    Rows are range-partitioned, sorted and materialized once. A row's number is its position within its
    partition plus the sizes of the preceding partitions, so only one count per partition is collected.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(position_columns)).rows
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    first_row_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        index: row_number - min_id
        for (index, min_id, _), row_number in zip(partition_stats, first_row_numbers)
    }
    offsets_sql = ", ".join(
        str(offsets.get(index, 0)) for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        output_column, F.expr(f"_serial + array({offsets_sql})[_range]")
    ).drop(*position_columns)


def get_top_rows(
    rows: DataFrame, order: SortOrder, limit: int, small_limit: int = MAX_TOP_K
) -> DataFrame:
    """Return the first `limit` rows by `order`, using top-k for small limits and distributed row numbering otherwise."""
    if limit <= small_limit:
        return rows.orderBy(*order).limit(limit)
    return (
        add_row_number(rows, order, "_number")
        .filter(F.col("_number") <= limit)
        .drop("_number")
    )


def rank_top_rows(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows like `get_top_rows`, with a 1-based rank (`place`) as the first column."""
    if limit > MAX_TOP_K:
        ranked = add_row_number(rows, order, "place").filter(F.col("place") <= limit)
        return ranked.select(F.col("place").cast("int"), *map(quoted, rows.columns))
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Map-side aggregation keeps one row per key and task before the shuffle."""
    return _select_row_per_key(rows, key, F.max(_sort_struct(rows, key, order)))


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`, using the same approach as `last_per_key`."""
    return _select_row_per_key(rows, key, F.min(_sort_struct(rows, key, order)))


def _sort_struct(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(
        *order, *[name for name in rows.columns if name not in (*key, *order)]
    )


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], aggregate: Column
) -> DataFrame:
    return rows.groupBy(*key).agg(aggregate.alias("_picked")).select(*key, "_picked.*")


def forward_fill(
    rows: DataFrame,
    group_key: str,
    position: str,
    fill_columns: Mapping[str, str],
    bucket_size: int = FILL_BUCKET_SIZE,
) -> DataFrame:
    """For each `target: source` in `fill_columns`, add `target` with the last non-null `source` up to the current row.

    Positions must be non-null. Rows with the same group and position must be exact duplicates, and one is kept.
    Each group is split into buckets of consecutive positions that are filled independently. Each bucket starts
    with a seed row holding the values from earlier buckets, computed from one summary row per bucket.
    """
    bucket_keys = [group_key, "_stretch"]
    source_columns = list(fill_columns.values())
    bucketed = rows.distinct().withColumn(
        "_stretch", F.expr(f"{position} DIV {bucket_size}")
    )

    last_values = [
        F.max_by(source, F.when(F.isnotnull(source), F.col(position))).alias(source)
        for source in source_columns
    ]
    seed_window = (
        Window.partitionBy(group_key)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_values = {
        source: F.last(source, ignorenulls=True).over(seed_window)
        for source in source_columns
    }
    seeds = bucketed.groupBy(*bucket_keys).agg(*last_values).withColumns(seed_values)

    # Seed rows have a null position, so they sort first.
    fill_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_values = {
        target: F.last(source, ignorenulls=True).over(fill_window)
        for target, source in fill_columns.items()
    }
    return (
        union_by_name([bucketed, seeds])
        .withColumns(filled_values)
        .filter(F.isnotnull(position))
        .drop("_stretch")
    )
