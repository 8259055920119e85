"""Range-partition a table into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

Boundaries are computed before any rows are shuffled. Each iteration sends candidate keys (*probes*)
to all partitions and sums the exact bytes between them. If no probe is close enough to a target
boundary, the bin containing it is refined with more probes. The rows are then shuffled once.

Each shard is split into partitions small enough for one task to sort. The histogram also gives each
partition's row offset, so a shard's rows can be numbered without moving them all to a single task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closeout.llm.corpus import (
    nested_literal,
    id_sort_key,
    get_shuffle_partitions,
    unique_column_name,
)
from closeout.llm.texts import utf8
from closeout.sources.scratch import materialize

# Allowed deviation of a boundary from its target position, as a fraction of the shard size.
TOLERANCE = 0.005

# Approximate maximum number of bytes sorted by one task.
PART_BYTES = 1 << 30

# New probes per iteration, divided among the bins that need refining. Each bin gets at least four.
PROBES_PER_ITERATION = 4096

Key = tuple[int, ...]


class Splitter(NamedTuple):
    """The minimum key of a range and the number of rows with smaller keys."""

    key: Key
    rows_before: int


class _HistogramBin(NamedTuple):
    least: Key
    greatest: Key
    size: int
    rows: int


def text_size(text: Column | str = "text") -> Column:
    """Return the size of a text in a shard, in bytes, including a one-byte separator."""
    return F.length(utf8(text)).cast("long") + 1


def content_sort_key() -> Column:
    """Return a pseudorandom sort key that keeps identical texts adjacent and ordered by id."""
    return F.array(F.xxhash64(utf8("text")), id_sort_key())


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within the shard, both ordered by `key`.

    `key` must be a fixed-length array of non-null integers, and `size` must be positive. They default
    to `content_sort_key` and `text_size`, so a null text counts as one byte and identical texts are
    split across shards only when needed for balance. Each boundary is within `tolerance` (a fraction
    of the shard size) of its target, or else at the nearest key change. Rows with the same key, such
    as duplicates, stay together in arbitrary order, and a very long text or a small table can leave
    shards empty. Existing `shard` and `slot` columns are overwritten; all others are preserved.
    """
    if num_shards < 1:
        raise ValueError("There has to be at least one shard")
    key = (content_sort_key() if key is None else key).cast("array<long>")
    size = text_size() if size is None else size
    key_sizes = materialize(
        df.select(key.alias("key"), size.alias("size")), size=F.sum("size")
    )
    total_size = key_sizes.measures["size"] or 0

    partitions_per_shard = ceil(
        max(get_shuffle_partitions(df), total_size / part_bytes) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    # Boundaries within a shard only balance tasks, so a tolerance of a quarter partition is enough.
    tolerances = [
        (
            total_size / num_partitions / 4
            if i % partitions_per_shard
            else tolerance * total_size / num_shards
        )
        for i in range(num_partitions)
    ]
    splitters = find_splitters(key_sizes.rows, tolerances)
    row_offsets = [splitter.rows_before for splitter in splitters]
    slot_offsets = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    key_col = unique_column_name(df, "key")
    partition_col = unique_column_name(df, "part")
    partition_id = F.col(partition_col)
    keyed_df = df.withColumn(key_col, key)
    keyed_df = keyed_df.withColumn(
        partition_col,
        count_keys_at_most(F.col(key_col), [splitter.key for splitter in splitters])
        - 1,
    )
    index_in_partition = (
        F.row_number().over(Window.partitionBy(partition_id).orderBy(key_col)) - 1
    )
    slot = (
        F.get(nested_literal(slot_offsets, "array<long>"), partition_id)
        + index_in_partition
    )
    sharded_df = keyed_df.repartitionById(num_partitions, partition_id).withColumns(
        {"shard": (partition_id / partitions_per_shard).cast("int"), "slot": slot}
    )
    return sharded_df.drop(key_col, partition_col)


def write_shards(docs_df: DataFrame, path: str, num_shards: int) -> None:
    """Write documents as Parquet to the new directory `path`, partitioned by `shard` with files in slot order."""
    assign_shards(docs_df, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    key_sizes_df: DataFrame, tolerances: Sequence[float]
) -> list[Splitter]:
    """Split (`key`, `size`) rows into `len(tolerances)` equal-sized ranges and return the start of each.

    Each start may deviate from its target by the corresponding tolerance. Trailing empty ranges are omitted.
    """
    probes: set[Key] = set()
    while bins := _histogram(key_sizes_df, sorted(probes)):
        edges = list(accumulate((hist_bin.size for hist_bin in bins), initial=0))
        nearest_edges, bins_to_refine, probes = [], set(), set()
        for range_index, tolerance in enumerate(tolerances):
            target = edges[-1] * range_index // len(tolerances)
            bin_index = bisect_right(edges, target) - 1
            nearest = (
                bin_index
                if target - edges[bin_index] <= edges[bin_index + 1] - target
                else bin_index + 1
            )
            nearest_edges.append(nearest)
            probes.update(
                hist_bin.least for hist_bin in bins[bin_index : bin_index + 2]
            )
            if (
                abs(edges[nearest] - target) > tolerance
                and bins[bin_index].least < bins[bin_index].greatest
            ):
                bins_to_refine.add(bins[bin_index])
        if not bins_to_refine:
            row_offsets = list(
                accumulate((hist_bin.rows for hist_bin in bins), initial=0)
            )
            return [
                Splitter(bins[edge].least, row_offsets[edge])
                for edge in nearest_edges
                if edge < len(bins)
            ]
        for coarse_bin in bins_to_refine:
            probes.update(
                _interpolate_keys(
                    coarse_bin.least,
                    coarse_bin.greatest,
                    max(4, PROBES_PER_ITERATION // len(bins_to_refine)),
                )
            )
    return []


def count_keys_at_most(key: Column, sorted_keys: Sequence[Key]) -> Column:
    """Count the `sorted_keys` less than or equal to `key` using binary search."""
    keys = nested_literal(sorted_keys, "array<array<long>>")
    steps = nested_literal(
        [1 << power for power in reversed(range(len(sorted_keys).bit_length()))],
        "array<int>",
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(keys, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def _histogram(key_sizes_df: DataFrame, probes: Sequence[Key]) -> list[_HistogramBin]:
    """Return the non-empty bins between adjacent probes, in key order."""
    grouped = key_sizes_df.groupBy(
        count_keys_at_most(F.col("key"), probes).alias("gap")
    )
    bin_stats = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    ).collect()
    return sorted(
        _HistogramBin(tuple(min_key), tuple(max_key), size, row_count)
        for _, min_key, max_key, size, row_count in bin_stats
    )


def _interpolate_keys(min_key: Key, max_key: Key, count: int) -> list[Key]:
    """Return `count` evenly spaced keys in (`min_key`, `max_key`], treating each key as one big integer."""
    shifts = range(64 * (len(min_key) - 1), -1, -64)
    sign_offset = 1 << 63
    low, high = (
        sum((field + sign_offset) << shift for field, shift in zip(key, shifts))
        for key in (min_key, max_key)
    )
    packed_keys = (high - (high - low) * step // count for step in range(count))
    return [
        tuple((packed_key >> shift) % (1 << 64) - sign_offset for shift in shifts)
        for packed_key in packed_keys
    ]
