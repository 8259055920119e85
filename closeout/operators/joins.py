"""Skew-tolerant many-to-one joins, for when a hot key or null dominates the larger side.

One blanket order can account for a third of all lines, and half of all links are null. These joins
shuffle on a *routing key* derived from the join key instead of on the key itself, with two effects:

* Rows with a null key are salted with their first column, so they spread across all partitions.
* Each side gets a dedicated shuffle that no upstream or downstream aggregation reuses. Adaptive
  query execution (AQE) can split a skewed partition across tasks only with that plan shape.

Consecutive joins on the same key would reuse a shuffle, so combine their lookup tables first.
There is no broadcast hint. Spark broadcasts the smaller side when its size is under the session's
threshold, and shuffles otherwise. `join` applies that threshold to in-memory size rather than file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.operators.frames import to_comparable_sql
from closeout.schema import BIGINT

JoinKey = str | Sequence[str]

# Approximate ratio of row size in a broadcast hash table to row size in compressed Parquet.
EXPANSION = 32


def join(
    rows: DataFrame, other: DataFrame, on: JoinKey | Column, how: str = "inner"
) -> DataFrame:
    """Run an inner, full or left join, forcing sort-merge where Spark would broadcast an underestimated side.

    Spark estimates a projection as its share of the table's compressed files. That is about one byte
    per id, so ten million ids are estimated at 10 MB and then exhaust memory when collected for broadcast.
    A side with a large estimate is left to AQE, which measures its actual size.
    """
    if not isinstance(on, Column):
        on = list(_normalize_join_keys(on))
        other = other.select(*on) if how in ("left_semi", "left_anti") else other
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    build_sides = {"inner": [other, rows], "full": []}.get(how, [other])
    has_small_side = any(
        _estimate_size_bytes(side) * EXPANSION <= threshold for side in build_sides
    )
    # Column pruning can later shrink a side's estimate, so check the lower bound with no columns selected.
    if not has_small_side and any(
        _estimate_size_bytes(side.select()) <= threshold for side in build_sides
    ):
        other = other.hint("merge")
    return rows.join(other, on, how)


def lookup(
    rows: DataFrame, entries: DataFrame, on: JoinKey, found: str | None = None
) -> DataFrame:
    """Left join `rows` to `entries`, which must be unique on the join key.

    If given, `found` names an extra boolean column indicating whether the row had a match.
    """
    if found is None:
        return _routed_join(rows, entries, on, "left")
    joined = _routed_join(rows, entries.selectExpr("*", f"true AS {found}"), on, "left")
    return joined.withColumn(found, F.expr(f"{found} IS NOT NULL"))


def require(rows: DataFrame, entries: DataFrame, on: JoinKey) -> DataFrame:
    """Inner join `rows` to `entries`: like `lookup`, but unmatched rows are dropped."""
    return _routed_join(rows, entries, on, "inner")


def matching(rows: DataFrame, entries: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows whose join key is in `entries` (left semi join)."""
    return _routed_join(
        rows, entries.select(*_normalize_join_keys(on)), on, "left_semi"
    )


def unmatched(rows: DataFrame, entries: DataFrame, on: JoinKey) -> DataFrame:
    """Return the rows whose join key is null or not in `entries` (left anti join)."""
    return _routed_join(
        rows, entries.select(*_normalize_join_keys(on)), on, "left_anti"
    )


def prefilter_lookup(entries: DataFrame, rows: DataFrame, on: JoinKey) -> DataFrame:
    """Filter `entries` to the join keys in `rows`. Use it to shrink a large lookup table when `rows` is small.

    An outer join cannot broadcast its outer side. This semi join can, so the table is filtered during
    the scan instead of being shuffled.
    """
    join_keys = list(_normalize_join_keys(on))
    return join(entries, rows.select(*join_keys).distinct(), join_keys, "left_semi")


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().analyzed().stats().sizeInBytes()


def _normalize_join_keys(on: JoinKey) -> Sequence[str]:
    return [on] if isinstance(on, str) else on


def _routed_join(
    rows: DataFrame, entries: DataFrame, on: JoinKey, how: str
) -> DataFrame:
    key_aliases = {name: f"_entry_{name}" for name in _normalize_join_keys(on)}
    left_key = ", ".join(key_aliases)
    right_key = ", ".join(key_aliases.values())
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_aliases)
    if [rows.schema[name].dataType for name in key_aliases] == [BIGINT]:
        # Bitwise complement is collision-free, which keeps this a fast join on a single integer.
        left_routing_key = f"~{left_key}"
        right_routing_key = f"~{right_key}"
        key_condition = key_not_null
    else:
        left_routing_key = f"xxhash64({left_key})"
        right_routing_key = f"xxhash64({right_key})"
        key_condition = " AND ".join(
            f"{name} = {alias}" for name, alias in key_aliases.items()
        )
    if how in ("left", "left_anti"):
        left_routing_key = f"IF({key_not_null}, {left_routing_key}, xxhash64({to_comparable_sql(rows.schema[0])}))"
    joined = join(
        rows,
        entries.withColumnsRenamed(key_aliases),
        F.expr(f"{left_routing_key} = {right_routing_key} AND {key_condition}"),
        how,
    )
    return joined.drop(*key_aliases.values())
