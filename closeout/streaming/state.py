"""Helpers for merging a micro-batch into a stream's state tables.

Each batch is aggregated map-side, which reduces duplicates and hot keys before the shuffle.
It is then materialized so that Spark knows its size and can broadcast it if small. State is written
sorted by key, so `build_key_range_filter` can skip files and row groups outside the batch's key ranges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.operators.edits import TableEdit
from closeout.operators.frames import conform_to_schema
from closeout.operators.joins import join
from closeout.operators.ranges import build_key_range_filter
from closeout.schema import Table
from closeout.sources.scratch import WriteResult
from closeout.sources.store import Draft

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StateUpdate:
    """State rows for the keys in a batch, before and after the batch is merged."""

    old: DataFrame
    new: WriteResult


def insert_if_absent(draft: Draft, table: Table, df: DataFrame) -> WriteResult:
    """Insert the distinct rows of `df` whose key is not yet in `table`, and return them."""
    incoming = conform_to_schema(df, table.schema).distinct()
    key_columns = list(table.key)
    if draft.base.keeps(table):
        incoming = draft.stage(f"{table.name}-arrived", incoming).rows
        existing = join(
            draft.base.read(table).filter(
                build_key_range_filter(incoming, key_columns[0])
            ),
            incoming,
            key_columns,
            "left_semi",
        )
        incoming = join(incoming, existing, key_columns, "left_anti")
    return draft.append(table, incoming.orderBy(*key_columns))


def upsert_state(
    draft: Draft, table: Table, df: DataFrame, combine: Transform
) -> StateUpdate:
    """Upsert `df` into `table`, using `combine` to reduce existing and incoming rows to one row per key."""

    def reduce_by_key(states: DataFrame) -> DataFrame:
        return conform_to_schema(
            combine(conform_to_schema(states, table.schema)), table.schema
        )

    existing = draft.base.read_kept(table)
    key_columns = list(table.key)
    if not draft.base.keeps(table):
        return StateUpdate(
            existing, draft.put(table, reduce_by_key(df).orderBy(*key_columns))
        )
    incoming = draft.stage(f"{table.name}-arrived", reduce_by_key(df)).rows
    range_filter = build_key_range_filter(incoming, key_columns[0])
    old_states = draft.stage(
        f"{table.name}-old",
        join(existing.filter(range_filter), incoming, key_columns, "left_semi"),
    ).rows
    return StateUpdate(
        old_states,
        draft.upsert(
            table,
            reduce_by_key(old_states.unionByName(incoming)).orderBy(*key_columns),
            within=range_filter,
        ),
    )


def update_totals(
    draft: Draft, totals: Table, state_update: StateUpdate, get_contributions: Transform
) -> None:
    """Incrementally update the sums in `totals` as state rows change, move between groups or are retracted.

    `get_contributions` maps each state row to the amounts it adds to its group. Old contributions are
    subtracted, so no group needs a full recompute. A group is deleted when its first measure reaches 0.
    """
    measures = totals.columns[len(totals.key) :]

    def sum_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.unionByName(right)
            .groupBy(*totals.key)
            .agg(*[F.sum(name).alias(name) for name in measures])
        )

    additions, retractions = (
        conform_to_schema(get_contributions(df), totals.schema)
        for df in (state_update.new.rows, state_update.old)
    )
    deltas = sum_by_key(
        additions, retractions.withColumns({name: -F.col(name) for name in measures})
    )

    def apply_deltas(old_totals: DataFrame) -> DataFrame:
        return (
            sum_by_key(old_totals, deltas)
            .filter(F.col(measures[0]) > 0)
            .orderBy(*totals.key)
        )

    if not draft.base.keeps(totals):
        draft.put(totals, apply_deltas(draft.base.read_kept(totals)))
        return
    deltas = draft.stage(f"{totals.name}-shifts", deltas).rows
    draft.apply(
        TableEdit(
            totals,
            deltas.select(*totals.key),
            apply_deltas,
            within=build_key_range_filter(deltas, totals.key[0]),
        )
    )
