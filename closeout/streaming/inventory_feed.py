"""Streaming jobs over the inventory change log."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.jobs.runner import run
from closeout.operators.edits import TableEdit, insert_rows
from closeout.operators.joins import join, lookup, matching, require
from closeout.operators.ranges import (
    compute_key_ranges,
    build_key_range_filter,
    overlaps_ranges,
)
from closeout.plans import selection
from closeout.plans.finalization import PlaceholderRule
from closeout.schema import (
    BIGINT,
    FINALIZED_COUNTER,
    DATE,
    INVENTORY_LOG,
    ITEM_ID,
    LINE_ID,
    LINKED_ITEM_ID,
    ORDER_ID,
    SNAPSHOT_TIME,
    TIMESTAMP_NTZ,
    declare_table,
)
from closeout.sources.scratch import materialize
from closeout.sources.store import Store
from closeout.streaming.feed_job import FeedJob
from closeout.streaming.state import upsert_state

RUN_INTERVAL = timedelta(days=7)
FEED_CLOCK = "inventory_feed_clock"

EMPTIED_ITEMS = declare_table("emptied_items", itemid=BIGINT, zero_at=TIMESTAMP_NTZ)
STREAM_FINALIZED_LINES = declare_table(
    "stream_finalized_lines", purchaseorderitemid=BIGINT, itemid=BIGINT
)
MILESTONES = declare_table(
    "placeholder_milestones",
    3,
    itemid=BIGINT,
    zero_at=TIMESTAMP_NTZ,
    deleted_at=TIMESTAMP_NTZ,
    zero_on=DATE,
)
OVERDUE = declare_table(
    "overdue_placeholders",
    itemid=BIGINT,
    zero_at=TIMESTAMP_NTZ,
    deleted_at=TIMESTAMP_NTZ,
)


@dataclass(frozen=True, kw_only=True)
class EmptiedPlaceholderRule(PlaceholderRule):
    """Finalize open lines linked to the `emptied` inventory IDs, regardless of their stored quantity."""

    emptied: DataFrame = field(repr=False, compare=False)

    def eligible(self, state: selection.TableState) -> DataFrame:
        ranges = compute_key_ranges(self.emptied, ITEM_ID)
        inventory_df = join(
            state.inventory.filter(overlaps_ranges(ranges, ITEM_ID, ITEM_ID)),
            self.emptied,
            ITEM_ID,
            "left_semi",
        )
        open_lines_df = state.lines.filter(
            line.is_open() & overlaps_ranges(ranges, LINKED_ITEM_ID, LINKED_ITEM_ID)
        )
        lines_df = materialize(
            matching(
                open_lines_df,
                self.emptied.withColumnRenamed(ITEM_ID, LINKED_ITEM_ID),
                LINKED_ITEM_ID,
            )
        ).rows
        orders_df = state.orders.filter(build_key_range_filter(lines_df, ORDER_ID))
        return require(
            selection.with_order(lines_df, orders_df),
            selection.select_placeholder_columns(inventory_df),
            LINKED_ITEM_ID,
        )

    def edits(self, plan_df: DataFrame) -> list[TableEdit]:
        scoped_edits = [
            replace(edit, within=build_key_range_filter(plan_df, edit.table.id_column))
            for edit in super().edits(plan_df)
        ]
        return [*scoped_edits, insert_rows(STREAM_FINALIZED_LINES, plan_df)]

    def resume_key(self) -> None:
        return None


@dataclass(frozen=True)
class ContinuousFinalizationJob(FeedJob):
    """Finalize lines when the feed reports their placeholder quantity was updated to zero at or after `since`.

    Each micro-batch is a regular verified run on the store. Replays are idempotent, as the lines are already closed.
    """

    name = "finalize-placeholders"
    feed = INVENTORY_LOG

    since: datetime = SNAPSHOT_TIME

    def select(self, feed_df: DataFrame) -> DataFrame:
        emptied_df = feed_df.filter("changetype = 'U' AND quantity = 0").filter(
            F.col("changedat") >= feeds.timestamp_literal(self.since)
        )
        return emptied_df.selectExpr(ITEM_ID, "changedat AS zero_at")

    def commit(self, batch_df: DataFrame) -> None:
        draft = self.store.draft(self.name)
        emptied_items = upsert_state(
            draft, EMPTIED_ITEMS, batch_df, _get_earliest_zero_times
        ).new
        if emptied_items.count:
            draft.publish()
            run(self.store, EmptiedPlaceholderRule(emptied=emptied_items.rows))

    def result(self) -> DataFrame:
        """Return the published lines finalized by this job, with the time each placeholder reached zero quantity."""
        snapshot = self.store.current()
        finalized_df = require(
            snapshot.read_kept(STREAM_FINALIZED_LINES),
            snapshot.read_kept(EMPTIED_ITEMS),
            ITEM_ID,
        )
        published_df = lookup(
            join(finalized_df, snapshot.lines, LINE_ID), snapshot.orders, ORDER_ID
        )
        return published_df.select(
            LINE_ID, ITEM_ID, "zero_at", "finalized", LINKED_ITEM_ID, FINALIZED_COUNTER
        )


class OverduePlaceholdersJob(FeedJob):
    """Track placeholders not deleted within `RUN_INTERVAL` of reaching zero quantity, measured in event time.

    A late event can move `zero_at` ahead of a previously ignored deletion, so each deletion
    timestamp is retained as a separate row. Each micro-batch re-evaluates the items it contains
    and those whose deadline the maximum event time has just passed.
    """

    name = "overdue-placeholders"
    feed = INVENTORY_LOG

    def select(self, feed_df: DataFrame) -> DataFrame:
        reaches_zero = feeds.is_upsert() & F.expr("onorder = 1 AND quantity = 0")
        event_time = F.col("changedat")
        # Other events only advance event time and are aggregated into one row with a null item ID.
        return feed_df.select(
            F.when(reaches_zero | feeds.is_delete(), F.col(ITEM_ID)).alias(ITEM_ID),
            F.when(reaches_zero, event_time).alias("zero_at"),
            F.when(feeds.is_delete(), event_time).alias("deleted_at"),
            event_time.alias("seen_at"),
        )

    def commit(self, batch_df: DataFrame) -> None:
        draft = self.store.draft(self.name)
        aggregations = [
            F.min("zero_at").alias("zero_at"),
            F.max("seen_at").alias("seen_at"),
        ]
        per_item_df = batch_df.groupBy(ITEM_ID, "deleted_at").agg(*aggregations)
        staged = draft.stage(
            "reached", per_item_df, clock=F.max("seen_at").cast("string")
        )
        if not staged.count:
            return
        # Parquet predicate pushdown works on DATE columns, but not on TIMESTAMP_NTZ.
        appended = draft.append(
            MILESTONES,
            staged.rows.withColumn("zero_on", F.to_date("zero_at")).orderBy(ITEM_ID),
        )
        max_event_time, history_df, affected_df, range_filter = (
            staged.measures["clock"],
            appended.rows,
            None,
            None,
        )
        if previous_max_time := draft.base.properties.get(FEED_CLOCK):
            max_event_time = max(
                max_event_time, previous_max_time, key=datetime.fromisoformat
            )
            milestones_df = draft.written().read(MILESTONES)
            date_bounds = [
                (datetime.fromisoformat(ts) - RUN_INTERVAL).date()
                for ts in (previous_max_time, max_event_time)
            ]
            newly_due_df = milestones_df.filter(
                F.col("zero_on").between(*date_bounds)
                & _is_due(max_event_time)
                & ~_is_due(previous_max_time)
            )
            affected_df = draft.stage(
                "affected", appended.rows.union(newly_due_df).select(ITEM_ID).distinct()
            ).rows
            range_filter = build_key_range_filter(affected_df, ITEM_ID)
            history_df = matching(
                milestones_df.filter(range_filter), affected_df, ITEM_ID
            )
        draft.upsert(
            OVERDUE,
            _find_overdue_placeholders(history_df, max_event_time).orderBy(ITEM_ID),
            replacing=affected_df,
            within=range_filter,
        )
        draft.publish(**{FEED_CLOCK: max_event_time})

    def result(self) -> DataFrame:
        return self.store.current().read_kept(OVERDUE)


def _get_earliest_zero_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ITEM_ID).agg(F.min("zero_at").alias("zero_at"))


def _deadline() -> Column:
    return F.col("zero_at") + F.lit(RUN_INTERVAL)


def _is_due(as_of: str) -> Column:
    return _deadline() < feeds.timestamp_literal(as_of)


def _find_overdue_placeholders(milestones_df: DataFrame, as_of: str) -> DataFrame:
    due_df = _get_earliest_zero_times(milestones_df).filter(_is_due(as_of))
    return (
        require(milestones_df.select(ITEM_ID, "deleted_at"), due_df, ITEM_ID)
        .groupBy(ITEM_ID, "zero_at")
        .agg(
            F.min(
                F.when(F.col("deleted_at") >= F.col("zero_at"), F.col("deleted_at"))
            ).alias("deleted_at")
        )
        .filter(F.isnull("deleted_at") | (F.col("deleted_at") > _deadline()))
    )


def stream_finalize_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ContinuousFinalizationJob` on all available feed data in a scratch store."""
    return ContinuousFinalizationJob(
        Store.scratch(spark, data_dir), data_dir
    ).catch_up()


def stream_overdue_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `OverduePlaceholdersJob` on all available feed data in a scratch store."""
    return OverduePlaceholdersJob(Store.scratch(spark), data_dir).catch_up()
