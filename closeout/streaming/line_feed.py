"""Streaming jobs that consume the order line change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.joins import lookup, prefilter_lookup
from closeout.operators.ordering import first_per_key, last_per_key
from closeout.operators.ranges import build_key_range_filter
from closeout.schema import (
    BIGINT,
    BOOLEAN,
    LINE_ID,
    LINE_LOG,
    ORDER_ID,
    QUANTITY_DIFFERENCE,
    TEXT,
    TIMESTAMP_NTZ,
    declare_table,
)
from closeout.sources.store import Store
from closeout.streaming.feed_job import FeedJob
from closeout.streaming.state import upsert_state, update_totals

LINE_STATES = declare_table(
    "line_states",
    purchaseorderitemid=BIGINT,
    changedat=TIMESTAMP_NTZ,
    logid=BIGINT,
    purchaseorderid=BIGINT,
    is_finalized=BOOLEAN,
    is_ready=BOOLEAN,
)
ORDER_COUNTS = declare_table(
    "order_counts",
    purchaseorderid=BIGINT,
    line_count=BIGINT,
    finalized_lines=BIGINT,
    ready_lines=BIGINT,
)
ALERTS = declare_table(
    "premature_finalizations",
    purchaseorderitemid=BIGINT,
    logid=BIGINT,
    changedat=TIMESTAMP_NTZ,
    purchaseorderid=BIGINT,
    ponumber=TEXT,
    remaining=QUANTITY_DIFFERENCE,
)


class OrderCountersJob(FeedJob):
    """Maintain the actual total, finalized and ready line counts per order, based on each line's latest change."""

    name = "order-counters"
    feed = LINE_LOG

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(feeds.is_change()).select(
            LINE_ID,
            *feeds.CHANGE_ORDER_COLUMNS,
            F.when(feeds.is_upsert(), F.col(ORDER_ID)).alias(ORDER_ID),
            line.null_as_false(line.is_finalized()).alias("is_finalized"),
            line.null_as_false(line.is_open() & line.is_fully_received()).alias(
                "is_ready"
            ),
        )

    def commit(self, batch: DataFrame) -> None:
        draft = self.store.draft(self.name)
        state_update = upsert_state(
            draft,
            LINE_STATES,
            batch,
            partial(last_per_key, key=[LINE_ID], order=feeds.CHANGE_ORDER_COLUMNS),
        )
        if state_update.new.count:
            update_totals(draft, ORDER_COUNTS, state_update, self._contributions)
            draft.publish()

    def result(self) -> DataFrame:
        return self.store.current().read_kept(ORDER_COUNTS)

    @staticmethod
    def _contributions(states: DataFrame) -> DataFrame:
        return states.filter(F.isnotnull(ORDER_ID)).selectExpr(
            ORDER_ID,
            "1 AS line_count",
            "is_finalized AS finalized_lines",
            "is_ready AS ready_lines",
        )


class PrematureFinalizationAlertsJob(FeedJob):
    """Emit one alert per line that was ever finalized with outstanding quantity, based on the earliest such change."""

    name = "premature-finalization-alerts"
    feed = LINE_LOG

    def select(self, feed: DataFrame) -> DataFrame:
        premature = feed.filter(
            feeds.is_upsert() & line.is_finalized() & line.is_partly_received()
        )
        return premature.select(
            LINE_ID,
            *feeds.CHANGE_ORDER_COLUMNS,
            ORDER_ID,
            line.remaining_quantity().alias("remaining"),
        )

    def commit(self, batch: DataFrame) -> None:
        draft = self.store.draft(self.name)
        keep_earliest = partial(
            first_per_key, key=[LINE_ID], order=feeds.CHANGE_ORDER_COLUMNS
        )
        staged = draft.stage("entries", keep_earliest(batch))
        if staged.count:
            orders = prefilter_lookup(
                self.source().orders.filter(
                    build_key_range_filter(staged.rows, ORDER_ID)
                ),
                staged.rows,
                ORDER_ID,
            )
            upsert_state(
                draft, ALERTS, lookup(staged.rows, orders, ORDER_ID), keep_earliest
            )
            draft.publish()

    def result(self) -> DataFrame:
        return self.store.current().read_kept(ALERTS)


def stream_order_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `OrderCountersJob` on all available change log entries, using a scratch store."""
    return OrderCountersJob(Store.scratch(spark), data_dir).catch_up()


def stream_premature_finalization_alerts(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run `PrematureFinalizationAlertsJob` on all available change log entries, using a scratch store."""
    return PrematureFinalizationAlertsJob(Store.scratch(spark), data_dir).catch_up()
