"""Streaming jobs that consume the stock ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import feeds
from closeout.functions import lines as line
from closeout.operators.joins import join, matching
from closeout.operators.ranges import (
    compute_key_ranges,
    build_key_range_filter,
    overlaps_ranges,
)
from closeout.operators.sessions import time_slot, with_session_start
from closeout.schema import (
    BIGINT,
    LEDGER,
    LINE_ID,
    ORDER_ID,
    QUANTITY,
    QUANTITY_TOTAL,
    TEXT,
    TIMESTAMP_NTZ,
    declare_table,
)
from closeout.sources.store import Store
from closeout.streaming.feed_job import FeedJob
from closeout.streaming.state import insert_if_absent, upsert_state

SESSION_GAP = timedelta(minutes=30)

LINE_MOVEMENTS = declare_table(
    "line_movements",
    transactionid=BIGINT,
    purchaseorderitemid=BIGINT,
    quantity=QUANTITY,
    transactedat=TIMESTAMP_NTZ,
)
_TOTAL_COLUMNS = {
    "movement_count": BIGINT,
    "net_received": QUANTITY_TOTAL,
    "last_movement_at": TIMESTAMP_NTZ,
}
LINE_TOTALS = declare_table("line_totals", purchaseorderitemid=BIGINT, **_TOTAL_COLUMNS)
RECEIPT_STATUS = declare_table(
    "receipt_status", purchaseorderitemid=BIGINT, **_TOTAL_COLUMNS, receive_status=TEXT
)

# Parquet data skipping does not work on TIMESTAMP_NTZ, so these two tables are sorted by 30-minute time slot.
SESSION_RECEIPTS = declare_table(
    "session_receipts",
    2,
    slot=BIGINT,
    transactionid=BIGINT,
    purchaseorderid=BIGINT,
    transactedat=TIMESTAMP_NTZ,
    purchaseorderitemid=BIGINT,
    quantity=QUANTITY,
)
SESSIONS = declare_table(
    "receiving_sessions",
    3,
    first_slot=BIGINT,
    purchaseorderid=BIGINT,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    receipt_count=BIGINT,
    line_count=BIGINT,
    received_quantity=QUANTITY_TOTAL,
    last_slot=BIGINT,
)


class ReceiptStatusJob(FeedJob):
    """Compute each line's net received quantity and receive status from the ledger, ignoring the line's own count."""

    name = "receipt-status"
    feed = LEDGER

    def select(self, feed: DataFrame) -> DataFrame:
        return feed.filter(feeds.is_receipt_or_return() & F.isnotnull(LINE_ID)).select(
            *LINE_MOVEMENTS.columns
        )

    def commit(self, batch: DataFrame) -> None:
        draft = self.store.draft(self.name)
        inserted = insert_if_absent(draft, LINE_MOVEMENTS, batch)
        if not inserted.count:
            return
        movements = inserted.rows.selectExpr(
            LINE_ID,
            "1 AS movement_count",
            "quantity AS net_received",
            "transactedat AS last_movement_at",
        )
        totals = upsert_state(
            draft, LINE_TOTALS, movements, _aggregate_by_line
        ).new.rows
        range_filter = build_key_range_filter(totals, LINE_ID)
        lines = join(totals, self.source().lines.filter(range_filter), LINE_ID)
        statuses = lines.withColumn(
            "receive_status", line.receive_status("net_received")
        )
        draft.upsert(RECEIPT_STATUS, statuses.orderBy(LINE_ID), within=range_filter)
        draft.publish()

    def result(self) -> DataFrame:
        return self.store.current().read_kept(RECEIPT_STATUS)


class ReceivingSessionsJob(FeedJob):
    """Sessionize each order's receipts. A finalization run is due after each session.

    An arbitrarily late receipt can extend or merge sessions. Spark's session windows would drop it once it
    falls behind the watermark, so receipts are persisted and only sessions adjacent to new ones are recomputed.
    """

    name = "receiving-sessions"
    feed = LEDGER

    def select(self, feed: DataFrame) -> DataFrame:
        receipts = feed.filter(
            feeds.is_receipt() & F.isnotnull(ORDER_ID) & F.isnotnull("transactedat")
        )
        return _with_time_slot(receipts).select(*SESSION_RECEIPTS.columns)

    def commit(self, batch: DataFrame) -> None:
        draft = self.store.draft(self.name)
        inserted = insert_if_absent(draft, SESSION_RECEIPTS, batch)
        if not inserted.count:
            return
        receipts = inserted.rows
        stale_keys = None
        range_filter = None
        if draft.base.keeps(SESSIONS):
            adjacent_slots = inserted.rows.selectExpr(
                ORDER_ID, "explode(sequence(slot - 1, slot + 1)) AS slot"
            ).distinct()
            range_filter = overlaps_ranges(
                compute_key_ranges(adjacent_slots, "slot"), "first_slot", "last_slot"
            )
            affected = matching(
                _explode_session_slots(draft.base.read(SESSIONS).filter(range_filter)),
                adjacent_slots,
                _SLOT_KEY,
            )
            stale_sessions = draft.stage(
                "redone_sessions", affected.drop("slot").distinct()
            ).rows
            slots = (
                _explode_session_slots(stale_sessions)
                .select(*_SLOT_KEY)
                .union(inserted.rows.select(*_SLOT_KEY))
                .distinct()
            )
            receipts = matching(
                draft.written()
                .read(SESSION_RECEIPTS)
                .filter(build_key_range_filter(slots, "slot")),
                slots,
                _SLOT_KEY,
            )
            stale_keys = stale_sessions.select(*SESSIONS.key)
        draft.upsert(
            SESSIONS,
            _sessionize_receipts(receipts).orderBy(*SESSIONS.key),
            replacing=stale_keys,
            within=range_filter,
        )
        draft.publish()

    def result(self) -> DataFrame:
        return self.store.current().read_kept(SESSIONS).drop("first_slot", "last_slot")


_SLOT_KEY = (ORDER_ID, "slot")


def _aggregate_by_line(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("movement_count", "net_received")]
    return totals.groupBy(LINE_ID).agg(
        *sums, F.max("last_movement_at").alias("last_movement_at")
    )


def _sessionize_receipts(receipts: DataFrame) -> DataFrame:
    return (
        with_session_start(receipts, ORDER_ID, "transactedat", SESSION_GAP)
        .groupBy(ORDER_ID, "session_start")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.max("transactedat").alias("session_end"),
            F.count("*").alias("receipt_count"),
            F.count_distinct(LINE_ID).alias("line_count"),
            line.sum_or_zero("quantity").alias("received_quantity"),
        )
    )


def _with_time_slot(receipts: DataFrame) -> DataFrame:
    return receipts.withColumn("slot", time_slot("transactedat", SESSION_GAP))


def _explode_session_slots(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        *SESSIONS.key,
        "last_slot",
        F.explode(F.sequence("first_slot", "last_slot")).alias("slot"),
    )


def stream_receipt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ReceiptStatusJob` on all available ledger entries, using a scratch store."""
    return ReceiptStatusJob(Store.scratch(spark), data_dir).catch_up()


def stream_receiving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `ReceivingSessionsJob` on all available ledger entries, using a scratch store."""
    return ReceivingSessionsJob(Store.scratch(spark), data_dir).catch_up()
