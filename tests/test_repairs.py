"""Test remediation, link cleanup and counter repair on the sample shop dataset."""

import pytest

from closeout import reports
from closeout.jobs.runner import run
from closeout.plans.repairs import CounterRepair, LinkCleanup
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    ITEM_ID,
    LINE_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDER_ID,
    ORDERS,
)
from closeout.sources.store import Store
from tests.support.tables import to_keyed_dict, values, write_tables


def test_cleanup_keeps_placeholder_referenced_by_another_line(spark, tmp_path):
    tables = {
        ORDERS: [(1, "1", 3)],
        LINES: [(1, 1, 10, 1), (2, 1, 10, 1), (3, 1, 20, 1), (4, None, 20, 1)],
        INVENTORY: [(10, 0, 1), (20, 0, 1)],
    }
    store = Store.create(
        spark, str(tmp_path / "store"), write_tables(tmp_path / "data", tables)
    )
    snapshot = run(store, LinkCleanup()).after
    assert to_keyed_dict(snapshot.lines, LINE_ID, LINKED_ITEM_ID) == {
        1: None,
        2: None,
        3: None,
        4: 20,
    }
    assert values(snapshot.inventory, ITEM_ID) == [20]


def test_counter_repair_removes_drift(spark, store):
    assert values(
        reports.counter_reconciliation(spark, store.root, drift_only=True), ORDER_ID
    ) == [30]
    assert to_keyed_dict(
        run(store, CounterRepair()).after.orders, ORDER_ID, FINALIZED_COUNTER
    ) == {10: 0, 20: 0, 30: 3, 40: 0, 50: 0}
    assert (
        values(
            reports.counter_reconciliation(spark, store.root, drift_only=True), ORDER_ID
        )
        == []
    )


@pytest.mark.parametrize("repair", [LinkCleanup, CounterRepair])
def test_only_first_live_run_publishes(store, repair):
    assert [
        run(store, repair(dry_run=dry_run)).published
        for dry_run in (True, False, False)
    ] == [False, True, False]
