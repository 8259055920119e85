"""Test multi-run workflows and runs with concurrent writers."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from closeout.jobs import batches
from closeout.jobs.concurrent import finalize_approved
from closeout.jobs.runner import run
from closeout.operators.edits import update_rows
from closeout.plans.finalization import AnyReceiptRule, FullReceiptRule, PlaceholderRule
from closeout.schema import FINALIZED_COUNTER, INVENTORY, ITEM_ID, LINE_ID, ORDER_ID
from closeout.sources.store import Store
from tests.support import shop
from tests.support.tables import collect_tables, create_df, to_keyed_dict, values


def inject_failure_before_run(monkeypatch, module, run_number):
    """Patch `module.run` to fail once, just before run `run_number` (1-based). Return the list of attempted changes."""
    attempted_changes = []

    def flaky_run(store, change):
        attempted_changes.append(change)
        if len(attempted_changes) == run_number:
            raise ConnectionError("the cluster went away")
        return run(store, change)

    monkeypatch.setattr(module, "run", flaky_run)
    return attempted_changes


def test_batches_resume_after_failure_with_same_batch_size(spark, store, monkeypatch):
    inject_failure_before_run(monkeypatch, batches, 2)
    with pytest.raises(ConnectionError):
        batches.work_off_backlog(store, batches=3)

    snapshot = batches.work_off_backlog(Store(spark, store.root), batches=3)
    batch_by_line_id = to_keyed_dict(
        snapshot.read(batches.BATCHED_LINES), LINE_ID, "batch_no"
    )
    assert batch_by_line_id == {1: 1, 2: 1, 3: 1, 6: 2, 11: 2, 12: 2, 13: 3, 14: 3}
    assert (
        to_keyed_dict(snapshot.orders, ORDER_ID, FINALIZED_COUNTER)
        == shop.COUNTERS_AFTER_RUN
    )
    assert batches.work_off_backlog(store).read(batches.BATCHED_LINES).isEmpty()


def test_approved_lines_are_revalidated_after_write_conflict(spark, store):
    other_client = Store(spark, store.root)

    class ConflictingStore(Store):
        def publish(self, snapshot, action):
            if snapshot.version == 2:
                run(other_client, PlaceholderRule(limit=1))
                draft = other_client.draft("return-to-supplier")
                draft.apply(
                    update_rows(
                        INVENTORY,
                        create_df(spark, "itemid long", [(102,)]),
                        {"quantity": F.lit(4)},
                    )
                )
                draft.publish()
            return super().publish(snapshot, action)

    result = finalize_approved(
        ConflictingStore(spark, store.root), PlaceholderRule().plan(store.current())
    )

    skip_reasons = to_keyed_dict(
        result.plan.rows.dropna(subset="skip_reason"), LINE_ID, "skip_reason"
    )
    assert skip_reasons == {
        1: "Line was closed by another writer",
        2: "Placeholder is no longer at zero",
    }
    assert to_keyed_dict(store.current().orders, ORDER_ID, FINALIZED_COUNTER) == {
        **shop.COUNTERS_AFTER_RUN,
        10: 2,
    }
    assert to_keyed_dict(store.current().inventory, ITEM_ID, "quantity")[102] == 4


@pytest.mark.parametrize(
    "rule",
    [AnyReceiptRule(), FullReceiptRule(), FullReceiptRule(include_partial=True)],
    ids=str,
)
def test_approved_plan_matches_live_run_without_concurrent_writers(
    spark, store, shop_dir, rule
):
    approved_result = finalize_approved(
        store, replace(rule, dry_run=True).plan(store.current())
    )
    assert collect_tables(approved_result.after) == collect_tables(
        run(Store.scratch(spark, shop_dir), rule).after
    )
