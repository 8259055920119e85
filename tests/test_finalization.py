"""Test finalization on the shop dataset: which lines each rule selects, and what a run publishes and logs."""

import re
from dataclasses import dataclass, replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from closeout import reports
from closeout.errors import CloseoutError
from closeout.jobs.confirmation import confirm_with_preview
from closeout.jobs.runner import VerificationError, run
from closeout.plans.finalization import (
    NOT_FOUND,
    NOT_ON_ORDER,
    AnyReceiptRule,
    FullReceiptRule,
    PlaceholderRule,
)
from closeout.schema import (
    FINALIZED_COUNTER,
    INVENTORY,
    LINE_ID,
    LINES,
    ORDER_ID,
    ORDERS,
)
from closeout.sources.store import Store
from tests.support import shop
from tests.support.tables import (
    collect_tables,
    to_local_path,
    read_log_lines,
    read_log_messages,
    to_keyed_dict,
    to_tuples,
    values,
)


def make_faulty_rule(table, inject_fault):
    """Return a placeholder rule that applies `inject_fault(new_df, old_df)` to the rows it writes for `table`."""

    @dataclass(frozen=True, kw_only=True)
    class FaultyRule(PlaceholderRule):
        def edits(self, plan):
            edits = {edit.table: edit for edit in super().edits(plan)}
            original_edit = edits[table]
            edits[table] = replace(
                original_edit,
                apply=lambda df: inject_fault(original_edit.apply(df), df),
            )
            return list(edits.values())

    return FaultyRule()


def test_run_changes_only_candidates(store):
    outcome = run(store, PlaceholderRule())

    before, after = outcome.before, store.current()
    assert values(outcome.plan.rows, LINE_ID) == shop.CANDIDATES
    assert (
        to_keyed_dict(after.orders, ORDER_ID, FINALIZED_COUNTER)
        == shop.COUNTERS_AFTER_RUN
    )
    expected_lines = [
        (*row[:2], None, 1, *row[4:]) if row[0] in shop.CANDIDATES else row
        for row in to_tuples(before.lines)
    ]
    assert sorted(to_tuples(after.lines)) == sorted(expected_lines)
    expected_items = [
        row
        for row in to_tuples(before.inventory)
        if row[0] not in (101, 102, 103, 106, 111, 113, 114)
    ]
    assert sorted(to_tuples(after.inventory)) == sorted(expected_items)


def test_run_is_idempotent(store):
    run(store, PlaceholderRule())
    rerun = run(store, PlaceholderRule())
    assert (rerun.found, rerun.published, store.latest_version()) == (0, False, 2)


def test_dry_run_logs_planned_changes_without_applying_them(store):
    outcome = run(store, PlaceholderRule(dry_run=True))

    assert values(outcome.plan.rows, LINE_ID) == shop.CANDIDATES
    assert store.latest_version() == 1
    messages = read_log_messages(outcome.log)
    assert "MODE: DRY RUN" in messages
    assert messages.count("[DRY RUN] Would delete inventory item 111") == 2
    assert "NOTE: Inventory item OnOrder=0" in messages
    assert not [
        message
        for message in messages
        if message.startswith(("Step", "SUCCESS", "Transaction"))
    ]


def test_declined_plan_is_not_applied(store):
    outcome = run(store, PlaceholderRule(), confirm=lambda planned: planned.found < 8)
    assert store.latest_version() == 1
    assert "Aborted by user." in read_log_messages(outcome.log)


def test_limit_leaves_dangling_link_to_shared_placeholder(spark, store):
    outcome = run(store, PlaceholderRule(limit=5))
    assert values(outcome.plan.rows, LINE_ID) == [1, 2, 3, 6, 11]
    assert values(reports.dangling_links(spark, store.root), LINE_ID) == [7, 12]


def test_rejects_negative_limit():
    with pytest.raises(CloseoutError):
        PlaceholderRule(limit=-1)


@pytest.mark.parametrize(
    ("rule", "taken", "skipped"),
    [
        (PlaceholderRule(order_id=30), [11, 12], {}),
        (PlaceholderRule(limit=0), [], {}),
        (
            AnyReceiptRule(),
            [2, 3, 4, 11, 13, 15],
            {6: NOT_ON_ORDER, 7: NOT_FOUND, 12: NOT_FOUND},
        ),
        (
            AnyReceiptRule(dry_run=True),
            [2, 3, 4, 11, 12, 13, 15],
            {6: NOT_ON_ORDER, 7: NOT_FOUND},
        ),
        (AnyReceiptRule(limit=4), [2, 3, 4], {6: NOT_ON_ORDER}),
        (FullReceiptRule(order_id=40), [], {15: "Inventory has Qty=2.0000"}),
        (FullReceiptRule(order_id=40, include_partial=True), [13, 15], {}),
        (
            FullReceiptRule(limit=6),
            [2, 3, 11],
            {6: NOT_ON_ORDER, 7: NOT_FOUND, 12: NOT_FOUND},
        ),
    ],
    ids=str,
)
def test_rules_select_and_skip_expected_lines(store, rule, taken, skipped):
    assert to_keyed_dict(rule.plan(store.current()), LINE_ID, "skip_reason") == {
        **dict.fromkeys(taken),
        **skipped,
    }


def test_full_receipt_log_lists_excluded_lines_and_skip_reasons(store):
    messages = read_log_messages(run(store, FullReceiptRule()).log)
    assert "PO# 0000020 Item 4: 26.0000 remaining on order" in messages
    assert f"Skip reason {NOT_FOUND}: 2" in messages
    assert messages[-5:-1] == [
        "Total items found: 7",
        "Successfully processed: 3",
        "Skipped: 4",
        "Verified: 3",
    ]


def test_forced_partial_log_has_every_warning(store):
    messages = read_log_messages(run(store, FullReceiptRule(include_partial=True)).log)
    assert [
        message
        for message in messages
        if message.startswith("WARNING") and "Skipping" not in message
    ] == [
        "WARNING: Partial receipt - 26.0000 items still on order",
        "WARNING: Inventory item has Qty=26.0000",
        "WARNING: Partial receipt - 5.0000 items still on order",
        "WARNING: Inventory item has Qty=2.0000",
    ]


def test_preview_is_logged_and_shown_before_prompt_and_retained_after_abort(store):
    preview = [
        "PO# 0000020 Item 4: 26.0000 remaining on order",
        "PO# 0000030 Item 13: 5.0000 remaining on order",
    ]
    preview += ["PO# 0000010: 2 items", "PO# 0000020: 2 items", "PO# 0000030: 3 items"]
    output = []

    def check_preview_and_decline(prompt):
        log_text = "".join(
            file.read_text()
            for file in to_local_path(store.root).glob("logs/**/[!.]*.txt")
        )
        assert [message.strip() for message in output] == preview and all(
            message in log_text for message in preview
        )
        return "yes"

    outcome = run(
        store,
        FullReceiptRule(),
        confirm_with_preview(check_preview_and_decline, output.append),
    )
    assert store.latest_version() == 1 and "Aborted by user." in read_log_messages(
        outcome.log
    )
    assert sorted(to_tuples(outcome.preview.rows)) == [
        ("0000010", 2, 0, 0),
        ("0000020", 2, 1, 26),
        ("0000030", 3, 1, 5),
    ]


@pytest.mark.parametrize(
    "rule",
    [PlaceholderRule(dry_run=True), PlaceholderRule(limit=0)],
    ids=["dry", "empty"],
)
def test_noop_run_skips_confirmation(store, rule):
    assert not run(
        store, rule, confirm_with_preview(pytest.fail, pytest.fail)
    ).published


def test_logs_use_first_unused_run_number_and_timestamp_every_line(store):
    (to_local_path(store.root) / "logs" / f"{date.today()}_run2").mkdir(parents=True)
    logs = [run(store, PlaceholderRule(dry_run=True)).log for _ in range(2)]
    assert [log.run_no for log in logs] == [1, 3]
    assert all(
        re.match(r"\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] ", line)
        for line in read_log_lines(logs[0])
    )


@pytest.mark.parametrize(
    ("table", "damage", "failure"),
    [
        (
            LINES,
            lambda new_df, old_df: old_df,
            "FAIL: PO Item 14 - Not properly finalized",
        ),
        (
            INVENTORY,
            lambda new_df, old_df: old_df,
            "FAIL: PO Item 12 - Inventory item still exists",
        ),
        (
            ORDERS,
            lambda new_df, old_df: new_df.withColumn(FINALIZED_COUNTER, F.lit(3)),
            "FAIL: PO 50 - Counter did not move by 0",
        ),
        (
            LINES,
            lambda new_df, old_df: new_df.filter(F.col(LINE_ID) != 5),
            "FAIL: purchaseorderitems - Row count is off by -1",
        ),
    ],
)
def test_faulty_write_is_rolled_back(store, table, damage, failure):
    with pytest.raises(VerificationError) as exc_info:
        run(store, make_faulty_rule(table, damage))

    assert store.latest_version() == 1
    messages = read_log_messages(exc_info.value.outcome.log)
    assert failure in messages
    assert "Transaction rolled back. No changes were made." in messages
    assert "Transaction committed successfully!" not in messages


def test_run_after_rollback_does_not_reuse_faulty_files(store):
    with pytest.raises(VerificationError) as exc_info:
        run(store, make_faulty_rule(LINES, lambda new_df, old_df: old_df))
    assert "Verification complete: 0 succeeded, 8 failed" in read_log_messages(
        exc_info.value.outcome.log
    )
    assert run(store, PlaceholderRule()).verified == 8


def test_restart_reuses_completed_tables(spark, store):
    def raise_connection_error(new_df, old_df):
        raise ConnectionError("the cluster went away")

    before = collect_tables(store.current())
    with pytest.raises(ConnectionError):
        run(store, make_faulty_rule(INVENTORY, raise_connection_error))
    assert collect_tables(store.current()) == before
    (staged_lines_path,) = to_local_path(store.root).glob(f"drafts/*/{LINES.name}-*")

    after = run(Store(spark, store.root), PlaceholderRule()).after
    assert [to_local_path(path) for path in after.paths(LINES)] == [staged_lines_path]
    assert (
        to_keyed_dict(after.orders, ORDER_ID, FINALIZED_COUNTER)
        == shop.COUNTERS_AFTER_RUN
    )
