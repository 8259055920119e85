"""Test reports on the sample shop dataset against expected results derived from its rows."""

import pytest

from closeout import reports
from closeout.schema import (
    BIGINT,
    CORE_TABLES,
    DATABASE_TABLES,
    ITEM_ID,
    LINE_ID,
    ORDER_ID,
    TEXT,
    declare_table,
)
from tests.support import shop
from tests.support.tables import append_file, to_keyed_dict, to_tuples

MATCH = "COUNT MATCHES"
MISMATCH = "COUNT MISMATCH"

# Report name -> ([key column, *value columns], expected values by key).
EXPECTED_RESULTS = {
    "finalize_preview_by_order_number": (
        ["ponumber", "line_count"],
        {"0000010": 3, "0000020": 1, "0000030": 4},
    ),
    "partial_receipts": ([LINE_ID, "remaining"], {4: 26, 13: 5}),
    "remediate_dry_run": ([LINE_ID, "remaining", "counter_after"], {10: (5, 4)}),
    "orphan_zero_inventory": (
        [ITEM_ID, "row_kind"],
        {900: "placeholder", 901: "real inventory"},
    ),
    "incomplete_finalizations": ([LINE_ID, ITEM_ID], {9: 109}),
    "dangling_links": ([LINE_ID, ORDER_ID], {7: 20}),
    "properly_finalized_lines": (
        [LINE_ID, "receive_status"],
        {8: "Fully Received", 10: "Partially Received"},
    ),
    "counter_reconciliation": (
        [ORDER_ID, "line_count", "actual_finalized", "drift"],
        {30: (5, 3, 2)},
    ),
    "top_orders_affected": (
        ["place", ORDER_ID, "line_count"],
        {1: (20, 3), 2: (10, 2), 3: (30, 2), 4: (40, 2)},
    ),
    "top_receipt_mismatches": (
        ["place", LINE_ID, "remaining"],
        {1: (4, 26), 2: (13, 5), 3: (3, -2), 4: (10, 5)},
    ),
    "wrongly_finalized_lines": (
        [LINE_ID, "receipt_class", "total_remaining"],
        {10: ("partial", 5)},
    ),
    "verify_orders": (
        [ORDER_ID, "verdict"],
        {10: MATCH, 20: MISMATCH, 30: MISMATCH, 40: MATCH, 50: MATCH},
    ),
    "finalized_pattern_report": (
        ["finalized", "line_count", "total_received", "null_links", "set_links"],
        {None: (3, 10, 0, 3), 0: (10, 82, 0, 10), 1: (3, 45, 2, 1)},
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(spark, shop_dir, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert to_keyed_dict(getattr(reports, name)(spark, shop_dir), *columns) == expected


def test_funnel_counts_each_line_sharing_a_placeholder(spark, shop_dir):
    report_df = reports.candidate_funnel_report(spark, shop_dir)

    def get_section_counts(section):
        return to_keyed_dict(
            report_df.filter(report_df.report_section == section), "label", "row_count"
        )

    assert get_section_counts("funnel") == {
        "zero_rows": 11,
        "linked_lines": 10,
        "open_lines": 9,
        "with_order": 8,
    }
    assert get_section_counts("on_order") == {"0": 2, "1": 9}
    assert get_section_counts("receive_status") == {
        "Fully Received": 7,
        "Partially Received": 1,
        "Not Received": 1,
    }


def test_every_inventory_row_has_one_reason(spark, shop_dir):
    assert to_keyed_dict(
        reports.inventory_exclusion_reasons(spark, shop_dir), ITEM_ID, "reason"
    ) == {
        **dict.fromkeys([101, 102, 103, 106, 111, 113, 114], "candidate"),
        104: "partly_received",
        105: "not_received",
        109: "already_finalized",
        115: "other_linked",
        116: "no_order",
        900: "unlinked_zero",
        901: "unlinked_zero",
        902: "unlinked_stock",
        903: "unknown_quantity",
    }


def test_single_row_summaries(spark, shop_dir):
    assert to_tuples(reports.overall_summary(spark, shop_dir)) == [
        (3, 10, 3, 10, 16, 13, 3, 11)
    ]
    assert to_tuples(reports.one_to_one_check(spark, shop_dir)) == [
        (10, 111, 82, 9, 8, 2, False)
    ]


def test_profiling_reports_missing_tables(spark, tmp_path, caplog):
    for table in CORE_TABLES:
        append_file(tmp_path, table, shop.TABLES[table])
    row_counts = to_keyed_dict(
        reports.explore_tables(spark, str(tmp_path)), "table_name", "row_count"
    )
    assert [row_counts[table.name] for table in DATABASE_TABLES] == [
        5,
        16,
        16,
        None,
        None,
        None,
        None,
    ]
    assert "has no table inventoryitemlinks" in caplog.text


def test_unknown_tables_are_discovered_by_name(spark, tmp_path, caplog):
    for table in CORE_TABLES:
        append_file(tmp_path, table, shop.TABLES[table])
    work_orders = declare_table("WorkOrders", Id=BIGINT, CutItem=BIGINT, note=TEXT)
    append_file(tmp_path, work_orders, [(1, 101), (2, 101), (3, 5), (4, None)])
    append_file(tmp_path, declare_table("rework", item=BIGINT), [])
    (tmp_path / "rework.parquet").rename(tmp_path / "rework")
    (tmp_path / "work notes").mkdir()

    assert sorted(
        to_tuples(
            reports.discover_tables_by_name(spark, str(tmp_path), "WORK,korder,invoice")
        )
    ) == [
        ("rework", "item", 1, "work", 0, True, 0),
        ("workorders", "cutitem", 2, "work,korder", 4, True, 2),
        ("workorders", "id", 1, "work,korder", 4, False, 0),
        ("workorders", "note", 3, "work,korder", 4, False, None),
    ]
    assert "No table has 'invoice'" in caplog.text
    assert (
        to_tuples(reports.discover_tables_by_name(spark, str(tmp_path), "invoice"))
        == []
    )
    references_df = reports.inventory_reference_discovery(
        spark, str(tmp_path), like="workorder"
    )
    assert to_keyed_dict(references_df, "column_name", "matched_count") == {
        "id": 0,
        "cutitem": 1,
    }
