"""Test reports, recovery and streaming against hand-computed results on the sample shop dataset with a short history.

The ledger, logs and backup here are synthetic.
"""

from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest

from closeout import rehearsals, reports, streaming
from closeout.schema import (
    BACKUP_DUMP,
    INVENTORY_LINKS,
    INVENTORY_LOG,
    LEDGER,
    LINE_LOG,
    LINKED_ITEM_ID,
    RUN_LOG_LINES,
)
from tests.support import shop
from tests.support.background import started
from tests.support.tables import to_tuples, write_tables

QUERIES = {
    name: getattr(package, name)
    for package in (reports, rehearsals, streaming)
    for name in package.__all__
}
ORDERS = "purchaseorders"
LINES = "purchaseorderitems"
ITEMS = "inventoryitems"
FULL = "Fully Received"
PARTLY = "Partially Received"
NONE = "Not Received"

# All Mondays: one between the backup and the recovery point, two before the snapshot, and one after it.
MARCH = datetime(2025, 3, 31)
MAY_19 = datetime(2025, 5, 19)
MAY_26 = datetime(2025, 5, 26)
JUNE = datetime(2025, 6, 2)

HISTORY_ROWS = {
    INVENTORY_LINKS: [
        (1, 102, 902, "RECEIPT"),
        (2, 108, 108, "BUNDLE"),
        (3, 902, 108, "CUT"),
    ],
    # transaction ID, type, event time, posting time, item ID, order ID, line ID, quantity
    LEDGER: [
        *[(1, "RECEIVE", MAY_19, MAY_19, 108, 20, 4, 40)] * 2,
        (2, "RETURN", None, MAY_26, None, 20, 4, -6),
        (3, "RECEIVE", JUNE, JUNE, None, 20, 4, 26),
        (4, "RECEIVE", MAY_19, MAY_19, 103, 10, 3, 11),
        (5, "ISSUE", MAY_26, MAY_26, None, 10, 3, -1),
        (6, "RECEIVE", MAY_26, MAY_26, None, None, 99, 2),
    ],
    # log ID, change type, change time, line ID, order ID, linked item ID, finalized flag, ordered qty, received qty
    LINE_LOG: [
        (1, "U", MARCH, 10, 30, 110, 0, 40, 35),
        (2, "U", MAY_26, 10, 30, None, 1, 40, 35),
        (3, "U", MAY_19, 2, 10, 102, 0, 10, 10),
        (4, "U", MAY_19, 3, 10, None, 0, 10, 0),
        (5, "D", MAY_26, 5, 20, 105, None, 8, 0),
    ],
    # log ID, change type, change time, item ID, quantity, on-order flag
    INVENTORY_LOG: [
        (1, "D", MARCH, 108, 0, 1),
        (2, "I", MARCH, 110, 5, 1),
        (3, "U", JUNE, 115, 0, 1),
    ],
    RUN_LOG_LINES: [
        ("a", 1, f"[{MAY_19}]   Step 1: Deleting inventory item 108"),
        ("a", 2, f"[{MAY_19}]   SUCCESS: Finalized PO Item 8"),
        ("a", 3, f"[{MAY_19}] Transaction committed successfully!"),
        ("b", 1, f"[{MAY_19}]   Step 1: Deleting inventory item 101"),
        ("b", 2, f"[{MAY_19}]   SUCCESS: Finalized PO Item 1"),
        *[("c", 1, f"[{MAY_26}] OK: [PO 20] Finalized PO Item 7 (Inventory 107)")] * 2,
        ("c", 2, f"[{MAY_26}] All verified. Changes committed!"),
    ],
    BACKUP_DUMP: [
        (
            "d",
            1,
            f"INSERT INTO `{ORDERS}` VALUES (10,'0000010',0),(30,'30',4),(60,NULL,0);",
        ),
        (
            "d",
            2,
            f"INSERT INTO `{LINES}` VALUES (10,30,110,0,40,0,1,2,3,'J-7','PLT 10x20');",
        ),
        (
            "d",
            3,
            f"INSERT INTO `{ITEMS}` VALUES (108,0,1{',NULL' * 8}),(902,10,0{',NULL' * 8});",
        ),
    ],
}

# Query name -> (SQL filter applied to the result, expected rows).
EXPECTED_RESULTS = {
    "state_diagnosis_report": (
        "true",
        [
            ("linked_finalized_null", 2),
            ("linked_finalized_0", 7),
            ("linked_finalized_1", 1),
        ]
        + [
            ("incomplete_finalizations", 1),
            ("orphan_zero_rows", 2),
            ("properly_finalized", 2),
        ],
    ),
    "state_examples": (
        "purchaseorderitemid IN (1, 4, 8, 9)",
        [
            ("received_open", 4, 20, 104, 0, 60, 34, None, None),
            ("finalized_received", 8, 30, None, 1, 5, 5, None, None),
            ("finalized_received", 9, 30, 109, 1, 5, 5, None, None),
            ("properly_finalized", 8, 30, None, 1, 5, 5, None, None),
            ("incomplete", 9, 30, 109, 1, 5, 5, None, None),
        ],
    ),
    "deletion_impact_report": ("true", [(107, False, 1, 0, 0), (108, False, 0, 2, 1)]),
    "deleted_ids_from_logs": (
        "true",
        [(107, 1, "c", MAY_26, False), (108, 1, "a", MAY_19, True)],
    ),
    "top_order_numbers_to_finalize": (
        "true",
        [(1, "0000030", 4), (2, "0000010", 3), (3, "0000020", 1)],
    ),
    "receipt_rule_candidates": (
        "purchaseorderitemid IN (1, 3, 4, 5, 9, 16)",
        [
            (3, 10, "0000010", 103, 10, 12, None, None, True),
            (4, 20, "0000020", 104, 60, 34, None, None, False),
        ],
    ),
    "finalize_full_receipt_dry_run": (
        "true",
        [("Would finalize", 4, 7), ("Inventory item not found", 1, 7)]
        + [("Inventory item OnOrder != 1", 1, 7), ("Inventory has Qty=2.0000", 1, 7)],
    ),
    "rule_comparison": (
        "true",
        [
            (True, True, True, FULL, 4),
            (True, False, False, FULL, 2),
            (True, True, False, PARTLY, 1),
        ]
        + [
            (True, False, False, NONE, 1),
            (False, True, False, PARTLY, 1),
            (False, True, False, FULL, 1),
        ]
        + [
            (False, False, False, FULL, 4),
            (False, False, False, PARTLY, 1),
            (False, False, False, NONE, 1),
        ],
    ),
    "safe_to_delete_check": (
        "true",
        [(101, True, True, True, True, True), (102, True, True, True, False, False)]
        + [(103, True, True, True, False, False), (106, False, True, True, True, False)]
        + [
            (111, True, False, True, True, False),
            *((item_id, True, True, False, True, False) for item_id in (113, 114)),
        ],
    ),
    "restore_preview_diff": (
        "row_id IN (10, 20, 30, 60, 108, 902)",
        [
            (ORDERS, 20, "lost", None),
            (ORDERS, 30, "overwritten", "ponumber,numberoffinalizeditems"),
        ]
        + [(ORDERS, 60, "revived", None), (ITEMS, 108, "revived", None)]
        + [
            (
                LINES,
                10,
                "overwritten",
                "onorderinventoryitemid,finalized,quantityreceived",
            )
        ],
    ),
    "describe_columns": (
        f"table_name = '{ORDERS}'",
        [
            (ORDERS, "purchaseorderid", 1, "bigint", True, 0, None),
            (ORDERS, "ponumber", 2, "string", False, 0, 7),
            (ORDERS, "numberoffinalizeditems", 3, "bigint", False, 1, None),
        ],
    ),
    "column_profile": (
        f"table_name = '{ITEMS}'",
        [(ITEMS, "quantity", 16, 1, 5, 0, 26), (ITEMS, "onorder", 16, 0, 2, 0, 1)],
    ),
    "key_uniqueness_check": (
        f"table_name IN ('{ORDERS}', 'inventorytransactions')",
        [
            (ORDERS, "purchaseorderid", 5, 0, 5, 0, 1, True),
            (ORDERS, "ponumber", 5, 0, 4, 1, 2, False),
        ]
        + [("inventorytransactions", "transactionid", 7, 0, 6, 1, 2, False)],
    ),
    "finalized_column_contrast": (
        "column_name = 'onorderinventoryitemid'",
        [
            (None, LINKED_ITEM_ID, 3, 0, 0, 3),
            (0, LINKED_ITEM_ID, 10, 0, 0, 9),
            (1, LINKED_ITEM_ID, 3, 2, 2 / 3, 1),
        ],
    ),
    "inventory_reference_discovery": (
        "column_name IN ('onorderinventoryitemid', 'linkeditemid', 'linkid') AND table_name NOT LIKE '%log'",
        [(LINES, "onorderinventoryitemid", 13, 12, 1, 12 / 13, True)]
        + [("inventoryitemlinks", "linkeditemid", 2, 1, 2, 0.5, True)]
        + [("inventoryitemlinks", "linkid", 3, 0, 3, 0, False)],
    ),
    "untracked_on_order_report": (
        "true",
        [(None, None, None, None, 48, 0, 36, 12), ("J-7", 1, 2, 3, 0, 5, 0, 5)],
    ),
    "receipt_reconciliation": (
        "purchaseorderitemid IN (2, 3, 4, 5, 99)",
        [(2, True, 10, 0, 0, 10), (3, True, 12, 11, 1, 1), (99, False, None, 2, 1, -2)],
    ),
    "before_after_report": (
        "true",
        [
            ("finalized_lines", 3, 11, 8),
            ("open_lines", 10, 4, -6),
            ("null_flag_lines", 3, 1, -2),
        ]
        + [
            ("needing_finalization", 10, 4, -6),
            ("inventory_rows", 16, 9, -7),
            ("on_order_rows", 13, 7, -6),
        ]
        + [("zero_rows", 11, 4, -7), ("nonzero_rows", 5, 5, 0)],
    ),
    "weekly_backlog": (
        "week_start > '2025-05-10'",
        [
            (date(2025, 5, 12), 0, 0, 1),
            (date(2025, 5, 19), 0, 1, 1),
            (date(2025, 5, 26), 1, 1, 0),
        ],
    ),
    "open_lines_with_placeholders": (
        "purchaseorderitemid IN (1, 4, 7, 13, 15)",
        [
            (4, 34, 104, 1, 26, 26, True),
            (13, 4, 113, 1, 0, 5, False),
            (15, 6, 115, 1, 2, 0, False),
        ],
    ),
    "change_log_reconciliation": (
        "row_id IN (1, 2, 3, 5, 10, 108, 110, 115)",
        [
            (LINES, 1, "never_logged", None, None, None),
            (LINES, 5, "deleted_but_present", 5, MAY_26, None),
        ]
        + [
            (
                LINES,
                3,
                "unlogged_change",
                4,
                MAY_19,
                "onorderinventoryitemid,quantityreceived",
            )
        ]
        + [(ITEMS, 110, "unlogged_delete", 2, MARCH, None)],
    ),
    "incremental_candidates": (
        "purchaseorderid = 40",
        [(13, "kept", 40, 113), (14, "kept", 40, 114), (15, "added", 40, 115)],
    ),
    "load_and_validate_snapshot": (
        "true",
        [
            (ORDERS, 20, "bad_counter"),
            (ORDERS, 30, "repeated_number"),
            (ORDERS, 40, "repeated_number"),
        ]
        + [
            (LINES, 7, "dangling_link"),
            (LINES, 9, "finalized_with_link"),
            (LINES, 16, "no_order"),
        ]
        + [
            (LINES, 11, "shared_link"),
            (LINES, 12, "shared_link"),
            (ITEMS, 903, "bad_quantity"),
        ]
        + [(ITEMS, 900, "unlinked_placeholder"), (ITEMS, 903, "unlinked_placeholder")],
    ),
    "stream_finalize_placeholders": ("true", [(15, 115, JUNE, 1, None, 1)]),
    "stream_receipt_status": (
        "true",
        [(3, 1, 11, MAY_19, FULL), (4, 3, 60, JUNE, FULL)],
    ),
    "stream_premature_finalization_alerts": (
        "true",
        [(10, 2, MAY_26, 30, "0000030", 5)],
    ),
    "stream_run_activity": (
        "true",
        [(MAY_19.date(), 2, 1, 1, 1), (MAY_26.date(), 1, 1, 1, 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("history"), {**shop.TABLES, **HISTORY_ROWS}
    )

    def run_query(folder, name):
        return to_tuples(
            QUERIES[name](spark, data_dir).filter(EXPECTED_RESULTS[name][0])
        )

    with started(request, test_query, run_query) as futures:
        yield futures


@pytest.mark.parametrize(
    ("folder", "name"), list(product(["history"], EXPECTED_RESULTS))
)
def test_query(results, folder, name):
    assert Counter(results[folder, name].result()) == Counter(EXPECTED_RESULTS[name][1])
