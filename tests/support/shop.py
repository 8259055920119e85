"""Synthetic shop dataset with 16 order lines, one per scenario, small enough to verify every result by hand."""

from closeout.schema import INVENTORY, LINES, ORDERS

TABLES = {
    # id, PO number, finalized counter
    ORDERS: [
        (10, "0000010", 0),
        (20, "0000020", None),
        (30, "0000030", 5),
        (40, "0000030", 0),
        (50, "0000050", 0),
    ],
    # id, order id, linked inventory id, finalized flag, quantity ordered, quantity received
    LINES: [
        (1, 10, 101, None, 10, 10),  # received, open with a null flag
        (2, 10, 102, 0, 10, 10),  # received, open with flag 0
        (3, 10, 103, 0, 10, 12),  # over-received
        (
            4,
            20,
            104,
            0,
            60,
            34,
        ),  # partially received; the placeholder holds the remaining quantity
        (5, 20, 105, None, 8, 0),  # not received
        (6, 20, 106, 0, 4, 4),  # placeholder is not marked as on order
        (7, 20, 107, 0, 4, 4),  # dangling inventory link
        (8, 30, None, 1, 5, 5),  # properly finalized
        (
            9,
            30,
            109,
            1,
            5,
            5,
        ),  # flagged as finalized but still linked to its placeholder
        (
            10,
            30,
            None,
            1,
            40,
            35,
            1,
            2,
            3,
            "J-7",
            "PLT 10x20",
        ),  # finalized with 5 still on order
        (11, 30, 111, 0, 3, 3),  # shares its placeholder with line 12
        (12, 30, 111, 0, 3, 3),
        (13, 40, 113, 0, 9, 4),  # partially received, but the placeholder quantity is 0
        (14, 40, 114, None, 9, None),  # not received, but the placeholder quantity is 0
        (15, 40, 115, 0, 6, 6),  # received, but the placeholder quantity is 2
        (16, 999, 116, 0, 2, 2),  # orphaned: its order does not exist
    ],
    # id, quantity, on-order flag
    INVENTORY: [
        *[(item_id, 0, 1) for item_id in (101, 102, 103, 109, 111, 113, 114, 116, 900)],
        (104, 26, 1),
        (105, 8, 1),
        (106, 0, 0),
        (115, 2, 1),
        (901, 0, 0),
        (902, 10, 0),
        (903, None, 1),
    ],
}

CANDIDATES = [1, 2, 3, 6, 11, 12, 13, 14]
COUNTERS_AFTER_RUN = {10: 3, 20: None, 30: 7, 40: 2, 50: 0}
