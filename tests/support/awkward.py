"""Generate random edge-case tables with nulls, hot keys, duplicates, ties, boundary timestamps and malformed text.

All data is synthetic, including the corrupted log lines and SQL statements.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from closeout.schema import (
    BACKUP_DUMP,
    CORE_TABLES,
    INVENTORY,
    INVENTORY_LINKS,
    INVENTORY_LOG,
    LEDGER,
    LINE_LOG,
    LINES,
    ORDERS,
    RUN_LOG_LINES,
    Table,
)

ORDER_IDS = [-3, 0, *range(1, 25)]
LINE_IDS = [-7, 0, *range(1, 400), 2**62]
ITEM_IDS = [-5, 0, *range(1, 220), 2**40]

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "0000042",
    "42",
    "ab",
    "AB",
    "ab ",
    "№7 鋼材",
    "￿",
    "🔩",
    "it's 3\"",
    "a),(b",
    "back\\slash\\",
    "\\n is no line feed\\\\0\\b",
    "two\nlines\r\n",
    "nul\0 tab\t separator ",
    "$1 {x} %s",
    "long " * 3000,
]
QUANTITIES = [None, -2, 0, 0, "0.0001", "2.5", 4, 4, 4, 10, 10, "1234567890.1234"]
FLAGS = [None, None, 0, 0, 0, 0, 1, 1, 1, 2, -1]

# The backup, recovery target, snapshot and training cut-off times, a Monday, and New York's DST gap and overlap.
TIMESTAMPS = [
    datetime(2025, 2, 1),
    datetime(2025, 4, 1),
    datetime(2025, 6, 1),
    datetime(2025, 6, 1),
    datetime(2025, 1, 1),
    datetime(2025, 6, 9),
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(minutes=75),
    timedelta(days=7),
    timedelta(days=7, microseconds=1),
    timedelta(days=-60),
]

LOG_MESSAGES = [
    "",
    "Found {line} items to finalize",
    "Found 0 items to remediate",
    "Found 1234567890123456789 items to finalize",
    "Processing: PO# {text}, PO Item {line}, Inventory Item {item}",
    *["Processing PO Item {line} (PO# {text})"] * 3,
    "Processing PO Item {line} (PO# cut",
    *["- Inventory item found: OnOrder=1, Qty={quantity}"] * 4,
    "- Inventory item found: OnOrder=None, Qty=1.23456",
    *["Step 1: Deleting inventory item {item}"] * 4,
    "Step 1: Deleting inventory item 00{item}",
    "Step 1: Deleting inventory item {item}\n",
    "step 1: deleting inventory item {item}",
    "SUCCESS: Finalized PO Item {line}",
    "SUCCESS: Finalized PO Item ٣",
    "SUCCESS: PO Item {line} finalized",
    "SUCCESS: PO Item {line} remediated",
    "SUCCESS: PO Item {line} final",
    "SUCCESS: ",
    "OK: PO# {text} - Finalized PO Item {line} (Inventory {item})",
    "OK: Finalized PO Item {line} (Inventory {item})",
    "OK: then again, Skipping.",
    "[DRY RUN] Would update PO item {line}: Finalized=1, OnOrderInventoryItemID=NULL",
    "[DRY RUN] Would update PO item {line}: Finalized=0",
    "WARNING: Inventory item {item} not found! Skipping.",
    "FAIL: PO Item {line}",
    "VERIFY FAIL: PO Item {line}",
]
LOG_ENDINGS = [
    *["Transaction committed successfully!", "All is well. Changes committed!"] * 3,
    "Transaction committed successfully! Or not",
    "Transaction rolled back.",
    "2 failures. Changes ROLLED BACK!",
    "ERROR:lock",
    "Aborted by user.",
    "Found 0 items to finalize",
]
LOG_FILES = [
    "ws{n}/logs/2025-03-04_run{n}/finalization_120000.txt",
    "ws{n}/logs/2025-02-30_run1/finalization_120000.txt",
    "ws{n}/logs/2025-03-04_run1234567890/finalization_120000.txt",
    "ws{n}/2025-03-04_run2/deeper/finalization.txt",
    "2025-03-04_run007/{n}.txt",
    "ws{n}/remediation_log_20250304_120000.txt",
    "/{n}.txt",
    "lone{n}.txt",
]
INVALID_TIMESTAMPS = [
    "",
    "[2025-02-30 10:00:00]",
    "[2025-01-01 24:00:00]",
    "[2025-01-01 10:00:60]",
    "[2025-01-0",
    " ",
]

# (search, replacement) pairs used to corrupt INSERT statements.
SQL_CORRUPTIONS = [
    (");", ")"),
    (");", "); "),
    (");", "),;"),
    (");", ",1);"),
    ("),(", ")("),
    ("VALUES (", "VALUES (NULL),("),
    ("VALUES (", "VALUES (9223372036854775807"),
    ("VALUES (", "VALUES (+"),
    ("VALUES (", "VALUES (00"),
    (",NULL", ",null"),
    (",NULL", ", NULL"),
    (",0,", ",2147483648,"),
    (",1,", ",-2147483648,"),
    (",1,", ",'1',"),
    (".0000", ".00000"),
    (".0000", ""),
    (".0000", "."),
    (".0000", "0000000000000.0"),
    ("',", ","),
    ("',", "\\q',"),
    ("INTO `", "INTO `old_"),
]


def tables(seed: int) -> dict[Table, list[tuple]]:
    generator = _DataGenerator(seed)
    core_tables = generator.core_tables()
    return {
        **core_tables,
        INVENTORY_LINKS: generator.links(),
        LEDGER: generator.as_feed(
            [generator.transaction(transaction_id) for transaction_id in range(1200)]
        ),
        LINE_LOG: generator.as_feed(
            [generator.line_entry(entry_id) for entry_id in range(900)]
        ),
        INVENTORY_LOG: generator.as_feed(
            [generator.item_entry(entry_id) for entry_id in range(600)]
        ),
        RUN_LOG_LINES: generator.as_feed(
            [line for run_number in range(48) for line in generator.run_log(run_number)]
        ),
        BACKUP_DUMP: generator.as_feed(generator.dump(core_tables)),
    }


def literal(value: object) -> str:
    if not isinstance(value, str):
        return "NULL" if value is None else str(value)
    return (
        "'"
        + value.translate(
            {0: "\\0", 10: "\\n", 13: "\\r", 34: '\\"', 39: "\\'", 92: "\\\\"}
        )
        + "'"
    )


class _DataGenerator(Random):
    def any_of(self, ids: list[int]) -> int:
        """Sample a skewed ID: hot key 1 about a third of the time, and occasionally a nonexistent ID."""
        return self.choices(
            [1, self.choice(ids), self.randrange(1000, 1010)], [33, 60, 7]
        )[0]

    def maybe(self, value: object) -> object:
        return None if self.random() < 0.15 else value

    def quantity(self, *extra_choices: object) -> Decimal | None:
        value = self.choice([*QUANTITIES, *extra_choices])
        return (
            None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))
        )

    def time(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(OFFSETS)

    def codes(self) -> tuple:
        return tuple(self.maybe(self.randrange(2)) for _ in range(3))

    def as_feed(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 5),
            *[self.choice(rows)] * (len(rows) // 2),
        ]
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def core_tables(self) -> dict[Table, list[tuple]]:
        return {
            ORDERS: [
                (order_id, self.choice(TEXTS), self.maybe(self.randrange(-1, 4)))
                for order_id in ORDER_IDS
            ],
            LINES: [self.line(line_id) for line_id in LINE_IDS],
            INVENTORY: [self.item(item_id) for item_id in ITEM_IDS],
        }

    def line(self, line_id: int) -> tuple:
        finalized_flag = self.choice(FLAGS)
        linked_item_id = (
            None
            if finalized_flag == 1 and self.random() < 0.6
            else self.maybe(self.any_of(ITEM_IDS))
        )
        state = (
            self.maybe(self.any_of(ORDER_IDS)),
            linked_item_id,
            finalized_flag,
            self.quantity(),
            self.quantity(),
        )
        return (
            line_id,
            *state,
            *self.codes(),
            self.choice(TEXTS[:9]),
            self.choice(TEXTS),
        )

    def item(self, item_id: int) -> tuple:
        state = (self.quantity(*[0] * 9), self.choice([None, 0, 1, 1, 1, 1, 1, 2]))
        return (
            item_id,
            *state,
            *self.codes(),
            self.choice(TEXTS),
            *self.choices(TEXTS[:9], k=2),
            *self.codes()[:2],
        )

    def links(self) -> list[tuple]:
        edges = [
            (self.maybe(self.randrange(400)), self.maybe(self.any_of(list(range(400)))))
            for _ in range(330)
        ]
        chain = [1, *self.sample(range(2000, 2100), 100)]
        edges += [
            *zip(chain, chain[1:]),
            (2050, 2010),
            (3000, 3001),
            (3001, 3000),
            (3001, 3002),
            (3003, 3003),
        ]
        return [
            (link_id, *edge, self.choice(TEXTS[:4]))
            for link_id, edge in enumerate(edges + edges[:20])
        ]

    def transaction(self, transaction_id: int) -> tuple:
        transaction_type = self.choice(
            ["RECEIVE"] * 6 + ["RETURN", "ISSUE", "receive", None]
        )
        foreign_keys = [
            self.maybe(self.any_of(ids)) for ids in (ITEM_IDS[:60], ORDER_IDS, LINE_IDS)
        ]
        return (
            transaction_id,
            transaction_type,
            self.maybe(self.time()),
            self.time(),
            *foreign_keys,
            self.quantity(),
            self.choice(TEXTS[:-1]),
        )

    def entry(self, entry_id: int) -> tuple:
        return (entry_id, self.choice("IIUUUUUDDuX"), self.time())

    def line_entry(self, entry_id: int) -> tuple:
        return self.entry(entry_id) + self.line(self.any_of(LINE_IDS))[:6]

    def item_entry(self, entry_id: int) -> tuple:
        return self.entry(entry_id) + self.item(self.any_of(ITEM_IDS))[:3]

    def run_log(self, run_number: int) -> list[tuple]:
        num_messages = 500 if run_number == 0 else self.choice([0, 0, 3, 20, 40])
        templates = [
            *self.choices(LOG_MESSAGES, k=num_messages),
            LOG_ENDINGS[run_number % len(LOG_ENDINGS)],
        ]
        file_path = self.choice(LOG_FILES).format(n=run_number)
        return [
            (file_path, lineno, self.log_line(template))
            for lineno, template in enumerate(templates, start=1)
        ]

    def log_line(self, template: str) -> str:
        timestamp = (
            self.choice(INVALID_TIMESTAMPS)
            if self.random() < 0.3
            else f"[{self.time():%Y-%m-%d %H:%M:%S}]"
        )
        ids = {"line": self.any_of(LINE_IDS), "item": self.any_of(ITEM_IDS)}
        message = template.format(
            **ids, text=self.choice(TEXTS), quantity=self.quantity()
        )
        return (
            timestamp
            + self.choice(["", " ", "     "])
            + message
            + self.choice(["", "", "", "\r", " \r ", "\t"])
        )

    def dump(self, core_tables: dict[Table, list[tuple]]) -> list[tuple]:
        dump_rows = []
        for file_name, snapshot in (
            ("a.sql", self.core_tables()),
            ("B.sql", self.core_tables()),
            ("é.sql", core_tables),
        ):
            sql_lines = ["-- a comment", "", "LOCK TABLES `inventoryitems` WRITE;"]
            for table in CORE_TABLES:
                sql_lines += [
                    self.insert(table, self.choices(snapshot[table], k=3))
                    for _ in range(len(snapshot[table]) // 3)
                ]
            dump_rows += [
                (file_name, lineno, text)
                for lineno, text in enumerate(sql_lines, start=1)
            ]
        edge_case_insert = "INSERT INTO `purchaseorders` VALUES (-9223372036854775808,'\\%',1),(77,'a',1),(77,'b',2);"
        return [*dump_rows, ("z.sql", 1, edge_case_insert)]

    def insert(self, table: Table, rows: list[tuple]) -> str:
        values_sql = ",".join(f"({','.join(map(literal, row))})" for row in rows)
        statement = f"INSERT INTO `{table.name}` VALUES {values_sql};"
        if self.random() < 0.3:
            return statement.replace(*self.choice(SQL_CORRUPTIONS), 1)
        return (
            statement[: self.randrange(len(statement))]
            if self.random() < 0.05
            else statement
        )
