"""The purchasing tables and their declared schemas.

An *order* has *lines*. While material is on order, a line's *link* references its *placeholder*: an
inventory row that holds the outstanding quantity. Finalizing a line deletes the placeholder, clears
the link, sets the line's `finalized` flag and increments the order's *counter* of finalized lines.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from closeout.errors import CloseoutError

ORDER_ID = "purchaseorderid"
LINE_ID = "purchaseorderitemid"
ITEM_ID = "itemid"
LINKED_ITEM_ID = "onorderinventoryitemid"
FINALIZED_COUNTER = "numberoffinalizeditems"

# Timestamps of the table export and the last backup. Jobs that combine the tables with a feed use
# these as defaults, which can be overridden by arguments.
SNAPSHOT_TIME = datetime(2025, 6, 1)
BACKUP_TIME = datetime(2025, 2, 1)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = DecimalType(18, 4)
QUANTITY_DIFFERENCE = DecimalType(19, 4)
QUANTITY_TOTAL = DecimalType(38, 4)


class SchemaError(CloseoutError):
    """Raised when a stored table has a missing column, a type mismatch or a key violation."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name, schema and key columns."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        (column,) = self.key
        return column

    def check(self, stored_schema: StructType) -> None:
        """Raise `SchemaError` unless `stored_schema` has every declared column with its declared type."""
        stored_types = {
            field.name.lower(): field.dataType.simpleString() for field in stored_schema
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {stored_types.get(field.name, 'missing')}"
            for field in self.schema
            if stored_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")

    def stored_as(
        self, stored_schema: StructType, retyped: Collection[str] = ()
    ) -> Table:
        """Return a copy of this table definition with the columns of `stored_schema`.

        Declared columns keep their declared name, and also their declared type if listed in `retyped`.
        """

        def resolve_field(field: StructField) -> StructField:
            name = field.name.lower()
            if name not in self.columns:
                return StructField(field.name, field.dataType)
            return (
                self.schema[name]
                if field.name in retyped
                else StructField(name, field.dataType)
            )

        return Table(
            self.name, StructType(list(map(resolve_field, stored_schema))), self.key
        )


def declare_table(name: str, key_length: int = 1, /, **columns: DataType) -> Table:
    """Declare a table whose first `key_length` columns form its key."""
    schema = StructType(
        [StructField(column, data_type) for column, data_type in columns.items()]
    )
    return Table(name, schema, tuple(columns)[:key_length])


ORDERS = declare_table(
    "purchaseorders",
    purchaseorderid=BIGINT,
    ponumber=TEXT,
    numberoffinalizeditems=BIGINT,
)

LINES = declare_table(
    "purchaseorderitems",
    purchaseorderitemid=BIGINT,
    purchaseorderid=BIGINT,
    onorderinventoryitemid=BIGINT,
    finalized=INT,
    quantity=QUANTITY,
    quantityreceived=QUANTITY,
    shapeid=BIGINT,
    gradeid=BIGINT,
    sizeid=BIGINT,
    jobnumber=TEXT,
    dimensionstring=TEXT,
)

INVENTORY = declare_table(
    "inventoryitems",
    itemid=BIGINT,
    quantity=QUANTITY,
    onorder=INT,
    shapeid=BIGINT,
    gradeid=BIGINT,
    sizeid=BIGINT,
    dimensionstring=TEXT,
    job=TEXT,
    originaljob=TEXT,
    stock=INT,
    reorder=INT,
)

INVENTORY_LINKS = declare_table(
    "inventoryitemlinks",
    linkid=BIGINT,
    itemid=BIGINT,
    linkeditemid=BIGINT,
    linktype=TEXT,
)

# The remaining tables are feeds with at-least-once delivery, so rows with the same key are duplicates.

LEDGER = declare_table(
    "inventorytransactions",
    transactionid=BIGINT,
    transactiontype=TEXT,
    transactedat=TIMESTAMP_NTZ,
    postedat=TIMESTAMP_NTZ,
    itemid=BIGINT,
    purchaseorderid=BIGINT,
    purchaseorderitemid=BIGINT,
    quantity=QUANTITY,
    remark=TEXT,
)

LINE_LOG = declare_table(
    "purchaseorderitemslog",
    logid=BIGINT,
    changetype=TEXT,
    changedat=TIMESTAMP_NTZ,
    purchaseorderitemid=BIGINT,
    purchaseorderid=BIGINT,
    onorderinventoryitemid=BIGINT,
    finalized=INT,
    quantity=QUANTITY,
    quantityreceived=QUANTITY,
)

INVENTORY_LOG = declare_table(
    "inventoryitemslog",
    logid=BIGINT,
    changetype=TEXT,
    changedat=TIMESTAMP_NTZ,
    itemid=BIGINT,
    quantity=QUANTITY,
    onorder=INT,
)

RUN_LOG_LINES = declare_table(
    "runloglines", 2, logfile=TEXT, lineno=BIGINT, linetext=TEXT
)

BACKUP_DUMP = declare_table("backupdump", 2, dumpfile=TEXT, lineno=BIGINT, sqltext=TEXT)

# Source property holding the high-water mark of inventory ids allocated or deleted by a run.
HIGHEST_ITEM_ID = "highest_item_id"

# The table that stores this high-water mark in the live database. Every run appends a row.
USED_ITEM_IDS = declare_table("closeout_used_item_ids", highest_item_id=BIGINT)

CORE_TABLES = (ORDERS, LINES, INVENTORY)
DATABASE_TABLES = (*CORE_TABLES, INVENTORY_LINKS, LEDGER, LINE_LOG, INVENTORY_LOG)
CHANGE_LOGS = {LINES: LINE_LOG, INVENTORY: INVENTORY_LOG}
