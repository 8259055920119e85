"""The wording of run logs. One template both writes a message and recognizes it again."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from closeout.schema import DATE, TIMESTAMP_NTZ

TIMESTAMP_FORMAT = "[%Y-%m-%d %H:%M:%S]"
_TIMESTAMP_PATTERN = r"\A\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\]"
_TIMESTAMP_LENGTH = len("[YYYY-MM-DD HH:MM:SS]")

# What a template field matches, and the type it is read as, by the kind named after its colon.
_FIELD_TYPES = {
    "": (r".*", "string"),
    "id": (r"\d{1,18}", "bigint"),
    "quantity": (r"\d{1,14}(?:\.\d{1,4})?", "decimal(18,4)"),
}


@dataclass(frozen=True)
class MessageTemplate:
    """A kind of message. `{name}` stands for any text, `{name:id}` and `{name:quantity}` for numbers."""

    template: str

    @property
    def pattern(self) -> str:
        """A regular expression for the whole message, with one group per field."""
        parts = [
            re.escape(text) + (f"({_FIELD_TYPES[kind][0]})" if name else "")
            for text, name, kind in self._parts()
        ]
        return rf"(?s)\A{''.join(parts)}\z"

    @property
    def opening(self) -> MessageTemplate:
        """The kind of all messages that start like this one, whatever its fields hold."""
        return MessageTemplate(self._parts()[0][0] + "{rest}")

    def format(self, **values: object) -> str:
        """The message for single values."""
        return "".join(
            text + (str(values[name]) if name else "")
            for text, name, _ in self._parts()
        )

    def render(self, **values: Column | str) -> Column:
        """The message for each row, on one line. Fields default to the columns of the same name."""
        pieces = []
        for text, name, kind in self._parts():
            pieces.append(F.lit(text))
            if name:
                value = values.get(name, name)
                shown = F.coalesce(
                    (F.col(value) if isinstance(value, str) else value).cast("string"),
                    F.lit("None"),
                )
                pieces.append(shown if kind else F.translate(shown, "\r\n", "  "))
        return F.concat(*pieces)

    def matches(self) -> Column:
        """Whether the whole of the column `message` is of this kind."""
        return self.may_occur_in("message") & F.col("message").rlike(self.pattern)

    def field(self, name: str) -> Column:
        """The value of a field in the column `message`; null for a message of another kind."""
        fields = [(field, kind) for _, field, kind in self._parts() if field]
        index = [field for field, _ in fields].index(name)
        text = F.regexp_extract("message", self.pattern, index + 1)
        return F.when(self.matches(), text.cast(_FIELD_TYPES[fields[index][1]][1]))

    def may_occur_in(self, column: str) -> Column:
        """A cheap test that spares most other lines the regular expression."""
        return F.contains(
            column, F.lit(max((text.strip() for text, _, _ in self._parts()), key=len))
        )

    def _parts(self) -> list[tuple[str, str | None, str | None]]:
        return [
            (text, name, kind)
            for text, name, kind, _ in Formatter().parse(self.template)
        ]


# The messages that the workstation tools write. Jobs here use the same words, so that one set of
# reports reads old and new logs alike.
FOUND = MessageTemplate("Found {count:id} items to {action}")
ORDER_LINE_COUNT = MessageTemplate("PO# {ponumber}: {line_count:id} items")
PARTIAL_EXCLUDED = MessageTemplate(
    "PO# {ponumber} Item {purchaseorderitemid:id}: {remaining} remaining on order"
)
PLACEHOLDER_START = MessageTemplate(
    "Processing: PO# {ponumber}, PO Item {purchaseorderitemid:id}, Inventory Item {itemid:id}"
)
LINE_START = MessageTemplate(
    "Processing PO Item {purchaseorderitemid:id} (PO# {ponumber})"
)
ANY_START = MessageTemplate("Processing{rest}")
QUANTITIES = MessageTemplate(
    "- Quantity: {quantity:quantity}, Received: {quantityreceived:quantity}"
)
INVENTORY_FOUND = MessageTemplate(
    "- Inventory item found: OnOrder={onorder}, Qty={inventory_quantity:quantity}"
)
ON_ORDER_NOTE = MessageTemplate("NOTE: Inventory item OnOrder={onorder}")
PARTIAL_WARNING = MessageTemplate(
    "WARNING: Partial receipt - {remaining} items still on order"
)
QUANTITY_WARNING = MessageTemplate(
    "WARNING: Inventory item has Qty={inventory_quantity}"
)
SKIPPED = MessageTemplate("WARNING: {skip_reason}! Skipping.")
SKIP_REASON_COUNT = MessageTemplate("Skip reason {skip_reason}: {count:id}")
ANY_SKIP = MessageTemplate("{reason}Skipping.")
DELETING = MessageTemplate("Step 1: Deleting inventory item {itemid:id}")
CREATING = MessageTemplate(
    "Step 1: Creating inventory placeholder (Qty={remaining}, OnOrder=1)"
)
CREATED = MessageTemplate("Created inventory item {itemid:id}")
UPDATING = MessageTemplate("Step 2: Updating PO item {purchaseorderitemid:id}")
INCREMENTING = MessageTemplate(
    "Step 3: Incrementing NumberOfFinalizedItems for PO {purchaseorderid:id}"
)
DECREMENTING = MessageTemplate(
    "Step 3: Decrementing NumberOfFinalizedItems for PO {purchaseorderid:id}"
)
PLACEHOLDER_SUCCESS = MessageTemplate(
    "SUCCESS: Finalized PO Item {purchaseorderitemid:id}"
)
RECEIPT_SUCCESS = MessageTemplate("SUCCESS: PO Item {purchaseorderitemid:id} finalized")
DESKTOP_SUCCESS = MessageTemplate(
    "OK: {order} Finalized PO Item {purchaseorderitemid:id} (Inventory {itemid:id})"
)
REMEDIATION_SUCCESS = MessageTemplate(
    "SUCCESS: PO Item {purchaseorderitemid:id} remediated"
)
WOULD_DELETE = MessageTemplate("[DRY RUN] Would delete inventory item {itemid:id}")
WOULD_CREATE = MessageTemplate(
    "[DRY RUN] Would create new inventory item with Qty={remaining}, OnOrder=1"
)
WOULD_FINALIZE = MessageTemplate(
    "[DRY RUN] Would update PO item {purchaseorderitemid:id}: Finalized=1{rest}"
)
WOULD_REOPEN = MessageTemplate(
    "[DRY RUN] Would update PO item {purchaseorderitemid:id}: Finalized=0"
)
WOULD_INCREMENT = MessageTemplate(
    "[DRY RUN] Would increment NumberOfFinalizedItems for PO {purchaseorderid:id}"
)
WOULD_DECREMENT = MessageTemplate(
    "[DRY RUN] Would decrement NumberOfFinalizedItems for PO {purchaseorderid:id}"
)
DRY_RUN = MessageTemplate("[DRY RUN]{rest}")
FAILURE = MessageTemplate("FAIL: {problem}")
VERIFIED = MessageTemplate(
    "Verification complete: {succeeded:id} succeeded, {failed:id} failed"
)
COMMITTED = MessageTemplate("Transaction committed successfully!")
ROLLED_BACK = MessageTemplate("Transaction rolled back{rest}")
ERROR = MessageTemplate("ERROR:{rest}")
ABORTED = MessageTemplate("Aborted by user.")

FINALIZATIONS = (PLACEHOLDER_SUCCESS, RECEIPT_SUCCESS, DESKTOP_SUCCESS)
DELETIONS = (DELETING, DESKTOP_SUCCESS)
SUCCESSES = (MessageTemplate("SUCCESS: {rest}"), MessageTemplate("OK: {rest}"))
FAILURES = (FAILURE, MessageTemplate("VERIFY FAIL: {problem}"))
COMMITS = (COMMITTED, MessageTemplate("{verdict}Changes committed!"))
ROLLBACKS = (ROLLED_BACK, MessageTemplate("{verdict}ROLLED BACK!"))


def matches_any(*kinds: MessageTemplate) -> Column:
    return reduce(or_, [kind.matches() for kind in kinds])


def build_combined_pattern(*kinds: MessageTemplate) -> str:
    """One expression for `is_any`. A filter works out `message` anew for every test, so it should make just one."""
    return rf"\A(?:{'|'.join(kind.pattern for kind in kinds)})"


def extract_field(name: str, *kinds: MessageTemplate) -> Column:
    return F.coalesce(*[kind.field(name) for kind in kinds])


def extract_message(text: str) -> Column:
    """A log line without its leading stamp, valid or not, and without outer spaces and carriage returns."""
    start = F.when(
        F.col(text).rlike(_TIMESTAMP_PATTERN), _TIMESTAMP_LENGTH + 1
    ).otherwise(1)
    return F.btrim(F.substr(text, start), F.lit(" \r"))


def parse_timestamp(text: str) -> Column:
    """The time in a log line's leading stamp; null without one, or if it is no real date and time."""
    return F.when(
        F.col(text).rlike(_TIMESTAMP_PATTERN),
        _null_if_year_zero(F.substring(text, 2, 19)).try_cast(TIMESTAMP_NTZ),
    )


def parse_date(text: Column) -> Column:
    """The date written as YYYY-MM-DD; null if there is no such day."""
    return _null_if_year_zero(text).try_cast(DATE)


def _null_if_year_zero(text: Column) -> Column:
    return F.when(~text.startswith("0000"), text)
