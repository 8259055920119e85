"""Finalize a large backlog in batches, each verified and published independently."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.errors import CloseoutError
from closeout.jobs.runner import run
from closeout.operators.edits import TableEdit, insert_rows
from closeout.plans.finalization import PlaceholderRule
from closeout.plans.selection import find_candidates
from closeout.schema import BIGINT, INT, declare_table
from closeout.sources.scratch import WriteResult
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import Store

BATCHED_LINES = declare_table("batched_lines", purchaseorderitemid=BIGINT, batch_no=INT)
PROGRESS_KEY = "batch_progress"


@dataclass(frozen=True, kw_only=True)
class Batch(PlaceholderRule):
    """A size-limited run that also records the lines it processed and a progress checkpoint."""

    batch_no: int

    def edits(self, plan: DataFrame) -> list[TableEdit]:
        return [
            *super().edits(plan),
            insert_rows(
                BATCHED_LINES, plan.withColumn("batch_no", F.lit(self.batch_no))
            ),
        ]

    def properties(self, plan: WriteResult, before: Snapshot) -> dict[str, Any]:
        return {
            **super().properties(plan, before),
            PROGRESS_KEY: {"limit": self.limit, "done": self.batch_no},
        }


def work_off_backlog(store: Store, batches: int = 5) -> Snapshot:
    """Finalize the current candidates in about `batches` equally sized runs, until a run finds none.

    If interrupted, the next call resumes after the last published batch with the same batch size. The
    `BATCHED_LINES` table in the returned snapshot maps each line to its batch.
    """
    if batches < 1:
        raise CloseoutError(f"There has to be at least one batch: {batches}")
    progress = store.current().properties.get(PROGRESS_KEY) or _init_progress(
        store, batches
    )
    batch_no = progress["done"] + 1
    while run(store, Batch(limit=progress["limit"], batch_no=batch_no)).published:
        batch_no += 1
    return store.draft("end-batches").publish(**{PROGRESS_KEY: None})


def _init_progress(store: Store, batches: int) -> dict[str, int]:
    draft = store.draft("begin-batches")
    progress = {"limit": -(-find_candidates(draft.base).count() // batches), "done": 0}
    draft.clear(BATCHED_LINES)
    draft.publish(**{PROGRESS_KEY: progress})
    return progress
