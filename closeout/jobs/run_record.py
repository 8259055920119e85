"""Metrics and logging for runs against a store or the live database."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import messages as say
from closeout.plans.change import PlannedChange, is_not_skipped
from closeout.session import run_concurrently
from closeout.sources.run_log import RunLog, format_log_section
from closeout.sources.scratch import WriteResult, write_table
from closeout.sources.source import Source


@dataclass
class RunRecord:
    """The plan, log and outcome counts of a run against the `before` tables."""

    change: PlannedChange
    plan: WriteResult
    log: RunLog
    before: Source
    verified: int = 0
    failed: int = 0
    preview: WriteResult | None = None
    _has_logged_preview: bool = False

    @property
    def found(self) -> int:
        return self.plan.count

    @property
    def processed(self) -> int:
        return self.plan.measures["processed"]

    @property
    def skipped(self) -> int:
        return self.found - self.processed

    def skip_reasons(self) -> DataFrame:
        """Count skipped items by `skip_reason`."""
        return self.plan.rows.filter(~is_not_skipped()).groupBy("skip_reason").count()

    def summary(self) -> list[str]:
        return [*self.figures(), *self.change.summary(self.plan)]

    def figures(self) -> list[str]:
        """Return the summary lines common to all change types."""
        return [
            f"Total items found: {self.found}",
            f"Successfully processed: {self.processed}",
            f"Skipped: {self.skipped}",
            f"Verified: {self.verified}",
        ]

    def record_preview(self) -> None:
        """Save and log the preview before prompting, so it is retained even if the operator declines."""
        if (preview_df := self.change.preview(self.plan.rows, self.before)) is not None:
            self.preview = write_table(
                preview_df, f"{self.plan.path}-preview-{uuid.uuid4().hex}"
            )
            self.log.write(f"Preview: {self.preview.path}")
        run_concurrently(self.before.spark, self._preview_writes())
        self._has_logged_preview = True

    def log_writes(self) -> Iterator[Callable[[], None]]:
        """Yield callables that write the log messages for the plan's items."""
        if not self._has_logged_preview:
            yield from self._preview_writes()
        if self.found:
            yield from map(self.log.reserve, self.change.log_sections(self.plan))
        if self.skipped:
            yield self.log.reserve(
                format_log_section(
                    self.skip_reasons(), ["skip_reason"], say.SKIP_REASON_COUNT.render()
                )
            )

    def _preview_writes(self) -> Iterator[Callable[[], None]]:
        return map(
            self.log.reserve, self.change.preview_sections(self.plan, self.before)
        )


ConfirmFn = Callable[[RunRecord], bool]


def plan_metrics(change: PlannedChange) -> dict[str, Column]:
    """Return the metrics to collect while writing the plan for `change`."""
    return {"processed": F.count_if(is_not_skipped()), **change.measures()}


@contextmanager
def logged_attempt(
    spark: SparkSession, logs_dir: str, change: PlannedChange
) -> Iterator[RunLog]:
    """Open a run log. Any error in the block is logged as a rollback, so the commit must be its last step."""
    log = RunLog(spark, logs_dir, change.name)
    log.write(str(change), f"MODE: {'DRY RUN' if change.dry_run else 'LIVE'}")
    try:
        yield log
    except Exception as error:
        log.write(
            say.ERROR.format(rest=f" {error}"),
            say.ROLLED_BACK.format(rest=". No changes were made."),
        )
        raise


def should_proceed(record: RunRecord, confirm: ConfirmFn | None) -> bool:
    """Return whether the planned run is live, has work to do and is confirmed. If not, log the reason."""
    change, log = record.change, record.log
    log.write(
        say.FOUND.format(count=record.found, action=change.verb),
        f"Plan: {record.plan.path}",
    )
    if confirm is not None:
        record.record_preview()
    if change.dry_run or not change.has_work(record.plan):
        run_concurrently(record.before.spark, record.log_writes())
        log.write(
            say.DRY_RUN.format(rest=" No changes were made.")
            if change.dry_run
            else "Nothing to commit."
        )
        return False
    if confirm is not None and not confirm(record):
        log.write(say.ABORTED.format())
        return False
    return True
