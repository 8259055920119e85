"""Apply a change to a store using write-audit-publish: plan, write, verify, then publish or roll back."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from closeout.errors import CloseoutError
from closeout.functions import messages as say
from closeout.jobs.run_record import (
    ConfirmFn,
    RunRecord,
    should_proceed,
    logged_attempt,
    plan_metrics,
)
from closeout.operators.frames import union_by_name
from closeout.plans.change import PlannedChange
from closeout.plans.checks import check_unintended_changes
from closeout.schema import CORE_TABLES
from closeout.session import run_concurrently
from closeout.sources.run_log import format_log_section
from closeout.sources.scratch import WriteResult
from closeout.sources.snapshot import Snapshot
from closeout.sources.store import Draft, Store


@dataclass
class RunResult(RunRecord):
    """The result of a run against a store. `after` is `before` unless a new version was published."""

    before: Snapshot
    after: Snapshot = field(kw_only=True)

    @property
    def published(self) -> bool:
        return self.after is not self.before

    def figures(self) -> list[str]:
        return [
            *super().figures(),
            f"Published version: {self.after.version if self.published else 'none'}",
        ]


class VerificationError(CloseoutError):
    """Raised when the written tables do not match the plan. The discarded tables remain available in `rejected`."""

    def __init__(self, outcome: RunResult, rejected: Snapshot):
        super().__init__(
            f"{outcome.failed} checks of the written tables failed; see {outcome.log.path}"
        )
        self.outcome = outcome
        self.rejected = rejected


def run(
    store: Store, change: PlannedChange, confirm: ConfirmFn | None = None
) -> RunResult:
    """Apply `change` to the current version of `store` and log the run.

    Nothing is published for a dry run, for a no-op plan, if `confirm` declines the plan, or
    after any error. An interrupted run is safe to retry.
    """
    if not store.latest_version():
        raise CloseoutError(
            f"{store.root} is not a store yet; create one from a data folder, database or backup"
        )
    with logged_attempt(store.spark, f"{store.root}/logs", change) as log:
        draft, plan = stage_plan(store, change)
        outcome = RunResult(change, plan, log, draft.base, after=draft.base)
        if should_proceed(outcome, confirm):
            _prepare_draft(draft, outcome)
            outcome.after = draft.publish(**change.properties(plan, draft.base))
    commit_messages = [say.COMMITTED.format()] if outcome.published else []
    log.write(*commit_messages, "SUMMARY", *outcome.summary())
    return outcome


def stage_plan(store: Store, change: PlannedChange) -> tuple[Draft, WriteResult]:
    """Open a draft and materialize the plan in it, so all table writes and checks use the same rows."""
    draft = store.draft(change.name, change.resume_key())
    return draft, draft.stage("plan", change.plan(draft.base), **plan_metrics(change))


def _prepare_draft(draft: Draft, outcome: RunResult) -> None:
    """Write and verify the tables concurrently with the log writes. If a check fails, discard the draft and raise."""
    write_task = partial(_write_and_verify, draft, outcome)
    failures, *_ = run_concurrently(
        draft.store.spark, chain([write_task], outcome.log_writes())
    )
    outcome.log.write(
        say.VERIFIED.format(succeeded=outcome.verified, failed=outcome.failed)
    )
    if outcome.failed:
        draft.discard()
        outcome.log.reserve(
            format_log_section(
                union_by_name(failures), ["row_id", "problem"], say.FAILURE.render()
            )
        )()
        raise VerificationError(outcome, draft.written())


def _write_and_verify(draft: Draft, outcome: RunResult) -> tuple[DataFrame, ...]:
    """Write the draft's tables and verify them on disk. Update the counts in `outcome` and return the failures."""
    spark = draft.store.spark
    change = outcome.change
    plan = outcome.plan.rows
    edits = change.edits(plan)
    run_concurrently(spark, [partial(draft.apply, edit) for edit in edits])
    before, after = draft.base, draft.written()
    unintended_changes = (
        check_unintended_changes(before, after, edit)
        for edit in edits
        if edit.table in CORE_TABLES
    )
    checks = (
        partial(_count_failures, failures)
        for failures in chain(change.failures(plan, before, after), unintended_changes)
    )
    failures, failure_counts, failed_item_counts = zip(*run_concurrently(spark, checks))
    outcome.failed, outcome.verified = sum(failure_counts), outcome.processed - sum(
        failed_item_counts
    )
    return failures


def _count_failures(failures: DataFrame) -> tuple[DataFrame, int, int]:
    """Return `failures`, its row count and the number of rows that reference a plan item."""
    ((failure_count, failed_item_count),) = failures.selectExpr(
        "count(*)", "count(row_id)"
    ).collect()
    return failures, failure_count, failed_item_count
