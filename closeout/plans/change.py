"""The base interface for planned changes to the purchasing tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.operators.edits import TableEdit
from closeout.schema import TEXT
from closeout.sources.scratch import WriteResult
from closeout.sources.snapshot import Snapshot
from closeout.sources.source import Source


def is_not_skipped() -> Column:
    """Return a predicate matching the plan rows to apply."""
    return F.isnull("skip_reason")


def mark_none_skipped(df: DataFrame) -> DataFrame:
    """Add a null `skip_reason`, making `df` a plan in which every row is applied."""
    return df.withColumn("skip_reason", F.lit(None).cast(TEXT))


@dataclass(frozen=True, kw_only=True)
class PlannedChange(ABC):
    """A change that is planned once, then applied and verified from that stored plan."""

    name: ClassVar[str]
    verb: ClassVar[str]

    dry_run: bool = False

    @abstractmethod
    def plan(self, before: Snapshot) -> DataFrame:
        """Return one row per candidate item, with a null `skip_reason` for those to apply."""

    @abstractmethod
    def edits(self, plan: DataFrame) -> list[TableEdit]:
        """Return the edits that apply `plan`, at most one per table."""

    @abstractmethod
    def failures(
        self, plan: DataFrame, before: Snapshot, after: Snapshot
    ) -> Iterator[DataFrame]:
        """Yield validation failures for the written tables in `after`, built with the functions in `plans.checks`."""

    def measures(self) -> dict[str, Column]:
        """Return the aggregate metrics to collect while the plan is written. They must be integers or strings."""
        return {}

    def has_work(self, plan: WriteResult) -> bool:
        """Return whether there is anything to publish."""
        return plan.measures["processed"] > 0

    def properties(self, plan: WriteResult, before: Snapshot) -> dict[str, Any]:
        """Return the metadata to record with the new version."""
        return {}

    def preview(self, plan: DataFrame, before: Source) -> DataFrame | None:
        """Return the metrics, if any, to record when an operator is asked to confirm `plan`."""
        return None

    def preview_sections(self, plan: WriteResult, before: Source) -> list[DataFrame]:
        """Return the `log_sections` that summarize the plan, shown to an operator before the confirmation prompt."""
        return []

    def log_sections(self, plan: WriteResult) -> list[DataFrame]:
        """Return the run log sections that scale with plan size, each a sorted column of messages."""
        return []

    def summary(self, plan: WriteResult) -> list[str]:
        """Return the lines to add to the summary at the end of the run log."""
        return []

    def resume_key(self) -> str | None:
        """Return a key identifying the plan for a given store version, or None if it also depends on a feed."""
        return repr(astuple(self))
