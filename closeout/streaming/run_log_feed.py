"""Streaming job that consumes the run logs from all workstations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import messages as say
from closeout.operators.frames import union_by_name
from closeout.schema import BIGINT, BOOLEAN, DATE, RUN_LOG_LINES, TEXT, declare_table
from closeout.sources.logged_runs import parse_messages
from closeout.sources.store import Store
from closeout.streaming.feed_job import FeedJob
from closeout.streaming.state import insert_if_absent, upsert_state, update_totals

COUNTED_MESSAGES = declare_table("counted_messages", 2, logfile=TEXT, lineno=BIGINT)
RUN_STATES = declare_table(
    "run_states", logfile=TEXT, run_date=DATE, committed=BOOLEAN, lines=BIGINT
)
DAILY_ACTIVITY = declare_table(
    "daily_run_activity",
    run_date=DATE,
    run_count=BIGINT,
    committed_runs=BIGINT,
    lines_committed=BIGINT,
    lines_discarded=BIGINT,
)


class RunActivityJob(FeedJob):
    """Maintain daily counts of runs, commits and finalized lines.

    A run's lines count as discarded until its commit message arrives. A late-arriving log line with an
    earlier timestamp reassigns the whole run to that date.
    """

    name = "run-activity"
    feed = RUN_LOG_LINES

    def select(self, feed: DataFrame) -> DataFrame:
        is_finalized = say.matches_any(*say.SUCCESSES) & ~F.col("message").endswith(
            "remediated"
        )
        # Only counted messages keep their line number, so a file's other messages deduplicate to a few rows.
        return parse_messages(feed).select(
            "logfile",
            F.col("stamp").cast(DATE).alias("run_date"),
            say.matches_any(*say.COMMITS).alias("committed"),
            F.when(is_finalized, F.col("lineno")).alias("lineno"),
        )

    def commit(self, batch: DataFrame) -> None:
        draft = self.store.draft(self.name)
        staged = draft.stage("facts", batch.distinct())
        if not staged.count:
            return
        inserted = insert_if_absent(
            draft, COUNTED_MESSAGES, staged.rows.filter("lineno IS NOT NULL")
        )
        updates = union_by_name(
            [
                staged.rows.selectExpr("*", "0 AS lines"),
                inserted.rows.selectExpr("logfile", "1 AS lines"),
            ]
        )
        update_totals(
            draft,
            DAILY_ACTIVITY,
            upsert_state(draft, RUN_STATES, updates, self._per_run),
            self._contributions,
        )
        draft.publish()

    def result(self) -> DataFrame:
        return self.store.current().read_kept(DAILY_ACTIVITY)

    @staticmethod
    def _per_run(states: DataFrame) -> DataFrame:
        return states.groupBy("logfile").agg(
            F.min("run_date").alias("run_date"),
            F.bool_or("committed").alias("committed"),
            F.sum("lines").alias("lines"),
        )

    @staticmethod
    def _contributions(states: DataFrame) -> DataFrame:
        return states.filter("run_date IS NOT NULL").selectExpr(
            "run_date",
            "1 AS run_count",
            "committed AS committed_runs",
            "IF(committed, lines, 0) AS lines_committed",
            "IF(committed, 0, lines) AS lines_discarded",
        )


def stream_run_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `RunActivityJob` on all available logs, using a scratch store."""
    return RunActivityJob(Store.scratch(spark), data_dir).catch_up()
