"""Test that results stay exact when tasks fail partway and are retried, as happens after executor loss."""

from dataclasses import dataclass, replace

from pyspark import TaskContext

from closeout.jobs.runner import run
from closeout.operators.ordering import add_row_number
from closeout.plans.finalization import PlaceholderRule
from closeout.sources.scratch import materialize
from closeout.sources.store import Store
from tests.support.tables import collect_tables, to_keyed_dict, values


def fail_first_task_attempt(df):
    """Return the rows of `df` unchanged, making each task's first attempt fail after emitting all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_written_rows_are_counted_once(spark):
    materialized = materialize(
        fail_first_task_attempt(spark.range(60_000, numPartitions=2))
    )
    assert materialized.count == 60_000
    assert values(materialized.rows, "id") == list(range(60_000))


def test_row_numbers_have_no_gaps_or_duplicates(spark):
    numbered_df = add_row_number(
        fail_first_task_attempt(spark.range(1, 5000, numPartitions=3)), ["id"], "number"
    )
    assert to_keyed_dict(numbered_df, "id", "number") == {i: i for i in range(1, 5000)}


def test_task_retries_do_not_change_published_tables(spark, store, shop_dir):
    @dataclass(frozen=True, kw_only=True)
    class TaskFailureRule(PlaceholderRule):
        def plan(self, before):
            return fail_first_task_attempt(super().plan(before))

        def edits(self, plan):
            return [self.dying(edit) for edit in super().edits(plan)]

        @staticmethod
        def dying(edit):
            return replace(
                edit, apply=lambda df: fail_first_task_attempt(edit.apply(df))
            )

    retried = run(store, TaskFailureRule())
    baseline = run(Store.scratch(spark, shop_dir), PlaceholderRule())
    assert retried.figures() == baseline.figures()
    assert collect_tables(retried.after) == collect_tables(baseline.after)
