"""Incremental jobs that apply changes from the feeds since the snapshot."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.jobs.candidate_list import update_candidate_list
from closeout.jobs.runner import run
from closeout.operators.joins import join
from closeout.plans.catch_up import ChangeLogMerge, ReceiptPosting
from closeout.rehearsals.published import with_placeholder_quantity
from closeout.schema import LINE_ID, LINES, QUANTITY_TOTAL, SNAPSHOT_TIME
from closeout.sources.scratch import new_output_path
from closeout.sources.store import Store, open_snapshot


def merge_line_changes(
    spark: SparkSession, data_dir: str, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the change log into the lines and return each published line labeled as inserted, updated or kept."""
    outcome = run(
        Store.scratch(spark, data_dir), ChangeLogMerge(tables=(LINES,), since=since)
    )
    merged = ChangeLogMerge.entries(outcome.plan.rows, LINES).selectExpr(
        LINE_ID, "true AS is_merged"
    )
    inserted = join(merged, outcome.before.lines, LINE_ID, "left_anti").toDF(
        LINE_ID, "is_new"
    )
    merge_result = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("is_merged"), "updated")
        .otherwise("kept")
    )
    lines = join(
        join(outcome.after.lines, merged, LINE_ID, "left"), inserted, LINE_ID, "left"
    )
    return lines.select(*LINES.columns, merge_result.alias("merge_result"))


def post_receipts(
    spark: SparkSession, data_dir: str, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Post the ledger's new receipts and return the affected lines, flagging zero-quantity placeholders."""
    outcome = run(Store.scratch(spark, data_dir), ReceiptPosting(since=since))
    posted = join(
        ReceiptPosting.posted_per(outcome.plan.rows, LINE_ID),
        outcome.after.lines,
        LINE_ID,
    )
    return with_placeholder_quantity(posted, outcome.after).select(
        LINE_ID,
        "posted_quantity",
        F.col("quantityreceived").cast(QUANTITY_TOTAL),
        "placeholder_quantity",
        F.expr("placeholder_quantity <=> 0").alias("placeholder_zero"),
    )


def incremental_candidates(
    spark: SparkSession, data_dir: str, since: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Update the candidate list from both change logs and return the added, removed and retained lines."""
    return update_candidate_list(
        open_snapshot(spark, data_dir), since, new_output_path(spark, "candidates")
    )
