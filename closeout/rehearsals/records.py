"""Records written by jobs: validation findings, audit rows, run logs and change-log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import messages as say
from closeout.jobs.audit import record_audit
from closeout.jobs.backfill import backfill
from closeout.jobs.log_ingest import ingest_logs
from closeout.jobs.runner import run
from closeout.jobs.validation import validate
from closeout.plans.finalization import PlaceholderRule
from closeout.schema import BIGINT, INT, LINE_LOG, RUN_LOG_LINES
from closeout.sources.run_log import SECTION_SUFFIX
from closeout.sources.scratch import new_output_path
from closeout.sources.store import Store, open_snapshot
from closeout.sources.text_files import read_lines

_ITEM_MESSAGES = (
    say.PLACEHOLDER_START,
    say.DELETING,
    say.UPDATING,
    say.INCREMENTING,
    say.PLACEHOLDER_SUCCESS,
)


def load_and_validate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the three tables and return every row that violates a constraint the jobs rely on."""
    return validate(
        open_snapshot(spark, data_dir), new_output_path(spark, "findings")
    ).rows


def finalize_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run finalization and return its audit rows: every updated value and every deleted row."""
    store = Store.scratch(spark, data_dir)
    audit = record_audit(store, run(store, PlaceholderRule()))
    value_columns = [
        F.col(name).try_cast(BIGINT).alias(name) for name in ("old_value", "new_value")
    ]
    return audit.select("table_name", "row_id", "column_name", *value_columns)


def write_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run finalization and return each line's five step messages, numbered by position in the written log."""
    log = run(Store.scratch(spark, data_dir), PlaceholderRule()).log
    messages_per_item = len(_ITEM_MESSAGES)
    return read_lines(spark, log.path, SECTION_SUFFIX, _filter_item_messages).select(
        F.expr(f"(lineno - 1) DIV {messages_per_item} + 1").alias("item_no"),
        F.expr(f"(lineno - 1) % {messages_per_item} + 1").cast(INT).alias("message_no"),
        F.col("text").alias("message"),
    )


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workstation logs and return the typed table with a timestamp on every log line."""
    return ingest_logs(
        Store.scratch(spark), open_snapshot(spark, data_dir).read(RUN_LOG_LINES)
    )


def backfill_line_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the change log from the run logs and return the added entries."""
    source = open_snapshot(spark, data_dir)
    return backfill(
        Store.scratch(spark), source.read(LINE_LOG), source.read(RUN_LOG_LINES)
    ).rows


def _filter_item_messages(lines: DataFrame) -> DataFrame:
    prefix_pattern = say.build_combined_pattern(
        *[template.opening for template in _ITEM_MESSAGES]
    )
    return lines.withColumn("text", say.extract_message("text")).filter(
        F.col("text").rlike(prefix_pattern)
    )
