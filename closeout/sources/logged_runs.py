"""Parse events from the logs of earlier runs. Inputs use the `runloglines` table schema.

Log lines are not deduplicated, since most callers apply `min` or `distinct` anyway.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions import messages as say
from closeout.operators.joins import matching
from closeout.schema import ITEM_ID, LINE_ID


def parse_messages(log_lines: DataFrame) -> DataFrame:
    """Parse each log line into a `message` and a timestamp (`stamp`), which is null if missing or invalid."""
    parsed_columns = [
        say.parse_timestamp("linetext").alias("stamp"),
        say.extract_message("linetext").alias("message"),
    ]
    return log_lines.select("logfile", "lineno", *parsed_columns)


def filter_messages_by_kind(
    log_lines: DataFrame, *templates: say.MessageTemplate
) -> DataFrame:
    prefiltered = log_lines.filter(
        reduce(or_, [template.may_occur_in("linetext") for template in templates])
    )
    return parse_messages(prefiltered).filter(
        F.col("message").rlike(say.build_combined_pattern(*templates))
    )


def get_committed_messages(
    log_lines: DataFrame, *templates: say.MessageTemplate
) -> DataFrame:
    """Return matching messages from committed runs only, since dry, rolled-back and interrupted runs made no changes."""
    committed_logs = (
        filter_messages_by_kind(log_lines, *say.COMMITS).select("logfile").distinct()
    )
    return matching(
        filter_messages_by_kind(log_lines, *templates), committed_logs, "logfile"
    )


def get_logged_finalizations(log_lines: DataFrame) -> DataFrame:
    """Return the finalization events logged by committed runs, with their order line ids."""
    line_id = say.extract_field(LINE_ID, *say.FINALIZATIONS)
    return (
        get_committed_messages(log_lines, *say.FINALIZATIONS)
        .withColumn(LINE_ID, line_id)
        .drop("message")
    )


def get_logged_deletions(log_lines: DataFrame) -> DataFrame:
    """Return the inventory deletion events logged by committed runs, with their item ids."""
    item_id = say.extract_field(ITEM_ID, *say.DELETIONS)
    return (
        get_committed_messages(log_lines, *say.DELETIONS)
        .withColumn(ITEM_ID, item_id)
        .drop("message")
    )
