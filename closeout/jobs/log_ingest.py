"""Ingest workstation text logs into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeout.functions.messages import parse_date
from closeout.operators.joins import matching, unmatched
from closeout.operators.ordering import forward_fill
from closeout.schema import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    TEXT,
    TIMESTAMP_NTZ,
    declare_table,
)
from closeout.sources.logged_runs import parse_messages
from closeout.sources.store import Store

PARSED_LOG_LINES = declare_table(
    "parsed_log_lines",
    2,
    logfile=TEXT,
    lineno=BIGINT,
    workstation=TEXT,
    run_date=DATE,
    run_no=INT,
    logged_at=TIMESTAMP_NTZ,
    has_own_time=BOOLEAN,
    message=TEXT,
)

_RUN_FOLDER_PATTERN = r"\A(\d{4}-\d\d-\d\d_run\d{1,9})/"


def ingest_logs(store: Store, log_lines: DataFrame) -> DataFrame:
    """Incrementally load new lines into the store's `PARSED_LOG_LINES` and return that table.

    A late-arriving line can change the forward-filled timestamps after it, so timestamps are
    recomputed for every log file with new lines. Nothing is published if there are no new lines.
    """
    draft = store.draft("ingest-logs")
    if not draft.base.keeps(PARSED_LOG_LINES):
        draft.put(
            PARSED_LOG_LINES, _add_time_and_run_columns(parse_messages(log_lines))
        )
        return draft.publish().read(PARSED_LOG_LINES)

    stored_lines = draft.base.read(PARSED_LOG_LINES)
    new_lines = draft.stage(
        "new_lines",
        parse_messages(unmatched(log_lines, stored_lines, PARSED_LOG_LINES.key)),
    )
    if not new_lines.count:
        return stored_lines
    changed_logs = new_lines.rows.select("logfile").distinct()
    existing_lines = matching(stored_lines, changed_logs, "logfile").withColumn(
        "stamp", F.when(F.col("has_own_time"), F.col("logged_at"))
    )
    draft.upsert(
        PARSED_LOG_LINES,
        _add_time_and_run_columns(
            new_lines.rows.unionByName(existing_lines.select(*new_lines.rows.columns))
        ),
        replacing=changed_logs,
    )
    return draft.publish().read(PARSED_LOG_LINES)


def _add_time_and_run_columns(parsed: DataFrame) -> DataFrame:
    """Forward-fill timestamps within each log file and extract run metadata from its path."""
    run_folder = F.regexp_extract(
        F.substring_index("logfile", "/", -2), _RUN_FOLDER_PATTERN, 1
    )
    return (
        forward_fill(parsed, "logfile", "lineno", {"logged_at": "stamp"})
        .withColumn("run_folder", run_folder)
        .withColumn(
            "run_date",
            F.when(
                F.col("run_folder") != "",
                parse_date(F.substring_index("run_folder", "_", 1)),
            ),
        )
        .selectExpr(
            "*",
            "IF(contains(logfile, '/'), substring_index(logfile, '/', 1), NULL) AS workstation",
            "IF(run_date IS NOT NULL, int(substring_index(run_folder, '_run', -1)), NULL) AS run_no",
            "stamp IS NOT NULL AS has_own_time",
        )
    )
