"""Reports that summarize the text logs of earlier runs and verify them against the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.functions import messages as say
from closeout.operators.joins import lookup
from closeout.operators.ordering import forward_fill
from closeout.plans.finalization import verify_finalizations
from closeout.schema import INVENTORY_LOG, ITEM_ID, LINE_ID, RUN_LOG_LINES
from closeout.sources import logged_runs
from closeout.sources.locations import open_source

# Run outcomes in order of precedence: the first one with a matching message in the log applies.
_OUTCOME_MESSAGES = {
    "committed": say.COMMITS,
    "rolled_back": say.ROLLBACKS,
    "error": (say.ERROR,),
    "aborted": (say.ABORTED,),
    "dry_run": (say.DRY_RUN,),
}
_MESSAGES_BY_METRIC = {
    "processed_count": say.SUCCESSES,
    "skipped_count": (say.ANY_SKIP,),
    "failed_count": say.FAILURES,
}


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged run with its start and end times, order line counts and outcome."""
    return summarize_runs(open_source(spark, data_dir).read(RUN_LOG_LINES))


def summarize_runs(log_lines: DataFrame) -> DataFrame:
    """Build the `run_history` report from the given log lines.

    Only log lines that contribute to a count need deduplication, so only those are grouped by line number
    in the first aggregation. The rest of each file is aggregated map-side, before the shuffle.
    """
    outcome_rank = F.coalesce(
        *[
            F.when(say.matches_any(*templates), rank)
            for rank, templates in enumerate(_OUTCOME_MESSAGES.values())
        ]
    )
    metric_flags = {
        name: say.matches_any(*templates)
        for name, templates in _MESSAGES_BY_METRIC.items()
    }
    parsed = logged_runs.parse_messages(log_lines).withColumns(
        {"found": say.FOUND.field("count"), "ending": outcome_rank, **metric_flags}
    )
    found_lineno = F.when(F.isnotnull("found"), F.col("lineno"))
    deduplicated = parsed.groupBy(
        "logfile",
        *_MESSAGES_BY_METRIC,
        F.when(F.greatest(*_MESSAGES_BY_METRIC), F.col("lineno")),
    ).agg(
        F.min("stamp").alias("started_at"),
        F.max("stamp").alias("ended_at"),
        F.min(found_lineno).alias("found_on"),
        F.min_by("found", found_lineno).alias("found"),
        F.min("ending").alias("ending"),
    )
    runs = deduplicated.groupBy("logfile").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min_by("found", "found_on").alias("found_count"),
        *[F.count_if(name).alias(name) for name in _MESSAGES_BY_METRIC],
        F.get(F.lit(list(_OUTCOME_MESSAGES)), F.min("ending")).alias("outcome"),
    )
    fallback_outcome = F.when(F.col("found_count") == 0, "empty").otherwise(
        "unfinished"
    )
    return runs.withColumn("outcome", F.coalesce("outcome", fallback_outcome))


def deleted_ids_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory id deleted by a committed run, and whether the change log records a delete for it."""
    source = open_source(spark, data_dir)
    run_deletions = (
        logged_runs.get_logged_deletions(source.read(RUN_LOG_LINES))
        .distinct()
        .groupBy(ITEM_ID)
        .agg(
            F.count("*").alias("deletion_count"),
            F.min("logfile").alias("first_logfile"),
            F.min("stamp").alias("deleted_at"),
        )
    )
    change_log_deletions = (
        source.read(INVENTORY_LOG).filter("changetype = 'D'").select(ITEM_ID).distinct()
    )
    return run_deletions.join(
        change_log_deletions.withColumn("in_change_log", F.lit(True)), ITEM_ID, "left"
    ).fillna(False)


def logged_nonzero_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholders that a receipt rule deleted while they still had quantity on order.

    Messages are grouped into one block per order line, from its 'Processing' message up to the next one.
    """
    log_lines = open_source(spark, data_dir).read(RUN_LOG_LINES)
    events = logged_runs.get_committed_messages(
        log_lines, say.ANY_START, say.DELETING, say.INVENTORY_FOUND
    ).select(
        "logfile",
        "lineno",
        F.when(say.ANY_START.matches(), F.col("lineno")).alias("start"),
        say.LINE_START.field(LINE_ID).alias(LINE_ID),
        say.DELETING.field(ITEM_ID).alias(ITEM_ID),
        say.INVENTORY_FOUND.field("inventory_quantity").alias("lost_quantity"),
    )
    first_values = [
        F.min_by(name, F.when(F.isnotnull(name), F.col("lineno"))).alias(name)
        for name in (LINE_ID, ITEM_ID, "lost_quantity")
    ]
    events_with_block = forward_fill(events, "logfile", "lineno", {"block": "start"})
    blocks = events_with_block.groupBy("logfile", "block").agg(*first_values)
    return (
        blocks.dropna().filter("lost_quantity > 0").withColumnRenamed("block", "lineno")
    )


def verify_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each finalization logged by a committed run against the current tables."""
    source = open_source(spark, data_dir)
    events = logged_runs.get_committed_messages(
        source.read(RUN_LOG_LINES), say.DELETING, *say.FINALIZATIONS
    ).select(
        "logfile",
        "lineno",
        say.extract_field(LINE_ID, *say.FINALIZATIONS).alias(LINE_ID),
        say.DESKTOP_SUCCESS.field(ITEM_ID).alias("named"),
        say.DELETING.field(ITEM_ID).alias("deleting"),
    )
    logged_finalizations = (
        forward_fill(events, "logfile", "lineno", {"deleted_before": "deleting"})
        .filter(F.isnotnull(LINE_ID))
        .select(
            "lineno",
            "logfile",
            LINE_ID,
            F.coalesce("named", "deleted_before").alias(ITEM_ID),
        )
    )
    verdicts = verify_finalizations(
        logged_finalizations, source.lines, source.inventory
    )
    return verdicts.select("logfile", "lineno", LINE_ID, ITEM_ID, "verdict")


def preview_versus_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each logged dry run's lines by status: finalized by a run, finalized externally, open or deleted."""
    source = open_source(spark, data_dir)
    log_lines = source.read(RUN_LOG_LINES)
    preview_messages = logged_runs.filter_messages_by_kind(
        log_lines, say.WOULD_FINALIZE
    )
    previewed_lines = preview_messages.select(
        "logfile", say.WOULD_FINALIZE.field(LINE_ID).alias(LINE_ID)
    )
    finalized_by_runs = (
        logged_runs.get_logged_finalizations(log_lines).select(LINE_ID).distinct()
    )
    deduplicated = lookup(
        previewed_lines, finalized_by_runs, LINE_ID, found="by_run"
    ).distinct()
    enriched = lookup(deduplicated, source.lines, LINE_ID, found="has_line")
    status = (
        F.when(F.col("by_run"), "by_tool")
        .when(line.is_finalized(), "by_others")
        .when(F.col("has_line"), "still_open")
        .otherwise("gone")
    )
    status_counts = [
        F.count_if(status == name).alias(name)
        for name in ("by_tool", "by_others", "still_open", "gone")
    ]
    return enriched.groupBy("logfile").agg(
        F.count("*").alias("previewed"), *status_counts
    )
