"""Test that no table is broadcast just because its compressed files are small, regardless of session settings."""

import pytest

from closeout import rehearsals, reports
from closeout.jobs.audit import diff_versions
from closeout.operators.joins import join
from closeout.plain_sql import get_query_sql
from closeout.sources.scratch import materialize
from tests.support.background import cases_together
from tests.support.settings import LOW_BROADCAST_THRESHOLD_SETTINGS, settings
from tests.support.tables import assert_same_table, run_duckdb

QUERIES = {
    name: getattr(package, name)
    for package in (reports, rehearsals)
    for name in package.__all__
}
FULL_TABLE_JOIN_QUERIES = [
    "dangling_links",
    "finalize_change_audit",
    "finalize_forced_partial_run",
    "finalize_limited_run",
    "finalize_run",
    "finalize_with_confirmation",
    "finalized_pattern_report",
    "inventory_reference_discovery",
    "linked_inventory_groups",
    "maintenance_cycle",
    "merge_line_changes",
    "one_to_one_check",
    "verify_logged_runs",
    "verify_orders",
    "load_and_validate_snapshot",
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_broadcasts_based_on_in_memory_size(spark, how):
    large_df, small_df = (
        materialize(spark.range(size).selectExpr("id", "'' AS note")).rows
        for size in (200_000, 10)
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1m",
        "spark.sql.sources.fileCompressionFactor": "1",
    }

    def uses_broadcast(left_df, right_df):
        joined_df = join(left_df, right_df.toDF("id", "other_note"), "id", how).select(
            "id"
        )
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with settings(spark, conf):
        assert not uses_broadcast(large_df, large_df)
        assert uses_broadcast(large_df, small_df)
        assert uses_broadcast(small_df, large_df) == (how == "inner")


@pytest.fixture
def no_room_to_broadcast(spark):
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        yield


@pytest.mark.usefixtures("no_room_to_broadcast")
@pytest.mark.parametrize("name", FULL_TABLE_JOIN_QUERIES)
@cases_together
def test_tables_with_underestimated_size_are_shuffled(spark, awkward_dir, name):
    assert_same_table(
        QUERIES[name](spark, awkward_dir),
        run_duckdb(awkward_dir, get_query_sql(QUERIES[name])),
    )


def test_logged_run_does_not_broadcast_tables(spark, awkward_dir):
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        log_df = rehearsals.write_run_log(spark, awkward_dir)
    # The run has already finished. Numbering its log lines intentionally broadcasts one row per file split.
    assert_same_table(
        log_df, run_duckdb(awkward_dir, get_query_sql(rehearsals.write_run_log))
    )


def test_table_discovery_does_not_broadcast_tables(spark, awkward_dir):
    expected = reports.discover_tables_by_name(spark, awkward_dir).toArrow()
    with settings(spark, LOW_BROADCAST_THRESHOLD_SETTINGS):
        assert_same_table(reports.discover_tables_by_name(spark, awkward_dir), expected)


def test_diff_skips_join_when_versions_share_all_files(store):
    diff_df = diff_versions(store.current(), store.current())
    assert "Join" not in diff_df._jdf.queryExecution().executedPlan().toString()
    assert diff_df.count() == 0
