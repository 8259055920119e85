"""Test physical plan properties that results on small test data would not reveal."""

import re

import pytest

from closeout import reports
from closeout.plans.finalization import FullReceiptRule, PlaceholderRule
from closeout.sources.store import open_snapshot
from tests.support.settings import settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}
ITERATIVE_QUERIES = ("deletion_impact_reach", "linked_inventory_groups")


def get_physical_plan(df):
    with settings(df.sparkSession, NO_BROADCAST_SETTINGS):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", [name for name in reports.__all__ if name not in ITERATIVE_QUERIES]
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(
    spark, shop_dir, name
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas",
        get_physical_plan(getattr(reports, name)(spark, shop_dir)),
    )


def test_candidate_scans_use_predicate_pushdown_and_column_pruning(spark, shop_dir):
    plan = get_physical_plan(reports.finalize_candidates(spark, shop_dir))
    assert "EqualTo(quantity,0.0000)" in plan
    assert "Or(EqualTo(finalized,0),IsNull(finalized))" in plan
    assert "dimensionstring" not in plan


def test_order_filter_is_pushed_down_to_lines_and_orders(spark, shop_dir):
    plan = get_physical_plan(
        PlaceholderRule(order_id=30).plan(open_snapshot(spark, shop_dir))
    )
    assert plan.count("EqualTo(purchaseorderid,30)") == 2


def test_small_limit_avoids_global_sort(spark, shop_dir):
    plan = get_physical_plan(
        PlaceholderRule(limit=100).plan(open_snapshot(spark, shop_dir))
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "scans"), [("before_after_report", 5), ("state_diagnosis_report", 3)]
)
def test_summaries_avoid_redundant_scans(spark, shop_dir, name, scans):
    assert (
        get_physical_plan(getattr(reports, name)(spark, shop_dir)).count("FileScan")
        == scans
    )


def test_receipt_rule_joins_lines_and_orders_only_once(spark, shop_dir):
    assert "purchaseorders.parquet" not in get_physical_plan(
        FullReceiptRule().plan(open_snapshot(spark, shop_dir))
    )
