"""Impact analysis for past and planned inventory deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closeout.operators.frames import union_by_name
from closeout.operators.graph import find_connected_components, find_nearest_sources
from closeout.operators.joins import join, matching, require
from closeout.plans.selection import find_candidates
from closeout.schema import (
    INVENTORY,
    INVENTORY_LINKS,
    ITEM_ID,
    LEDGER,
    LINES,
    LINKED_ITEM_ID,
    RUN_LOG_LINES,
    Table,
)
from closeout.sources.locations import open_source
from closeout.sources.logged_runs import get_logged_deletions
from closeout.sources.scratch import materialize
from closeout.sources.source import Source

ITEM_ID_COLUMNS = {
    LINES: [LINKED_ITEM_ID],
    INVENTORY: [ITEM_ID],
    INVENTORY_LINKS: [ITEM_ID, "linkeditemid"],
    LEDGER: [ITEM_ID],
}


def deletion_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, links and transactions that still reference each inventory ID deleted by a committed run."""
    source = open_source(spark, data_dir)
    deleted_ids = materialize(
        get_logged_deletions(source.read(RUN_LOG_LINES)).select(ITEM_ID).distinct()
    ).rows
    references = union_by_name(
        source.read(table).select(
            F.col(table.id_column).alias("row_id"),
            F.lit(table.name).alias("table_name"),
            F.explode(F.array(*columns)).alias(ITEM_ID),
        )
        for table, columns in ITEM_ID_COLUMNS.items()
    )

    def count_references(table: Table) -> Column:
        return F.count_if(F.col("table_name") == table.name)

    return (
        union_by_name(
            [deleted_ids, matching(references, deleted_ids, ITEM_ID).distinct()]
        )
        .groupBy(ITEM_ID)
        .agg(
            (count_references(INVENTORY) > 0).alias("still_exists"),
            count_references(LINES).alias("line_refs"),
            count_references(INVENTORY_LINKS).alias("link_refs"),
            count_references(LEDGER).alias("ledger_refs"),
        )
    )


def deletion_impact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse inventory links to find every ID that a cascading delete of candidate placeholders would affect."""
    source = open_source(spark, data_dir)
    reachable_nodes = find_nearest_sources(
        _build_link_edges(source), find_candidates(source).select(LINKED_ITEM_ID)
    )
    return _add_inventory_flag(reachable_nodes, source).select(
        ITEM_ID,
        F.col("hops").cast("int"),
        F.col("source").alias("source_itemid"),
        "in_inventory",
        "quantity",
    )


def linked_inventory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked ID with its connected component's minimum ID, size and number of missing items."""
    source = open_source(spark, data_dir)
    members = materialize(
        _add_inventory_flag(
            find_connected_components(_build_link_edges(source)), source
        ).drop("quantity")
    ).rows
    component_stats = members.groupBy("label").agg(
        F.min(ITEM_ID).alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if(~F.col("in_inventory")).alias("missing_members"),
    )
    return require(members, component_stats, "label").select(
        ITEM_ID, "group_id", "group_size", "missing_members"
    )


def _build_link_edges(source: Source) -> DataFrame:
    edges = source.read(INVENTORY_LINKS).selectExpr(
        f"{ITEM_ID} AS src", "linkeditemid AS dst"
    )
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def _add_inventory_flag(nodes: DataFrame, source: Source) -> DataFrame:
    existing_items = source.inventory.select(
        ITEM_ID, "quantity", F.lit(True).alias("in_inventory")
    )
    return join(
        nodes.withColumnRenamed("node", ITEM_ID), existing_items, ITEM_ID, "left"
    ).fillna(False, ["in_inventory"])
