"""Validate a snapshot's schemas, primary keys and data quality before jobs use it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closeout.functions import lines as line
from closeout.operators.frames import union_by_name
from closeout.operators.joins import join, lookup
from closeout.plans import selection
from closeout.schema import (
    CORE_TABLES,
    FINALIZED_COUNTER,
    INVENTORY,
    ITEM_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDERS,
    SchemaError,
    Table,
)
from closeout.sources.scratch import WriteResult, write_table
from closeout.sources.snapshot import Snapshot


def validate(snapshot: Snapshot, findings_dir: str) -> WriteResult:
    """Raise `SchemaError` for invalid schemas or primary keys; otherwise write the `findings` to a new table."""
    snapshot.check_schemas(CORE_TABLES)
    check_primary_keys(snapshot)
    return write_table(findings(snapshot), findings_dir)


def check_primary_keys(snapshot: Snapshot) -> None:
    key_counts = union_by_name(
        snapshot.read(table)
        .groupBy(F.col(table.id_column).alias("id"))
        .count()
        .withColumn("name", F.lit(table.name))
        for table in CORE_TABLES
    )
    violations = (
        key_counts.filter("id IS NULL OR count > 1")
        .groupBy("name")
        .agg(F.sum("count"), F.min("id"))
        .collect()
    )
    if violations:
        messages = [
            f"{name}: {row_count} rows have a null or repeated key, such as {key}"
            for name, row_count, key in violations
        ]
        raise SchemaError("; ".join(sorted(messages)))


def findings(snapshot: Snapshot) -> DataFrame:
    """Return one row per record and violated data quality rule. These are warnings; the jobs tolerate them all."""
    lines_per_link = (
        snapshot.lines.filter(line.is_linked())
        .groupBy(LINKED_ITEM_ID)
        .agg(F.count("*").alias("linked_lines"))
    )
    return union_by_name(
        [
            _order_findings(snapshot),
            _line_findings(snapshot, lines_per_link),
            _inventory_findings(snapshot, lines_per_link),
        ]
    )


def _order_findings(snapshot: Snapshot) -> DataFrame:
    duplicate_numbers = snapshot.orders.groupBy("ponumber").count().filter("count > 1")
    rules = {
        "no_number": F.expr("ponumber IS NULL OR trim(ponumber) = ''"),
        "repeated_number": F.col("is_repeated"),
        "bad_counter": F.expr(
            f"{FINALIZED_COUNTER} IS NULL OR {FINALIZED_COUNTER} < 0"
        ),
    }
    return _find_rule_violations(
        ORDERS,
        lookup(snapshot.orders, duplicate_numbers, "ponumber", found="is_repeated"),
        rules,
    )


def _line_findings(snapshot: Snapshot, lines_per_link: DataFrame) -> DataFrame:
    inventory_ids = snapshot.inventory.select(
        F.col(ITEM_ID).alias(LINKED_ITEM_ID), F.lit(True).alias("resolves")
    )
    invalid_links = join(lines_per_link, inventory_ids, LINKED_ITEM_ID, "left").filter(
        "linked_lines > 1 OR resolves IS NULL"
    )
    rules = {
        "bad_flag": F.expr("finalized NOT IN (0, 1)"),
        "no_order": ~F.col("has_order"),
        "bad_quantity": F.expr(
            "quantity IS NULL OR quantity < 0 OR quantityreceived < 0"
        ),
        "open_without_link": line.is_open() & ~line.is_linked(),
        "finalized_with_link": line.is_finalized() & line.is_linked(),
        "dangling_link": F.expr("linked_lines > 0 AND resolves IS NULL"),
        "shared_link": F.expr("linked_lines > 1"),
    }
    return _find_rule_violations(
        LINES,
        lookup(
            selection.add_order_flag(snapshot.lines, snapshot.orders),
            invalid_links,
            LINKED_ITEM_ID,
        ),
        rules,
    )


def _inventory_findings(snapshot: Snapshot, lines_per_link: DataFrame) -> DataFrame:
    rules = {
        "bad_flag": F.expr("onorder IS NULL OR onorder NOT IN (0, 1)"),
        "bad_quantity": F.expr("quantity IS NULL OR quantity < 0"),
        "unlinked_placeholder": F.expr("onorder = 1 AND linked_lines IS NULL"),
    }
    inventory_df = join(
        snapshot.inventory,
        lines_per_link.withColumnRenamed(LINKED_ITEM_ID, ITEM_ID),
        ITEM_ID,
        "left",
    )
    return _find_rule_violations(INVENTORY, inventory_df, rules)


def _find_rule_violations(
    table: Table, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return df.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.id_column).alias("row_id"),
        F.explode(violated_rules).alias("rule_name"),
    ).filter("rule_name IS NOT NULL")
