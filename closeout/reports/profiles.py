"""Data profiling for an undocumented database: tables, columns, keys and undeclared foreign keys.

These reports use the stored schemas, so they include undeclared columns. By default they cover the
seven known tables and warn if any are missing. Pass `like`, a comma-separated list of substrings,
to profile every stored table whose name contains one of them instead, including unknown tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from closeout.errors import CloseoutError
from closeout.operators.frames import (
    combine_aggregates,
    create_empty_df,
    quoted,
    union_by_name,
)
from closeout.operators.joins import join
from closeout.operators.ordering import rank_top_rows
from closeout.operators.profiling import ColumnSet
from closeout.schema import (
    BIGINT,
    BOOLEAN,
    DATABASE_TABLES,
    INT,
    INVENTORY,
    INVENTORY_LINKS,
    ITEM_ID,
    LINES,
    LINKED_ITEM_ID,
    ORDERS,
    TEXT,
    Table,
    declare_table,
)
from closeout.sources.locations import open_source
from closeout.sources.source import Source

logger = logging.getLogger(__name__)

# Substrings used to infer a column's purpose from its name.
FINALIZATION_KEYWORDS = ("received", "final")
RECEIPT_KEYWORDS = (*FINALIZATION_KEYWORDS, "quantity")
PROFILED_KEYWORDS = (*RECEIPT_KEYWORDS, "onorder", "on_order", "purchaseorder")
INVENTORY_KEYWORDS = ("inventory", "item")

# Columns assumed to be unique, in addition to each table's first column.
CANDIDATE_KEYS = {ORDERS: ["ponumber"], LINES: [LINKED_ITEM_ID]}

# Sketches keep 2 ** 15 entries, for a standard error of about 0.6%.
SKETCH_BITS = 15

_DISCOVERED_COLUMNS = declare_table(
    "discovered_columns",
    2,
    table_name=TEXT,
    column_name=TEXT,
    column_position=INT,
    patterns=TEXT,
    row_count=BIGINT,
    name_suggests=BOOLEAN,
    matched_rows=BIGINT,
)


def explore_tables(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Return each table's size and columns matching receipt or finalization keywords, with nulls for missing tables."""

    def describe_table(table: Table, df: DataFrame) -> DataFrame:
        matching_columns = sorted(
            name.lower()
            for name in df.columns
            if _contains_keyword(name, RECEIPT_KEYWORDS)
        )
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(",".join(matching_columns)).alias("matching_columns"),
            F.lit(
                any(
                    _contains_keyword(name, FINALIZATION_KEYWORDS)
                    for name in matching_columns
                )
            ).alias("tracks_finalization"),
        )

    stored_tables = _read_stored_tables(spark, data_dir, like)
    missing_tables = [
        table
        for table in DATABASE_TABLES
        if like is None and table not in stored_tables
    ]
    missing_table_dfs = [
        spark.range(1).select(F.lit(table.name).alias("table_name"))
        for table in missing_tables
    ]
    return union_by_name(
        [describe_table(table, df) for table, df in stored_tables.items()]
        + missing_table_dfs
    )


def discover_tables_by_name(
    spark: SparkSession, data_dir: str, like: str = "purchase,inventory,order"
) -> DataFrame:
    """List the columns of tables matching `like`. For BIGINT columns, count the rows that match an inventory ID."""
    source = open_source(spark, data_dir)
    patterns = like.lower().split(",")
    tables = source.read_all_as_stored(_find_matching_tables(source, like))

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(field.name.lower()).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(
                    ",".join(pattern for pattern in patterns if pattern in name)
                ).alias("patterns"),
                F.col("count").alias("row_count"),
                F.lit(_contains_keyword(field.name, INVENTORY_KEYWORDS)).alias(
                    "name_suggests"
                ),
                F.lit(0 if field.dataType == BIGINT else None)
                .cast(BIGINT)
                .alias("matched_rows"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return (
            df.groupBy()
            .count()
            .select(F.lit(name).alias("table_name"), F.inline(F.array(*column_structs)))
        )

    metadata_dfs = (
        describe_table(table.name.lower(), df) for table, df in tables.items()
    )
    column_metadata = union_by_name(
        [create_empty_df(spark, _DISCOVERED_COLUMNS.schema), *metadata_dfs]
    )
    if not (
        id_columns := _select_matching_columns(
            tables, lambda field: field.dataType == BIGINT
        )
    ):
        return column_metadata
    column_set = ColumnSet({name.lower(): df for name, df in id_columns.items()})
    item_ids = source.inventory.select(F.col(ITEM_ID).alias("value"))
    matched_values = join(
        column_set.value_counts()[BIGINT], item_ids, "value", "left_semi"
    )
    match_counts = column_set.named(
        matched_values.groupBy("column_no").agg(F.sum("rows").alias("found"))
    )
    column_stats = join(
        column_metadata, match_counts, list(_DISCOVERED_COLUMNS.key), "left"
    )
    return column_stats.withColumn(
        "matched_rows", F.coalesce("found", "matched_rows")
    ).drop("found")


def describe_columns(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Return each column's position, data type, key flag, null count and maximum string length."""

    def build_metrics(table: Table, position: int, field: StructField) -> list[Column]:
        max_length = (
            F.max(F.length(field.name))
            if field.dataType == TEXT
            else F.lit(None).cast(INT)
        )
        return [
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name.lower() in table.key).alias("is_key"),
            _null_count(field),
            max_length.alias("max_length"),
        ]

    return _aggregate_per_column(
        _read_stored_tables(spark, data_dir, like), build_metrics
    )


def table_samples(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return the first `size` rows of each table by ID, with all columns serialized as JSON for inspection."""

    def sample_table(table: Table, df: DataFrame) -> DataFrame:
        return rank_top_rows(df, table.key, size).select(
            F.lit(table.name).alias("table_name"),
            "place",
            F.col(table.id_column).alias("row_id"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "row_json"
            ),
        )

    return union_by_name(
        sample_table(table, df)
        for table, df in _read_stored_tables(spark, data_dir).items()
    )


def column_profile(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Compute exact counts and value ranges for columns with finalization-related names."""
    tables = _read_stored_tables(spark, data_dir, like, without=INVENTORY_LINKS)
    statistics = ColumnSet(
        _select_matching_columns(
            tables, lambda field: _contains_keyword(field.name, PROFILED_KEYWORDS)
        )
    ).statistics()
    return statistics.drop("repeated_values", "max_rows_per_value")


def key_uniqueness_check(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Check whether each candidate key is unique and non-null. Rows redelivered by a feed count as duplicates."""
    key_columns = {
        table.name: df.select(df.columns[0], *CANDIDATE_KEYS.get(table, []))
        for table, df in _read_stored_tables(spark, data_dir, like).items()
    }
    statistics = ColumnSet(key_columns).statistics().drop("min_value", "max_value")
    return statistics.withColumn(
        "is_key", F.expr("null_count = 0 AND repeated_values = 0")
    )


def finalized_column_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each line column by `finalized` value to show what finalization changes."""
    lines = open_source(spark, data_dir).read_as_stored(LINES)
    return (
        ColumnSet({LINES.name: lines}, by=["finalized"])
        .statistics()
        .selectExpr(
            "finalized",
            "column_name",
            "row_count AS line_count",
            "null_count",
            "null_count / row_count AS null_share",
            "distinct_count",
        )
    )


def inventory_reference_discovery(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Count inventory ID matches and mismatches for each BIGINT column outside the inventory table."""
    tables = _read_stored_tables(spark, data_dir, like, without=INVENTORY)
    item_ids = open_source(spark, data_dir).inventory.selectExpr(
        f"{ITEM_ID} AS value", "true AS matched"
    )
    column_set = ColumnSet(
        _select_matching_columns(tables, lambda field: field.dataType == BIGINT)
    )
    match_counts = (
        join(
            column_set.value_counts()[BIGINT].filter("value IS NOT NULL"),
            item_ids,
            "value",
            "left",
        )
        .groupBy("column_no")
        .agg(
            F.count("*").alias("distinct_count"),
            F.count("matched").alias("matched_count"),
            F.sum(F.when(F.isnull("matched"), F.col("rows"))).alias("unmatched_rows"),
        )
    )
    foreign_key_indicators = {
        "coverage": F.try_divide("matched_count", "distinct_count"),
        "name_suggests": F.col("column_name").rlike("|".join(INVENTORY_KEYWORDS)),
    }
    return column_set.named(match_counts).fillna(0).withColumns(foreign_key_indicators)


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, like: str | None = None
) -> DataFrame:
    """Estimate each column's cardinality with HyperLogLog, in a single pass that shuffles only sketches."""

    def build_metrics(table: Table, position: int, field: StructField) -> list[Column]:
        # Hash non-integer values, since the HLL sketch rejects most other types and ignores empty strings.
        hashed = F.when(F.isnotnull(field.name), F.xxhash64(field.name))
        sketch = F.hll_sketch_agg(
            field.name if field.dataType in (INT, BIGINT) else hashed, SKETCH_BITS
        )
        estimate = F.hll_sketch_estimate(sketch).alias("distinct_estimate")
        return [F.count("*").alias("row_count"), _null_count(field), estimate]

    return _aggregate_per_column(
        _read_stored_tables(spark, data_dir, like), build_metrics
    )


def approx_reference_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between each pair of item ID columns to screen for undeclared foreign keys.

    Each column is scanned once to build a theta sketch. Pairwise intersections are computed in a single row.
    """
    tables = _read_stored_tables(spark, data_dir, without=ORDERS)
    id_columns = _select_matching_columns(
        tables, lambda field: field.name.lower().endswith(ITEM_ID)
    )
    qualified_names = sorted(
        f"{table_name}.{name.lower()}"
        for table_name, df in id_columns.items()
        for name in df.columns
    )
    sketch_aliases = {
        name: f"sketch_{index}" for index, name in enumerate(qualified_names)
    }

    def build_sketches(table_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            *[
                F.theta_sketch_agg(name, SKETCH_BITS).alias(
                    sketch_aliases[f"{table_name}.{name.lower()}"]
                )
                for name in df.columns
            ]
        )

    def estimate_overlap(left: str, right: str) -> Column:
        return F.struct(
            F.lit(left).alias("left_column"),
            F.lit(right).alias("right_column"),
            F.theta_sketch_estimate(sketch_aliases[left]).alias("left_estimate"),
            F.theta_sketch_estimate(sketch_aliases[right]).alias("right_estimate"),
            F.theta_sketch_estimate(
                F.theta_intersection(sketch_aliases[left], sketch_aliases[right])
            ).alias("shared_estimate"),
        )

    all_sketches = combine_aggregates(
        *[build_sketches(table_name, df) for table_name, df in id_columns.items()]
    )
    return all_sketches.select(
        F.inline(
            F.array(
                *[estimate_overlap(*pair) for pair in combinations(qualified_names, 2)]
            )
        )
    )


def _read_stored_tables(
    spark: SparkSession,
    data_dir: str,
    like: str | None = None,
    without: Table | None = None,
) -> dict[Table, DataFrame]:
    source = open_source(spark, data_dir)
    requested_tables = [
        table
        for table in (
            DATABASE_TABLES if like is None else _find_matching_tables(source, like)
        )
        if table != without
    ]
    existing_tables = list(filter(source.has, requested_tables))
    if not existing_tables:
        raise CloseoutError(f"{data_dir} has none of the tables asked for")
    if missing_names := [
        table.name for table in requested_tables if table not in existing_tables
    ]:
        logger.warning("%s has no table %s", data_dir, ", ".join(missing_names))
    return source.read_all_as_stored(existing_tables)


def _find_matching_tables(source: Source, like: str) -> list[Table]:
    """Return stored tables whose names contain any of the patterns, ignoring case. Warn about unmatched patterns."""
    names = source.table_names()
    patterns = like.lower().split(",")
    known_tables = {table.name: table for table in DATABASE_TABLES}
    for pattern in patterns:
        if not any(_contains_keyword(name, [pattern]) for name in names):
            logger.warning("No table has '%s' in its name", pattern)
    return [
        known_tables.get(name, Table(name, StructType(), ()))
        for name in names
        if _contains_keyword(name, patterns)
    ]


def _aggregate_per_column(
    tables: dict[Table, DataFrame],
    build_metrics: Callable[[Table, int, StructField], list[Column]],
) -> DataFrame:
    """Return one row per column with the aggregates from `build_metrics`, scanning each table once."""

    def aggregate_table(table: Table, df: DataFrame) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(field.name.lower()).alias("column_name"),
                *build_metrics(table, position, field),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        aggregates = df.agg(F.array(*column_structs).alias("columns"))
        return aggregates.select(
            F.lit(table.name).alias("table_name"), F.inline("columns")
        )

    return union_by_name(aggregate_table(table, df) for table, df in tables.items())


def _null_count(field: StructField) -> Column:
    return F.expr(f"count(*) - count(`{field.name}`)").alias("null_count")


def _select_matching_columns(
    tables: dict[Table, DataFrame], predicate: Callable[[StructField], bool]
) -> dict[str, DataFrame]:
    """Select the columns matching `predicate`, keyed by table name. Tables with no matches are omitted."""
    column_names = {
        table: [field.name for field in df.schema if predicate(field)]
        for table, df in tables.items()
    }
    return {
        table.name: df.select(*map(quoted, column_names[table]))
        for table, df in tables.items()
        if column_names[table]
    }


def _contains_keyword(name: str, keywords: Sequence[str]) -> bool:
    return any(keyword in name.lower() for keyword in keywords)
