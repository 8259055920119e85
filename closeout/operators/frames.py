"""Small helpers for shaping and combining DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate downstream joins and unions."""
    # With an empty range, the optimizer would remove the limit as redundant and keep the joins.
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, casting them to its types."""
    actual_types = {field.name: field.dataType for field in df.schema}

    def cast_if_needed(field: StructField) -> str:
        name = quoted(field.name)
        data_type = field.dataType
        return (
            name
            if actual_types.get(field.name) == data_type
            else f"CAST({name} AS {data_type.simpleString()}) AS {name}"
        )

    return df.selectExpr(*map(cast_if_needed, schema))


def to_comparable_sql(field: StructField) -> str:
    """Return a comparable, hashable SQL expression for a column. Maps and variants need a cast to string."""
    needs_cast = re.search(r"\b(map<|variant\b)", field.dataType.simpleString())
    return f"CAST({quoted(field.name)} AS STRING)" if needs_cast else quoted(field.name)


def row_hash(fields: Iterable[StructField]) -> Column:
    """Hash a row's `fields`. Summing the hashes gives an order-independent table checksum that cannot overflow."""
    values_sql = ", ".join(
        f"{to_comparable_sql(field)}, {quoted(field.name)} IS NULL" for field in fields
    )
    return F.expr(f"CAST(xxhash64({values_sql}) AS DECIMAL(20, 0))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row containing all of their columns."""
    unioned = union_by_name(aggregates)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition only if there are fewer input files than cores, so expensive per-row work uses every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
